"""Packing: every token once, gapless sequences, a steady mix."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer")


@given(st.lists(st.integers(1, 3000), min_size=1, max_size=6), st.integers(8, 600), st.booleans())
@settings(max_examples=60, deadline=None)
def test_rounds_place_every_token_once(totals, length, weighted):
    shares = [1.0 + i for i in range(len(totals))] if weighted else None
    rounds = packing.Rounds(totals, shares, length)
    taken = np.zeros(sum(totals), int)
    for queue, total in enumerate(totals):
        middle = total // 3
        for start, count in ((0, middle), (middle, total - middle)):
            if count:
                begins, places = rounds.pieces(queue, start, count)
                assert begins[0] == 0
                for a, b, place in zip(begins, [*begins[1:], count], places):
                    taken[place:place + b - a] += 1
                    assert place // length == (place + b - a - 1) // length
    assert (taken == 1).all()


def test_a_small_source_in_a_huge_corpus_is_placed_token_by_token():
    rounds = packing.Rounds([1000, 36_000_000_000], None, 2048)
    begins, places = rounds.pieces(0, 0, 1000)
    assert len(begins) == 1000 and (np.diff(places) > 30_000_000).all()


def test_sequences_keep_the_mix():
    totals = [60_000, 30_000, 10_000]
    rounds, mix = packing.Rounds(totals, None, 1000), defaultdict(lambda: [0, 0, 0])
    for queue, total in enumerate(totals):
        begins, places = rounds.pieces(queue, 0, total)
        for a, b, place in zip(begins, [*begins[1:], total], places):
            mix[place // 1000][queue] += b - a
    assert all(abs(n - want) <= 6 for own in mix.values() for n, want in zip(own, (600, 300, 100)))


@needs_tokenizer
def test_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer
    whole, encoder = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER, most_words=20)
    for text in ("", "  ", "Don't stop, it's 42!", "naïve Ünï café ΑΣ", "a\x1cb \x85 c　d\xa0e", "x<|endoftext|>y",
                 "漢字 и кириллица 👩‍👩‍👧", "word " * 300, "###$$$ a.b,c;d", "İstanbul ǅ ß"):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


@needs_tokenizer
def test_pieces_give_back_the_documents(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(TOKENIZER)
    rows = [(i, None if i == 3 else f"Document {i} says hello. " * (i * i % 60), f"s{i % 3}" if i % 7 else None, "x")
            for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string").repartition(5)
    pieces = packing.packed(docs, TOKENIZER, length=128).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text, *_ in rows:
        ids, at = [*whole.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(own[doc], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[at:at + p["length"]], "<u4").tobytes())
            at += p["length"]
        assert at == len(ids)
    for k, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 128 or k == max(sequences)
    assert packing.packed(docs.limit(0), TOKENIZER).count() == 0
