"""Web archives by round trips, and the language model against direct counts."""

import gzip
import io
import math
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import recurrent, warc


def test_pages_survive_the_archive(spark, tmp_path):
    long = "<p>é</p>" * 100_000
    rows = [(5, "http://a/", long), (3, "http://b/\r\nX: 1", long), (9, None, long), (1, "u", None), (2, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit(0))
    records = warc.archived(pages, str(tmp_path / "archive"))
    found = {r["id"]: r for r in records.withColumn("id", warc.page_number("record_id"))
             .withColumn("to", warc.page_number("refers_to")).collect()}
    assert {i: (r["record_type"], r["to"]) for i, r in found.items() if r["record_type"] == "revisit"} == {
        5: ("revisit", 3), 9: ("revisit", 3)}
    for i, url, text in rows:
        own, payload = found[i], (text or "").encode()
        assert own["payload_length"] == len(payload)
        assert own["payload"] == (None if i in (5, 9) else payload)
        assert own["target_uri"] == (url and url.replace("\r\n", "%0D%0A"))
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where("record_type in ('response') and target_uri = 'u'").count() == 5
    heads = spark.read.format("warc").schema("record_id string, payload_length long").load(str(tmp_path / "archive"))
    assert heads.agg(F.sum("payload_length")).first()[0] == sum(len((t or "").encode()) for _, _, t in rows)
    assert warc.archived(pages.limit(0)).count() == 0


def test_appended_records_join_the_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(6)], "page_id long, url string, html string")
    for low, mode in ((0, "append"), (2, "append"), (4, "append")):
        part = warc.archived(pages.where(f"page_id between {low} and {low + 1}"), str(tmp_path / f"part-{low}"))
        part.write.format("warc").mode(mode).save(path)
        stored = spark.read.format("warc").load(path).select(warc.page_number("record_id")).collect()
        assert sorted(r[0] for r in stored) == list(range(low + 2))
    part.write.format("warc").mode("overwrite").save(path)
    assert spark.read.format("warc").load(path).count() == 2


def test_other_writers_files_can_be_read():
    record = (b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: text/plain\r\n"
              b"Content-Length: 20000\r\n\r\n" + b"payload..\n" * 2000 + b"\r\n\r\n")
    plain = b"".join(record % i for i in range(3))
    members = b"".join(gzip.compress(record % i) for i in range(3))
    for content in (plain, members):
        for wanted in ({0, 1, 2}, {2}):
            file = io.BufferedReader(io.BytesIO(content))
            found = list(warc.records(file, lambda h: int(h["warc-record-id"][7:-1]) in wanted))
            assert [(n, p) for _, n, p in found] == [(20000, b"payload..\n" * 2000)] * len(wanted)


def test_scores_match_direct_counts(spark):
    texts = ["a b c. " * (i % 30) + ("The x, " * (i % 7)) + f"only{i}" for i in range(200)] + [None, "", "É é \x0b z"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    known = docs.where("doc_id % 3 != 0")
    counts = recurrent.word_counts(known, most=50)
    model = recurrent.train(known, counts, most_known=20)
    direct = Counter(w for i, t in enumerate(texts) if i % 3 for w in recurrent.words(t))
    total, types = sum(direct.values()), len(direct)
    found = {r["doc_id"]: r for r in recurrent.scored(docs, counts, model).collect()}
    for i, text in enumerate(texts):
        own = recurrent.words(text)
        base = sum(math.log10((direct[w] + 1) / (total + types + 1)) for w in own)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (
            len(own), sum(w in direct for w in own), total)
        assert abs(found[i]["base_score"] - base) < 1e-6 and found[i]["score"] < 0
    held_out = [found[i] for i in range(0, 200, 3)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert recurrent.scored(docs.limit(0), counts, model).count() == 0
    none = recurrent.word_counts(docs.limit(0))
    assert recurrent.scored(docs, none, recurrent.train(docs.limit(0), none)).count() == len(texts)


def test_network_learns_from_long_documents(spark):
    # "b" and "c" are as frequent as "a", but each word follows from the one before
    docs = spark.createDataFrame([(i, "a b c " * 5000) for i in range(16)], "doc_id long, text string")
    counts = recurrent.word_counts(docs)
    found = recurrent.scored(docs.limit(1), counts, recurrent.train(docs, counts)).first()
    assert found["score"] > 0.5 * found["base_score"]


def test_gradients_match_small_changes_of_the_weights():
    draw = np.random.default_rng(3)
    network = recurrent.Network(classes=7, hidden=4)
    network.weights = [w * 3 for w in network.weights]
    read, targets = draw.integers(0, 7, (2, 6, 5)).astype(np.int16)
    fresh, state = draw.random((6, 5)) < 0.3, draw.normal(0, 0.5, (5, 4)).astype(np.float32)

    def loss() -> float:
        return -network.log_probability(network.run(read, fresh, state)[0], targets).mean(dtype=np.float64)

    found, _ = network.gradients(read, fresh, targets, state)
    for weights, grads in zip(network.weights, found, strict=True):
        assert weights.shape == grads.shape
        for place in draw.choice(weights.size, 12, replace=False):
            at, losses = np.unravel_index(place, weights.shape), []
            for change in (0.01, -0.02):
                weights[at] += change
                losses.append(loss())
            weights[at] += 0.01
            assert abs((losses[0] - losses[1]) / 0.02 - grads[at]) < 2e-4


def test_probabilities_of_many_states_need_little_memory():
    network = recurrent.Network(classes=113)
    states = np.full((64, 512, network.hidden), 0.1, np.float32)
    targets = np.zeros((64, 512), np.int16)
    tracemalloc.start()
    found = network.log_probability(states, targets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * states.nbytes  # the outputs of all states at once take seven times as much as the states
    network.weights[2][-1, 0] = -200  # an unlikely class keeps a finite probability
    assert (found > -10).all() and np.isfinite(network.log_probability(states, targets)).all()
