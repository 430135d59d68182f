"""Quality rules whose cutoffs follow the corpus.

A document is measured on the JVM side (no Python), the measures are
summarised per language and source in mergeable KLL sketches, and cutoffs are
read from them: the median plus a multiple of the distance to an upper quantile.
A group's cutoffs lean on those of its language, the less the more documents it
has. Documents are then joined with their group's cutoffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import SPACE, let, stored

SYMBOLS = "#*$%&|<>"

#: For each adaptive measure, the least distance between median and cutoff.
#: It keeps ordinary documents of a very uniform group.
MEASURES = {
    "symbols_per_word": 0.2,
    "chars_per_word": 2.5,
    "repeated_line_share": 0.3,
    "repeated_word_share": 0.3,
    "upper_share": 0.3,
}

_TRANSLATED = " \t\n\x0b\f\r"


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""

    def counted(hashes: Column) -> Column:
        """Sorts the windows with their places, keeps the places of repeated
        ones, and adds up the words they cover."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.sort_array(F.filter(F.transform(p, lambda x, j: F.when(
            (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"]), x["i"])),
            lambda x: x.isNotNull())))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(s, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(counted(h))))


def with_measures(docs: DataFrame, name: str = "measures") -> DataFrame:
    """``docs`` with a struct column of the text's counts and ratios.

    A null text counts as an empty one: all counts 0, all ratios 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.length(F.translate(text, _TRANSLATED, ""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    upper = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _TRANSLATED, "")) > 0)
    words = F.filter(F.split(text, SPACE + "+"), lambda word: word != "")
    counts = F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"),
                                      _repeated_words(w).cast("long").alias("repeated"))).alias("words"),
        chars.cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(
            F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
        upper.cast("long").alias("upper"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    return docs.withColumn(name, let(counts, lambda c: F.struct(
        c["words"]["n"].alias("n_words"), c["word_chars"].alias("word_chars"),
        c["n_symbols"].alias("n_symbols"), c["lines"]["repeated"].alias("n_dup_lines"),
        c["words"]["repeated"].alias("n_repeat_words"),
        ratio(c["n_symbols"], c["words"]["n"]).alias("symbols_per_word"),
        ratio(c["word_chars"], c["words"]["n"]).alias("chars_per_word"),
        ratio(c["lines"]["repeated"], c["lines"]["n"]).alias("repeated_line_share"),
        ratio(c["words"]["repeated"], c["words"]["n"]).alias("repeated_word_share"),
        ratio(c["upper"], c["word_chars"]).alias("upper_share"))))


def base_failed(measures: Column) -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def cutoffs(measured: DataFrame, name: str = "measures", spread: float = 3.0,
            upper: float = 0.75, language_rows: int = 10) -> DataFrame:
    """Per (language, source): the highest accepted value of each measure.

    This is the mean of the cutoffs from the group's sketch, weighted by its
    number of documents, and from its language's, which counts as
    ``language_rows`` documents. So a group is never judged by others alone, and
    a few odd documents don't set their own cutoffs.
    """
    m = F.col(name)
    own = measured.where(~base_failed(m)).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m[k]).alias(k) for k in MEASURES])
    own = stored(own, "quality-sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"whole_{k}") for k in MEASURES])
    ranks = F.array(F.lit(0.5), F.lit(upper))

    def read(k: str, sketch: str) -> Column:
        return let(F.kll_sketch_get_quantile_double(sketch, ranks), lambda q: F.get(q, F.lit(0)) + F.greatest(
            F.lit(MEASURES[k]), spread * (F.get(q, F.lit(1)) - F.get(q, F.lit(0)))))

    def cutoff(k: str) -> Column:
        return (F.col("n") * read(k, k) + language_rows * read(k, f"whole_{k}")) / (F.col("n") + language_rows)

    joined = own.alias("o").join(whole.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")))
    return stored(joined.select("o.lang", "o.source", F.struct(
        *[cutoff(k).alias(k) for k in MEASURES]).alias("cutoffs")), "quality-cutoffs")


def judged(measured: DataFrame, limits: DataFrame, name: str = "measures") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: within all cutoffs of
    its language and source. A group without cutoffs (all its documents fail
    the base rules) has nothing to keep."""
    m = F.col(name)
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                           F.col("cutoffs").alias("_cutoffs"))
    within = [m[k] <= F.col("_cutoffs")[k] for k in MEASURES]
    fits = within[0]
    for condition in within[1:]:
        fits = fits & condition
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("base_failed", base_failed(m))
            # one condition over both sides: the planner would measure a text again
            # to test a part of it before the join
            .withColumn("kept", F.when(base_failed(m), False).otherwise(F.coalesce(fits, F.lit(False))))
            .drop("_lang", "_source", "_cutoffs"))


def verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed`` and ``kept``.

    The counts are stored once, so the texts are measured once. Repeated rows
    each get their verdict; an empty table gives an empty result.
    """
    measured = stored(with_measures(docs.select("doc_id", "text", "lang", "source")).drop("text"),
                      "quality-measures")
    return judged(measured, cutoffs(measured)).select(
        "doc_id", *[F.col("measures")[k].alias(k) for k in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept")


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged.

    Texts are not shuffled: they are measured again beside the small table of
    cutoffs.
    """
    name = "_measures"
    measured = with_measures(docs.select("text", "lang", "source"), name).drop("text")
    limits = cutoffs(stored(measured, "quality-measures"), name)
    rows = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    kept = judged(with_measures(rows, name), limits, name).where("kept")
    return kept.select("_row.*")
