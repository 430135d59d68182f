"""Streaming jobs reach the batch result, also across a stop and restart."""

from pyspark.sql import functions as F

from carelake.plans import gold, silver
from carelake.plans.warehouse import Warehouse
from carelake.sources import schemas
from carelake.streaming import landing


def _drops(df, key, folder, parts=4):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    return [(tagged.where(F.col("_p") == i).drop("_p"), f"{folder}/drop-{i}")
            for i in reversed(range(parts))]


def test_landing_stream_equals_batch_after_restart(spark, odd_dir, tmp_path):
    raw = Warehouse(spark, odd_dir).raw.consultation
    inbox, table, ckpt = (str(tmp_path / x) for x in ("inbox", "table", "ckpt"))
    drops = _drops(raw, "Num_consultation", inbox)
    for df, path in drops[:2]:
        df.write.parquet(path)
    landing.land_consultation_stream(spark, inbox, table, ckpt, 1)
    for df, path in drops[2:]:
        df.write.parquet(path)
    # A late copy of already stored visits arrives in its own file.
    raw.limit(20).write.parquet(f"{inbox}/late-copies")
    landing.land_consultation_stream(spark, inbox, table, ckpt, 1)
    got = landing.current_visits(spark, table)
    want = silver.clean_consultations(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("id_consultation").distinct().count()


def _visit(number, reason):
    """A made-up visit."""
    return (number, 1, None, "A01", None, "1/2/2019", None, None, reason)


def test_a_late_smaller_copy_replaces_the_stored_visit(spark, tmp_path):
    inbox, table, ckpt = (str(tmp_path / x) for x in ("inbox", "table", "ckpt"))
    for i, visits in enumerate([[_visit(1, "b"), _visit(2, "b")], [_visit(1, "a"), _visit(2, "c"), _visit(3, "x")]]):
        spark.createDataFrame(visits, schemas.CONSULTATION).write.parquet(f"{inbox}/{i}")
        landing.land_consultation_stream(spark, inbox, table, ckpt)
    stored = spark.read.parquet(table)
    assert sorted((r.id_consultation, r.motif) for r in stored.collect()) == [(1, "a"), (2, "b"), (3, "x")]


def test_an_interrupted_replacement_is_finished_by_the_repeated_batch(spark, tmp_path):
    table, rewrite = str(tmp_path / "table"), str(tmp_path / "rewrite")
    first, second = (spark.createDataFrame([_visit(1, reason), _visit(2, "b")], schemas.CONSULTATION) for reason in "ba")
    landing.merge_cleaned_batch(spark, first, table, str(tmp_path / "first"), 1)
    landing.merge_cleaned_batch(spark, second, table, rewrite, 1)
    # what a stop between removing the old files of a bucket and adding the new ones leaves
    spark.read.parquet(table).where("id_consultation = 1").limit(0).write.mode("overwrite").parquet(table)
    landing.merge_cleaned_batch(spark, second, table, rewrite, 1)
    assert sorted((r.id_consultation, r.motif) for r in spark.read.parquet(table).collect()) == [(1, "a"), (2, "b")]


def test_landed_batches_add_one_file_per_bucket(spark, odd_dir, tmp_path):
    path = str(tmp_path / "visits")
    raw = Warehouse(spark, odd_dir).raw.consultation
    for half in (0, 1):
        landing.merge_cleaned_batch(spark, raw.where(F.pmod("Num_consultation", F.lit(2)) == half), path, buckets=4)
    assert len(spark.read.parquet(path).inputFiles()) <= 8
