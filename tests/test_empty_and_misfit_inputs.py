"""Sources that don't fit their schema, empty tables, and empty stream batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.operators.relational import with_ordinal
from carelake.plans import jobs, layers
from carelake.plans.warehouse import Warehouse
from carelake.sources.raw import read_parquet_source
from carelake.sources.sinks import publish, read_table


def test_a_source_keeps_extra_columns_and_names_misfits(spark, tmp_path):
    rows = spark.createDataFrame([("1", "A", "t", "x"), ("2", "B", None, "y")], "ID_MUT string, nom string, type string, more string")
    rows.write.parquet(str(tmp_path / "a/mutuelle.parquet"))
    found = read_parquet_source(spark, str(tmp_path / "a"), "mutuelle")
    assert found.columns == ["id_mut", "nom", "type", "more"]
    assert [tuple(r) for r in found.orderBy("id_mut").collect()] == [(1, "A", "t", "x"), (2, "B", None, "y")]
    rows.withColumn("ID_MUT", F.lit("seven")).write.parquet(str(tmp_path / "b/mutuelle.parquet"))
    with pytest.raises(Exception, match="column id_mut of mutuelle can't hold the value seven"):
        read_parquet_source(spark, str(tmp_path / "b"), "mutuelle").collect()
    rows.drop("nom").write.parquet(str(tmp_path / "c/mutuelle.parquet"))
    with pytest.raises(ValueError, match="mutuelle lacks the columns nom"):
        read_parquet_source(spark, str(tmp_path / "c"), "mutuelle")


def test_ordinals_do_not_depend_on_the_shuffle_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        rows = spark.range(200_000).select((F.col("id") * 7 % 200_000).alias("k"))
        for buckets in (None, 300):
            assert with_ordinal(rows, ["k"], buckets=buckets).where("ordinal != k + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_an_empty_partitioned_fact_is_published_with_its_columns(spark, odd_dir, tmp_path):
    path = str(tmp_path / "fait_deces")
    deaths = Warehouse(spark, odd_dir, death_year=1800).fait_deces
    for _ in range(2):
        assert publish(deaths, path, layers.PARTITIONS["fait_deces"]) == 0
    assert read_table(spark, path).dtypes == deaths.dtypes
    layers.register_tables(spark, {"empty_deaths": path})
    assert spark.table("empty_deaths").count() == 0
    spark.sql("DROP TABLE empty_deaths")


def test_cleaned_tables_are_stored_with_their_lineage(spark, odd_dir, tmp_path):
    counts = layers.write_silver(lambda name: read_parquet_source(spark, odd_dir, name), str(tmp_path),
                                 dt.datetime(2024, 5, 6, 7), ["patient"], dt.datetime(2024, 5, 4, 12))
    stored = read_table(spark, str(tmp_path / "patient"))
    lineage = stored.select("ingestion_date", F.col("transformation_timestamp").cast("string").alias("t")).distinct().collect()
    assert [tuple(r) for r in lineage] == [(dt.date(2024, 5, 4), "2024-05-06 07:00:00")]
    assert counts["patient"][1] == stored.count() == jobs.clean_patients(spark, odd_dir).count()


def test_mirrored_snapshots_stay_readable(spark, tmp_path):
    uri = f"file://{tmp_path}/mirror"
    for n in (3, 5):
        layers.mirror_sources(spark, {"t": lambda n=n: spark.range(n)}, uri, dt.datetime(2024, 1, n))
    first, last = layers.snapshots(spark, f"{uri}/t")
    assert layers.read_snapshot(spark, f"{uri}/t").count() == layers.read_snapshot(spark, f"{uri}/t", last).count() == 5
    assert layers.read_snapshot(spark, f"{uri}/t", first).count() == 3
