"""Layers on disk: staged replace, resumable rebuild, catalog, buckets,
compaction and the partition census."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans import gold, layers
from carelake.plans.warehouse import Warehouse
from carelake.sources.sinks import publish, read_table


def test_publish_replaces_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert publish(spark.range(5).withColumn("annee", F.lit(2019)), path, ["annee"]) == 5
    assert publish(spark.range(3).withColumn("annee", F.lit(2020)), path, ["annee"]) == 3
    back = read_table(spark, path)
    assert back.count() == 3 and {r.annee for r in back.collect()} == {2020}
    names = sorted(p.name for p in tmp_path.iterdir())
    assert names[0] == "t" and len(names) == 2 and names[1].startswith("t.previous-")
    assert read_table(spark, str(tmp_path / names[1])).count() == 5


def test_rebuild_resumes_and_repeats(spark, odd_dir, tmp_path):
    import datetime as dt

    from carelake.sources import schemas
    from carelake.sources.raw import read_parquet_source
    w = Warehouse(spark, odd_dir)
    full = str(tmp_path / "full")
    first = layers.rebuild_star_schema(spark, odd_dir, full)
    assert first["fait_consultation"] == w.fait_consultation.count()
    assert first["fait_hospitalisation"] == w.fait_hospitalisation.count()
    assert first["dim_patient"] == w.dim_patient.count()
    # A run stopped after landing half the sources and cleaning one table.
    partial = str(tmp_path / "partial")
    run = dt.datetime(2024, 1, 1)
    half = {n: (lambda n=n: read_parquet_source(spark, odd_dir, n))
            for n in list(schemas.ALL_SOURCES)[:6]}
    layers.land_bronze(spark, half, f"{partial}/bronze", run)
    layers.write_silver(lambda n: layers.read_bronze(spark, f"{partial}/bronze", n).drop(
        "ingestion_timestamp", "ingestion_date"), f"{partial}/silver", run, ["patient"])
    resumed = layers.rebuild_star_schema(spark, odd_dir, partial)
    assert resumed == first
    for name in ("fait_consultation", "fait_deces", "dim_etablissement"):
        a = read_table(spark, f"{full}/gold/{name}").drop("id_deces")
        b = read_table(spark, f"{partial}/gold/{name}").drop("id_deces")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    before = read_table(spark, f"{full}/gold/fait_consultation").collect()
    assert layers.rebuild_star_schema(spark, odd_dir, full) == first
    after = read_table(spark, f"{full}/gold/fait_consultation").collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)


def test_catalog_registration_and_buckets(spark, odd_dir, tmp_path):
    target = str(tmp_path / "wh")
    layers.rebuild_star_schema(spark, odd_dir, target)
    tables = {n: f"{target}/gold/{n}" for n in layers.GOLD_TABLES}
    rows = {r[0]: r for r in layers.register_tables(spark, tables)}
    fc = read_table(spark, tables["fait_consultation"])
    assert rows["fait_consultation"][1] == fc.select("annee", "mois").distinct().count()
    assert rows["fait_consultation"][2] == fc.count()
    assert rows["dim_patient"][1] == 0
    w = Warehouse(spark, odd_dir)
    facts = {"fait_consultation": w.fait_consultation, "fait_hospitalisation": w.fait_hospitalisation,
             "fait_deces": w.fait_deces, "fait_satisfaction": w.fait_satisfaction}
    out = layers.write_bucketed(spark, facts, str(tmp_path / "b"), "bk_")
    assert {(r[0], r[2]) for r in out} == {("fait_consultation", 32), ("fait_hospitalisation", 16),
                                          ("fait_deces", 16), ("fait_satisfaction", 8)}
    assert dict((r[0], r[3]) for r in out)["fait_consultation"] == w.fait_consultation.count()
    plan = spark.table("bk_fait_consultation").groupBy("id_patient").count()._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_compaction_keeps_rows_and_cuts_files(spark, sf001, tmp_path):
    path = str(tmp_path / "fc")
    fact = Warehouse(spark, sf001).fait_consultation
    fact.repartition(12).write.partitionBy("annee", "mois").parquet(path)
    before = read_table(spark, path)
    rows_before = sorted(map(tuple, before.select(*gold.FAIT_CONSULTATION_COLUMNS).collect()),
                         key=repr)
    files_before = layers.count_files(spark, path)
    layers.compact(spark, path)
    after = read_table(spark, path)
    assert sorted(map(tuple, after.select(*gold.FAIT_CONSULTATION_COLUMNS).collect()),
                  key=repr) == rows_before
    assert layers.count_files(spark, path) < files_before
    census = layers.partition_files(spark, path).collect()
    assert sum(r.rows for r in census) == len(rows_before) and all(r.files == 1 for r in census)


def test_landing_records_failures_without_stopping(spark, odd_dir, tmp_path):
    import datetime as dt

    def broken():
        raise OSError("source unavailable")

    loaders = {"patient": lambda: Warehouse(spark, odd_dir).raw.patient, "deces": broken}
    records = layers.land_bronze(spark, loaders, str(tmp_path / "bronze"), dt.datetime(2024, 1, 1))
    assert records[0][0:2] == ("postgres", "patient") and records[0][3] == "SUCCESS"
    assert records[1] == ("csv", "deces", 0, "ERROR")
    landed = read_table(spark, str(tmp_path / "bronze" / "patient"))
    assert {"ingestion_timestamp", "ingestion_date"} <= set(landed.columns)


def test_mirror_round_trip(spark, odd_dir, tmp_path):
    import datetime as dt
    loaders = {"mutuelle": lambda: Warehouse(spark, odd_dir).raw.mutuelle}
    base = f"file://{tmp_path}/mirror"
    rows = layers.mirror_sources(spark, loaders, base, dt.datetime(2024, 1, 1))
    assert rows == [("mutuelle", Warehouse(spark, odd_dir).raw.mutuelle.count())]
    with pytest.raises(Exception):
        layers.mirror_sources(spark, {"x": lambda: 1 / 0}, base, dt.datetime(2024, 1, 1))


def test_silver_write_reports_rows_in_and_out(spark, odd_dir, tmp_path):
    import datetime as dt
    w = Warehouse(spark, odd_dir)
    out = layers.write_silver(w.raw.table, str(tmp_path / "silver"), dt.datetime(2024, 1, 1),
                              ["consultation", "deces_2019"])
    assert out["consultation"] == (w.raw.consultation.count(), w.clean_consultations.count())
    assert out["deces_2019"] == (w.raw.deces.count(), w.clean_deaths.count())
    stored = read_table(spark, str(tmp_path / "silver" / "consultation"))
    assert "transformation_timestamp" in stored.columns


def test_landing_writes_rows_where_they_are_read(spark, tmp_path):
    """A copy of a source needs no shuffle."""
    layers.land_bronze(spark, {"t": lambda: spark.range(0, 8, 1, 4)}, str(tmp_path), dt.datetime(2024, 1, 1))
    assert len(spark.read.parquet(f"{tmp_path}/t").inputFiles()) == 4


def test_dimensions_are_written_where_their_rows_are(spark, tmp_path):
    layers.publish_gold({"dim_patient": lambda: spark.range(0, 8, 1, 4)}, str(tmp_path))
    assert len(spark.read.parquet(f"{tmp_path}/dim_patient").inputFiles()) == 4
