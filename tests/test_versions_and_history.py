"""Versioned tables, dated history, erasure and the quarantine of raw rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.plans import erasure, history, jobs, quality, quarantine
from carelake.plans.warehouse import Warehouse
from carelake.sources import versions
from carelake.sources.raw import RawSources
from carelake.sources.sinks import read_table


def same_rows(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(ValueError):
        versions.read(spark, path)
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string")
    more = spark.createDataFrame([(3, 2020), (4, None)], "id long, annee int")
    versions.land(first, path)
    versions.land(first.limit(0), path)
    versions.land(first, path, partition_by=["id"])
    versions.land(more, path, append=True, partition_by=["annee"])
    versions.restore(spark, path, 1)
    assert [v.operation for v in versions.versions(spark, path)] == ["landing", "landing", "landing", "append", "restore"]
    for number, rows in ((1, first), (2, first.limit(0)), (3, first), (5, first), (None, first)):
        found = versions.read(spark, path, number)
        assert found.columns == first.columns and same_rows(found, rows)
    assert same_rows(versions.read(spark, path, 4), first.unionByName(more, allowMissingColumns=True))
    with pytest.raises(ValueError):
        versions.restore(spark, path, 9)


def test_two_writers_cannot_take_one_number(spark, tmp_path):
    path = str(tmp_path / "table")
    taken = versions.land(spark.range(3), path)
    with pytest.raises(FileExistsError):
        versions._record(spark, path, taken)
    assert len(versions.versions(spark, path)) == 1


def test_history_of_changed_missing_and_returning_rows(spark, tmp_path):
    def snapshot(*rows):
        return spark.createDataFrame(list(rows), "id long, ville string, age int")

    path, days = str(tmp_path / "history"), [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]
    shots = [snapshot((1, "A", None), (2, "B", 5), (3, None, 7)), snapshot((1, "A", None), (2, "C", 5), (4, "D", 1)),
             snapshot((1, "A", 2), (2, "C", 5), (3, None, 7)), snapshot()]
    for day, shot in zip(days[:3], shots):
        found = history.maintain(spark, path, shot, day, ["id"])
        assert same_rows(found.where("courant").select(shot.columns), shot)
    a, b, c, d = days
    assert set(map(tuple, found.collect())) == {
        (1, "A", None, a, c, False), (1, "A", 2, c, None, True), (2, "B", 5, a, b, False), (2, "C", 5, b, None, True),
        (3, None, 7, a, b, False), (3, None, 7, c, None, True), (4, "D", 1, b, c, False)}
    assert same_rows(history.applied(found, shots[2], c, ["id"]), found)
    ended = history.applied(found, shots[3], d, ["id"])
    assert ended.count() == 7 and ended.where("courant").count() == 0


def test_erasure_keeps_other_pairs_together(spark):
    admissions = spark.createDataFrame([(i, 100 + i % 3 if i != 4 else None) for i in range(9)], "Id long, Num long")
    dates = spark.createDataFrame([(50 + i, f"day {i}") for i in range(9)], "ligne long, date1 string")
    requested = spark.createDataFrame([(101,), (101,), (None,), (999,)], "id_patient long")
    kept = erasure.without_patients({"admissions": admissions, "sejour_dates": dates}, requested)
    assert [r["Id"] for r in kept["admissions"].orderBy("Id").collect()] == [0, 2, 3, 4, 5, 6, 8]
    assert [r["date1"] for r in kept["sejour_dates"].orderBy("ligne").collect()] == [f"day {i}" for i in (0, 2, 3, 4, 5, 6, 8)]
    again = erasure.without_patients(kept, requested)
    assert all(again[name].count() == 7 for name in again)


def test_erased_patients_are_in_no_table(spark, odd_dir, tmp_path):
    ids = spark.range(1).select(F.explode(F.expr("sequence(1000000000007, 1000000001907, 100)")).alias("id_patient"))
    report = {r["table_name"]: r for r in jobs.erase_patients(spark, odd_dir, ids, str(tmp_path)).collect()}
    assert len(report) == 8
    for name, row in report.items():
        rest = read_table(spark, f"{tmp_path}/{name}")
        assert row["rows_removed"] > 0 and rest.count() == row["rows_before"] - row["rows_removed"]
        if name in erasure.PATIENT_KEYS:
            assert rest.join(ids, rest[erasure.PATIENT_KEYS[name]] == ids["id_patient"]).count() == 0
    assert report["sejour_dates"]["rows_removed"] == report["admissions"]["rows_removed"]


def test_reasons_of_rejected_visits_and_deaths(spark):
    visits = spark.createDataFrame([(1, "1/2/2019"), (2, None), (3, "31/31/2019"), (4, "1/2/2012")],
                                   "Num_consultation long, Date string")
    found = quarantine.judged(visits, quarantine.rules()["consultation"]).orderBy("Num_consultation")
    assert [r["raison"] for r in found.collect()] == [None, "date_illisible", "date_illisible", "hors_periode"]
    deaths = spark.createDataFrame(
        [("1950-01-01", "2019-05-01"), ("1950-01-01", "2018-05-01"), ("1950-00-00", "2019-05-01"), (None, None),
         ("2020-01-01", "2019-05-01"), ("1890-01-01", "2019-05-01"), ("1950-00-00", "2018-05-01")],
        "date_naissance string, date_deces string")
    found = [r["raison"] for r in quarantine.judged(deaths, quarantine.rules()["deces"]).collect()]
    assert found == [None, "hors_periode", "naissance_illisible", "date_illisible", "age_invalide", "age_invalide", "hors_periode"]


def test_quarantine_agrees_with_the_cleaning_report(spark, odd_dir, tmp_path):
    found = jobs.quarantine_rejected_rows(spark, odd_dir, str(tmp_path)).groupBy("dataset").count().collect()
    raw = RawSources(spark, odd_dir)
    report = quality.cleaning_report(raw.patient, raw.consultation, raw.etablissement, raw.satisfaction, raw.deces)
    assert dict(map(tuple, found)) == {r["dataset"]: r["rejected"] for r in report.collect() if r["rejected"]}
    stored = read_table(spark, f"{tmp_path}/deces")
    assert stored.columns == [*raw.deces.columns, "raison"]


def test_value_profile(spark):
    df = spark.createDataFrame([("a", None), ("A", None), ("a", ""), (None, " ")], "x string, `y z` string")
    found = {tuple(r) for r in quality.value_profile("t", df).collect()}
    assert found == {("t", "x", 1, 4, 1, 2), ("t", "y z", 2, 4, 2, 2)}
    empty = {tuple(r) for r in quality.value_profile("t", df.limit(0)).collect()}
    assert empty == {("t", "x", 1, 0, 0, 0), ("t", "y z", 2, 0, 0, 0)}


def test_erasure_computes_the_visits_once(spark, odd_dir, tmp_path):
    w, seen = Warehouse(spark, odd_dir), spark.sparkContext.accumulator(0)
    visits = w.fait_consultation.limit(50)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    vars(w)["fait_consultation"] = visits.mapInArrow(counted, visits.schema)
    jobs.erase_patients(spark, w, spark.createDataFrame([(1,)], "id_patient long"), str(tmp_path / "kept")).collect()
    assert seen.value == 50
