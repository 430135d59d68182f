"""Joins on stored buckets, files narrow in several columns, monthly summaries
and diagnoses that occur together."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from carelake.plans import layouts, monitoring, periods
from carelake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def gold(spark, sf001, tmp_path_factory):
    w, base = Warehouse(spark, sf001), str(tmp_path_factory.mktemp("gold"))
    for name in ("fait_consultation", "fait_hospitalisation"):
        getattr(w, name).write.parquet(f"{base}/{name}")
    return base


def test_visits_in_stays_use_the_stored_buckets(spark, gold, tmp_path):
    visits, stays = (spark.read.parquet(f"{gold}/{n}") for n in ("fait_consultation", "fait_hospitalisation"))
    attached = layouts.attach_visits_to_stays(spark, visits, stays, str(tmp_path / "attached"))
    ids = attached.select("id_consultation")
    assert ids.exceptAll(visits.select("id_consultation")).count() == 0 and ids.count() == visits.count()
    numbers = attached.where("date_entree IS NOT NULL").groupBy("id_patient", "date_entree").count()
    want = stays.select("id_patient", "date_entree", F.col("nb_consultations").alias("count"))
    assert numbers.exceptAll(want).count() == 0 and want.exceptAll(numbers).count() == 0
    assert attached.where("jour_sejour < 1 OR jour_sejour > datediff(date_sortie, date_entree) + 1").count() == 0
    tables = {t.name.rsplit("_", 1)[1]: t.name for t in spark.catalog.listTables() if t.name.startswith("b")
              and t.name.rsplit("_", 1)[-1] in ("visites", "sejours")}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", layouts.COALESCE_BUCKETS: "true"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = layouts.visits_in_stays(spark.table(tables["visites"]), spark.table(tables["sejours"]))
        plan = joined.where("id_patient IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin [id_patient" in plan and "hashpartitioning(id_patient" not in plan


def test_a_filter_on_any_column_reads_few_files(spark, gold, tmp_path):
    visits, path = spark.read.parquet(f"{gold}/fait_consultation"), str(tmp_path / "clustered")
    files = layouts.cluster_visits(spark, visits, path).toPandas()
    stored = spark.read.parquet(path).select(*visits.columns)
    assert stored.exceptAll(visits).count() == 0 and files.nb_lignes.sum() == visits.count() and len(files) == 64
    for column, short in (("id_patient", "id_patient"), ("code_diag", "code_diag"), ("date_consultation", "date")):
        values = [r[0] for r in visits.select(column).distinct().collect() if r[0] is not None]
        read = [files.nb_lignes[(files[f"{short}_min"] <= v) & (files[f"{short}_max"] >= v)].sum() for v in values]
        assert sum(read) / len(read) / files.nb_lignes.sum() < 0.5


def test_cuts_multiply_to_the_number_of_files():
    assert [sorted(layouts._sides(n, 3)) for n in (64, 1, 7, 12)] == [[4, 4, 4], [1, 1, 1], [1, 1, 7], [2, 2, 3]]


def test_any_period_from_months_added_one_at_a_time(spark, tmp_path):
    day, path = dt.date, str(tmp_path / "months")
    visits = spark.createDataFrame(
        [(day(2024, 3, 1), 1), (day(2024, 3, 9), 1), (day(2024, 3, 31), None), (day(2024, 1, 5), 1), (day(2024, 1, 5), 2),
         (day(2024, 4, 1), None)], "date_consultation date, id_patient long")
    for month in (4, 1, 3):
        periods.add_months(visits.where(F.month("date_consultation") == month), path)
    got = {(r.debut, r.fin): (r.nb_consultations, round(r.patients_approx)) for r in periods.any_period(spark, path).collect()}
    assert len(got) == 10 and got["2024-01", "2024-04"] == (6, 2) and got["2024-02", "2024-02"] == (0, 0)
    assert got["2024-03", "2024-04"] == (4, 1) and got["2024-04", "2024-04"] == (1, 0)


def test_estimates_stay_within_five_percent(spark, gold, tmp_path):
    visits, path = spark.read.parquet(f"{gold}/fait_consultation"), str(tmp_path / "months")
    periods.add_months(visits, path)
    seen = {}
    for r in visits.select(F.date_format("date_consultation", "yyyy-MM").alias("m"), "id_patient").distinct().collect():
        seen.setdefault(r.m, set()).update({r.id_patient} - {None})
    for r in periods.any_period(spark, path).where("substr(debut, 6) IN ('01', '07')").collect():
        exact = len(set().union(*(p for m, p in seen.items() if r.debut <= m <= r.fin)))
        assert abs(r.patients_approx - exact) <= 0.05 * exact


def test_pairs_of_diagnoses_equal_reference_sql(spark, gold):
    visits = spark.read.parquet(f"{gold}/fait_consultation")
    got = sorted(map(tuple, monitoring.diagnoses_occurring_together(visits, 5).collect()))
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW fait_consultation AS FROM read_parquet('{gold}/fait_consultation/*.parquet')")
        want = sorted(db.execute(monitoring.DIAGNOSES_OCCURRING_TOGETHER_SQL).fetchall())
    assert got and [r[:5] for r in got] == [r[:5] for r in want]
    assert all(a[5] == pytest.approx(b[5]) for a, b in zip(got, want, strict=True))


def test_clustering_computes_the_visits_once(spark, gold, tmp_path):
    visits, seen = spark.read.parquet(f"{gold}/fait_consultation").limit(500), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    layouts.cluster_visits(spark, visits.mapInArrow(counted, visits.schema), str(tmp_path / "clustered"), 8)
    assert seen.value == 500
