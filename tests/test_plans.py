"""Physical plans: pruning and pushdown reach the scans, no Python UDFs,
no Cartesian products, and year filters prune the fact's partitions."""

import pytest

from carelake.plans import analytics, jobs
from carelake.plans.layers import publish_gold, read_gold
from carelake.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_gold(spark, sf001, tmp_path_factory):
    w = Warehouse(spark, sf001)
    path = str(tmp_path_factory.mktemp("gold"))
    publish_gold({n: (lambda n=n: getattr(w, n)) for n in w.GOLD_TABLES}, path)
    return read_gold(spark, path)


def test_year_filter_prunes_partitions(stored_gold):
    g = stored_gold
    plan = _plan(analytics.monthly_visits(g["fait_consultation"], g["dim_temps"]))
    assert "PartitionFilters: [isnotnull(annee" in plan and "(annee" in plan
    plan = _plan(analytics.visits_by_quarter_sex_category(
        g["fait_consultation"], g["dim_temps"], g["dim_patient"], g["dim_diagnostic"]))
    assert "PartitionFilters: [isnotnull(annee" in plan


def test_scans_read_only_needed_columns(stored_gold):
    plan = _plan(analytics.count_visits(stored_gold["fait_consultation"]))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(analytics.top_diagnoses(stored_gold["fait_consultation"],
                                         stored_gold["dim_diagnostic"]))
    assert "motif" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["top_diagnoses", "visits_by_quarter_sex_category",
                                  "stays_by_category", "specialty_share_by_year",
                                  "enrich_visits_with_patient", "activity_rate"])
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_specialty_reports_agree_with_and_without_broadcast(spark, stored_gold):
    fc, prof = stored_gold["fait_consultation"], stored_gold["dim_professionnel"]
    small = analytics.visits_by_specialty_share(fc, prof)
    assert "BroadcastHashJoin" in _plan(small)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = analytics.visits_by_specialty_share(fc, prof)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(map(tuple, large.collect())) == sorted(map(tuple, small.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
