"""Reports computed from a stored star schema."""

from oracle import data_dir

from carelake.plans import jobs
from carelake.plans.layers import stored_warehouse


def test_reports_from_stored_gold_equal_those_from_raw_sources(spark, tmp_path):
    source, target = data_dir("sf0.001"), str(tmp_path)
    counts = {r["query"]: r["result_count"] for r in jobs.refresh_reports(spark, source, target).collect()}
    assert list(counts) == [report.__name__ for report in jobs.BENCHMARK_REPORTS]
    for report in (jobs.visits_by_year, jobs.deaths_by_age_band, jobs.stay_stats_by_year):
        expected = sorted(map(tuple, report(spark, source).collect()))
        kept = spark.read.parquet(f"{target}/reports/{report.__name__}")
        assert sorted(map(tuple, kept.collect())) == expected and len(expected) == counts[report.__name__]
    plan = jobs.visits_by_year(spark, stored_warehouse(spark, f"{target}/gold"))._jdf.queryExecution().toString()
    assert "min(struct" not in plan and "consultation.parquet" not in plan
