"""Stay-length model and approximate reports."""

import math
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans import analytics, model
from carelake.plans.warehouse import Warehouse


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_model_is_no_worse_than_the_overall_median(spark, sf001, tmp_path, size):
    w = Warehouse(spark, os.path.join(os.path.dirname(sf001), size))
    report = {}
    out = model.predict_stay_length(w.fait_hospitalisation, w.dim_patient, w.dim_diagnostic,
                                    model_path=str(tmp_path / "m"), report=report)
    assert out.count() == w.fait_hospitalisation.where(F.col("date_entree") >= "2024-01-01").count()
    assert out.agg(F.min("duree_predite")).first()[0] >= 2
    assert report["test_mae"] <= report["baseline_mae"]
    assert "features" in spark.read.parquet(str(tmp_path / "m")).columns


def _stay_counts(spark, lengths):
    """Ten stays per year, category and listed length."""
    return spark.createDataFrame([(year, category, "18-29", "F", 1, length, 10) for year in range(1, 6)
                                  for category, days in lengths.items() for length in days],
                                 "annees_avant int, categorie string, tranche_age string, sexe string, mois int, "
                                 "duree_sejour_jours int, n long")


def test_features_are_used_only_for_a_clear_gain(spark):
    assert model.choose_features(_stay_counts(spark, {"A": [2, 3], "B": [2, 3]})) == ()
    counts = _stay_counts(spark, {"A": [2, 2], "B": [9, 9], None: [5]})
    assert model.choose_features(counts) == ("categorie",)
    levels = model.stored_model(model._median_tables(counts, ("categorie",)), ("categorie",)).collect()
    assert {(r.niveau, r.categorie, r.duree_predite) for r in levels} == {
        (0, None, 5.0), (1, "A", 2.0), (1, "B", 9.0), (1, None, 5.0)}


def test_sketches_within_bounds(spark, sf001):
    w = Warehouse(spark, sf001)
    exact = {r.annee: r.p for r in w.fait_consultation.groupBy("annee").agg(
        F.count_distinct("id_patient").alias("p")).collect()}
    for r in analytics.approx_distinct_patients_by_year(w.fait_consultation).collect():
        assert abs(r.patients_approx - exact[r.annee]) <= 0.05 * exact[r.annee]
    stays = w.fait_hospitalisation
    lengths = {}
    for r in stays.select("annee", "duree_sejour_jours").collect():
        lengths.setdefault(r.annee, []).append(r.duree_sejour_jours)
    for r in analytics.approx_stay_length_quantiles(stays).collect():
        values = sorted(lengths[r.annee])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= max(1, 0.01 * n)
    fc = w.fait_consultation.where(F.col("code_diag").isNotNull())
    total = fc.count()
    counts = {r.code_diag: r["count"] for r in fc.groupBy("code_diag").count().collect()}
    got = {r.code_diag: r.nb_consultations_approx
           for r in analytics.approx_top_diagnoses(w.fait_consultation).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.005 * total and abs(v - counts[c]) <= 0.005 * total
               for c, v in got.items())


def test_distinct_estimate_ignores_partitioning(spark, sf001):
    fact = Warehouse(spark, sf001).fait_consultation
    a = sorted(map(tuple, analytics.approx_distinct_patients_by_year(fact).collect()))
    shuffled = fact.repartition(7).sortWithinPartitions("id_prof")
    b = sorted(map(tuple, analytics.approx_distinct_patients_by_year(shuffled).collect()))
    assert a == b
