"""Audit reports against counts computed another way."""


from carelake.plans import quality, silver
from carelake.plans.warehouse import Warehouse


def test_profile_counts_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (None, None)], "a bigint, b string")
    out = [tuple(r) for r in quality.table_profile({"t": df}).collect()]
    assert out == [("t", "a", 1, "bigint", 3, 1), ("t", "b", 2, "string", 3, 2)]


def test_integrity_counts_null_and_orphan_keys(spark):
    fact = spark.createDataFrame([("A",), ("a",), (None,), ("B",), ("A",)], "k string")
    dim = spark.createDataFrame([("A",), ("B",)], "code string")
    r = quality.key_integrity("f", fact, "k", dim, "code").first()
    assert (r.rows, r.null_keys, r.orphans) == (5, 1, 1)


def test_cleaning_report_adds_up(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    out = {r.dataset: r for r in quality.cleaning_report(
        w.raw.patient, w.raw.consultation, w.raw.etablissement, w.raw.satisfaction,
        w.raw.deces).collect()}
    assert out["consultation"].rows_out == silver.clean_consultations(w.raw.consultation).count()
    assert out["patient"].rows_out == w.raw.patient.select("Id_patient").distinct().count()
    for r in out.values():
        assert r.rows_in - r.rejected - r.duplicates_removed == r.rows_out
    assert out["deces"].duplicates_removed == 0


def test_typed_source_misfits(spark):
    sat = spark.createDataFrame([("12", "73,5"), ("x", "1234.5"), (" 7 ", " 99.99 ")],
                                "nb_reco_brut string, taux_reco_brut string")
    out = {r.column_name: (r.bad_values, r.example) for r in quality.type_misfits(
        "satisfaction", sat, {"nb_reco_brut": "int", "taux_reco_brut": "decimal"}).collect()}
    assert out == {"nb_reco_brut": (1, "x"), "taux_reco_brut": (2, "1234.5")}
    import pytest
    with pytest.raises(ValueError):
        quality.typed_load(sat, {"nb_reco_brut": "int"}, strict=True)
    assert quality.typed_load(sat, {"nb_reco_brut": "int"}, strict=False).count() == 3


def test_rule_pass_rates_and_inventory(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    rules = {r.rule: r for r in quality.rule_pass_rates(
        w.fait_consultation, w.dim_patient, w.raw.deces, w.dim_diagnostic).collect()}
    assert rules["valid_diagnosis_code"].checked == w.fait_consultation.count()
    joined = w.fait_consultation.join(w.dim_diagnostic, "code_diag")
    assert rules["valid_diagnosis_code"].passed == joined.count()
    inv = {r.table_name: r for r in quality.layer_inventory(w.gold_tables()).collect()}
    assert inv["dim_temps"].kind == "dimension" and inv["fait_deces"].kind == "fact"
    assert inv["fait_consultation"].columns == 13
    totals = {r.kind: r.tables for r in quality.inventory_totals(
        quality.layer_inventory(w.gold_tables())).collect()}
    assert totals == {"dimension": 5, "fact": 4}


def test_late_arrivals_against_brute_force(spark):
    import datetime as dt
    import random
    rng = random.Random(5)
    start = dt.date(2019, 1, 1)
    rows = []
    for i in range(300):
        day = start + dt.timedelta(days=rng.randint(0, 900))
        # Ids follow arrival: most visits arrive on their day, a few much later.
        arrival = (day - start).days + (rng.randint(400, 800) if rng.random() < 0.05 else 0)
        rows.append((arrival * 1000 + i, day, day.year))
    fact = spark.createDataFrame(rows, "id_consultation bigint, date_consultation date, annee int")
    got = {r.annee: r.nb_tardives for r in quality.late_visit_arrivals(fact).collect()}
    want = {}
    for vid, day, year in rows:
        late = any(other < vid and (d2 - day).days >= 365 for other, d2, _ in rows)
        want[year] = want.get(year, 0) + int(late)
    assert got == want and sum(want.values()) > 0
