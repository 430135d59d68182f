"""Monitoring reports on small built rows with results worked out by hand."""

import datetime as dt

import pytest

from carelake.plans import monitoring

VISITS = ("id_patient bigint, id_prof string, code_diag string, date_consultation date, annee int")
STAYS = "id_patient bigint, code_diag string, date_entree date, date_sortie date"


def visit(patient, prof, code, day):
    day = dt.date.fromisoformat(day)
    return patient, prof, code, day, day.year


@pytest.fixture(scope="module")
def visits(spark):
    return spark.createDataFrame([
        visit(1, "A", "J10", "2018-01-05"), visit(1, "A", "J10", "2018-01-05"), visit(None, "A", None, "2018-02-01"),
        visit(2, "B", "K20", "2018-03-01"), visit(2, "B", "J10", "2018-03-02"), visit(3, "B", "J10", "2018-03-02"),
        visit(3, "C", "J10", "2018-03-02"), visit(1, "D", "J10", "2020-06-01"), visit(9, None, "J10", "2019-06-01"),
        visit(9, "X", "Z99", "2019-12-31")], VISITS)


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame([("A", "Cardio"), ("B", "Cardio"), ("C", "Cardio"), ("D", None)],
                                 "id_prof string, nom_specialite string")


@pytest.fixture(scope="module")
def patients(spark):
    return spark.createDataFrame([(1, "F", 40), (2, "M", None), (3, None, 10), (9, "F", 40)],
                                 "id_patient bigint, sexe string, age int")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_practitioners_with_equal_counts_share_a_rank(visits, staff):
    assert rows(monitoring.practitioner_activity_by_specialty(visits, staff)) == {
        ("A", 2018, "Cardio", 3, 1, 2, 1), ("B", 2018, "Cardio", 3, 2, 2, 1), ("C", 2018, "Cardio", 1, 1, 1, 3),
        ("D", 2020, None, 1, 1, 1, 1)}


def test_follow_up_keeps_years_without_returns(visits):
    assert rows(monitoring.patient_follow_up_by_first_year(visits)) == {
        (2018, 2018, 3, 3, 100.0), (2018, 2019, 3, 0, 0.0), (2018, 2020, 3, 1, 100 / 3),
        (2019, 2019, 1, 1, 100.0), (2019, 2020, 1, 0, 0.0)}
    assert monitoring.patient_follow_up_by_first_year(visits.limit(0)).count() == 0


def test_census_counts_both_end_days(spark):
    day = dt.date(2019, 1, 1)
    at = [day + dt.timedelta(n) for n in range(7)]
    stays = spark.createDataFrame([(1, "J", at[0], at[1]), (2, "J", at[1], at[2]), (3, "J", at[5], at[6]),
                                   (None, "J", at[0], at[6])], STAYS)
    assert rows(monitoring.daily_hospital_census(stays)) == {
        (at[0], 1, 1, 0), (at[1], 2, 1, 1), (at[2], 1, 0, 1), (at[3], 0, 0, 0), (at[4], 0, 0, 0),
        (at[5], 1, 1, 0), (at[6], 1, 0, 1)}
    assert monitoring.daily_hospital_census(stays.limit(0)).count() == 0


def test_excess_deaths_of_islands_and_unknown_places(spark):
    deaths = spark.createDataFrame(
        [("97411", y, 1) for y in (2015, 2016, 2020, 2020)] + [("75001", 2021, 2), ("99999", 2020, 1), (None, 2020, 1),
                                                               ("97411", 2014, 1)],
        "code_lieu_deces string, annee_deces int, mois_deces int")
    places = spark.createDataFrame([("974", "Réunion"), ("75", "Ile-de-France"), ("75", "Zone")],
                                   "num_departement string, libelle_region string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in monitoring.excess_deaths_by_region(deaths, places).collect()}
    assert len(found) == 3 * 4 * 12
    assert found["Réunion", 2020, 1] == (2, 0.4, pytest.approx(400))
    assert found["Réunion", 2021, 1] == (0, 0.4, -100)
    assert found["Ile-de-France", 2021, 2] == (1, 0, None)
    assert found[None, 2020, 1] == (2, 0, None)


def test_cube_tells_missing_values_from_left_out_axes(spark, visits, staff, patients):
    codes = spark.createDataFrame([("J10", "J"), ("K20", "K")], "code_diag string, categorie string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in monitoring.activity_cube(visits, patients, codes, staff).collect()}
    assert found["", None, None, None, None, None] == (10, 4)
    assert found["sexe", None, None, None, None, None] == (3, 1)
    assert found["sexe", None, None, "F", None, None] == (5, 2)
    assert found["tranche_age", None, None, None, "65+ ans", None] == (2, 1)
    assert found["annee,categorie", 2018, None, None, None, "J"] == (5, 3)
    totals = {}
    for key, (n, _) in found.items():
        totals[key[0]] = totals.get(key[0], 0) + n
    assert len(totals) == 32 and set(totals.values()) == {10}
    assert monitoring.activity_cube(visits.limit(0), patients, codes, staff).count() == 0


def test_cube_does_not_copy_visits_for_every_subset(spark, visits, staff, patients):
    codes = spark.createDataFrame([("J10", "J")], "code_diag string, categorie string")
    plan = monitoring.activity_cube(visits, patients, codes, staff)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Generate explode") == 2


def test_rates_by_axis_count_registered_patients(spark, visits, patients):
    stays = spark.createDataFrame([(1, "J10", dt.date(2018, 1, 5), dt.date(2018, 1, 6)),
                                   (77, "J10", dt.date(2018, 1, 5), dt.date(2018, 1, 6))], STAYS)
    period = dt.date(2018, 1, 1), dt.date(2018, 3, 1)
    assert rows(monitoring.activity_rates_by_axis(visits, stays, patients, *period)) == {
        ("consultation", "diagnostic", "J10", 1, 4, 25.0), ("consultation", "diagnostic", "K20", 1, 4, 25.0),
        ("consultation", "professionnel", "A", 1, 4, 25.0), ("consultation", "professionnel", "B", 1, 4, 25.0),
        ("hospitalisation", "global", None, 1, 4, 25.0), ("hospitalisation", "diagnostic", "J10", 1, 4, 25.0),
        ("hospitalisation", "sexe", "F", 1, 2, 50.0), ("hospitalisation", "sexe", "M", 0, 1, 0.0),
        ("hospitalisation", "sexe", None, 0, 1, 0.0), ("hospitalisation", "tranche_age", "30-49 ans", 1, 2, 50.0),
        ("hospitalisation", "tranche_age", "0-17 ans", 0, 1, 0.0), ("hospitalisation", "tranche_age", "65+ ans", 0, 1, 0.0)}
    empty = monitoring.activity_rates_by_axis(visits.limit(0), stays.limit(0), patients.limit(0), *period)
    assert rows(empty) == {("hospitalisation", "global", None, 0, 0, None)}
