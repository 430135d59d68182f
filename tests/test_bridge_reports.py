"""Reports that take inputs the sources lack, checked against brute force
on small built rows."""

import datetime as dt

from carelake.plans import analytics, gold
from carelake.sources import schemas

FACT = ("id_consultation bigint, id_patient bigint, id_prof string, code_diag string, "
        "id_mutuelle int, id_temps string, date_consultation date, annee int, mois int, "
        "jour int, heure_debut timestamp, heure_fin timestamp, motif string, cout double")


def _visit(i, patient, prof, minutes, cost, year=2019):
    start = dt.datetime(year, 3, 1, 10, 0)
    end = None if minutes is None else start + dt.timedelta(minutes=minutes)
    return (i, patient, prof, "A00", None, f"{year}0301", start.date(), year, 3, 1, start, end,
            None, cost)


def _facilities(spark):
    return spark.createDataFrame(
        [("F1", None, "Alpha", "X", "75001", None, None, "75", "75", "Paris", "IDF", "IDF"),
         ("F2", None, "Beta", "Y", "75001", None, None, "75", "75", "Paris", "IDF", "IDF"),
         ("F3", None, "Gamma", "Z", "13001", None, None, "13", "13", "Marseille", "PACA", "PAC")],
        "finess string, siret string, nom string, ville string, code_postal string, "
        "telephone string, email string, code_departement string, num_departement string, "
        "libelle_departement string, libelle_region string, abv_region string")


def test_visits_by_facility_through_practitioner_postcode(spark):
    visits = spark.createDataFrame([
        _visit(1, 10, "P1", 15, 20.0), _visit(2, 10, "P1", 20, None), _visit(3, 11, "P2", 30, 40.0),
        _visit(4, 12, "P3", 10, 10.0), _visit(5, None, "P2", 5, 30.0),
        _visit(6, 13, "P1", 10, 99.0, year=2018)], FACT)
    bridge = spark.createDataFrame([("P1", "75001"), ("P2", "13001"), ("P2", "13001")],
                                   "id_prof string, code_postal string")
    out = {r.finess: (r.nb_consultations, r.patients_uniques, r.cout_moyen) for r in
           analytics.visits_by_facility(visits, _facilities(spark), bridge, year=2019,
                                        cost="cout").collect()}
    # P1's 2019 visits reach both facilities of 75001; P2's reach F3; P3 has no postcode.
    assert out == {"F1": (2, 1, 20.0), "F2": (2, 1, 20.0), "F3": (2, 1, 35.0)}


def test_regional_activity_combines_facts(spark):
    visits = spark.createDataFrame([
        _visit(1, 10, "P1", 15, 20.0), _visit(2, 11, "P1", 25, 40.0), _visit(3, 12, "P2", None, 5.0)],
        FACT)
    bridge = spark.createDataFrame([("P1", "75001"), ("P2", "13001")],
                                   "id_prof string, code_postal string")
    deps = spark.createDataFrame([("75", "Paris", "IDF", "IDF"), ("13", "Bouches", "PACA", "PAC"),
                                  ("69", "Rhone", "ARA", "ARA")], schemas.DEPARTEMENTS)
    sat = spark.createDataFrame([("F1", 80.0), ("F2", 60.0)], "finess string, score_global double")
    out = {r.libelle_region: r for r in analytics.regional_activity(
        visits, _facilities(spark), sat, bridge, deps, cost="cout").collect()}
    assert (out["IDF"].nb_consultations, out["IDF"].patients_uniques, out["IDF"].cout_moyen,
            out["IDF"].duree_moyenne_minutes, out["IDF"].satisfaction_moyenne) == (2, 2, 30.0, 20.0, 70.0)
    assert (out["PACA"].nb_consultations, out["PACA"].duree_moyenne_minutes,
            out["PACA"].satisfaction_moyenne) == (1, None, None)
    assert out["ARA"].nb_consultations is None


def test_urgency_counts(spark):
    visits = spark.createDataFrame([(f"201903{d:02d}", u) for d, u in
                                    [(1, True), (2, False), (3, None), (4, True)]],
                                   "id_temps string, urgence boolean")
    out = analytics.urgency_rate(visits, gold.build_dim_temps(spark)).collect()
    assert [(r.annee, r.trimestre, r.nb_urgences, r.nb_programmees, r.pct_urgences)
            for r in out] == [(2019, 1, 2, 2, 50.0)]


def test_medication_fact_keeps_lines_of_unknown_visits(spark):
    visits = spark.createDataFrame([_visit(1, 10, "P1", 15, None), _visit(2, 11, "P1", 15, None)],
                                   FACT).drop("cout")
    lines = spark.createDataFrame([(1, "M1", 2, 3.5), (1, "M2", 1, 10.0), (9, "M1", 1, 1.0)],
                                  "id_consultation bigint, code_medicament string, quantite int, "
                                  "prix_unitaire double")
    out = gold.build_fact_medication(lines, visits).collect()
    assert sorted((r.id_consultation, r.code_medicament, r.id_patient, r.montant) for r in out) == \
        [(1, "M1", 10, 7.0), (1, "M2", 10, 10.0), (9, "M1", None, 1.0)]
    assert len({r.id_ligne for r in out}) == 3
