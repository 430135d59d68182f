"""Cleaning rules on small hand-built rows, including malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.columns import (decimal_or_null, digits_only, minutes_between,
                                        parse_date, truncated_int)
from carelake.plans import gold, silver
from carelake.sources import schemas


def _raw(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def _patient(i, **kw):
    row = dict(Id_patient=i, Nom="abc", Prenom=None, Sexe="M", Age="30", Date="3/7/1980",
               Ville=" lyon ", Code_postal="69001", Pays="france ", Poid="70.5", Taille="180",
               Groupe_sanguin=" o- ", Tel="0102030405", EMail="a@b.fr", Num_Secu="1" * 15)
    row.update(kw)
    return tuple(row[f.name] for f in schemas.PATIENT.fields)


def test_patient_hashes_types_and_trims(spark):
    df = _raw(spark, schemas.PATIENT, [_patient(1), _patient(2, Age="x", Poid="7,5"),
                                       _patient(3, Age="45.0", Date="2019-01-01")])
    rows = {r.id_patient: r for r in silver.clean_patients(df).collect()}
    assert rows[1].nom_hash.startswith("ba7816bf8f01cfea")
    assert rows[1].prenom_hash is None
    assert rows[1].ville == "LYON" and rows[1].pays == "FRANCE" and rows[1].groupe_sanguin == "O-"
    assert rows[1].date_naissance == dt.date(1980, 3, 7)
    assert rows[2].age is None and rows[2].poids_kg is None and rows[2].ville == "LYON"
    assert rows[3].age == 45 and rows[3].date_naissance is None


def test_patient_duplicate_keeps_smallest_row(spark):
    # The copy that lost its phone number has a NULL hash, which sorts first.
    df = _raw(spark, schemas.PATIENT, [_patient(7), _patient(7, Tel=None)])
    out = silver.clean_patients(df).collect()
    assert len(out) == 1 and out[0].telephone_hash is None


def _visit(i, date, code="A00", patient=1):
    return (i, patient, None, code, "10000000001", date, None, None, " motif ")


def test_visit_dates_and_year_range(spark):
    rows = [_visit(1, "3/7/2019"), _visit(2, "12/31/2012"), _visit(3, "1/1/2013"),
            _visit(4, "12/31/2025"), _visit(5, "1/1/2026"), _visit(6, None),
            _visit(7, "2019-03-07"), _visit(8, "3/7/19"), _visit(9, "31/31/2019")]
    out = {r.id_consultation: r for r in
           silver.clean_consultations(_raw(spark, schemas.CONSULTATION, rows)).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1].date_consultation == dt.date(2019, 3, 7)
    assert (out[1].annee, out[1].mois, out[1].jour) == (2019, 3, 7)
    assert out[1].motif == "motif"


def test_visit_valid_copy_survives_bad_copy(spark):
    rows = [_visit(1, "31/31/2019"), _visit(1, "5/5/2019")]
    out = silver.clean_consultations(_raw(spark, schemas.CONSULTATION, rows)).collect()
    assert [r.date_consultation for r in out] == [dt.date(2019, 5, 5)]


def test_facility_phone_email_and_identifier_rule(spark):
    cols = schemas.ETABLISSEMENT.fieldNames()

    def fac(**kw):
        row = dict.fromkeys(cols)
        row.update(kw)
        return tuple(row[c] for c in cols)

    df = _raw(spark, schemas.ETABLISSEMENT, [
        fac(finess_site="010000001", telephone="01.23.45.67", email=" A@b.fr "),
        fac(siret_site="12345678900011"), fac(commune="x")])
    out = silver.clean_facilities(df).collect()
    assert len(out) == 2
    first = [r for r in out if r.finess_site == "010000001"][0]
    assert first.telephone == "01234567" and first.email == "A@b.fr"
    dim = gold.build_dim_etablissement(silver.clean_facilities(df),
                                       spark.createDataFrame([], schemas.DEPARTEMENTS))
    assert [r.finess for r in dim.collect()] == ["010000001"]


def test_survey_scores(spark):
    cols = schemas.SATISFACTION.fieldNames()

    def row(finess, score):
        r = dict.fromkeys(cols)
        r.update(finess=finess, score_all_rea_ajust=score)
        return tuple(r[c] for c in cols)

    df = _raw(spark, schemas.SATISFACTION, [row("1", "73.5"), row("2", "73,5"), row("3", None),
                                            row("4", "DI")])
    out = silver.clean_satisfaction(df).collect()
    assert [(r.finess, r.score_global, r.annee) for r in out] == [("1", 73.5, 2019)]


def _death(birth, death, nom="X"):
    return (nom, "Y", "1", birth, "75001", "paris ", None, death, " 75056", "12")


def test_death_age_and_filters(spark):
    rows = [_death("2018-12-31", "2019-01-01"), _death("2020-01-01", "2019-05-05"),
            _death("1899-01-01", "2019-05-05"), _death("1900-01-01", "2019-05-05"),
            _death("2019-01-01", "2019-06-06"), _death(None, "2019-05-05"),
            _death("1931-00-00", "2019-05-05"), _death("1950-01-01", "2018-05-05"),
            _death("1950-01-01", "2019-05-05"), _death("1950-01-01", "2019-05-05")]
    out = silver.clean_deaths(_raw(spark, schemas.DECES, rows)).collect()
    ages = sorted(r.age_deces for r in out)
    assert ages == [0, 1, 69, 69, 119, 120]
    assert all(r.lieu_naissance == "PARIS" and r.code_lieu_deces == "75056" for r in out)


def test_prune_and_year_ingest(spark):
    rows = [_death("1950-01-01", d) for d in ("2018-05-05", "2019-04-00", None, " 2019-01-01",
                                               "2019-02-30", "2019-05-05")]
    df = _raw(spark, schemas.DECES, rows)
    kept = sorted((r.date_deces or "") for r in silver.prune_death_years(df).collect())
    assert kept == ["", " 2019-01-01", "2019-02-30", "2019-04-00", "2019-05-05"]
    ingested = sorted(r.date_deces for r in silver.deaths_for_year(df).collect())
    assert ingested == ["2019-02-30", "2019-04-00", "2019-05-05"]


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("12.7", "1,5", "a.b-1", dt.datetime(2019, 1, 1, 10, 0, 30), dt.datetime(2019, 1, 1, 10, 20)),
         ("-3.9", " 2.5 ", None, dt.datetime(2019, 1, 1, 10, 20), dt.datetime(2019, 1, 1, 10, 0, 30))],
        "a string, b string, c string, s timestamp, e timestamp")
    out = df.select(truncated_int("a").alias("a"), decimal_or_null("b").alias("b"),
                    digits_only("c").alias("c"), minutes_between("s", "e").alias("m")).collect()
    assert tuple(out[0]) == (12, None, "1", 19)
    assert tuple(out[1]) == (-3, 2.5, None, -19)
    d = spark.createDataFrame([("2/29/2020",), ("2/29/2019",), (" 1/1/2020",)], "s string")
    assert [r[0] for r in d.select(parse_date("s", "M/d/yyyy")).collect()] == [
        dt.date(2020, 2, 29), None, None]


def test_calendar_row(spark):
    row = gold.build_dim_temps(spark).where(F.col("id_temps") == "20190105").first()
    assert (row.trimestre, row.jour_semaine, row.nom_mois, row.est_weekend,
            row.numero_jour_semaine) == (1, "Saturday", "January", True, 5)
    assert gold.build_dim_temps(spark).count() == 4748


def test_department_lookup_from_postcode(spark):
    fac = spark.createDataFrame(
        [(f"00000000{i}", None, "n", "v", cp, None, None) for i, cp in
         enumerate(["01000", "20000", "97400"])],
        "finess_site string, siret_site string, raison_sociale string, commune string, "
        "code_postal string, telephone string, email string")
    deps = spark.createDataFrame([("01", "Ain", "ARA", "ARA"), ("01", "Zzz", "ARA", "ARA"),
                                  ("2A", "Corse", "COR", "COR")], schemas.DEPARTEMENTS)
    out = {r.code_postal: r for r in gold.build_dim_etablissement(fac, deps).collect()}
    assert out["01000"].libelle_departement == "Ain"
    assert out["20000"].code_departement == "20" and out["20000"].libelle_region is None
    assert out["97400"].libelle_departement is None
