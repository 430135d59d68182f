"""Salted pseudonyms, person links and k-anonymous releases."""

import datetime as dt
import hashlib


from carelake.plans import privacy
from carelake.sources import schemas


def _patient(i, nom, prenom, date, **kw):
    row = dict(Id_patient=i, Nom=nom, Prenom=prenom, Sexe="F", Age="40", Date=date, Ville="A",
               Code_postal="75001", Pays="FRANCE", Poid=None, Taille=None, Groupe_sanguin=None,
               Tel=None, EMail=None, Num_Secu=None)
    row.update(kw)
    return tuple(row[f.name] for f in schemas.PATIENT.fields)


def test_salted_hash_law(spark):
    # Invented names for the test.
    df = spark.createDataFrame([_patient(1, "Dupont", "Ana", "1/2/1980"),
                                _patient(2, "Dupont", None, "1/2/1980")], schemas.PATIENT)
    a = {r.id_patient: r for r in privacy.salted_pseudonyms(df, "s1").collect()}
    b = {r.id_patient: r for r in privacy.salted_pseudonyms(df, "s2").collect()}
    assert a[1].nom_hash == a[2].nom_hash != b[1].nom_hash
    assert a[1].nom_hash == hashlib.sha256(b"Dupont_s1").hexdigest()
    assert a[2].prenom_hash is None


def test_link_deaths_by_person_token(spark):
    # Invented people: one patient dies in 2019, a namesake has another birth date.
    patients = spark.createDataFrame([_patient(1, " dupont", "Ana ", "1/2/1950"),
                                      _patient(2, "Dupont", "Ana", "1/3/1950")], schemas.PATIENT)
    deaths = spark.createDataFrame(
        [("DUPONT", "ANA", "2", "1950-01-02", "75001", "PARIS", None, "2019-06-01", "75056", "1")] * 2
        + [("DUPONT", "ANA", "2", "1950-01-03", "75001", "PARIS", None, "2018-06-01", "75056", "2")],
        schemas.DECES)
    for salt in ("a", "b"):
        out = privacy.link_deaths_to_patients(patients, deaths, salt).collect()
        assert [(r.id_patient, r.date_deces, r.age_deces) for r in out] == \
            [(1, dt.date(2019, 6, 1), 69)] * 2


def _release(spark, rows):
    return spark.createDataFrame(rows, "id_patient_hash string, age_groupe string, sexe string, "
                                       "departement_residence string, statut_mutuelle string")


def test_suppress_small_groups(spark):
    rows = [(f"h{i}", "18-29", "F", "75", "adherent") for i in range(3)] + \
           [(f"g{i}", "65+", None, None, "non adherent") for i in range(2)] + \
           [("x", "65+", "M", "13", "adherent")]
    rel = _release(spark, rows)
    assert privacy.suppress_small_groups(rel, 1).count() == 6
    kept = privacy.suppress_small_groups(rel, 2).collect()
    assert sorted(r.id_patient_hash for r in kept) == ["g0", "g1", "h0", "h1", "h2"]
    assert privacy.withheld_rows(rel, 3) == 3


def test_generalize_picks_lowest_level(spark):
    rows = [(f"a{i}", "18-29", "F", "75", "adherent") for i in range(2)] + \
           [(f"b{i}", "30-49", "F", "92", "adherent") for i in range(2)]
    deps = spark.createDataFrame([("75", "Paris", "IDF", "IDF"), ("92", "Hauts", "IDF", "IDF")],
                                 schemas.DEPARTEMENTS)
    out = privacy.generalize_until_k_anonymous(_release(spark, rows), deps, 4).collect()
    assert {r.niveau for r in out} == {2}
    assert {(r.age_groupe, r.sexe, r.localisation) for r in out} == {("0-49", "F", "IDF")}
    out = privacy.generalize_until_k_anonymous(_release(spark, rows), deps, 2).collect()
    assert {r.niveau for r in out} == {0}


def test_release_dimension(spark):
    dim = spark.createDataFrame([(1, 17, "F", "75001"), (2, None, "M", None)],
                                "id_patient bigint, age int, sexe string, code_postal string")
    visits = spark.createDataFrame([(1, 3), (2, None)], "id_patient bigint, id_mutuelle int")
    out = {r.age_groupe: r for r in privacy.release_patient_dimension(dim, visits, "s").collect()}
    assert out["0-17"].statut_mutuelle == "adherent" and out["0-17"].departement_residence == "75"
    assert out["65+"].statut_mutuelle == "non adherent"
    assert out["0-17"].id_patient_hash == hashlib.sha256(b"1_s").hexdigest()


def test_birth_dates_first_format(spark):
    df = spark.createDataFrame([_patient(1, "a", "b", "3/7/1980"), _patient(2, "a", "b", "1980-07-03"),
                                _patient(3, "a", "b", "07/03/80")], schemas.PATIENT)
    out = {r.id_patient: (r.date_naissance, r.format_utilise)
           for r in privacy.parse_birth_dates(df).collect()}
    assert out == {1: (dt.date(1980, 3, 7), "M/d/yyyy"), 2: (dt.date(1980, 7, 3), "yyyy-MM-dd"),
                   3: (None, None)}


def test_generalize_uses_region_of_smallest_department_row(spark):
    rows = [(f"a{i}", "18-29", "F", "75", "adherent") for i in range(3)]
    # The smaller row of the repeated number names the larger region.
    deps = spark.createDataFrame([("75", "Aaa", "Zone Z", "ZZ"), ("75", "Bbb", "Zone A", "AA")],
                                 schemas.DEPARTEMENTS)
    out = privacy.generalize_until_k_anonymous(_release(spark, rows), deps, 3).collect()
    assert {r.niveau for r in out} == {0}
    out = privacy.generalize_until_k_anonymous(
        _release(spark, rows + [("b", "18-29", "F", "76", "adherent")]), deps, 2).collect()
    assert {(r.niveau, r.localisation) for r in out} == {(3, "Zone Z")}


def test_k_anonymity_laws_on_sample_data(spark, sf001):
    from carelake.plans import jobs
    k = 5
    released = jobs.suppress_small_groups(spark, sf001, "law-salt", k, str(spark.sparkContext
                                          .getCheckpointDir()) + "/law-release")
    sizes = released.groupBy("age_groupe", "sexe", "departement_residence").count().collect()
    assert sizes and min(r["count"] for r in sizes) >= k
    full = jobs.release_patient_dimension(spark, sf001, "law-salt")
    assert released.count() + privacy.withheld_rows(full, k) == full.count()
    coarse = jobs.generalize_until_k_anonymous(spark, sf001, "law-salt", k)
    groups = coarse.groupBy("age_groupe", "sexe", "localisation").count().collect()
    assert min(r["count"] for r in groups) >= k
    assert len({r.niveau for r in coarse.select("niveau").distinct().collect()}) == 1
