"""Edge cases at thresholds and band limits, and properties of the layers."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators.relational import keep_smallest_per_key
from carelake.plans import analytics, gold
from carelake.plans.warehouse import Warehouse


def _stays(spark, n, code):
    rows = [(i, code, dt.date(2019, 1, 1), dt.date(2019, 1, 3), "20190101", "20190103", 3, 3,
             2019, 1) for i in range(n)]
    return spark.createDataFrame(rows, "id_patient bigint, code_diag string, date_entree date, "
                                       "date_sortie date, id_temps_entree string, "
                                       "id_temps_sortie string, duree_sejour_jours int, "
                                       "nb_consultations bigint, annee int, mois int")


def test_group_of_exactly_the_threshold(spark):
    diag = spark.createDataFrame([("A00", "x", "A"), ("B00", "y", "B")],
                                 "code_diag string, libelle string, categorie string")
    stays = _stays(spark, 100, "A00").unionByName(_stays(spark, 99, "B00"))
    out = [r.categorie for r in analytics.stays_by_category(stays, diag).collect()]
    assert out == ["A"]
    visits = spark.createDataFrame(
        [(i, i, "A00", "20190105") for i in range(100)],
        "id_consultation bigint, id_patient bigint, code_diag string, id_temps string"
    ).withColumn("annee", F.lit(2019))
    patients = spark.createDataFrame([(i, "F") for i in range(100)], "id_patient bigint, sexe string")
    out = analytics.visits_by_quarter_sex_category(visits, gold.build_dim_temps(spark), patients,
                                                   diag).collect()
    assert out == []
    out = analytics.visits_by_quarter_sex_category(visits, gold.build_dim_temps(spark), patients,
                                                   diag, threshold=99).collect()
    assert [(r.nb_consultations, r.patients_uniques) for r in out] == [(100, 100)]


def test_visit_age_band_limits(spark):
    patients = spark.createDataFrame([(i, "M", a) for i, a in enumerate([17, 18, 64, 65, None])],
                                     "id_patient bigint, sexe string, age int")
    visits = spark.createDataFrame([(i,) for i in range(5)], "id_patient bigint")
    out = {r.tranche_age: r.nb_consultations
           for r in analytics.visits_by_sex_age_band(visits, patients).collect()}
    assert out == {"0-17 ans": 1, "18-29 ans": 1, "50-64 ans": 1, "65+ ans": 2}


def test_deduplication_is_idempotent_and_order_free(spark, odd_dir):
    raw = Warehouse(spark, odd_dir).clean_consultations
    again = keep_smallest_per_key(raw, ["id_consultation"])
    assert again.exceptAll(raw).count() == 0 and raw.exceptAll(again).count() == 0
    shuffled = keep_smallest_per_key(raw.unionByName(raw).repartition(5), ["id_consultation"])
    assert shuffled.exceptAll(raw).count() == 0


def test_lookups_keep_row_counts(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    ids = w.raw.professionnel_de_sante.select(F.trim("Identifiant")).distinct().count()
    assert w.dim_professionnel.count() == ids
    finess = w.clean_facilities.where(F.col("finess_site").isNotNull()) \
        .select("finess_site").distinct().count()
    assert w.dim_etablissement.count() == finess
    enriched = analytics.enrich_visits_with_patient(w.fait_consultation, w.dim_patient)
    assert enriched.count() == w.fait_consultation.count()


def test_no_clear_identifier_reaches_gold(spark, odd_dir):
    w = Warehouse(spark, odd_dir)
    raw = w.raw.patient
    secrets = {r[0] for c in ("Tel", "EMail", "Num_Secu")
               for r in raw.select(c).where(F.col(c).isNotNull()).collect()}
    people = {(r[0], r[1]) for r in raw.select("Nom", "Prenom").collect()}
    for table in (w.dim_patient, w.fait_deces, w.fait_consultation):
        text_cols = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
        rows = table.select(*text_cols).collect()
        values = {v for r in rows for v in r if v is not None}
        assert not (values & secrets)
        for c in [c for c in text_cols if c.endswith("_hash")]:
            i = text_cols.index(c)
            assert all(r[i] is None or (len(r[i]) == 64 and int(r[i], 16) >= 0) for r in rows)
        pairs = {(r.asDict().get("nom_hash"), r.asDict().get("prenom_hash")) for r in rows}
        assert not (pairs & people)


def test_empty_visits_publish_an_empty_typed_stay_table(spark, tmp_path):
    from carelake.sources.sinks import publish, read_table
    empty = spark.createDataFrame([], "id_consultation bigint, id_patient bigint, "
                                      "date_consultation date, code_diag string")
    stays = gold.build_stays_from_episodes(empty)
    assert publish(stays, str(tmp_path / "stays"), ["annee", "mois"]) == 0
    back = read_table(spark, str(tmp_path / "stays"))
    assert back.count() == 0
    assert set(back.columns) == {"id_hospitalisation", *gold.STAY_COLUMNS}


def test_activity_rate_overall_and_by_sex(spark):
    patients = spark.createDataFrame([(1, "F", 30), (2, "F", 40), (3, "M", None)],
                                     "id_patient bigint, sexe string, age int")
    visits = spark.createDataFrame([(1,), (1,), (3,), (None,), (9,)], "id_patient bigint")
    overall = analytics.activity_rate(patients, visits, by=()).first()
    assert (overall.nb_inscrits, overall.nb_actifs, overall.taux_activite) == (3, 2, 66.67)
    by_sex = {r.sexe: r.taux_activite for r in analytics.activity_rate(patients, visits, ["sexe"])
              .collect()}
    assert by_sex == {"F": 50.0, "M": 100.0}


def test_rows_without_other_columns_are_kept_once_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "k int, v string")
    assert sorted(map(tuple, keep_smallest_per_key(df, ["k", "v"]).collect()), key=repr) == [(1, "a"), (None, "a")]
