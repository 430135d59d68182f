"""Star schema: calendar, dimensions and facts.

Dimensions hold one row per natural key. Facts are partitioned by year and
month when written (satisfaction by year) so that period filters prune
directories. Lookups are left joins against lookup tables reduced to one row
per key, so they never change a row count. No broadcast is forced here: the
planner broadcasts a side only when its size estimate, an upper bound taken
from the files and the plan, lies under the broadcast threshold, and
adaptive execution revisits that choice with the sizes measured at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import date_key, parse_date, prefix, trim_spaces
from carelake.functions.sqltext import dmy_sql, smallest_per_key_sql, trim_sql, with_views
from carelake.operators.episodes import stays_from_visits
from carelake.operators.relational import (keep_smallest_per_key, lookup, positional_pairs,
                                           with_surrogate_key)
from carelake.plans.silver import (CLEAN_CONSULTATIONS_SQL, CLEAN_DEATHS_SQL,
                                   CLEAN_FACILITIES_SQL, CLEAN_PATIENTS_SQL,
                                   CLEAN_SATISFACTION_SQL, trim_text_columns)

DIM_TEMPS_COLUMNS = ["id_temps", "date_complete", "annee", "mois", "trimestre", "jour_semaine",
                     "nom_mois", "est_weekend", "numero_jour_semaine"]


def build_dim_temps(spark: SparkSession, first_year: int = 2013,
                    last_year: int = 2025) -> DataFrame:
    """One row per day of the year range, generated by one task."""
    start = dt.date(first_year, 1, 1)
    days = (dt.date(last_year, 12, 31) - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, 1, 1).select(d.alias("date_complete")).select(
        date_key("date_complete").alias("id_temps"),
        "date_complete",
        F.year("date_complete").alias("annee"),
        F.month("date_complete").alias("mois"),
        F.quarter("date_complete").alias("trimestre"),
        F.date_format("date_complete", "EEEE").alias("jour_semaine"),
        F.date_format("date_complete", "MMMM").alias("nom_mois"),
        (F.weekday("date_complete") >= 5).alias("est_weekend"),
        F.weekday("date_complete").alias("numero_jour_semaine"),
    )


def build_dim_patient(clean_patients: DataFrame) -> DataFrame:
    """Patient dimension: cleaned patients without contact hashes or measures."""
    return clean_patients.select("id_patient", "nom_hash", "prenom_hash", "sexe", "age",
                                 "date_naissance", "ville", "code_postal", "pays",
                                 "groupe_sanguin")


def build_dim_diagnostic(diagnostic: DataFrame) -> DataFrame:
    """One row per trimmed diagnosis code, with label and one-letter category."""
    code = trim_spaces("Code_diag")
    out = diagnostic.select(code.alias("code_diag"),
                            trim_spaces("Diagnostic").alias("libelle"),
                            prefix(code, 1).alias("categorie"))
    return keep_smallest_per_key(out, ["code_diag"])


def build_dim_professionnel(professionnel: DataFrame, specialites: DataFrame) -> DataFrame:
    """One row per practitioner, with specialty code and specialty name."""
    prof = trim_text_columns(professionnel).select(
        F.col("Identifiant").alias("id_prof"), F.col("Code_specialite").alias("code_specialite"),
        F.col("Nom").alias("nom"), F.col("Prenom").alias("prenom"))
    prof = keep_smallest_per_key(prof, ["id_prof"])
    spec = trim_text_columns(specialites).select(
        F.col("Code_specialite").alias("code"), F.col("Specialite").alias("nom_specialite"))
    return lookup(prof, spec, "code_specialite", "code", ["nom_specialite"])


def build_dim_etablissement(clean_facilities: DataFrame, departements: DataFrame) -> DataFrame:
    """Facilities keyed by FINESS, with department and region from the postcode."""
    fac = clean_facilities.where(F.col("finess_site").isNotNull()).select(
        F.col("finess_site").alias("finess"), F.col("siret_site").alias("siret"),
        F.col("raison_sociale").alias("nom"), F.col("commune").alias("ville"),
        "code_postal", "telephone", "email")
    fac = keep_smallest_per_key(fac, ["finess"])
    fac = fac.withColumn("code_departement", prefix("code_postal", 2))
    dep = departements.select(F.col("num_departement").alias("_num"),
                              F.col("num_departement"), "libelle_departement",
                              "libelle_region", "abv_region")
    return lookup(fac, dep, "code_departement", "_num",
                  ["num_departement", "libelle_departement", "libelle_region", "abv_region"])


def build_dim_mutuelle(mutuelle: DataFrame) -> DataFrame:
    """Insurer dimension, one row per insurer id."""
    out = trim_text_columns(mutuelle).select("id_mut", "nom", "type")
    return keep_smallest_per_key(out, ["id_mut"])


FAIT_CONSULTATION_COLUMNS = ["id_consultation", "id_patient", "id_prof", "code_diag",
                             "id_mutuelle", "id_temps", "date_consultation", "annee", "mois",
                             "jour", "heure_debut", "heure_fin", "motif"]


def build_fait_consultation(clean_consultations: DataFrame) -> DataFrame:
    """Visit fact: one row per cleaned visit with its calendar key; no join."""
    return clean_consultations.select(
        "id_consultation", "id_patient", F.col("id_professionnel").alias("id_prof"),
        F.col("id_diagnostic").alias("code_diag"), "id_mutuelle",
        date_key("date_consultation").alias("id_temps"), "date_consultation", "annee", "mois",
        "jour", "heure_debut", "heure_fin", "motif")


STAY_COLUMNS = ["id_patient", "code_diag", "date_entree", "date_sortie", "id_temps_entree",
                "id_temps_sortie", "duree_sejour_jours", "nb_consultations", "annee", "mois"]


def build_stays_from_episodes(fait_consultation: DataFrame, min_days: int = 2,
                              max_gap_days: int = 1) -> DataFrame:
    """Stays derived from runs of a patient's visits on consecutive days."""
    stays = stays_from_visits(fait_consultation, min_days=min_days, max_gap_days=max_gap_days)
    return with_surrogate_key(stays, "id_hospitalisation", ["id_patient", "date_entree"])


def build_stays_from_admissions(admissions: DataFrame, sejour_dates: DataFrame) -> DataFrame:
    """Stays from admission records paired by position with stay-date records.

    Length excludes the day of discharge; pairs with a missing date or a
    negative length are dropped.
    """
    left = admissions.select("Id", F.col("Num").alias("id_patient"),
                             F.col("Code_diag").alias("code_diag"))
    right = sejour_dates.select("ligne", "date1", "date2")
    pairs = positional_pairs(left, right, ["Id"], ["ligne"])
    entry = parse_date("date1", "dd/MM/yyyy")
    exit_ = parse_date("date2", "dd/MM/yyyy")
    stays = (pairs.select("Id", "id_patient", "code_diag", entry.alias("date_entree"),
                          exit_.alias("date_sortie"))
             .withColumn("duree_sejour_jours", F.datediff("date_sortie", "date_entree"))
             .where(F.col("date_entree").isNotNull() & F.col("date_sortie").isNotNull()
                    & (F.col("duree_sejour_jours") >= 0)))
    out = stays.select("Id", "id_patient", "code_diag", "date_entree", "date_sortie",
                       date_key("date_entree").alias("id_temps_entree"),
                       date_key("date_sortie").alias("id_temps_sortie"),
                       F.col("duree_sejour_jours").cast("int"),
                       F.year("date_entree").alias("annee"), F.month("date_entree").alias("mois"))
    keyed = out.select(F.col("Id").alias("id_hospitalisation"), *out.columns[1:])
    return keyed


def build_fait_deces(clean_deaths: DataFrame) -> DataFrame:
    """Death fact: cleaned deaths with a surrogate key and the death's date key.

    The cleaner is a narrow pipeline from the scan, so the key is assigned
    in scan order without any shuffle.
    """
    out = clean_deaths.select(
        "nom_hash", "prenom_hash", "acte_deces_hash", "sexe", "date_naissance", "date_deces",
        "age_deces", date_key("date_deces").alias("id_temps"),
        F.col("annee_deces").alias("annee"), F.col("mois_deces").alias("mois"),
        "code_lieu_naissance", "lieu_naissance", "pays_naissance", "code_lieu_deces")
    return with_surrogate_key(out, "id_deces")


def build_fait_satisfaction(clean_satisfaction: DataFrame, year: int = 2019) -> DataFrame:
    """Satisfaction fact: one row per surveyed facility with scores and counts."""
    out = clean_satisfaction.select(
        "finess", F.lit(f"{year:04d}0101").alias("id_temps"), "annee", "score_global",
        "score_accueil", "score_pec_infirmier", "score_pec_medical", "score_chambre",
        "score_repas", "score_sortie", "taux_recommandation",
        F.col("nb_reponses_global").alias("nb_repondants"), "nb_recommandations",
        "classement", "evolution")
    return with_surrogate_key(out, "id_satisfaction", ["finess"])


def build_fact_medication(prescriptions: DataFrame, fait_consultation: DataFrame) -> DataFrame:
    """Medication fact: one row per prescription line.

    ``prescriptions`` carries ``id_consultation, code_medicament, quantite,
    prix_unitaire``; patient and calendar keys come from the visit fact and
    are NULL for lines of unknown visits.
    """
    visits = fait_consultation.select("id_consultation", "id_patient", "id_temps", "annee",
                                      "mois")
    lines = prescriptions.select(
        "id_consultation", F.col("code_medicament").cast("string"),
        F.col("quantite").cast("int"), F.col("prix_unitaire").cast("double"))
    fact = lines.join(visits, "id_consultation", "left").select(
        "id_consultation", "code_medicament", "id_patient", "id_temps", "quantite",
        "prix_unitaire", (F.col("quantite") * F.col("prix_unitaire")).alias("montant"),
        "annee", "mois")
    return with_surrogate_key(fact, "id_ligne", ["id_consultation", "code_medicament"])


# Reference SQL (DuckDB, over the raw tables by name) stating what each
# builder returns. Surrogate keys that are left open are not stated.

DIM_TEMPS_SQL = """
SELECT strftime(d, '%Y%m%d') AS id_temps, d AS date_complete, CAST(year(d) AS INTEGER) AS annee,
       CAST(month(d) AS INTEGER) AS mois, CAST(quarter(d) AS INTEGER) AS trimestre,
       dayname(d) AS jour_semaine, monthname(d) AS nom_mois, isodow(d) >= 6 AS est_weekend,
       CAST(isodow(d) - 1 AS INTEGER) AS numero_jour_semaine
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2013-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS cal"""

DIM_PATIENT_SQL = with_views(
    "SELECT id_patient, nom_hash, prenom_hash, sexe, age, date_naissance, ville, code_postal, "
    "pays, groupe_sanguin FROM clean_patients", clean_patients=CLEAN_PATIENTS_SQL)

DIM_DIAGNOSTIC_SQL = smallest_per_key_sql(f"""
SELECT {trim_sql('Code_diag')} AS code_diag, {trim_sql('Diagnostic')} AS libelle,
       substr({trim_sql('Code_diag')}, 1, 1) AS categorie
FROM diagnostic""", ["code_diag"], ["code_diag", "libelle", "categorie"])

DIM_PROFESSIONNEL_SQL = with_views(
    """SELECT p.id_prof, p.code_specialite, p.nom, p.prenom, s.nom_specialite
FROM prof AS p LEFT JOIN spec AS s ON p.code_specialite = s.code""",
    prof=smallest_per_key_sql(f"""
SELECT {trim_sql('Identifiant')} AS id_prof, {trim_sql('Code_specialite')} AS code_specialite,
       {trim_sql('Nom')} AS nom, {trim_sql('Prenom')} AS prenom
FROM professionnel_de_sante""", ["id_prof"], ["id_prof", "code_specialite", "nom", "prenom"]),
    spec=smallest_per_key_sql(f"""
SELECT {trim_sql('Code_specialite')} AS code, {trim_sql('Specialite')} AS nom_specialite
FROM specialites""", ["code"], ["code", "nom_specialite"]))

_DIM_ETAB_COLUMNS = ["finess", "siret", "nom", "ville", "code_postal", "telephone", "email"]

DIM_ETABLISSEMENT_SQL = with_views(
    """SELECT f.*, substr(f.code_postal, 1, 2) AS code_departement, d.num_departement,
       d.libelle_departement, d.libelle_region, d.abv_region
FROM fac AS f LEFT JOIN dep AS d ON substr(f.code_postal, 1, 2) = d.num_departement""",
    clean_facilities=CLEAN_FACILITIES_SQL,
    fac=smallest_per_key_sql(
        "SELECT finess_site AS finess, siret_site AS siret, raison_sociale AS nom, "
        "commune AS ville, code_postal, telephone, email FROM clean_facilities "
        "WHERE finess_site IS NOT NULL", ["finess"], _DIM_ETAB_COLUMNS),
    dep=smallest_per_key_sql(
        "SELECT num_departement, libelle_departement, libelle_region, abv_region "
        "FROM departements", ["num_departement"],
        ["num_departement", "libelle_departement", "libelle_region", "abv_region"]))

DIM_MUTUELLE_SQL = smallest_per_key_sql(
    f"SELECT id_mut, {trim_sql('nom')} AS nom, {trim_sql('type')} AS type FROM mutuelle",
    ["id_mut"], ["id_mut", "nom", "type"])

FAIT_CONSULTATION_SQL = with_views("""
SELECT id_consultation, id_patient, id_professionnel AS id_prof, id_diagnostic AS code_diag,
       id_mutuelle, strftime(date_consultation, '%Y%m%d') AS id_temps, date_consultation,
       annee, mois, jour, heure_debut, heure_fin, motif
FROM clean_consultations""", clean_consultations=CLEAN_CONSULTATIONS_SQL)

STAYS_FROM_EPISODES_SQL = with_views("""
SELECT a.p AS id_patient, m.c AS code_diag, a.d1 AS date_entree, a.d2 AS date_sortie,
       strftime(a.d1, '%Y%m%d') AS id_temps_entree, strftime(a.d2, '%Y%m%d') AS id_temps_sortie,
       CAST(date_diff('day', a.d1, a.d2) + 1 AS INTEGER) AS duree_sejour_jours,
       a.n AS nb_consultations, CAST(year(a.d1) AS INTEGER) AS annee,
       CAST(month(a.d1) AS INTEGER) AS mois
FROM agg AS a JOIN mode AS m ON a.p IS NOT DISTINCT FROM m.p AND a.e = m.e
WHERE date_diff('day', a.d1, a.d2) + 1 >= 2""",
    fait_consultation=FAIT_CONSULTATION_SQL,
    v="SELECT id_patient AS p, date_consultation AS d, code_diag AS c FROM fait_consultation "
      "WHERE date_consultation IS NOT NULL",
    days="SELECT DISTINCT p, d FROM v",
    flagged="SELECT p, d, CASE WHEN lag(d) OVER w IS NULL OR date_diff('day', lag(d) OVER w, d) > 1 "
            "THEN 1 ELSE 0 END AS s FROM days WINDOW w AS (PARTITION BY p ORDER BY d)",
    ep="SELECT p, d, sum(s) OVER (PARTITION BY p ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING "
       "AND CURRENT ROW) AS e FROM flagged",
    ve="SELECT v.p, v.d, v.c, ep.e FROM v JOIN ep ON v.p IS NOT DISTINCT FROM ep.p AND v.d = ep.d",
    mode="SELECT p, e, c FROM (SELECT p, e, c, row_number() OVER (PARTITION BY p, e ORDER BY n DESC, "
         "c ASC NULLS FIRST) AS r FROM (SELECT p, e, c, count(*) AS n FROM ve GROUP BY p, e, c) AS x) "
         "AS y WHERE r = 1",
    agg="SELECT p, e, min(d) AS d1, max(d) AS d2, count(*) AS n FROM ve GROUP BY p, e")

STAYS_FROM_ADMISSIONS_SQL = with_views(f"""
SELECT Id AS id_hospitalisation, id_patient, code_diag, d1 AS date_entree, d2 AS date_sortie,
       strftime(d1, '%Y%m%d') AS id_temps_entree, strftime(d2, '%Y%m%d') AS id_temps_sortie,
       CAST(date_diff('day', d1, d2) AS INTEGER) AS duree_sejour_jours,
       CAST(year(d1) AS INTEGER) AS annee, CAST(month(d1) AS INTEGER) AS mois
FROM (SELECT a.Id, a.Num AS id_patient, a.Code_diag AS code_diag, {dmy_sql('s.date1')} AS d1,
             {dmy_sql('s.date2')} AS d2
      FROM a JOIN s ON a.pos = s.pos) AS p
WHERE d1 IS NOT NULL AND d2 IS NOT NULL AND date_diff('day', d1, d2) >= 0""",
    a="SELECT Id, Num, Code_diag, row_number() OVER (ORDER BY Id) AS pos FROM admissions",
    s="SELECT date1, date2, row_number() OVER (ORDER BY ligne) AS pos FROM sejour_dates")

FAIT_DECES_SQL = with_views("""
SELECT nom_hash, prenom_hash, acte_deces_hash, sexe, date_naissance, date_deces, age_deces,
       strftime(date_deces, '%Y%m%d') AS id_temps, annee_deces AS annee, mois_deces AS mois,
       code_lieu_naissance, lieu_naissance, pays_naissance, code_lieu_deces
FROM clean_deaths""", clean_deaths=CLEAN_DEATHS_SQL)

FAIT_SATISFACTION_SQL = with_views("""
SELECT finess, '20190101' AS id_temps, annee, score_global, score_accueil, score_pec_infirmier,
       score_pec_medical, score_chambre, score_repas, score_sortie, taux_recommandation,
       nb_reponses_global AS nb_repondants, nb_recommandations, classement, evolution
FROM clean_satisfaction""", clean_satisfaction=CLEAN_SATISFACTION_SQL)
