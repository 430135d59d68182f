"""Reports over the star schema.

Each report takes the gold tables it needs as DataFrames and returns a small
result. Inner joins with dimensions that are unique on the join key match at
most one row, so where a report only counts, the fact is aggregated on the
join key first (map-side combine) and the join then sees one row per key
instead of one per visit. Calendar joins use the generated calendar, whose
size is fixed by its year range, and year filters are also applied to the
fact's own partition column so directories are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import (band, band_rank, minutes_between, month_label,
                                        percent, prefix, round_half_up)
from carelake.functions.sqltext import decimal_rounding, with_views
from carelake.operators.relational import lookup, top_k, with_share
from carelake.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from carelake.plans import gold

# Age bands of visit reports (upper bounds are exclusive; NULL ages land last).
VISIT_AGE_BOUNDS = [18, 30, 50, 65]
VISIT_AGE_LABELS = ["0-17 ans", "18-29 ans", "30-49 ans", "50-64 ans", "65+ ans"]
# Age bands of the death report by band.
DEATH_AGE_BOUNDS = [1, 18, 65, 85]
DEATH_AGE_LABELS = ["0-1 an", "1-17 ans", "18-64 ans", "65-84 ans", "85+ ans"]
# Age bands of the monthly death report.
DEATH_MONTH_AGE_BOUNDS = [18, 65, 85]
DEATH_MONTH_AGE_LABELS = ["0-17 ans", "18-64 ans", "65-84 ans", "85+ ans"]

# Readable labels of the one-letter diagnosis categories (ICD-10 chapters).
CHAPTER_LABELS = {
    "A": "Maladies infectieuses (A)",
    "B": "Maladies infectieuses (B)",
    "C": "Tumeurs malignes",
    "D": "Tumeurs bénignes",
    "E": "Maladies endocriniennes",
    "F": "Troubles mentaux",
    "G": "Système nerveux",
    "H": "Œil et oreille",
    "I": "Système circulatoire",
    "J": "Système respiratoire",
    "K": "Système digestif",
    "L": "Peau",
    "M": "Système ostéo-articulaire",
    "N": "Système génito-urinaire",
    "O": "Grossesse",
    "P": "Affections périnatales",
    "Q": "Malformations congénitales",
    "R": "Symptômes anormaux",
    "S": "Traumatismes",
    "T": "Empoisonnements",
}
OTHER_CHAPTER = "Autre"


def _calendar(dim_temps: DataFrame, *cols: str) -> DataFrame:
    # The calendar holds one row per day of a fixed year range, so shipping it
    # to every task costs the same at any data size.
    return F.broadcast(dim_temps.select("id_temps", *cols))


def _distinct_patients() -> F.Column:
    return F.count_distinct("id_patient")


def count_visits(fait_consultation: DataFrame) -> DataFrame:
    """Total number of visits in the visit fact (0 when empty)."""
    return fait_consultation.agg(F.count(F.lit(1)).alias("total_consultations"))


def visits_by_year(fait_consultation: DataFrame) -> DataFrame:
    """Visits, distinct patients and distinct practitioners per visit year."""
    return (fait_consultation.groupBy("annee")
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 _distinct_patients().alias("patients_uniques"),
                 F.count_distinct("id_prof").alias("professionnels_uniques"))
            .orderBy("annee"))


def top_diagnoses(fait_consultation: DataFrame, dim_diagnostic: DataFrame,
                  k: int = 10) -> DataFrame:
    """The k diagnosis codes with most visits, with label, category and distinct patients."""
    per_code = (fait_consultation.where(F.col("code_diag").isNotNull())
                .groupBy("code_diag")
                .agg(F.count(F.lit(1)).alias("nb_consultations"),
                     _distinct_patients().alias("patients_concernes")))
    joined = per_code.join(dim_diagnostic.select("code_diag", "libelle", "categorie"),
                           "code_diag", "inner")
    out = joined.select("code_diag", "libelle", "categorie", "nb_consultations",
                        "patients_concernes")
    return top_k(out, [F.col("nb_consultations").desc(), F.col("code_diag").asc()], k)


def _visits_with_specialty(fait_consultation: DataFrame, dim_professionnel: DataFrame,
                           *keys: str) -> DataFrame:
    """Visit counts per (``keys``, practitioner, patient) with the practitioner's
    specialty, in a column ``n``.

    The visits are first reduced to practitioner-patient counts, so the join
    handles far fewer rows than the visit fact holds.
    """
    prof = dim_professionnel.select("id_prof", "nom_specialite")
    visits = fait_consultation.where(F.col("id_prof").isNotNull())
    pairs = visits.groupBy(*keys, "id_prof", "id_patient").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(prof, "id_prof", "inner")


def visits_by_specialty_share(fait_consultation: DataFrame, dim_professionnel: DataFrame,
                              k: int = 15) -> DataFrame:
    """Visits, patients and share of visits per practitioner specialty; top k."""
    joined = _visits_with_specialty(fait_consultation, dim_professionnel).where(
        F.col("nom_specialite").isNotNull())
    agg = joined.groupBy("nom_specialite").agg(
        F.sum("n").cast("bigint").alias("nb_consultations"),
        _distinct_patients().alias("patients_uniques"))
    shared = with_share(agg, "nb_consultations", "pourcentage")
    return top_k(shared, [F.col("nb_consultations").desc(), F.col("nom_specialite").asc()], k)


def top_specialties(fait_consultation: DataFrame, dim_professionnel: DataFrame,
                    k: int = 10) -> DataFrame:
    """The k specialties with most visits, with distinct patients."""
    joined = _visits_with_specialty(fait_consultation, dim_professionnel).where(
        F.col("nom_specialite").isNotNull())
    agg = joined.groupBy(F.col("nom_specialite").alias("specialite")).agg(
        F.sum("n").cast("bigint").alias("nb_consultations"),
        _distinct_patients().alias("patients_differents"))
    return top_k(agg, [F.col("nb_consultations").desc(), F.col("specialite").asc()], k)


def monthly_visits_with_names(fait_consultation: DataFrame, dim_temps: DataFrame,
                              year: int = 2019) -> DataFrame:
    """Visits and patients per month of one calendar year, with the month name."""
    cal = _calendar(dim_temps, F.col("annee").alias("cal_annee"),
                    F.col("mois").alias("cal_mois"), "nom_mois").where(F.col("cal_annee") == year)
    visits = fait_consultation.where(F.col("annee") == year).select("id_temps", "id_patient")
    return (visits.join(cal, "id_temps", "inner")
            .groupBy(F.col("cal_annee").alias("annee"), F.col("cal_mois").alias("mois"),
                     "nom_mois")
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 _distinct_patients().alias("patients_uniques"))
            .orderBy("mois"))


def monthly_visits(fait_consultation: DataFrame, dim_temps: DataFrame,
                   year: int = 2019) -> DataFrame:
    """Visits and patients per month number of one calendar year."""
    return monthly_visits_with_names(fait_consultation, dim_temps, year).select(
        "mois", "nb_consultations", "patients_uniques").orderBy("mois")


def visits_by_calendar_year(fait_consultation: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """Visits and patients per calendar year, through the calendar dimension."""
    cal = _calendar(dim_temps, F.col("annee").alias("cal_annee"))
    return (fait_consultation.select("id_temps", "id_patient").join(cal, "id_temps", "inner")
            .groupBy(F.col("cal_annee").alias("annee"))
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 _distinct_patients().alias("patients_uniques"))
            .orderBy("annee"))


def stay_stats_by_year(stays: DataFrame) -> DataFrame:
    """Episode stays per admission year: count, mean, shortest and longest length, patients."""
    return (stays.groupBy("annee")
            .agg(F.count(F.lit(1)).alias("nb_hospitalisations"),
                 round_half_up(F.avg("duree_sejour_jours"), 2).alias("duree_moyenne_jours"),
                 F.min("duree_sejour_jours").alias("duree_min"),
                 F.max("duree_sejour_jours").alias("duree_max"),
                 _distinct_patients().alias("patients_uniques"))
            .orderBy("annee"))


def deaths_by_age_band(fait_deces: DataFrame) -> DataFrame:
    """Deaths per age band with mean age and share of all deaths, youngest band first."""
    banded = fait_deces.select(
        band("age_deces", DEATH_AGE_BOUNDS, DEATH_AGE_LABELS).alias("tranche_age"),
        band_rank("age_deces", DEATH_AGE_BOUNDS).alias("_rank"), "age_deces")
    agg = banded.groupBy("tranche_age", "_rank").agg(
        F.count(F.lit(1)).alias("nb_deces"),
        round_half_up(F.avg("age_deces"), 1).alias("age_moyen"))
    return (with_share(agg, "nb_deces", "pourcentage").orderBy("_rank")
            .select("tranche_age", "nb_deces", "age_moyen", "pourcentage"))


def _satisfaction_with_facility(fait_satisfaction: DataFrame,
                                dim_etablissement: DataFrame, *cols: str) -> DataFrame:
    return fait_satisfaction.join(dim_etablissement.select("finess", *cols), "finess", "inner")


def satisfaction_by_region(fait_satisfaction: DataFrame,
                           dim_etablissement: DataFrame) -> DataFrame:
    """Surveyed facilities and unweighted mean scores per region, best first."""
    joined = _satisfaction_with_facility(fait_satisfaction, dim_etablissement,
                                         "libelle_region").where(
        F.col("libelle_region").isNotNull())
    return (joined.groupBy("libelle_region")
            .agg(F.count(F.lit(1)).alias("nb_evaluations"),
                 round_half_up(F.avg("score_global"), 2).alias("score_moyen"),
                 round_half_up(F.avg("score_accueil"), 2).alias("score_accueil_moyen"),
                 round_half_up(F.avg("taux_recommandation"), 2).alias("taux_reco_moyen"))
            .orderBy(F.col("score_moyen").desc_nulls_last(), F.col("libelle_region").asc()))


def _quarter_patient_code_counts(fait_consultation: DataFrame, dim_temps: DataFrame,
                                 first_year: int, last_year: int) -> DataFrame:
    """Visits of the year range reduced to (year, quarter, patient, code) counts."""
    cal = _calendar(dim_temps, F.col("annee").alias("cal_annee"), "trimestre").where(
        F.col("cal_annee").between(first_year, last_year))
    visits = (fait_consultation.where(F.col("annee").between(first_year, last_year))
              .select("id_temps", "id_patient", "code_diag"))
    return (visits.join(cal, "id_temps", "inner")
            .groupBy(F.col("cal_annee").alias("annee"), "trimestre", "id_patient", "code_diag")
            .agg(F.count(F.lit(1)).alias("n")))


def visits_by_quarter_sex_category(fait_consultation: DataFrame, dim_temps: DataFrame,
                                   dim_patient: DataFrame, dim_diagnostic: DataFrame,
                                   first_year: int = 2018, last_year: int = 2020,
                                   threshold: int = 100, k: int = 20) -> DataFrame:
    """Star query: visits and patients by year, quarter, sex and diagnosis category over a year
    range; large groups only, first k.
    """
    counts = _quarter_patient_code_counts(fait_consultation, dim_temps, first_year, last_year)
    joined = (counts.join(dim_patient.select("id_patient", "sexe"), "id_patient", "inner")
              .join(dim_diagnostic.select("code_diag", "categorie"), "code_diag", "inner"))
    agg = (joined.groupBy("annee", "trimestre", "sexe",
                          F.col("categorie").alias("categorie_diagnostic"))
           .agg(F.sum("n").cast("bigint").alias("nb_consultations"),
                _distinct_patients().alias("patients_uniques"))
           .where(F.col("nb_consultations") > threshold))
    order = [F.col("annee").asc(), F.col("trimestre").asc(), F.col("nb_consultations").desc(),
             F.col("sexe").asc_nulls_first(), F.col("categorie_diagnostic").asc_nulls_first()]
    return top_k(agg, order, k)


def top_quarter_sex_label(fait_consultation: DataFrame, dim_temps: DataFrame,
                          dim_patient: DataFrame, dim_diagnostic: DataFrame,
                          first_year: int = 2018, last_year: int = 2020,
                          threshold: int = 50, k: int = 20) -> DataFrame:
    """Star query: the k largest groups of visits by year, quarter, sex and diagnosis label
    over a year range.
    """
    counts = _quarter_patient_code_counts(fait_consultation, dim_temps, first_year, last_year)
    joined = (counts.join(dim_patient.select("id_patient", "sexe"), "id_patient", "inner")
              .join(dim_diagnostic.select("code_diag", "libelle"), "code_diag", "inner"))
    agg = (joined.groupBy("annee", "trimestre", "sexe", F.col("libelle").alias("diagnostic"))
           .agg(F.sum("n").cast("bigint").alias("nb_consultations"))
           .where(F.col("nb_consultations") > threshold))
    order = [F.col("nb_consultations").desc(), F.col("annee").asc(), F.col("trimestre").asc(),
             F.col("sexe").asc_nulls_first(), F.col("diagnostic").asc_nulls_first()]
    return top_k(agg, order, k)


def stays_by_category(stays: DataFrame, dim_diagnostic: DataFrame, threshold: int = 100,
                      k: int = 10) -> DataFrame:
    """Episode stays per diagnosis category: count, mean length, patients; frequent categories,
    top k.
    """
    joined = stays.join(dim_diagnostic.select("code_diag", "categorie"), "code_diag", "inner")
    agg = (joined.groupBy("categorie")
           .agg(F.count(F.lit(1)).alias("nb_hospitalisations"),
                round_half_up(F.avg("duree_sejour_jours"), 2).alias("duree_moyenne_jours"),
                _distinct_patients().alias("patients_uniques"))
           .where(F.col("nb_hospitalisations") >= threshold))
    return top_k(agg, [F.col("nb_hospitalisations").desc(), F.col("categorie").asc()], k)


def stay_length_by_diagnosis(stays: DataFrame, dim_diagnostic: DataFrame,
                             threshold: int = 100, k: int = 20) -> DataFrame:
    """Episode stay length statistics per category and label; frequent groups, top k."""
    joined = stays.join(dim_diagnostic.select("code_diag", "categorie", "libelle"),
                        "code_diag", "inner")
    agg = (joined.groupBy("categorie", "libelle")
           .agg(F.count(F.lit(1)).alias("nb_hospitalisations"),
                round_half_up(F.avg("duree_sejour_jours"), 2).alias("duree_moyenne_jours"),
                F.min("duree_sejour_jours").alias("duree_min"),
                F.max("duree_sejour_jours").alias("duree_max"))
           .where(F.col("nb_hospitalisations") >= threshold))
    order = [F.col("nb_hospitalisations").desc(), F.col("categorie").asc_nulls_first(),
             F.col("libelle").asc_nulls_first()]
    return top_k(agg, order, k)


def stay_length_distribution(stays: DataFrame, banded: bool = False) -> DataFrame:
    """Stays per exact length in days, or per length band (same day, one
    day, two to seven days, longer) when ``banded``."""
    if banded:
        return stay_length_bands(stays)
    return (stays.groupBy("duree_sejour_jours")
            .agg(F.count(F.lit(1)).alias("nb_hospitalisations"))
            .orderBy("duree_sejour_jours"))


def admission_stay_summary(stays: DataFrame) -> DataFrame:
    """One-row summary of admission-record stays."""
    return stays.agg(
        F.count(F.lit(1)).alias("total_hospitalisations"),
        _distinct_patients().alias("patients_uniques"),
        F.count_distinct("code_diag").alias("diagnostics_uniques"),
        F.avg("duree_sejour_jours").alias("duree_moyenne_jours"),
        F.min("duree_sejour_jours").alias("duree_min"),
        F.max("duree_sejour_jours").alias("duree_max"),
        F.min("annee").alias("annee_min"),
        F.max("annee").alias("annee_max"))


def admission_stays_by_year(stays: DataFrame) -> DataFrame:
    """Admission-record stays and unrounded mean length per admission year."""
    return (stays.groupBy("annee")
            .agg(F.count(F.lit(1)).alias("nb_hospitalisations"),
                 F.avg("duree_sejour_jours").alias("duree_moyenne"))
            .orderBy("annee"))


# Length bands of admission-record stays (text order is the report order).
STAY_BANDS = [("0 jour", 0, 0), ("1 jour", 1, 1), ("2-7 jours", 2, 7)]
STAY_BAND_REST = "7+ jours"


def stay_length_bands(stays: DataFrame) -> DataFrame:
    """Admission-record stays per length band (same day, one day, two to seven, longer)."""
    length = F.col("duree_sejour_jours")
    label = None
    for name, lo, hi in STAY_BANDS:
        cond = length.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.lit(STAY_BAND_REST))
    return (stays.groupBy(label.alias("duree_categorie"))
            .agg(F.count(F.lit(1)).alias("nb_hospitalisations"))
            .orderBy("duree_categorie"))


def satisfaction_summary(fait_satisfaction: DataFrame) -> DataFrame:
    """One-row summary of the satisfaction fact."""
    return fait_satisfaction.agg(
        F.count(F.lit(1)).alias("total_evaluations"),
        F.avg("score_global").alias("score_global_moyen"),
        F.avg("taux_recommandation").alias("taux_reco_moyen"),
        F.sum("nb_repondants").cast("bigint").alias("total_repondants"))


def specialty_share_by_year(fait_consultation: DataFrame, dim_professionnel: DataFrame,
                            dim_temps: DataFrame) -> DataFrame:
    """Visits and patients per specialty and year, with the specialty's share of the year."""
    cal = _calendar(dim_temps, F.col("annee").alias("cal_annee"))
    dated = fait_consultation.select("id_temps", "id_prof", "id_patient").join(
        cal, "id_temps", "inner")
    joined = _visits_with_specialty(dated, dim_professionnel, "cal_annee")
    agg = joined.groupBy(F.col("nom_specialite").alias("specialite"),
                         F.col("cal_annee").alias("annee")).agg(
        F.sum("n").cast("bigint").alias("nb_consultations"),
        _distinct_patients().alias("patients_uniques"))
    shared = with_share(agg, "nb_consultations", "pct_annee", partition_by=["annee"])
    return shared.orderBy(F.col("annee").desc(), F.col("nb_consultations").desc(),
                          F.col("specialite").asc_nulls_first())


def deaths_by_month(fait_deces: DataFrame, dim_temps: DataFrame, by_age: bool = False) -> DataFrame:
    """Deaths and mean age at death per month of death (and per age band
    when ``by_age``)."""
    if by_age:
        return deaths_by_month_age_band(fait_deces, dim_temps)
    cal = _calendar(dim_temps, F.col("mois").alias("cal_mois"), "nom_mois")
    return (fait_deces.select("id_temps", "age_deces").join(cal, "id_temps", "inner")
            .groupBy(F.col("cal_mois").alias("mois"), "nom_mois")
            .agg(F.count(F.lit(1)).alias("nb_deces"),
                 round_half_up(F.avg("age_deces"), 1).alias("age_moyen"))
            .orderBy("mois"))


def deaths_by_month_age_band(fait_deces: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """Deaths and mean age at death per month and age band."""
    cal = _calendar(dim_temps, F.col("mois").alias("cal_mois"), "nom_mois")
    banded = fait_deces.select(
        "id_temps", "age_deces",
        band("age_deces", DEATH_MONTH_AGE_BOUNDS, DEATH_MONTH_AGE_LABELS).alias("tranche_age"))
    return (banded.join(cal, "id_temps", "inner")
            .groupBy(F.col("cal_mois").alias("mois"), "nom_mois", "tranche_age")
            .agg(F.count(F.lit(1)).alias("nb_deces"),
                 round_half_up(F.avg("age_deces"), 1).alias("age_moyen"))
            .orderBy("mois", "tranche_age"))


def satisfaction_by_facility(fait_satisfaction: DataFrame, dim_etablissement: DataFrame,
                             threshold: int = 5) -> DataFrame:
    """Mean global score and evaluations per facility name; names above a threshold."""
    joined = _satisfaction_with_facility(fait_satisfaction, dim_etablissement, "nom")
    return (joined.groupBy("nom")
            .agg(F.avg("score_global").alias("satisfaction_moy"),
                 F.count(F.lit(1)).alias("nb_evaluations"))
            .where(F.col("nb_evaluations") > threshold)
            .orderBy(F.col("satisfaction_moy").desc_nulls_last(), F.col("nom").asc_nulls_first()))


def satisfaction_by_department(fait_satisfaction: DataFrame,
                               dim_etablissement: DataFrame) -> DataFrame:
    """Mean scores, recommendation rate and respondents per facility department."""
    joined = _satisfaction_with_facility(fait_satisfaction, dim_etablissement,
                                         "libelle_departement").where(
        F.col("libelle_departement").isNotNull())
    return (joined.groupBy("libelle_departement")
            .agg(F.avg("score_global").alias("score_global_moyen"),
                 F.avg("score_accueil").alias("score_accueil_moyen"),
                 F.avg("score_pec_medical").alias("score_medical_moyen"),
                 F.avg("taux_recommandation").alias("taux_reco_moyen"),
                 F.sum("nb_repondants").cast("bigint").alias("total_repondants"))
            .orderBy(F.col("score_global_moyen").desc_nulls_last(),
                     F.col("libelle_departement").asc()))


DEATH_GEOGRAPHY_LEVELS = {"department": "libelle_departement", "region": "libelle_region",
                          "place": "code_lieu_deces"}


def deaths_by_department(fait_deces: DataFrame, departements: DataFrame, year: int = 2019,
                         level: str = "department") -> DataFrame:
    """Deaths per department (or region, or place code) of the place of death."""
    if level not in DEATH_GEOGRAPHY_LEVELS:
        raise ValueError(f"level must be one of {sorted(DEATH_GEOGRAPHY_LEVELS)}")
    deaths = fait_deces.where(F.col("annee") == year).select("code_lieu_deces", "age_deces")
    if level == "place":
        located = deaths
    else:
        # Deaths are first reduced to one row per place code with its count and
        # age sums, so the department lookup joins few rows whatever the size.
        per_place = deaths.groupBy("code_lieu_deces").agg(
            F.count(F.lit(1)).alias("n"), F.sum("age_deces").alias("s"),
            F.min("age_deces").alias("mn"), F.max("age_deces").alias("mx"))
        dep = departements.select(F.col("num_departement").alias("_num"),
                                  "libelle_departement", "libelle_region")
        located = (lookup(per_place.withColumn("_dep", prefix("code_lieu_deces", 2)), dep,
                          "_dep", "_num", ["libelle_departement", "libelle_region"])
                   .where(F.col("libelle_departement").isNotNull()))
        key = DEATH_GEOGRAPHY_LEVELS[level]
        return (located.groupBy(key)
                .agg(F.sum("n").cast("bigint").alias("nb_deces"),
                     (F.sum("s") / F.sum("n")).alias("age_moyen_deces"),
                     F.min("mn").alias("age_min"), F.max("mx").alias("age_max"))
                .orderBy(F.col("nb_deces").desc(), F.col(key).asc()))
    return (located.groupBy("code_lieu_deces")
            .agg(F.count(F.lit(1)).alias("nb_deces"), F.avg("age_deces").alias("age_moyen_deces"),
                 F.min("age_deces").alias("age_min"), F.max("age_deces").alias("age_max"))
            .orderBy(F.col("nb_deces").desc(), F.col("code_lieu_deces").asc_nulls_first()))


def _with_visit_age_band(df: DataFrame) -> DataFrame:
    return df.withColumn("tranche_age", band("age", VISIT_AGE_BOUNDS, VISIT_AGE_LABELS))


def _visits_per_patient_counts(fait_consultation: DataFrame) -> DataFrame:
    return (fait_consultation.where(F.col("id_patient").isNotNull())
            .groupBy("id_patient").agg(F.count(F.lit(1)).alias("n")))


def visits_by_sex_age_band(fait_consultation: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Visits by patient sex and age band of the stored age (NULL ages in the last band)."""
    joined = _visits_per_patient_counts(fait_consultation).join(
        _with_visit_age_band(dim_patient.select("id_patient", "sexe", "age")), "id_patient",
        "inner")
    return (joined.groupBy("sexe", "tranche_age")
            .agg(F.sum("n").cast("bigint").alias("nb_consultations"))
            .orderBy(F.col("sexe").asc_nulls_first(), "tranche_age"))


def visits_per_patient(fait_consultation: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Patients, visits and visits per patient by sex and age band."""
    joined = _visits_per_patient_counts(fait_consultation).join(
        _with_visit_age_band(dim_patient.select("id_patient", "sexe", "age")), "id_patient",
        "inner")
    agg = joined.groupBy("sexe", "tranche_age").agg(
        F.count(F.lit(1)).alias("nb_patients"),
        F.sum("n").cast("bigint").alias("nb_consultations"))
    return (agg.withColumn("consultations_par_patient",
                           round_half_up(F.col("nb_consultations") / F.col("nb_patients"), 1))
            .orderBy(F.col("sexe").asc_nulls_first(), "tranche_age"))


def activity_rate(dim_patient: DataFrame, fait_consultation: DataFrame,
                  by: Sequence[str] = ("sexe", "tranche_age")) -> DataFrame:
    """Share of registered patients with at least one visit, per group of
    patient attributes ``by`` (sex and age band by default; overall when
    empty). Visits of unknown patients count nowhere."""
    active = (fait_consultation.where(F.col("id_patient").isNotNull())
              .select("id_patient").distinct().withColumn("_active", F.lit(1)))
    registered = _with_visit_age_band(dim_patient)
    joined = registered.join(active, "id_patient", "left")
    keys = list(by)
    grouped = joined.groupBy(*keys) if keys else joined.groupBy()
    agg = grouped.agg(F.count(F.lit(1)).alias("nb_inscrits"),
                      F.count("_active").alias("nb_actifs"))
    out = agg.withColumn("taux_activite", percent("nb_actifs", "nb_inscrits", 2))
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if keys else out


def headline_kpis(fait_consultation: DataFrame) -> DataFrame:
    """Visits, distinct patients and mean visit duration in minutes."""
    return fait_consultation.agg(
        F.count(F.lit(1)).alias("total_consultations"),
        _distinct_patients().alias("patients_uniques"),
        F.avg(minutes_between("heure_debut", "heure_fin")).alias("duree_moyenne_minutes"))


def top_patient_cities(patient: DataFrame, k: int = 10) -> DataFrame:
    """The k towns with most raw patient records, town text taken as given."""
    agg = patient.groupBy(F.col("Ville").alias("ville")).agg(
        F.count(F.lit(1)).alias("nb_patients"))
    return top_k(agg, [F.col("nb_patients").desc(), F.col("ville").asc_nulls_first()], k)


def enrich_visits_with_patient(fait_consultation: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Each visit with its patient's sex, age, town and postcode.

    Visits without a patient id cannot match, so they bypass the join; a
    NULL key would otherwise send all of them to one shuffle partition.
    """
    cols = ["id_consultation", "id_patient", "date_consultation", "code_diag"]
    patient_cols = ["sexe", "age", "ville", "code_postal"]
    known = fait_consultation.where(F.col("id_patient").isNotNull()).select(*cols)
    unknown = fait_consultation.where(F.col("id_patient").isNull()).select(
        *cols, *[F.lit(None).cast(dim_patient.schema[c].dataType).alias(c) for c in patient_cols])
    joined = known.join(dim_patient.select("id_patient", *patient_cols), "id_patient", "left")
    return joined.select(*cols, *patient_cols).unionByName(unknown)


def monthly_visits_pivot(fait_consultation: DataFrame,
                         years: Sequence[int] = tuple(range(2013, 2026))) -> DataFrame:
    """Month-by-year matrix of visit counts, twelve rows, one column per year."""
    years = list(years)
    counts = (fait_consultation.where(F.col("annee").isin(years))
              .groupBy("mois").pivot("annee", years).agg(F.count(F.lit(1))))
    months = fait_consultation.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("mois"))
    joined = months.join(F.broadcast(counts), "mois", "left")
    return joined.select("mois", *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(str(y))
                                   for y in years]).orderBy("mois")


def visit_durations(fait_consultation: DataFrame) -> DataFrame:
    """Duration in whole minutes of each visit."""
    return fait_consultation.select(
        "id_consultation", minutes_between("heure_debut", "heure_fin").alias("duree_minutes"))


def monthly_visit_labels(fait_consultation: DataFrame) -> DataFrame:
    """Visits and patients per 'YYYY-MM' label."""
    return (fait_consultation.groupBy(month_label("annee", "mois").alias("mois_label"))
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 _distinct_patients().alias("patients_uniques"))
            .orderBy("mois_label"))


def chapter_label(categorie: F.Column) -> F.Column:
    expr = None
    for letter, label in CHAPTER_LABELS.items():
        cond = categorie == F.lit(letter)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CHAPTER))


def _visits_per_code(fait_consultation: DataFrame) -> DataFrame:
    return (fait_consultation.where(F.col("code_diag").isNotNull())
            .groupBy("code_diag").agg(F.count(F.lit(1)).alias("n")))


def diagnosis_chapter_labels(fait_consultation: DataFrame, dim_diagnostic: DataFrame) -> DataFrame:
    """Visits per diagnosis category with a readable chapter label."""
    joined = _visits_per_code(fait_consultation).join(
        dim_diagnostic.select("code_diag", "categorie"), "code_diag", "inner")
    return (joined.groupBy("categorie")
            .agg(F.sum("n").cast("bigint").alias("nb_consultations"))
            .select("categorie", chapter_label(F.col("categorie")).alias("libelle_categorie"),
                    "nb_consultations")
            .orderBy(F.col("nb_consultations").desc(), F.col("categorie").asc_nulls_first()))


def top_diagnosis_labels(fait_consultation: DataFrame, dim_diagnostic: DataFrame,
                         k: int = 10) -> DataFrame:
    """The k diagnosis labels with most visits and their share of labelled visits."""
    joined = _visits_per_code(fait_consultation).join(
        dim_diagnostic.select("code_diag", "libelle"), "code_diag", "inner").where(
        F.col("libelle").isNotNull())
    agg = joined.groupBy(F.col("libelle").alias("diagnostic")).agg(
        F.sum("n").cast("bigint").alias("nb_consultations"))
    shared = with_share(agg, "nb_consultations", "pourcentage")
    return top_k(shared, [F.col("nb_consultations").desc(), F.col("diagnostic").asc()], k)


def diagnosis_category_share(fait_consultation: DataFrame, dim_diagnostic: DataFrame,
                             k: int = 10) -> DataFrame:
    """Visits and share of visits per one-letter category; top k."""
    joined = _visits_per_code(fait_consultation).join(
        dim_diagnostic.select("code_diag", "categorie"), "code_diag", "inner").where(
        F.col("categorie").isNotNull())
    agg = joined.groupBy("categorie").agg(F.sum("n").cast("bigint").alias("nb_consultations"))
    shared = with_share(agg, "nb_consultations", "pourcentage")
    return top_k(shared, [F.col("nb_consultations").desc(), F.col("categorie").asc()], k)


def facilities_by_region(dim_etablissement: DataFrame) -> DataFrame:
    """Distinct facilities and towns per region of the facility dimension."""
    return (dim_etablissement.where(F.col("libelle_region").isNotNull())
            .groupBy(F.col("libelle_region").alias("region"), "abv_region")
            .agg(F.count_distinct("finess").alias("nb_etablissements"),
                 F.count_distinct("ville").alias("nb_villes"))
            .orderBy(F.col("nb_etablissements").desc(), F.col("region").asc(),
                     F.col("abv_region").asc()))


def visit_summary(fait_consultation: DataFrame) -> DataFrame:
    """One-row summary of the visit fact: visits, patients, practitioners, year range."""
    return fait_consultation.agg(
        F.count(F.lit(1)).alias("total_consultations"),
        _distinct_patients().alias("patients_uniques"),
        F.count_distinct("id_prof").alias("professionnels_uniques"),
        F.min("annee").alias("annee_min"), F.max("annee").alias("annee_max"))


def death_summary(fait_deces: DataFrame) -> DataFrame:
    """One-row summary of the death fact: deaths and mean, youngest and oldest age."""
    return fait_deces.agg(
        F.count(F.lit(1)).alias("total_deces"), F.avg("age_deces").alias("age_moyen"),
        F.min("age_deces").alias("age_min"), F.max("age_deces").alias("age_max"))


def urgency_rate(fait_consultation: DataFrame, dim_temps: DataFrame,
                 urgent: str = "urgence") -> DataFrame:
    """Urgent and routine visits per year and quarter, with the urgent share.

    ``urgent`` names a boolean column of the visit rows; visits whose flag is
    NULL count as routine.
    """
    cal = _calendar(dim_temps, F.col("annee").alias("cal_annee"), "trimestre")
    flagged = fait_consultation.select("id_temps", F.coalesce(F.col(urgent), F.lit(False))
                                       .alias("_u")).join(cal, "id_temps", "inner")
    agg = flagged.groupBy(F.col("cal_annee").alias("annee"), "trimestre").agg(
        F.count_if(F.col("_u")).alias("nb_urgences"),
        F.count_if(~F.col("_u")).alias("nb_programmees"))
    return (agg.withColumn("pct_urgences",
                           percent("nb_urgences", F.col("nb_urgences") + F.col("nb_programmees")))
            .orderBy("annee", "trimestre"))


def visits_by_facility(fait_consultation: DataFrame, dim_etablissement: DataFrame,
                       practitioner_postcodes: DataFrame, year: int | None = None,
                       month: int | None = None, by_month: bool = False, k: int = 20,
                       cost: str | None = None) -> DataFrame:
    """Visits, patients and mean cost per facility, linked through the postcode
    shared by the visit's practitioner and the facility.

    ``practitioner_postcodes`` holds distinct (id_prof, code_postal) pairs.
    Without a ``cost`` column the mean cost is NULL.
    """
    visits = fait_consultation
    if year is not None:
        visits = visits.where(F.col("annee") == year)
    if month is not None:
        visits = visits.where(F.col("mois") == month)
    cost_col = F.col(cost).cast("double") if cost else F.lit(None).cast("double")
    keys = ["id_prof"] + (["annee", "mois"] if by_month else [])
    # Reduce visits to (practitioner[, month], patient) pairs with counts and
    # cost sums before the bridge join, which can multiply rows.
    pairs = (visits.where(F.col("id_prof").isNotNull())
             .groupBy(*keys, "id_patient")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(cost_col).alias("cost_sum"),
                  F.count(cost_col).alias("cost_n")))
    bridge = practitioner_postcodes.select("id_prof", "code_postal").distinct()
    facilities = dim_etablissement.select("finess", "nom", "code_postal")
    linked = pairs.join(bridge, "id_prof", "inner").join(facilities, "code_postal", "inner")
    group = ["finess", "nom"] + (["annee", "mois"] if by_month else [])
    agg = linked.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("nb_consultations"),
        _distinct_patients().alias("patients_uniques"),
        F.try_divide(F.sum("cost_sum"), F.sum("cost_n")).alias("cout_moyen"))
    return top_k(agg, [F.col("nb_consultations").desc(), F.col("finess").asc(),
                       *([F.col("annee").asc(), F.col("mois").asc()] if by_month else [])], k)


def regional_activity(fait_consultation: DataFrame, dim_etablissement: DataFrame,
                      fait_satisfaction: DataFrame, practitioner_postcodes: DataFrame,
                      departements: DataFrame, cost: str | None = None) -> DataFrame:
    """Per region: visits, patients, mean cost, mean visit minutes and mean
    satisfaction. Visits reach a region through the department of their
    practitioner's postcode; each fact is aggregated on its own, then the
    per-region results are left-joined."""
    dep = departements.select(F.col("num_departement").alias("_num"), "libelle_region")
    cost_col = F.col(cost).cast("double") if cost else F.lit(None).cast("double")
    prof_region = lookup(practitioner_postcodes.select("id_prof", "code_postal").distinct()
                         .withColumn("_dep", prefix("code_postal", 2)),
                         dep, "_dep", "_num", ["libelle_region"]).where(
        F.col("libelle_region").isNotNull()).select("id_prof", "libelle_region").distinct()
    per_pair = (fait_consultation.where(F.col("id_prof").isNotNull())
                .groupBy("id_prof", "id_patient")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(cost_col).alias("cost_sum"),
                     F.count(cost_col).alias("cost_n"),
                     F.sum(minutes_between("heure_debut", "heure_fin")).alias("min_sum"),
                     F.count(minutes_between("heure_debut", "heure_fin")).alias("min_n")))
    visits = (per_pair.join(prof_region, "id_prof", "inner")
              .groupBy("libelle_region")
              .agg(F.sum("n").cast("bigint").alias("nb_consultations"),
                   _distinct_patients().alias("patients_uniques"),
                   F.try_divide(F.sum("cost_sum"), F.sum("cost_n")).alias("cout_moyen"),
                   F.try_divide(F.sum("min_sum"), F.sum("min_n").cast("double"))
                   .alias("duree_moyenne_minutes")))
    satisfaction = (fait_satisfaction.join(dim_etablissement.select("finess", "libelle_region"),
                                           "finess", "inner")
                    .where(F.col("libelle_region").isNotNull())
                    .groupBy("libelle_region")
                    .agg(F.avg("score_global").alias("satisfaction_moyenne"),
                         F.count(F.lit(1)).alias("nb_evaluations")))
    regions = departements.select("libelle_region").where(
        F.col("libelle_region").isNotNull()).distinct()
    return (regions.join(visits, "libelle_region", "left")
            .join(satisfaction, "libelle_region", "left")
            .orderBy(F.col("nb_consultations").desc_nulls_last(), "libelle_region"))


def readmissions_within_30_days(stays: DataFrame, days: int = 30) -> DataFrame:
    """Per admission year: stays of known patients, those followed by another
    stay of the same patient starting within ``days`` days of discharge, and
    the readmission rate.

    The window runs per patient over stays, which never overlap or touch, so
    a patient holds at most one stay per two calendar days.
    """
    w = Window.partitionBy("id_patient").orderBy("date_entree")
    nxt = F.lead("date_entree").over(w)
    flagged = (stays.where(F.col("id_patient").isNotNull())
               .select("id_patient", "annee", "date_entree", "date_sortie")
               .withColumn("_readmitted",
                           F.coalesce(F.datediff(nxt, F.col("date_sortie")) <= days,
                                      F.lit(False))))
    agg = flagged.groupBy("annee").agg(
        F.count(F.lit(1)).alias("nb_hospitalisations"),
        F.count_if("_readmitted").alias("nb_readmissions"))
    return (agg.withColumn("taux_readmission",
                           percent("nb_readmissions", "nb_hospitalisations", 2))
            .orderBy("annee"))


def visits_by_weekday(fait_consultation: DataFrame, dim_temps: DataFrame) -> DataFrame:
    """Visits and distinct patients per day of the week, Monday first."""
    cal = _calendar(dim_temps, "numero_jour_semaine", "jour_semaine", "est_weekend")
    return (fait_consultation.select("id_temps", "id_patient").join(cal, "id_temps", "inner")
            .groupBy("numero_jour_semaine", "jour_semaine", "est_weekend")
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 _distinct_patients().alias("patients_uniques"))
            .orderBy("numero_jour_semaine"))


# Reference SQL (DuckDB, over the raw tables by name) stating what each report
# returns; the tests compare the Spark reports with it.

def _views(*names: str) -> dict[str, str]:
    layer = {
        "fait_consultation": gold.FAIT_CONSULTATION_SQL,
        "dim_temps": gold.DIM_TEMPS_SQL,
        "dim_patient": gold.DIM_PATIENT_SQL,
        "dim_diagnostic": gold.DIM_DIAGNOSTIC_SQL,
        "dim_professionnel": gold.DIM_PROFESSIONNEL_SQL,
        "dim_etablissement": gold.DIM_ETABLISSEMENT_SQL,
        "fait_hospitalisation": gold.STAYS_FROM_EPISODES_SQL,
        "stays_from_admissions": gold.STAYS_FROM_ADMISSIONS_SQL,
        "fait_deces": gold.FAIT_DECES_SQL,
        "fait_satisfaction": gold.FAIT_SATISFACTION_SQL,
    }
    return {n: layer[n] for n in names}


def _sql(body: str, *names: str) -> str:
    return with_views(decimal_rounding(body), **_views(*names))


_VISIT_BAND_SQL = ("CASE WHEN age < 18 THEN '0-17 ans' WHEN age < 30 THEN '18-29 ans' "
                   "WHEN age < 50 THEN '30-49 ans' WHEN age < 65 THEN '50-64 ans' ELSE '65+ ans' END")

COUNT_VISITS_SQL = _sql("SELECT count(*) AS total_consultations FROM fait_consultation",
                        "fait_consultation")

VISITS_BY_YEAR_SQL = _sql("""
SELECT annee, count(*) AS nb_consultations, count(DISTINCT id_patient) AS patients_uniques,
       count(DISTINCT id_prof) AS professionnels_uniques
FROM fait_consultation GROUP BY annee ORDER BY annee""", "fait_consultation")

TOP_DIAGNOSES_SQL = _sql("""
SELECT f.code_diag, d.libelle, d.categorie, count(*) AS nb_consultations,
       count(DISTINCT f.id_patient) AS patients_concernes
FROM fait_consultation AS f JOIN dim_diagnostic AS d ON f.code_diag = d.code_diag
GROUP BY f.code_diag, d.libelle, d.categorie
ORDER BY nb_consultations DESC, f.code_diag ASC LIMIT 10""", "fait_consultation", "dim_diagnostic")

VISITS_BY_SPECIALTY_SHARE_SQL = _sql("""
SELECT nom_specialite, nb_consultations, patients_uniques,
       round(nb_consultations * 100.0 / sum(nb_consultations) OVER (), 2) AS pourcentage
FROM (SELECT p.nom_specialite, count(*) AS nb_consultations,
             count(DISTINCT f.id_patient) AS patients_uniques
      FROM fait_consultation AS f JOIN dim_professionnel AS p ON f.id_prof = p.id_prof
      WHERE p.nom_specialite IS NOT NULL GROUP BY p.nom_specialite) AS g
ORDER BY nb_consultations DESC, nom_specialite ASC LIMIT 15""",
    "fait_consultation", "dim_professionnel")

TOP_SPECIALTIES_SQL = _sql("""
SELECT p.nom_specialite AS specialite, count(*) AS nb_consultations,
       count(DISTINCT f.id_patient) AS patients_differents
FROM fait_consultation AS f JOIN dim_professionnel AS p ON f.id_prof = p.id_prof
WHERE p.nom_specialite IS NOT NULL GROUP BY p.nom_specialite
ORDER BY nb_consultations DESC, specialite ASC LIMIT 10""", "fait_consultation", "dim_professionnel")

MONTHLY_VISITS_WITH_NAMES_SQL = _sql("""
SELECT t.annee, t.mois, t.nom_mois, count(*) AS nb_consultations,
       count(DISTINCT f.id_patient) AS patients_uniques
FROM fait_consultation AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
WHERE t.annee = 2019 GROUP BY t.annee, t.mois, t.nom_mois ORDER BY t.mois""",
    "fait_consultation", "dim_temps")

MONTHLY_VISITS_SQL = _sql("""
SELECT t.mois, count(*) AS nb_consultations, count(DISTINCT f.id_patient) AS patients_uniques
FROM fait_consultation AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
WHERE t.annee = 2019 GROUP BY t.mois ORDER BY t.mois""", "fait_consultation", "dim_temps")

VISITS_BY_CALENDAR_YEAR_SQL = _sql("""
SELECT t.annee, count(*) AS nb_consultations, count(DISTINCT f.id_patient) AS patients_uniques
FROM fait_consultation AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
GROUP BY t.annee ORDER BY t.annee""", "fait_consultation", "dim_temps")

STAY_STATS_BY_YEAR_SQL = _sql("""
SELECT annee, count(*) AS nb_hospitalisations, round(avg(duree_sejour_jours), 2) AS duree_moyenne_jours,
       min(duree_sejour_jours) AS duree_min, max(duree_sejour_jours) AS duree_max,
       count(DISTINCT id_patient) AS patients_uniques
FROM fait_hospitalisation GROUP BY annee ORDER BY annee""", "fait_hospitalisation")

DEATHS_BY_AGE_BAND_SQL = _sql("""
SELECT tranche_age, nb_deces, age_moyen,
       round(nb_deces * 100.0 / sum(nb_deces) OVER (), 2) AS pourcentage
FROM (SELECT CASE WHEN age_deces < 1 THEN '0-1 an' WHEN age_deces < 18 THEN '1-17 ans'
                  WHEN age_deces < 65 THEN '18-64 ans' WHEN age_deces < 85 THEN '65-84 ans'
                  ELSE '85+ ans' END AS tranche_age,
             CASE WHEN age_deces < 1 THEN 0 WHEN age_deces < 18 THEN 1 WHEN age_deces < 65 THEN 2
                  WHEN age_deces < 85 THEN 3 ELSE 4 END AS r,
             count(*) AS nb_deces, round(avg(age_deces), 1) AS age_moyen
      FROM fait_deces GROUP BY 1, 2) AS g
ORDER BY r""", "fait_deces")

SATISFACTION_BY_REGION_SQL = _sql("""
SELECT e.libelle_region, count(*) AS nb_evaluations, round(avg(s.score_global), 2) AS score_moyen,
       round(avg(s.score_accueil), 2) AS score_accueil_moyen,
       round(avg(s.taux_recommandation), 2) AS taux_reco_moyen
FROM fait_satisfaction AS s JOIN dim_etablissement AS e ON s.finess = e.finess
WHERE e.libelle_region IS NOT NULL GROUP BY e.libelle_region
ORDER BY score_moyen DESC NULLS LAST, e.libelle_region""", "fait_satisfaction", "dim_etablissement")

_STAR_FROM = """FROM fait_consultation AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
JOIN dim_patient AS p ON f.id_patient = p.id_patient
JOIN dim_diagnostic AS d ON f.code_diag = d.code_diag
WHERE t.annee BETWEEN 2018 AND 2020"""

VISITS_BY_QUARTER_SEX_CATEGORY_SQL = _sql(f"""
SELECT t.annee, t.trimestre, p.sexe, d.categorie AS categorie_diagnostic,
       count(*) AS nb_consultations, count(DISTINCT f.id_patient) AS patients_uniques
{_STAR_FROM}
GROUP BY t.annee, t.trimestre, p.sexe, d.categorie HAVING count(*) > 100
ORDER BY t.annee, t.trimestre, nb_consultations DESC, p.sexe ASC NULLS FIRST,
         categorie_diagnostic ASC NULLS FIRST LIMIT 20""",
    "fait_consultation", "dim_temps", "dim_patient", "dim_diagnostic")

TOP_QUARTER_SEX_LABEL_SQL = _sql(f"""
SELECT t.annee, t.trimestre, p.sexe, d.libelle AS diagnostic, count(*) AS nb_consultations
{_STAR_FROM}
GROUP BY t.annee, t.trimestre, p.sexe, d.libelle HAVING count(*) > 50
ORDER BY nb_consultations DESC, t.annee, t.trimestre, p.sexe ASC NULLS FIRST,
         diagnostic ASC NULLS FIRST LIMIT 20""",
    "fait_consultation", "dim_temps", "dim_patient", "dim_diagnostic")

STAYS_BY_CATEGORY_SQL = _sql("""
SELECT d.categorie, count(*) AS nb_hospitalisations,
       round(avg(h.duree_sejour_jours), 2) AS duree_moyenne_jours,
       count(DISTINCT h.id_patient) AS patients_uniques
FROM fait_hospitalisation AS h JOIN dim_diagnostic AS d ON h.code_diag = d.code_diag
GROUP BY d.categorie HAVING count(*) >= 100
ORDER BY nb_hospitalisations DESC, d.categorie LIMIT 10""", "fait_hospitalisation", "dim_diagnostic")

STAY_LENGTH_BY_DIAGNOSIS_SQL = _sql("""
SELECT d.categorie, d.libelle, count(*) AS nb_hospitalisations,
       round(avg(h.duree_sejour_jours), 2) AS duree_moyenne_jours,
       min(h.duree_sejour_jours) AS duree_min, max(h.duree_sejour_jours) AS duree_max
FROM fait_hospitalisation AS h JOIN dim_diagnostic AS d ON h.code_diag = d.code_diag
GROUP BY d.categorie, d.libelle HAVING count(*) >= 100
ORDER BY nb_hospitalisations DESC, d.categorie ASC NULLS FIRST, d.libelle ASC NULLS FIRST
LIMIT 20""", "fait_hospitalisation", "dim_diagnostic")

STAY_LENGTH_DISTRIBUTION_SQL = _sql("""
SELECT duree_sejour_jours, count(*) AS nb_hospitalisations FROM fait_hospitalisation
GROUP BY duree_sejour_jours ORDER BY duree_sejour_jours""", "fait_hospitalisation")

ADMISSION_STAY_SUMMARY_SQL = _sql("""
SELECT count(*) AS total_hospitalisations, count(DISTINCT id_patient) AS patients_uniques,
       count(DISTINCT code_diag) AS diagnostics_uniques, avg(duree_sejour_jours) AS duree_moyenne_jours,
       min(duree_sejour_jours) AS duree_min, max(duree_sejour_jours) AS duree_max,
       min(annee) AS annee_min, max(annee) AS annee_max
FROM stays_from_admissions""", "stays_from_admissions")

ADMISSION_STAYS_BY_YEAR_SQL = _sql("""
SELECT annee, count(*) AS nb_hospitalisations, avg(duree_sejour_jours) AS duree_moyenne
FROM stays_from_admissions GROUP BY annee ORDER BY annee""", "stays_from_admissions")

STAY_LENGTH_BANDS_SQL = _sql("""
SELECT CASE WHEN duree_sejour_jours = 0 THEN '0 jour' WHEN duree_sejour_jours = 1 THEN '1 jour'
            WHEN duree_sejour_jours BETWEEN 2 AND 7 THEN '2-7 jours' ELSE '7+ jours' END
         AS duree_categorie, count(*) AS nb_hospitalisations
FROM stays_from_admissions GROUP BY 1 ORDER BY 1""", "stays_from_admissions")

SATISFACTION_SUMMARY_SQL = _sql("""
SELECT count(*) AS total_evaluations, avg(score_global) AS score_global_moyen,
       avg(taux_recommandation) AS taux_reco_moyen, CAST(sum(nb_repondants) AS BIGINT) AS total_repondants
FROM fait_satisfaction""", "fait_satisfaction")

SPECIALTY_SHARE_BY_YEAR_SQL = _sql("""
SELECT specialite, annee, nb_consultations, patients_uniques,
       round(nb_consultations * 100.0 / sum(nb_consultations) OVER (PARTITION BY annee), 2) AS pct_annee
FROM (SELECT p.nom_specialite AS specialite, t.annee, count(*) AS nb_consultations,
             count(DISTINCT f.id_patient) AS patients_uniques
      FROM fait_consultation AS f JOIN dim_professionnel AS p ON f.id_prof = p.id_prof
      JOIN dim_temps AS t ON f.id_temps = t.id_temps
      GROUP BY p.nom_specialite, t.annee) AS g
ORDER BY annee DESC, nb_consultations DESC, specialite ASC NULLS FIRST""",
    "fait_consultation", "dim_professionnel", "dim_temps")

DEATHS_BY_MONTH_SQL = _sql("""
SELECT t.mois, t.nom_mois, count(*) AS nb_deces, round(avg(f.age_deces), 1) AS age_moyen
FROM fait_deces AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
GROUP BY t.mois, t.nom_mois ORDER BY t.mois""", "fait_deces", "dim_temps")

DEATHS_BY_MONTH_AGE_BAND_SQL = _sql("""
SELECT t.mois, t.nom_mois,
       CASE WHEN f.age_deces < 18 THEN '0-17 ans' WHEN f.age_deces < 65 THEN '18-64 ans'
            WHEN f.age_deces < 85 THEN '65-84 ans' ELSE '85+ ans' END AS tranche_age,
       count(*) AS nb_deces, round(avg(f.age_deces), 1) AS age_moyen
FROM fait_deces AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
GROUP BY 1, 2, 3 ORDER BY 1, 3""", "fait_deces", "dim_temps")

SATISFACTION_BY_FACILITY_SQL = _sql("""
SELECT e.nom, avg(s.score_global) AS satisfaction_moy, count(*) AS nb_evaluations
FROM fait_satisfaction AS s JOIN dim_etablissement AS e ON s.finess = e.finess
GROUP BY e.nom HAVING count(*) > 5 ORDER BY satisfaction_moy DESC NULLS LAST, e.nom NULLS FIRST""",
    "fait_satisfaction", "dim_etablissement")

SATISFACTION_BY_DEPARTMENT_SQL = _sql("""
SELECT e.libelle_departement, avg(s.score_global) AS score_global_moyen,
       avg(s.score_accueil) AS score_accueil_moyen, avg(s.score_pec_medical) AS score_medical_moyen,
       avg(s.taux_recommandation) AS taux_reco_moyen,
       CAST(sum(s.nb_repondants) AS BIGINT) AS total_repondants
FROM fait_satisfaction AS s JOIN dim_etablissement AS e ON s.finess = e.finess
WHERE e.libelle_departement IS NOT NULL GROUP BY e.libelle_departement
ORDER BY score_global_moyen DESC NULLS LAST, e.libelle_departement""",
    "fait_satisfaction", "dim_etablissement")

DEATHS_BY_DEPARTMENT_SQL = _sql("""
SELECT d.libelle_departement, count(*) AS nb_deces, avg(f.age_deces) AS age_moyen_deces,
       min(f.age_deces) AS age_min, max(f.age_deces) AS age_max
FROM fait_deces AS f
JOIN (SELECT num_departement, libelle_departement FROM (
        SELECT *, row_number() OVER (PARTITION BY num_departement ORDER BY num_departement,
               libelle_departement NULLS FIRST, libelle_region NULLS FIRST) AS r
        FROM departements) AS x WHERE r = 1) AS d
  ON substr(f.code_lieu_deces, 1, 2) = d.num_departement
WHERE f.annee = 2019 GROUP BY d.libelle_departement
ORDER BY nb_deces DESC, d.libelle_departement""", "fait_deces")

VISITS_BY_SEX_AGE_BAND_SQL = _sql(f"""
SELECT p.sexe, {_VISIT_BAND_SQL.replace('age', 'p.age')} AS tranche_age, count(*) AS nb_consultations
FROM fait_consultation AS f JOIN dim_patient AS p ON f.id_patient = p.id_patient
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2""", "fait_consultation", "dim_patient")

VISITS_PER_PATIENT_SQL = _sql(f"""
SELECT sexe, tranche_age, nb_patients, nb_consultations,
       round(nb_consultations / nb_patients, 1) AS consultations_par_patient
FROM (SELECT p.sexe, {_VISIT_BAND_SQL.replace('age', 'p.age')} AS tranche_age,
             count(DISTINCT f.id_patient) AS nb_patients, count(*) AS nb_consultations
      FROM fait_consultation AS f JOIN dim_patient AS p ON f.id_patient = p.id_patient
      GROUP BY 1, 2) AS g
ORDER BY sexe NULLS FIRST, tranche_age""", "fait_consultation", "dim_patient")

ACTIVITY_RATE_SQL = _sql(f"""
SELECT sexe, tranche_age, count(*) AS nb_inscrits, count(a.id_patient) AS nb_actifs,
       round(count(a.id_patient) * 100.0 / count(*), 2) AS taux_activite
FROM (SELECT id_patient, sexe, {_VISIT_BAND_SQL} AS tranche_age FROM dim_patient) AS p
LEFT JOIN (SELECT DISTINCT id_patient FROM fait_consultation) AS a USING (id_patient)
GROUP BY sexe, tranche_age ORDER BY sexe NULLS FIRST, tranche_age""",
    "fait_consultation", "dim_patient")

_MINUTES_SQL = ("CAST(trunc((epoch_us(heure_fin) - epoch_us(heure_debut)) / 60000000.0) "
                "AS BIGINT)")

HEADLINE_KPIS_SQL = _sql(f"""
SELECT count(*) AS total_consultations, count(DISTINCT id_patient) AS patients_uniques,
       avg({_MINUTES_SQL}) AS duree_moyenne_minutes
FROM fait_consultation""", "fait_consultation")

TOP_PATIENT_CITIES_SQL = """
SELECT Ville AS ville, count(*) AS nb_patients FROM patient GROUP BY Ville
ORDER BY nb_patients DESC, ville ASC NULLS FIRST LIMIT 10"""

ENRICH_VISITS_WITH_PATIENT_SQL = _sql("""
SELECT f.id_consultation, f.id_patient, f.date_consultation, f.code_diag, p.sexe, p.age, p.ville,
       p.code_postal
FROM fait_consultation AS f LEFT JOIN dim_patient AS p ON f.id_patient = p.id_patient""",
    "fait_consultation", "dim_patient")

MONTHLY_VISITS_PIVOT_SQL = _sql(
    "SELECT m.mois, " + ", ".join(
        f"CAST(coalesce(sum(CASE WHEN f.annee = {y} THEN 1 END), 0) AS BIGINT) AS \"{y}\""
        for y in range(2013, 2026))
    + """ FROM (SELECT CAST(range AS INTEGER) AS mois FROM range(1, 13)) AS m
LEFT JOIN fait_consultation AS f ON f.mois = m.mois GROUP BY m.mois ORDER BY m.mois""",
    "fait_consultation")

VISIT_DURATIONS_SQL = _sql(f"""
SELECT id_consultation, {_MINUTES_SQL} AS duree_minutes FROM fait_consultation""",
    "fait_consultation")

MONTHLY_VISIT_LABELS_SQL = _sql("""
SELECT lpad(CAST(annee AS VARCHAR), 4, '0') || '-' || lpad(CAST(mois AS VARCHAR), 2, '0') AS mois_label,
       count(*) AS nb_consultations, count(DISTINCT id_patient) AS patients_uniques
FROM fait_consultation GROUP BY 1 ORDER BY 1""", "fait_consultation")

DIAGNOSIS_CHAPTER_LABELS_SQL = _sql(
    "SELECT d.categorie, CASE " + " ".join(
        f"WHEN d.categorie = '{k}' THEN '{v}'" for k, v in CHAPTER_LABELS.items())
    + f" ELSE '{OTHER_CHAPTER}' END AS libelle_categorie, count(*) AS nb_consultations"
    + """ FROM fait_consultation AS f JOIN dim_diagnostic AS d ON f.code_diag = d.code_diag
GROUP BY d.categorie ORDER BY nb_consultations DESC, d.categorie NULLS FIRST""",
    "fait_consultation", "dim_diagnostic")

TOP_DIAGNOSIS_LABELS_SQL = _sql("""
SELECT diagnostic, nb_consultations,
       round(nb_consultations * 100.0 / sum(nb_consultations) OVER (), 2) AS pourcentage
FROM (SELECT d.libelle AS diagnostic, count(*) AS nb_consultations
      FROM fait_consultation AS f JOIN dim_diagnostic AS d ON f.code_diag = d.code_diag
      WHERE d.libelle IS NOT NULL GROUP BY d.libelle) AS g
ORDER BY nb_consultations DESC, diagnostic LIMIT 10""", "fait_consultation", "dim_diagnostic")

DIAGNOSIS_CATEGORY_SHARE_SQL = _sql("""
SELECT categorie, nb_consultations,
       round(nb_consultations * 100.0 / sum(nb_consultations) OVER (), 2) AS pourcentage
FROM (SELECT d.categorie, count(*) AS nb_consultations
      FROM fait_consultation AS f JOIN dim_diagnostic AS d ON f.code_diag = d.code_diag
      WHERE d.categorie IS NOT NULL GROUP BY d.categorie) AS g
ORDER BY nb_consultations DESC, categorie LIMIT 10""", "fait_consultation", "dim_diagnostic")

FACILITIES_BY_REGION_SQL = _sql("""
SELECT libelle_region AS region, abv_region, count(DISTINCT finess) AS nb_etablissements,
       count(DISTINCT ville) AS nb_villes
FROM dim_etablissement WHERE libelle_region IS NOT NULL GROUP BY 1, 2
ORDER BY nb_etablissements DESC, region, abv_region""", "dim_etablissement")

VISIT_SUMMARY_SQL = _sql("""
SELECT count(*) AS total_consultations, count(DISTINCT id_patient) AS patients_uniques,
       count(DISTINCT id_prof) AS professionnels_uniques, min(annee) AS annee_min,
       max(annee) AS annee_max
FROM fait_consultation""", "fait_consultation")

DEATH_SUMMARY_SQL = _sql("""
SELECT count(*) AS total_deces, avg(age_deces) AS age_moyen, min(age_deces) AS age_min,
       max(age_deces) AS age_max
FROM fait_deces""", "fait_deces")


def approx_distinct_patients_by_year(fait_consultation: DataFrame) -> DataFrame:
    """Exact visits and HyperLogLog estimate of distinct patients per year."""
    return (approx_distinct(fait_consultation, ["annee"], "id_patient", "patients_approx")
            .withColumnRenamed("n", "nb_consultations").orderBy("annee"))


def approx_stay_length_quantiles(stays: DataFrame) -> DataFrame:
    """Exact stays and approximate median, 90th and 99th percentile length per year."""
    out = approx_quantiles(stays, ["annee"], "duree_sejour_jours", [0.5, 0.9, 0.99],
                           ["p50", "p90", "p99"])
    return out.select("annee", F.col("n").alias("nb_hospitalisations"),
                      *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")]
                      ).orderBy("annee")


def approx_top_diagnoses(fait_consultation: DataFrame, support: float = 0.01) -> DataFrame:
    """Diagnosis codes holding at least ``support`` of coded visits, with counts."""
    return heavy_hitters(fait_consultation, "code_diag", support, "nb_consultations_approx")

READMISSIONS_WITHIN_30_DAYS_SQL = _sql("""
SELECT annee, count(*) AS nb_hospitalisations, count(*) FILTER (WHERE r) AS nb_readmissions,
       round(count(*) FILTER (WHERE r) * 100.0 / count(*), 2) AS taux_readmission
FROM (SELECT annee, coalesce(date_diff('day', date_sortie,
             lead(date_entree) OVER (PARTITION BY id_patient ORDER BY date_entree)) <= 30, false) AS r
      FROM fait_hospitalisation WHERE id_patient IS NOT NULL) AS s
GROUP BY annee ORDER BY annee""", "fait_hospitalisation")

VISITS_BY_WEEKDAY_SQL = _sql("""
SELECT t.numero_jour_semaine, t.jour_semaine, t.est_weekend, count(*) AS nb_consultations,
       count(DISTINCT f.id_patient) AS patients_uniques
FROM fait_consultation AS f JOIN dim_temps AS t ON f.id_temps = t.id_temps
GROUP BY 1, 2, 3 ORDER BY 1""", "fait_consultation", "dim_temps")

APPROX_TOP_DIAGNOSES_SQL = _sql("""
SELECT code_diag, CAST(n AS DOUBLE) AS nb_consultations_approx
FROM (SELECT code_diag, count(*) AS n, sum(count(*)) OVER () AS total
      FROM fait_consultation WHERE code_diag IS NOT NULL GROUP BY code_diag) AS c
WHERE n >= 0.01 * total ORDER BY n DESC, code_diag""", "fait_consultation")
