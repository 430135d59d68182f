"""Reports that follow activity over time: practitioners' work, patients who
come back, beds in use, mortality, and a cube of visits for dashboards.

Each takes gold tables as DataFrames. Facts are aggregated before they meet a
dimension, and windows run over aggregated rows only: days, years or distinct
visit counts, never over visits.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import band, prefix
from carelake.operators.relational import keep_smallest_per_key
from carelake.plans.analytics import VISIT_AGE_BOUNDS, VISIT_AGE_LABELS

CUBE_AXES = ("annee", "specialite", "sexe", "tranche_age", "categorie")


def practitioner_activity_by_specialty(fait_consultation: DataFrame,
                                       dim_professionnel: DataFrame) -> DataFrame:
    """Visits, patients and active days per practitioner and year, with the
    practitioner's rank by visits within the specialty.

    Equal counts share a rank. Ranks come from the number of practitioners per
    visit count, so a specialty that most practitioners belong to is not
    sorted in one task.
    """
    work = (fait_consultation.where(F.col("id_prof").isNotNull()).groupBy("id_prof", "annee")
            .agg(F.count(F.lit(1)).alias("nb_consultations"),
                 F.count_distinct("id_patient").alias("patients_uniques"),
                 F.count_distinct("date_consultation").alias("jours_actifs"))
            .join(dim_professionnel.select("id_prof", "nom_specialite"), "id_prof"))
    busier = (Window.partitionBy("annee", "nom_specialite").orderBy(F.desc("nb_consultations"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (work.groupBy("annee", "nom_specialite", "nb_consultations")
             .agg(F.count(F.lit(1)).alias("_same"))
             .select(F.col("annee").alias("_annee"), F.col("nom_specialite").alias("_specialite"),
                     F.col("nb_consultations").alias("_nb"),
                     (F.coalesce(F.sum("_same").over(busier), F.lit(0)) + 1).cast("int").alias("rang")))
    return (work.join(ranks, (F.col("annee") == F.col("_annee")) & (F.col("nb_consultations") == F.col("_nb"))
                      & F.col("nom_specialite").eqNullSafe(F.col("_specialite")))
            .select("id_prof", "annee", "nom_specialite", "nb_consultations", "patients_uniques",
                    "jours_actifs", "rang"))


def patient_follow_up_by_first_year(fait_consultation: DataFrame) -> DataFrame:
    """Of the patients first seen in a year, how many are seen in each year
    from then to the latest one, with years in which none came back."""
    years = (fait_consultation.where(F.col("id_patient").isNotNull()).groupBy("id_patient")
             .agg(F.collect_set("annee").alias("annees")))
    seen = (years.select(F.array_min("annees").alias("annee_premiere"), F.explode("annees").alias("annee"))
            .groupBy("annee_premiere", "annee").agg(F.count(F.lit(1)).alias("nb_suivis")))
    # one row per pair of years is left by now
    latest = F.max("annee").over(Window.partitionBy())
    groups = (seen.withColumn("_latest", latest).where("annee = annee_premiere")
              .select("annee_premiere", F.explode(F.sequence("annee_premiere", "_latest")).alias("annee"),
                      F.col("nb_suivis").alias("nb_patients")))
    return (groups.join(seen, ["annee_premiere", "annee"], "left").fillna(0, ["nb_suivis"])
            .select("annee_premiere", "annee", "nb_patients", "nb_suivis",
                    (F.col("nb_suivis") * 100 / F.col("nb_patients")).alias("taux_suivi")))


def daily_hospital_census(stays: DataFrame) -> DataFrame:
    """Patients in hospital, admissions and discharges on each calendar day
    from the first admission to the last discharge. The days of admission and
    discharge both count; stays without a patient do not."""
    moves = (stays.where(F.col("id_patient").isNotNull())
             .select(F.explode(F.array(
                 F.struct(F.col("date_entree").alias("jour"), F.lit(1).alias("entree"), F.lit(0).alias("sortie")),
                 F.struct(F.col("date_sortie").alias("jour"), F.lit(0).alias("entree"), F.lit(1).alias("sortie"))))
                     .alias("m"))
             .groupBy("m.jour").agg(F.sum("m.entree").alias("entrees"), F.sum("m.sortie").alias("sorties")))
    days = moves.agg(F.min("jour").alias("a"), F.max("jour").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("jour"))
    until = Window.orderBy("jour").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(moves, "jour", "left").fillna(0, ["entrees", "sorties"])
            .select("jour", (F.sum(F.col("entrees") - F.col("sorties")).over(until) + F.col("sorties"))
                    .alias("presents"), "entrees", "sorties"))


def excess_deaths_by_region(deaths: DataFrame, departements: DataFrame,
                            baseline: tuple[int, int] = (2015, 2019),
                            observed: tuple[int, int] = (2020, 2023)) -> DataFrame:
    """Deaths per region and month of the ``observed`` years against the mean
    of the same month in the ``baseline`` years (both inclusive).

    ``deaths`` are typed death records of any age. The region follows from the
    place of death; places without a department form a region of their own,
    NULL. Every region has all months, also those without deaths.
    """
    place = F.col("code_lieu_deces")
    counts = (deaths.where(F.col("annee_deces").between(*baseline) | F.col("annee_deces").between(*observed))
              .groupBy(F.when(place.startswith("97"), prefix(place, 3)).otherwise(prefix(place, 2)).alias("_dep"),
                       F.col("annee_deces").alias("annee"), F.col("mois_deces").alias("mois"))
              .agg(F.count(F.lit(1)).alias("n")))
    regions = keep_smallest_per_key(departements, ["num_departement"]).select("num_departement", "libelle_region")
    by_region = (counts.join(regions, F.col("_dep") == F.col("num_departement"), "left")
                 .groupBy(F.col("libelle_region").alias("_region"), F.col("mois").alias("_mois"), "annee")
                 .agg(F.sum("n").alias("n")))
    usual = (by_region.where(F.col("annee").between(*baseline)).groupBy("_region", "_mois")
             .agg(F.sum("n").alias("_usual")))
    months = (regions.agg(F.collect_set("libelle_region").alias("r"))
              .select(F.explode(F.array_append("r", F.lit(None))).alias("libelle_region"))
              .select("*", F.explode(F.sequence(*map(F.lit, observed))).alias("annee"))
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mois")))

    def with_counts(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        same = F.col("libelle_region").eqNullSafe(F.col("_region")) & (F.col("mois") == F.col("_mois"))
        for key in keys:
            same = same & (F.col(key) == F.col(f"_{key}"))
        return left.join(right, same, "left").drop("_region", "_mois", *[f"_{key}" for key in keys])

    found = with_counts(with_counts(months, by_region.withColumnRenamed("annee", "_annee"), "annee"), usual)
    deaths_now, expected = F.coalesce("n", F.lit(0)), F.coalesce("_usual", F.lit(0)) / (baseline[1] - baseline[0] + 1)
    return (found.select("libelle_region", "annee", "mois", deaths_now.alias("nb_deces"), expected.alias("nb_attendus"))
            .withColumn("surmortalite", F.when(F.col("nb_attendus") > 0, (F.col("nb_deces") - F.col("nb_attendus"))
                                               * 100 / F.col("nb_attendus"))))


def activity_cube(fait_consultation: DataFrame, dim_patient: DataFrame, dim_diagnostic: DataFrame,
                  dim_professionnel: DataFrame) -> DataFrame:
    """Visits and distinct patients for every combination of year, specialty,
    sex, age band and diagnosis category. ``axes`` names the axes of a row,
    since NULL is also a value: that of visits without a match.

    Sex and age belong to the patient, so patients are told apart only for the
    other three axes; groups by sex and age then add up.
    """
    visits = (fait_consultation.groupBy("annee", "id_prof", "id_patient", "code_diag")
              .agg(F.count(F.lit(1)).alias("n")))
    patients = dim_patient.select(F.col("id_patient").alias("_patient"), "sexe",
                                  band("age", VISIT_AGE_BOUNDS, VISIT_AGE_LABELS).alias("tranche_age"))
    diagnoses = dim_diagnostic.select(F.col("code_diag").alias("_code"), "categorie")
    staff = dim_professionnel.select(F.col("id_prof").alias("_prof"), F.col("nom_specialite").alias("specialite"))
    placed = (visits.join(diagnoses, F.col("code_diag") == F.col("_code"), "left")
              .join(staff, F.col("id_prof") == F.col("_prof"), "left")
              .groupBy("annee", "specialite", "categorie", "id_patient").agg(F.sum("n").alias("n"))
              .repartition("id_patient"))

    def subsets(names: list[str]) -> Column:
        """One struct per subset of ``names``: its axes as bits, and their values."""
        return F.explode(F.array(*[F.struct(
            F.lit(sum(1 << CUBE_AXES.index(c) for c in kept)).alias("kept"),
            *[(F.col(c) if c in kept else F.lit(None).cast(types[c])).alias(c) for c in names])
            for size in range(len(names) + 1) for kept in combinations(names, size)]))

    types = {"annee": "int"} | dict.fromkeys(("specialite", "categorie", "sexe", "tranche_age"), "string")
    # Rows of a patient are in one partition already, so these are not shuffled.
    per_patient = (placed.select("id_patient", "n", subsets(["annee", "specialite", "categorie"]).alias("a"))
                   .groupBy("id_patient", "a").agg(F.sum("n").alias("n")))
    groups = (per_patient.join(patients, F.col("id_patient") == F.col("_patient"), "left")
              .groupBy("a", "sexe", "tranche_age").agg(F.sum("n").alias("n"), F.count("id_patient").alias("patients")))
    every = groups.select("a", "n", "patients", subsets(["sexe", "tranche_age"]).alias("b"))
    kept = F.col("a.kept") + F.col("b.kept")
    axes = F.concat_ws(",", *[F.when(F.getbit(kept, F.lit(place)) == 1, F.lit(axis)) for place, axis in enumerate(CUBE_AXES)])
    return (every.select(axes.alias("axes"), "a.annee", "a.specialite", "b.sexe", "b.tranche_age", "a.categorie", "n", "patients")
            .groupBy("axes", *CUBE_AXES)
            .agg(F.sum("n").alias("nb_consultations"), F.sum("patients").alias("patients_uniques")))


def activity_rates_by_axis(fait_consultation: DataFrame, stays: DataFrame, dim_patient: DataFrame,
                           first: dt.date = dt.date(2019, 1, 1),
                           last: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Registered patients with a visit or a hospital stay in a period, per
    100 registered patients: visits by diagnosis and practitioner, stays
    overall and by diagnosis, sex and age band (both days inclusive)."""
    registered = dim_patient.select("id_patient", "sexe",
                                    band("age", VISIT_AGE_BOUNDS, VISIT_AGE_LABELS).alias("tranche_age"))
    everyone = registered.agg(F.count(F.lit(1)).alias("population"))

    def by_axis(df: DataFrame, *axes: tuple[str, str]) -> DataFrame:
        return df.select("id_patient", F.explode(F.array(*[
            F.struct(F.lit(axis).alias("axe"), F.col(value).cast("string").alias("valeur"))
            for axis, value in axes])).alias("a")).select("id_patient", "a.*")

    def patients(events: DataFrame) -> DataFrame:
        return events.groupBy("axe", "valeur").agg(F.count_distinct("id_patient").alias("nb_patients"))

    groups = (("sexe", "sexe"), ("tranche_age", "tranche_age"))
    visits = (fait_consultation.where(F.col("date_consultation").between(first, last))
              .select("id_patient", "code_diag", "id_prof").distinct()
              .join(registered.select("id_patient"), "id_patient", "left_semi"))
    admitted = (stays.where(F.col("date_entree").between(first, last)).select("id_patient", "code_diag")
                .join(registered, "id_patient"))
    coded = (patients(by_axis(visits, ("diagnostic", "code_diag"), ("professionnel", "id_prof"))
                      .where("valeur is not null")).withColumn("evenement", F.lit("consultation"))
             .unionByName(patients(by_axis(admitted, ("diagnostic", "code_diag")).where("valeur is not null"))
                          .withColumn("evenement", F.lit("hospitalisation")))
             .withColumn("population", everyone.scalar()))
    overall = everyone.select(F.lit("global").alias("axe"), F.lit(None).cast("string").alias("valeur"), "population",
                              admitted.agg(F.count_distinct("id_patient")).scalar().alias("nb_patients"))
    grouped = by_axis(registered, *groups).groupBy("axe", "valeur").agg(F.count(F.lit(1)).alias("population"))
    stayed = patients(by_axis(admitted, *groups)).select(
        F.col("axe").alias("_axe"), F.col("valeur").alias("_valeur"), "nb_patients")
    grouped = (grouped.join(stayed, (F.col("axe") == F.col("_axe")) & F.col("valeur").eqNullSafe(F.col("_valeur")), "left")
               .drop("_axe", "_valeur").fillna(0, ["nb_patients"]))
    return (coded.unionByName(overall.unionByName(grouped).withColumn("evenement", F.lit("hospitalisation")))
            .select("evenement", "axe", "valeur", "nb_patients", "population",
                    F.when(F.col("population") > 0, F.col("nb_patients") * 100 / F.col("population")).alias("taux")))


def diagnoses_occurring_together(fait_consultation: DataFrame, k: int) -> DataFrame:
    """Pairs of diagnoses that at least ``k`` patients have both of, with their
    lift: how many times more patients than if the two were independent.

    Visits are first reduced to the distinct codes of each patient, of which
    there are at most as many as the code list has, and codes that fewer than
    ``k`` patients have are left out before codes are paired.
    """
    had = fait_consultation.where("id_patient IS NOT NULL AND code_diag IS NOT NULL").select(
        "id_patient", "code_diag").distinct()
    patients = had.groupBy("code_diag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    common = had.join(patients.select("code_diag"), "code_diag", "left_semi")
    pairs = (common.withColumnRenamed("code_diag", "code_a")
             .join(common.withColumnRenamed("code_diag", "code_b"), "id_patient").where("code_a < code_b")
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("nb_patients")).where(F.col("nb_patients") >= k))
    everyone = had.agg(F.count_distinct("id_patient").alias("_all"))
    for side in "ab":
        pairs = pairs.join(patients.select(F.col("code_diag").alias(f"code_{side}"), F.col("n").alias(f"patients_{side}")),
                           f"code_{side}")
    # a table of one row
    return pairs.join(F.broadcast(everyone)).select(
        "code_a", "code_b", "nb_patients", "patients_a", "patients_b",
        (F.col("nb_patients") * F.col("_all") / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"))


# Reference SQL (DuckDB) over a table ``fait_consultation``, for at least five patients.

DIAGNOSES_OCCURRING_TOGETHER_SQL = """
WITH had AS (SELECT DISTINCT id_patient, code_diag FROM fait_consultation
             WHERE id_patient IS NOT NULL AND code_diag IS NOT NULL),
     n AS (SELECT code_diag, count(*) AS patients FROM had GROUP BY code_diag)
SELECT a.code_diag AS code_a, b.code_diag AS code_b, count(*) AS nb_patients, any_value(na.patients) AS patients_a,
       any_value(nb.patients) AS patients_b,
       count(*) * (SELECT count(DISTINCT id_patient) FROM had)
           / (CAST(any_value(na.patients) AS DOUBLE) * any_value(nb.patients)) AS lift
FROM had AS a JOIN had AS b ON a.id_patient = b.id_patient AND a.code_diag < b.code_diag
JOIN n AS na ON na.code_diag = a.code_diag JOIN n AS nb ON nb.code_diag = b.code_diag
GROUP BY a.code_diag, b.code_diag HAVING count(*) >= 5"""
