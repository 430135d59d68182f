"""Pseudonymisation and release of patient data.

Salted hashes replace the plain hashes of the cleaned layer when data leaves
the warehouse; the release dimension keeps only coarse attributes, and the
k-anonymity steps coarsen or withhold rows until every combination of
quasi-identifiers is shared by at least k patients. Group sizes are computed
with aggregations; the per-group counts that are joined back are bounded by
the number of attribute combinations, not by the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import (band, first_matching_date, person_token, prefix,
                                        salted_sha256, upper_trim)
from carelake.operators.relational import keep_smallest_per_key, smallest_lookup
from carelake.functions.sqltext import iso_sql, mdy_sql, smallest_per_key_sql, with_views
from carelake.plans import silver

RAW_IDENTIFIERS = ("Nom", "Prenom", "Tel", "EMail", "Num_Secu")


def kept_patient_rows(patient: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The rows the patient cleaner keeps, each with raw source columns
    ``carry`` of the kept source row under ``raw_<name>``.

    Copies of an id are ordered by the cleaner's own columns first, so the
    same copy survives as in the cleaned table; the raw columns ride along
    after them and only break exact ties.
    """
    raw = patient.select("*", *[F.col(c).alias(f"raw_{c}") for c in carry])
    projected = silver.patients_projection(raw, keep=[f"raw_{c}" for c in carry])
    order = [c for c in projected.columns if not c.startswith("raw_")]
    return keep_smallest_per_key(projected, ["id_patient"], order)


def salted_pseudonyms(patient: DataFrame, salt: str) -> DataFrame:
    """Per patient (the row the cleaner keeps), salted hashes of the raw
    identifiers: SHA-256 of value, '_' and the salt; NULL stays NULL."""
    kept = kept_patient_rows(patient, RAW_IDENTIFIERS)
    return kept.select(
        "id_patient",
        salted_sha256("raw_Nom", salt).alias("nom_hash"),
        salted_sha256("raw_Prenom", salt).alias("prenom_hash"),
        salted_sha256("raw_Tel", salt).alias("telephone_hash"),
        salted_sha256("raw_EMail", salt).alias("email_hash"),
        salted_sha256("raw_Num_Secu", salt).alias("num_secu_hash"))


def parse_birth_dates(patient: DataFrame,
                      formats: Sequence[str] = ("M/d/yyyy", "yyyy-MM-dd")) -> DataFrame:
    """Birth date of each kept patient row read with the first format that fits."""
    kept = kept_patient_rows(patient, ["Date"])
    date, used = first_matching_date("raw_Date", formats)
    return kept.select("id_patient", date.alias("date_naissance"), used.alias("format_utilise"))


AGE_GROUP_BOUNDS = [18, 30, 50, 65]
AGE_GROUP_LABELS = ["0-17", "18-29", "30-49", "50-64", "65+"]


def release_patient_dimension(dim_patient: DataFrame, clean_consultations: DataFrame,
                              salt: str) -> DataFrame:
    """Generalised patient dimension: salted id hash, age group, sex,
    department of residence and insured flag; no direct identifier."""
    insured = (clean_consultations.where(F.col("id_mutuelle").isNotNull()
                                         & F.col("id_patient").isNotNull())
               .select("id_patient").distinct().withColumn("_insured", F.lit(True)))
    joined = dim_patient.select("id_patient", "age", "sexe", "code_postal").join(
        insured, "id_patient", "left")
    return joined.select(
        salted_sha256(F.col("id_patient").cast("string"), salt).alias("id_patient_hash"),
        band("age", AGE_GROUP_BOUNDS, AGE_GROUP_LABELS).alias("age_groupe"),
        "sexe",
        prefix("code_postal", 2).alias("departement_residence"),
        F.when(F.col("_insured"), F.lit("adherent")).otherwise(F.lit("non adherent"))
        .alias("statut_mutuelle"))


QUASI_IDENTIFIERS = ("age_groupe", "sexe", "departement_residence")


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))


def _null_safe_join(df: DataFrame, sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = sizes.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_size")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"_g_{k}" for k in keys])


def suppress_small_groups(release: DataFrame, k: int,
                          quasi_ids: Sequence[str] = QUASI_IDENTIFIERS) -> DataFrame:
    """Release rows whose quasi-identifier combination (NULL equal to NULL)
    has at least k rows; the others are withheld."""
    if k < 1:
        raise ValueError("k must be at least 1")
    sized = _null_safe_join(release, _group_sizes(release, quasi_ids), quasi_ids)
    return sized.where(F.col("_size") >= k).drop("_size")


def withheld_rows(release: DataFrame, k: int,
                  quasi_ids: Sequence[str] = QUASI_IDENTIFIERS) -> int:
    sizes = _group_sizes(release, quasi_ids)
    return int(sizes.where(F.col("_size") < k).agg(F.coalesce(F.sum("_size"), F.lit(0)))
               .first()[0])


def _levels() -> list[tuple[Column, Column, Column]]:
    young = F.col("age_groupe").isin("0-17", "18-29", "30-49")
    merged_age = F.when(F.col("age_groupe").isNull(), F.lit(None).cast("string")) \
        .when(young, F.lit("0-49")).otherwise(F.lit("50+"))
    return [
        (F.col("age_groupe"), F.col("sexe"), F.col("departement_residence")),
        (F.col("age_groupe"), F.col("sexe"), F.col("_region")),
        (merged_age, F.col("sexe"), F.col("_region")),
        (merged_age, F.lit(None).cast("string"), F.col("_region")),
    ]


def generalize_until_k_anonymous(release: DataFrame, departements: DataFrame,
                                 k: int) -> DataFrame:
    """Lowest generalisation level at which every (age group, sex, location)
    group holds at least k rows; at the top level, rows of groups still
    smaller than k are withheld."""
    # A department number listed twice takes the region of its smallest row.
    regions = smallest_lookup(departements.select(
        F.col("num_departement").alias("_num"), "libelle_departement", "libelle_region",
        "abv_region"), "_num", ["libelle_departement", "libelle_region", "abv_region"]).select(
        "_num", "libelle_region")
    base = release.join(F.broadcast(regions.withColumnRenamed("libelle_region", "_region")),
                        F.col("departement_residence") == F.col("_num"), "left").drop("_num")
    levels = _levels()
    keyed = [base.select(F.lit(i).alias("niveau"), a.alias("a"), s.alias("s"), l.alias("l"))
             for i, (a, s, l) in enumerate(levels)]
    stacked = keyed[0]
    for other in keyed[1:]:
        stacked = stacked.unionByName(other)
    smallest = (stacked.groupBy("niveau", "a", "s", "l").count()
                .groupBy("niveau").agg(F.min("count").alias("m")).collect())
    ok = sorted(r["niveau"] for r in smallest if r["m"] >= k)
    level = ok[0] if ok else len(levels) - 1
    a, s, l = levels[level]
    out = base.select("id_patient_hash", a.alias("age_groupe"), s.alias("sexe"),
                      l.alias("localisation"), "statut_mutuelle", F.lit(level).alias("niveau"))
    if not ok:
        out = suppress_small_groups(out, k, ("age_groupe", "sexe", "localisation"))
    return out


def link_deaths_to_patients(patient: DataFrame, deces: DataFrame, salt: str,
                            death_year: int = 2019) -> DataFrame:
    """Pairs of kept patient rows and kept 2019 death rows with equal salted
    person tokens (surname, first name, birth date)."""
    kept = kept_patient_rows(patient, ["Nom", "Prenom"])
    patients = kept.select(
        "id_patient", person_token([upper_trim("raw_Nom"), upper_trim("raw_Prenom"),
                                    F.date_format("date_naissance", "yyyy-MM-dd")], salt)
        .alias("person_token")).where(F.col("person_token").isNotNull())
    raw = deces.select("*", F.col("nom").alias("raw_nom"), F.col("prenom").alias("raw_prenom"))
    deaths = silver.deaths_typed(raw, keep=["raw_nom", "raw_prenom"]).where(
        (F.col("annee_deces") == death_year) & F.col("age_deces").between(0, 120))
    tokens = deaths.select(
        person_token([upper_trim("raw_nom"), upper_trim("raw_prenom"),
                      F.date_format("date_naissance", "yyyy-MM-dd")], salt).alias("person_token"),
        "date_deces", "age_deces").where(F.col("person_token").isNotNull())
    return patients.join(tokens, "person_token", "inner").select(
        "id_patient", "person_token", "date_deces", "age_deces")


# Reference SQL (DuckDB, over the raw tables by name).

PARSE_BIRTH_DATES_MIXED_FORMATS_SQL = with_views(f"""
SELECT id_patient, coalesce({mdy_sql('raw_Date')}, {iso_sql('raw_Date')}) AS date_naissance,
       CASE WHEN {mdy_sql('raw_Date')} IS NOT NULL THEN 'M/d/yyyy'
            WHEN {iso_sql('raw_Date')} IS NOT NULL THEN 'yyyy-MM-dd' END AS format_utilise
FROM kept""", kept=smallest_per_key_sql(
    silver.patients_projection_sql(", Date AS raw_Date"), ["id_patient"],
    silver.PATIENT_COLUMNS + ["raw_Date"]))
