"""Cleaning layer: typed, validated, pseudonymised and deduplicated tables.

Each cleaner projects, filters and then deduplicates, in that order, so that
a key whose only valid copy carries a good value survives. Where copies of a
key differ, the smallest row by output columns (NULL first) is kept, which
makes the result independent of partitioning and arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.functions.columns import (calendar_age, decimal_or_null, digits_only,
                                        integer_or_null, parse_date, pattern_regex, sha256_hex,
                                        trim_spaces, truncated_int, upper_trim)
from carelake.functions.sqltext import (decimal_sql, integer_sql, iso_sql, mdy_sql,
                                        smallest_per_key_sql, trim_sql, upper_trim_sql)
from carelake.operators.relational import keep_smallest_per_key

LINEAGE = "ingestion_date"


def _with_lineage(df: DataFrame, cols: list[Column]) -> list[Column]:
    """Carries the landing date through when the input has one."""
    return cols + ([F.col(LINEAGE)] if LINEAGE in df.columns else [])


def patients_projection(patient: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaner's typed and pseudonymised columns, plus ``keep`` columns."""
    return patient.select(*_with_lineage(patient, [
        F.col("Id_patient").alias("id_patient"),
        sha256_hex("Nom").alias("nom_hash"),
        sha256_hex("Prenom").alias("prenom_hash"),
        F.col("Sexe").alias("sexe"),
        truncated_int("Age").alias("age"),
        parse_date("Date", "M/d/yyyy").alias("date_naissance"),
        upper_trim("Ville").alias("ville"),
        F.col("Code_postal").alias("code_postal"),
        upper_trim("Pays").alias("pays"),
        decimal_or_null("Poid").alias("poids_kg"),
        decimal_or_null("Taille").alias("taille_cm"),
        upper_trim("Groupe_sanguin").alias("groupe_sanguin"),
        sha256_hex("Tel").alias("telephone_hash"),
        sha256_hex("EMail").alias("email_hash"),
        sha256_hex("Num_Secu").alias("num_secu_hash"),
    ]), *[F.col(c) for c in keep])


def clean_patients(patient: DataFrame) -> DataFrame:
    """One pseudonymised, typed row per patient id; bad values never drop a row."""
    typed = patients_projection(patient)
    # Hashes are compared as bytes: the order is that of their text, at half the size.
    hashes = [c for c in typed.columns if c.endswith("_hash")]
    kept = keep_smallest_per_key(typed.withColumns({c: F.unhex(c) for c in hashes}), ["id_patient"])
    return kept.withColumns({c: F.lower(F.hex(c)) for c in hashes})


def consultations_projection(consultation: DataFrame, first_year: int = 2013,
                             last_year: int = 2025, keep: Sequence[str] = ()) -> DataFrame:
    """Visits with a real ``M/d/yyyy`` date within the year range, typed, plus
    ``keep`` columns; before deduplication."""
    # The year range is tested on the year's text, which the date shape puts
    # last, so the filter parses no date; only rows in range are parsed, and
    # those naming no real day (2/30/2019) are dropped by the NULL test.
    text_year = F.substring_index("Date", "/", -1).try_cast("int")
    in_range = consultation.where(F.col("Date").rlike(pattern_regex("M/d/yyyy"))
                                  & text_year.between(first_year, last_year))
    kept = (in_range.select("*", F.try_to_date("Date", "M/d/yyyy").alias("_d"))
            .where(F.col("_d").isNotNull()))
    return kept.select(*_with_lineage(kept, [
        F.col("Num_consultation").alias("id_consultation"),
        F.col("Id_patient").alias("id_patient"),
        F.col("Code_diag").alias("id_diagnostic"),
        F.col("Id_prof_sante").alias("id_professionnel"),
        F.col("Id_mut").alias("id_mutuelle"),
        F.col("_d").alias("date_consultation"),
        F.year("_d").alias("annee"),
        F.month("_d").alias("mois"),
        F.dayofmonth("_d").alias("jour"),
        F.col("Heure_debut").alias("heure_debut"),
        F.col("Heure_fin").alias("heure_fin"),
        trim_spaces("Motif").alias("motif"),
    ]), *[F.col(c) for c in keep])


def clean_consultations(consultation: DataFrame, first_year: int = 2013,
                        last_year: int = 2025, keep: Sequence[str] = ()) -> DataFrame:
    """Visits with a real ``M/d/yyyy`` date within the year range, once per id.

    ``keep`` columns of the source ride along after the cleaned columns.
    """
    typed = consultations_projection(consultation, first_year, last_year, keep)
    # Year, month and day follow from the date, so they are taken from the row that is kept.
    parts = {"annee": F.year, "mois": F.month, "jour": F.dayofmonth}
    kept = keep_smallest_per_key(typed.drop(*parts), ["id_consultation"])
    return kept.select(*[parts[c]("date_consultation").alias(c) if c in parts else c for c in typed.columns])


FACILITY_COLUMNS = ["finess_site", "siret_site", "siren_site", "raison_sociale",
                    "enseigne_commerciale", "numero_voie", "type_voie", "voie", "code_postal",
                    "commune", "cedex", "pays", "telephone", "email"]


def clean_facilities(etablissement: DataFrame) -> DataFrame:
    """Normalised facility directory, one row per (FINESS, SIRET) pair."""
    out = etablissement.select(*_with_lineage(etablissement, [
        trim_spaces("finess_site").alias("finess_site"),
        trim_spaces("siret_site").alias("siret_site"),
        trim_spaces("siren_site").alias("siren_site"),
        trim_spaces("raison_sociale_site").alias("raison_sociale"),
        trim_spaces("enseigne_commerciale_site").alias("enseigne_commerciale"),
        trim_spaces("numero_voie").alias("numero_voie"),
        upper_trim("type_voie").alias("type_voie"),
        upper_trim("voie").alias("voie"),
        trim_spaces("code_postal").alias("code_postal"),
        upper_trim("commune").alias("commune"),
        trim_spaces("cedex").alias("cedex"),
        upper_trim("pays").alias("pays"),
        digits_only("telephone").alias("telephone"),
        trim_spaces("email").alias("email"),
    ]))
    kept = out.where(F.col("finess_site").isNotNull() | F.col("siret_site").isNotNull())
    return keep_smallest_per_key(kept, ["finess_site", "siret_site"])


# Survey score columns and their cleaned names.
SCORE_COLUMNS = [("all", "score_global"), ("accueil", "score_accueil"),
                 ("PECinf", "score_pec_infirmier"), ("PECmed", "score_pec_medical"),
                 ("chambre", "score_chambre"), ("repas", "score_repas"),
                 ("sortie", "score_sortie")]


def satisfaction_typed(satisfaction: DataFrame, year: int = 2019) -> DataFrame:
    """Survey rows typed, before the score filter and deduplication."""
    return satisfaction.select(*_with_lineage(satisfaction, [
        trim_spaces("finess").alias("finess"),
        trim_spaces("finess_geo").alias("finess_geo"),
        trim_spaces("region").alias("region"),
        trim_spaces("rs_finess").alias("raison_sociale_finess"),
        trim_spaces("participation").alias("participation"),
        trim_spaces("depot").alias("depot"),
        *[decimal_or_null(f"score_{src}_rea_ajust").alias(dst) for src, dst in SCORE_COLUMNS],
        integer_or_null("nb_rep_score_all_rea_ajust").alias("nb_reponses_global"),
        integer_or_null("nb_reco_brut").alias("nb_recommandations"),
        decimal_or_null("taux_reco_brut").alias("taux_recommandation"),
        trim_spaces("classement").alias("classement"),
        trim_spaces("evolution").alias("evolution"),
        F.lit(year).alias("annee"),
    ]))


def clean_satisfaction(satisfaction: DataFrame, year: int = 2019) -> DataFrame:
    """Scored survey rows, one per facility FINESS."""
    typed = satisfaction_typed(satisfaction, year)
    return keep_smallest_per_key(typed.where(F.col("score_global").isNotNull()), ["finess"])


def deaths_typed(deces: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pseudonymised death records with parsed dates, before any filter,
    plus ``keep`` columns."""
    birth = parse_date("date_naissance", "yyyy-MM-dd")
    death = parse_date("date_deces", "yyyy-MM-dd")
    return deces.select(*_with_lineage(deces, [
        sha256_hex("nom").alias("nom_hash"),
        sha256_hex("prenom").alias("prenom_hash"),
        sha256_hex("numero_acte_deces").alias("acte_deces_hash"),
        F.col("sexe"),
        birth.alias("date_naissance"),
        death.alias("date_deces"),
        calendar_age(death, birth).alias("age_deces"),
        trim_spaces("code_lieu_naissance").alias("code_lieu_naissance"),
        upper_trim("lieu_naissance").alias("lieu_naissance"),
        upper_trim("pays_naissance").alias("pays_naissance"),
        trim_spaces("code_lieu_deces").alias("code_lieu_deces"),
        F.year(death).alias("annee_deces"),
        F.month(death).alias("mois_deces"),
    ]), *[F.col(c) for c in keep])


def clean_deaths(deces: DataFrame, year: int = 2019, min_age: int = 0,
                 max_age: int = 120) -> DataFrame:
    """Deaths of one year with a plausible age; identical records all kept.

    No shuffle: the whole cleaner is one narrow projection and filter.
    """
    typed = deaths_typed(deces)
    return typed.where((F.col("annee_deces") == year)
                       & F.col("age_deces").between(min_age, max_age))


def deaths_for_year(deces: DataFrame, year: int = 2019) -> DataFrame:
    """Raw death rows whose death date text begins with the year's digits."""
    return deces.where(F.col("date_deces").startswith(f"{year:04d}"))


def prune_death_years(deces: DataFrame, year: int = 2019) -> DataFrame:
    """Removes rows whose readable death date lies in another year; rows with
    NULL or unreadable dates survive."""
    death = parse_date(F.trim(F.col("date_deces")), "yyyy-MM-dd")
    other_year = F.coalesce(F.year(death) != F.lit(year), F.lit(False))
    return deces.where(~other_year)


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Removes leading and trailing spaces from every text column; other
    columns, the row count and repeated rows are unchanged."""
    return df.select(*[trim_spaces(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f.name) for f in df.schema.fields])


REFERENCE_TABLES = ("diagnostic", "professionnel_de_sante", "specialites", "mutuelle",
                    "admissions", "sejour_dates")


def clean_reference_tables(tables: Mapping[str, Callable[[], DataFrame]],
                           store: Callable[[str, DataFrame], int]) -> list[tuple[str, int, str]]:
    """Trims each table and stores it under its lower-case name.

    ``tables`` maps a name to a loader; ``store`` writes a table and returns
    the rows stored. A failing table is recorded as ERROR with 0 rows and
    does not stop the others. Returns (table_name, rows, status) records.
    """
    records = []
    for name, load in tables.items():
        lower = name.lower()
        try:
            rows = store(lower, trim_text_columns(load()))
            records.append((lower, int(rows), "SUCCESS"))
        except Exception:
            records.append((lower, 0, "ERROR"))
    return records


# Reference SQL (DuckDB, over the raw tables by name) stating what each
# cleaner returns; the tests compare the Spark jobs with it.


PATIENT_COLUMNS = ["id_patient", "nom_hash", "prenom_hash", "sexe", "age", "date_naissance",
                    "ville", "code_postal", "pays", "poids_kg", "taille_cm", "groupe_sanguin",
                    "telephone_hash", "email_hash", "num_secu_hash"]

def patients_projection_sql(extra: str = "") -> str:
    """The patient cleaner's projection in SQL, with ``extra`` select items."""
    return f"""
SELECT Id_patient AS id_patient, sha256(Nom) AS nom_hash, sha256(Prenom) AS prenom_hash,
       Sexe AS sexe, TRY_CAST(trunc({decimal_sql('Age')}) AS INTEGER) AS age,
       {mdy_sql('Date')} AS date_naissance, {upper_trim_sql('Ville')} AS ville,
       Code_postal AS code_postal, {upper_trim_sql('Pays')} AS pays,
       {decimal_sql('Poid')} AS poids_kg, {decimal_sql('Taille')} AS taille_cm,
       {upper_trim_sql('Groupe_sanguin')} AS groupe_sanguin, sha256(Tel) AS telephone_hash,
       sha256(EMail) AS email_hash, sha256(Num_Secu) AS num_secu_hash{extra}
FROM patient"""


CLEAN_PATIENTS_SQL = smallest_per_key_sql(patients_projection_sql(), ["id_patient"],
                                          PATIENT_COLUMNS)

CONSULTATION_COLUMNS = ["id_consultation", "id_patient", "id_diagnostic", "id_professionnel",
                         "id_mutuelle", "date_consultation", "annee", "mois", "jour",
                         "heure_debut", "heure_fin", "motif"]

CLEAN_CONSULTATIONS_SQL = smallest_per_key_sql(f"""
SELECT Num_consultation AS id_consultation, Id_patient AS id_patient,
       Code_diag AS id_diagnostic, Id_prof_sante AS id_professionnel, Id_mut AS id_mutuelle,
       d AS date_consultation, CAST(year(d) AS INTEGER) AS annee,
       CAST(month(d) AS INTEGER) AS mois, CAST(day(d) AS INTEGER) AS jour,
       Heure_debut AS heure_debut, Heure_fin AS heure_fin, {trim_sql('Motif')} AS motif
FROM (SELECT *, {mdy_sql('Date')} AS d FROM consultation) AS c
WHERE year(d) BETWEEN 2013 AND 2025""", ["id_consultation"], CONSULTATION_COLUMNS)

CLEAN_FACILITIES_SQL = smallest_per_key_sql(f"""
SELECT * FROM (
SELECT {trim_sql('finess_site')} AS finess_site, {trim_sql('siret_site')} AS siret_site,
       {trim_sql('siren_site')} AS siren_site, {trim_sql('raison_sociale_site')} AS raison_sociale,
       {trim_sql('enseigne_commerciale_site')} AS enseigne_commerciale,
       {trim_sql('numero_voie')} AS numero_voie, {upper_trim_sql('type_voie')} AS type_voie,
       {upper_trim_sql('voie')} AS voie, {trim_sql('code_postal')} AS code_postal,
       {upper_trim_sql('commune')} AS commune, {trim_sql('cedex')} AS cedex,
       {upper_trim_sql('pays')} AS pays, regexp_replace(telephone, '[^0-9]', '', 'g') AS telephone,
       {trim_sql('email')} AS email
FROM etablissement) AS e WHERE finess_site IS NOT NULL OR siret_site IS NOT NULL""",
    ["finess_site", "siret_site"], FACILITY_COLUMNS)

SATISFACTION_COLUMNS = ["finess", "finess_geo", "region", "raison_sociale_finess",
                         "participation", "depot"] + [d for _, d in SCORE_COLUMNS] + [
    "nb_reponses_global", "nb_recommandations", "taux_recommandation", "classement",
    "evolution", "annee"]

SATISFACTION_TYPED_SQL = f"""
SELECT {trim_sql('finess')} AS finess, {trim_sql('finess_geo')} AS finess_geo,
       {trim_sql('region')} AS region, {trim_sql('rs_finess')} AS raison_sociale_finess,
       {trim_sql('participation')} AS participation, {trim_sql('depot')} AS depot,
       {', '.join(f"{decimal_sql(f'score_{s}_rea_ajust')} AS {d}" for s, d in SCORE_COLUMNS)},
       {integer_sql('nb_rep_score_all_rea_ajust')} AS nb_reponses_global,
       {integer_sql('nb_reco_brut')} AS nb_recommandations,
       {decimal_sql('taux_reco_brut')} AS taux_recommandation,
       {trim_sql('classement')} AS classement, {trim_sql('evolution')} AS evolution,
       2019 AS annee
FROM satisfaction"""

CLEAN_SATISFACTION_SQL = smallest_per_key_sql(
    f"SELECT * FROM ({SATISFACTION_TYPED_SQL}) AS s WHERE score_global IS NOT NULL",
    ["finess"], SATISFACTION_COLUMNS)

CLEAN_DEATHS_SQL = f"""
SELECT * FROM (
SELECT sha256(nom) AS nom_hash, sha256(prenom) AS prenom_hash,
       sha256(numero_acte_deces) AS acte_deces_hash, sexe, b AS date_naissance,
       d AS date_deces, CAST(year(d) - year(b) AS INTEGER) AS age_deces,
       {trim_sql('code_lieu_naissance')} AS code_lieu_naissance,
       {upper_trim_sql('lieu_naissance')} AS lieu_naissance,
       {upper_trim_sql('pays_naissance')} AS pays_naissance,
       {trim_sql('code_lieu_deces')} AS code_lieu_deces,
       CAST(year(d) AS INTEGER) AS annee_deces, CAST(month(d) AS INTEGER) AS mois_deces
FROM (SELECT *, {iso_sql('date_naissance')} AS b, {iso_sql('date_deces')} AS d FROM deces) AS r
) AS x WHERE annee_deces = 2019 AND age_deces BETWEEN 0 AND 120"""

DEATHS_FOR_YEAR_SQL = "SELECT * FROM deces WHERE starts_with(date_deces, '2019')"

PRUNE_DEATH_REGISTER_YEARS_SQL = f"""
SELECT * FROM deces
WHERE NOT coalesce(year({iso_sql("trim(date_deces, ' ')")}) <> 2019, false)"""
