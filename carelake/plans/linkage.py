"""Links records of the same person although a name is misspelt, without
comparing clear names.

Each name is broken into pairs of neighbouring letters, and each pair sets one
position of a code by a salted hash. Similar names share most positions, so codes
can be compared where names must not be read. Only records with the same birth
date and at least one equal name are compared, found by salted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import person_token, upper_trim
from carelake.plans import privacy, silver

#: Positions of a code. A pair of letters seldom shares one with another pair.
POSITIONS = 4096
#: Least share of common positions of two linked codes (Dice coefficient). Two
#: swapped letters in a name of four letters leave 0.7 beside an equal first name.
LEAST_SIMILARITY = 0.65


def _positions(name: str, salt: str) -> Column:
    padded = F.concat(F.lit("_"), F.col(name), F.lit("_"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))
    return F.transform(pairs, lambda pair: F.conv(F.substring(F.sha2(
        F.concat_ws("_", F.lit(name), pair, F.lit(salt)), 256), 1, 8), 16, 10).cast("long") % POSITIONS)


def name_codes(people: DataFrame, salt: str) -> DataFrame:
    """Replaces ``nom``, ``prenom`` and ``date_naissance`` by their code and two
    keys: birth date with surname, and with first name. People without one of
    the three are left out, as they are never linked."""
    clean = people.withColumns({name: F.nullif(upper_trim(name), F.lit("")) for name in ("nom", "prenom")}).dropna(
        subset=["nom", "prenom", "date_naissance"])
    day = F.date_format("date_naissance", "yyyy-MM-dd")
    code = F.array_distinct(F.concat(_positions("nom", salt), _positions("prenom", salt)))
    return clean.select(*[c for c in people.columns if c not in ("nom", "prenom", "date_naissance")], code.alias("code"),
                        *[person_token([F.lit(name), F.col(name), day], salt).alias(f"key_{name}") for name in ("nom", "prenom")])


def linked(people: DataFrame, records: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of coded people and records whose codes are similar enough.

    An equal surname is looked up first; pairs with an equal first name count
    only if their surnames differ, so no pair comes twice.
    """
    records = records.withColumnsRenamed({"code": "_code", "key_nom": "_key_nom", "key_prenom": "_key_prenom"})
    by_surname = people.join(records, F.col("key_nom") == F.col("_key_nom"))
    by_first_name = people.join(records, (F.col("key_prenom") == F.col("_key_prenom")) & (F.col("key_nom") != F.col("_key_nom")))
    common = F.size(F.array_intersect("code", "_code"))
    return (by_surname.unionByName(by_first_name)
            .withColumn("similarite", 2 * common / (F.size("code") + F.size("_code")))
            .where(F.col("similarite") >= least)
            .drop("code", "key_nom", "key_prenom", "_code", "_key_nom", "_key_prenom"))


def registered_people(patient: DataFrame) -> DataFrame:
    """Names and birth date of each patient row that cleaning keeps."""
    return privacy.kept_patient_rows(patient, ["Nom", "Prenom"]).select(
        "id_patient", F.col("raw_Nom").alias("nom"), F.col("raw_Prenom").alias("prenom"), "date_naissance")


def registered_deaths(deces: DataFrame, year: int = 2019) -> DataFrame:
    """Names and birth date of each death record that cleaning keeps."""
    raw = deces.select("*", F.col("nom").alias("_nom"), F.col("prenom").alias("_prenom"))
    return silver.deaths_typed(raw, keep=["_nom", "_prenom"]).where(
        (F.col("annee_deces") == year) & F.col("age_deces").between(0, 120)).select(
        F.col("_nom").alias("nom"), F.col("_prenom").alias("prenom"), "date_naissance")


def link_quality(links: DataFrame, known: DataFrame) -> DataFrame:
    """How well links agree with ``known`` ones (``id_patient``, ``id_source``):
    the share of known links found, and of links with a source that are known."""
    sourced = links.where("id_source IS NOT NULL").select("id_patient", "id_source").distinct()
    right = sourced.join(known, ["id_patient", "id_source"], "left_semi")
    count = F.count(F.lit(1))
    return (known.agg(count.alias("known")).join(sourced.agg(count.alias("links"))).join(right.agg(count.alias("right")))
            .select("known", "links", "right", F.try_divide("right", "known").alias("share_found"),
                    F.try_divide("right", "links").alias("share_right")))
