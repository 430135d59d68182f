"""Raw rows that the cleaning rules reject, each with its reason.

A rule is a reason and a condition over the source's own columns. A row has the
reason of the first rule it breaks, or none if the cleaners keep it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import calendar_age, decimal_or_null, parse_date, trim_spaces
from carelake.operators.relational import union_all
from carelake.sources.sinks import publish, read_table

REASON = "raison"

#: The column that names a row of each source.
KEYS = {"consultation": "Num_consultation", "etablissement": "identifiant_organisation", "satisfaction": "finess",
        "deces": "numero_acte_deces"}


def rules(first_year: int = 2013, last_year: int = 2025, death_year: int = 2019, min_age: int = 0,
          max_age: int = 120) -> dict[str, list[tuple[str, Column]]]:
    """Per source, the reasons for a rejection in the order they are tried,
    with the condition a rejected row meets. NULL conditions are not met."""
    visit = parse_date("Date", "M/d/yyyy")
    birth, death = (parse_date(c, "yyyy-MM-dd") for c in ("date_naissance", "date_deces"))
    return {
        "consultation": [("date_illisible", visit.isNull()), ("hors_periode", ~F.year(visit).between(first_year, last_year))],
        "etablissement": [("sans_identifiant", trim_spaces("finess_site").isNull() & trim_spaces("siret_site").isNull())],
        "satisfaction": [("score_absent", decimal_or_null("score_all_rea_ajust").isNull())],
        "deces": [("date_illisible", death.isNull()), ("hors_periode", F.year(death) != death_year),
                  ("naissance_illisible", birth.isNull()), ("age_invalide", ~calendar_age(death, birth).between(min_age, max_age))],
    }


def judged(df: DataFrame, broken: list[tuple[str, Column]]) -> DataFrame:
    """``df`` with the reason to reject each row, NULL for rows that are kept."""
    return df.withColumn(REASON, F.coalesce(*[F.when(condition, F.lit(reason)) for reason, condition in broken]))


def set_aside(sources: Mapping[str, DataFrame], folder: str, **limits: int) -> DataFrame:
    """Stores the rejected rows of each source, with all their columns and the
    reason, as ``{folder}/{source}``. Returns all of them as (dataset, cle,
    raison); repeated rows repeat."""
    stored = []
    for name, broken in rules(**limits).items():
        publish(judged(sources[name], broken).where(F.col(REASON).isNotNull()), f"{folder}/{name}")
        rows = read_table(sources[name].sparkSession, f"{folder}/{name}")
        stored.append(rows.select(F.lit(name).alias("dataset"), F.col(KEYS[name]).cast("string").alias("cle"), REASON))
    return union_all(stored)
