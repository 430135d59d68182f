"""Care episodes: runs of a patient's visits on consecutive days.

A hot key (for example all visits with an unknown patient, which form one
sequence) must not pull its raw rows into one task. The ordered window
therefore runs over distinct visit days only, reduced before the shuffle,
which per patient are bounded by the number of days in the data's calendar
span, whatever the number of visits. Visits then join their own day's episode,
and only those of episodes that are long enough go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import date_key


def sessionize(days: DataFrame, key: str, date: str, max_gap_days: int = 1,
               name: str = "episode") -> DataFrame:
    """Numbers episodes per key from 1: a row starts a new episode when it is
    the key's first or lies more than ``max_gap_days`` after the previous row.
    Rows of the same day share an episode. NULL keys form one sequence."""
    w = Window.partitionBy(key).orderBy(date)
    prev = F.lag(date).over(w)
    start = F.when(prev.isNull() | (F.datediff(F.col(date), prev) > max_gap_days), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("_start", start)
            .withColumn(name, F.sum("_start").over(running).cast("int"))
            .drop("_start"))


def episodes_from_visits(visits: DataFrame, patient: str = "id_patient",
                         date: str = "date_consultation", code: str = "code_diag",
                         max_gap_days: int = 1, min_days: int = 1) -> DataFrame:
    """One row per episode that spans at least ``min_days`` days: patient, first
    and last day, visit rows and the most frequent code (NULL is a candidate and
    wins ties, then the smallest).
    """
    dated = visits.where(F.col(date).isNotNull()).select(
        F.col(patient).alias("p"), F.col(date).alias("d"), F.col(code).alias("c"))
    # Each patient's days are gathered once; numbering them needs no other shuffle.
    days = (dated.groupBy("p").agg(F.collect_set("d").alias("days"))
            .select("p", F.explode("days").alias("d")))
    episode = Window.partitionBy("p", "ep")
    spans = (sessionize(days, "p", "d", max_gap_days, "ep")
             .select(F.col("p").alias("p2"), F.col("d").alias("d2"),
                     F.min("d").over(episode).alias("first"), F.max("d").over(episode).alias("last"))
             .where(F.datediff("last", "first") + 1 >= min_days))
    joined = dated.join(
        spans, F.col("p").eqNullSafe(F.col("p2")) & (F.col("d") == F.col("d2")), "inner")
    per_code = joined.groupBy("p", "first", "last", "c").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("c").alias("c")))
    return (per_code.groupBy("p", "first", "last")
            .agg(best.alias("_mode"), F.sum("n").alias("nb_consultations"))
            .select(F.col("p").alias(patient), F.col("_mode.c").alias(code),
                    F.col("first").alias("date_entree"), F.col("last").alias("date_sortie"),
                    "nb_consultations"))


def stays_from_visits(visits: DataFrame, min_days: int = 2, max_gap_days: int = 1) -> DataFrame:
    """Stay rows (without surrogate key) from dated visits.

    Length counts both ends (``datediff + 1``); only episodes spanning at
    least ``min_days`` days are kept.
    """
    eps = episodes_from_visits(visits, max_gap_days=max_gap_days, min_days=min_days)
    length = (F.datediff("date_sortie", "date_entree") + 1).cast("int")
    return (eps.withColumn("duree_sejour_jours", length)
            .select("id_patient", "code_diag", "date_entree", "date_sortie",
                    date_key("date_entree").alias("id_temps_entree"),
                    date_key("date_sortie").alias("id_temps_sortie"),
                    "duree_sejour_jours", "nb_consultations",
                    F.year("date_entree").alias("annee"), F.month("date_entree").alias("mois")))
