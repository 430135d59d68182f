"""Distinct patients over any run of months, from stored monthly summaries.

Each month is kept as its number of visits and a sketch of its patients. The
sketches can be united, so a period needs no visits: a patient seen in several
of its months counts once, and a new month is added from its own visits alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A sketch has 2 to this power registers; united sketches are then within
#: 0.8 % of the exact number in two cases of three.
PRECISION = 14


def add_months(visits: DataFrame, path: str, precision: int = PRECISION) -> None:
    """Summarises the months of ``visits`` and stores them under ``path``.

    A month must be given whole: a summary replaces that of the same month.
    """
    (visits.groupBy(F.trunc("date_consultation", "month").alias("mois"))
     .agg(F.count(F.lit(1)).alias("nb_consultations"), F.hll_sketch_agg("id_patient", precision).alias("patients"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mois").parquet(path))


def any_period(spark: SparkSession, path: str) -> DataFrame:
    """Visits and estimated patients of every period of whole months, months
    without visits included. The work grows with the months, not the visits."""
    stored = spark.read.schema("nb_consultations bigint, patients binary, mois date").parquet(path)
    span = stored.agg(F.min("mois").alias("a"), F.max("mois").alias("b")).where(F.col("a").isNotNull())
    months = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("_month"), "a")
    filled = months.join(stored, F.col("_month") == F.col("mois"), "left")
    begun = filled.withColumn("_first", F.explode(F.expr("sequence(a, _month, interval 1 month)")))
    so_far = Window.partitionBy("_first").orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return begun.select(
        F.date_format("_first", "yyyy-MM").alias("debut"), F.date_format("_month", "yyyy-MM").alias("fin"),
        F.coalesce(F.sum("nb_consultations").over(so_far), F.lit(0)).alias("nb_consultations"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far)), F.lit(0)).cast("double")
        .alias("patients_approx"))
