"""Reports and tables that rest on how the visit fact is stored.

* ``attach_visits_to_stays`` joins visits and stays in the buckets they are
  stored in, so that neither side is shuffled again.
* ``cluster_visits`` cuts the fact into files that are narrow in several columns
  at once, so that a filter on any one of them skips most files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.relational import union_all
from carelake.plans.layers import write_bucketed
from carelake.sources.sinks import computed_once, read_table

STAY_BUCKETS = [("visites", "id_patient", 32), ("sejours", "id_patient", 16)]
COALESCE_BUCKETS = "spark.sql.bucketing.coalesceBucketsInJoin.enabled"


def visits_in_stays(visits: DataFrame, stays: DataFrame) -> DataFrame:
    """Every visit once, with the stay of the same patient whose days include it.

    Stays of one patient do not overlap. A null-safe join would not use the
    buckets, so visits without a patient are joined apart, by day: their pooled
    stays have no more days than the calendar.
    """
    visits = visits.select("id_consultation", "id_patient", "date_consultation")
    stays = stays.select(F.col("id_patient").alias("_patient"), "date_entree", "date_sortie")
    known = visits.where(F.col("id_patient").isNotNull()).join(
        stays, (F.col("id_patient") == F.col("_patient"))
        & F.col("date_consultation").between(F.col("date_entree"), F.col("date_sortie")), "left")
    days = stays.where(F.col("_patient").isNull()).withColumn(
        "_day", F.explode(F.sequence("date_entree", "date_sortie")))
    pooled = visits.where(F.col("id_patient").isNull()).join(days, F.col("date_consultation") == F.col("_day"), "left")
    day = (F.datediff("date_consultation", "date_entree") + 1).cast("int")
    return union_all([part.select("id_consultation", "id_patient", "date_consultation", "date_entree", "date_sortie",
                                  day.alias("jour_sejour")) for part in (known, pooled)])


def attach_visits_to_stays(spark: SparkSession, visits: DataFrame, stays: DataFrame, target: str) -> DataFrame:
    """Stores visits and stays in buckets by patient under ``target`` and, from
    these, every visit with its stay."""
    prefix = f"b{uuid.uuid4().hex[:12]}_"
    write_bucketed(spark, {"visites": visits, "sejours": stays}, target, prefix, STAY_BUCKETS)
    before = spark.conf.get(COALESCE_BUCKETS)
    # two buckets of visits are read as one for each bucket of stays
    spark.conf.set(COALESCE_BUCKETS, "true")
    try:
        visits_in_stays(spark.table(f"{prefix}visites"), spark.table(f"{prefix}sejours")).write.parquet(
            f"{target}/visites_sejours")
    finally:
        spark.conf.set(COALESCE_BUCKETS, before)
    return read_table(spark, f"{target}/visites_sejours")


def _sides(files: int, columns: int) -> list[int]:
    """Cuts per column whose product is ``files``, as equal as its factors allow."""
    sides, factor = [1] * columns, 2
    factors = []
    while files > 1:
        while files % factor == 0:
            factors.append(factor)
            files //= factor
        factor += 1
    for factor in reversed(factors):
        sides[sides.index(min(sides))] *= factor
    return sides


def clustered(df: DataFrame, places: dict[str, Column], tie: str, files: int) -> DataFrame:
    """Adds ``_file``, from 0: rows are cut at quantiles of the first column, each
    part at its own quantiles of the second, and so on.

    ``places`` gives a whole number per column that orders its values. Equal
    values are told apart by a hash of ``tie``, so that no file stays empty
    while there are rows enough. Quantiles come from mergeable sketches. ``df``
    is read once per column and once more by the result.
    """
    spread = F.pmod(F.xxhash64(tie), F.lit(1 << 20)) / (1 << 20)
    out = df.withColumn("_file", F.lit(0))
    for place, side in zip(places.values(), _sides(files, len(places)), strict=True):
        if side == 1:
            continue
        out = out.withColumn("_place", F.coalesce(place, F.lit(-1)) + spread)
        cuts = out.groupBy(F.col("_file").alias("_part")).agg(
            F.percentile_approx("_place", [i / side for i in range(1, side)], 100_000).alias("_cuts"))
        cuts = computed_once(cuts, "cuts")
        part = F.size(F.filter("_cuts", lambda cut: cut < F.col("_place")))
        out = out.join(cuts, F.col("_file") == F.col("_part")).withColumn(
            "_file", F.col("_file") * side + part).drop("_part", "_cuts", "_place")
    return out


def cluster_visits(spark: SparkSession, visits: DataFrame, target: str, files: int = 64) -> DataFrame:
    """Stores the visit fact in ``files`` files that each hold a narrow range of
    patients, diagnoses and days; returns the ranges of every file."""
    visits = computed_once(visits, "visits")
    # the window spans one row per code of the code list
    codes = visits.select("code_diag").where(F.col("code_diag").isNotNull()).distinct().select(
        F.col("code_diag").alias("_diag"), F.row_number().over(Window.orderBy("code_diag")).alias("_code"))
    placed = visits.join(computed_once(codes, "codes"), F.col("code_diag") == F.col("_diag"), "left").drop("_diag")
    day = F.datediff("date_consultation", F.lit("1900-01-01").cast("date"))
    rows = clustered(placed, {"id_patient": F.col("id_patient"), "code_diag": F.col("_code"), "date_consultation": day},
                     "id_consultation", files)
    rows.repartitionById(files, F.col("_file").cast("int")).select(*visits.columns).write.parquet(target)
    return file_ranges(read_table(spark, target), {"id_patient": "id_patient", "code_diag": "code_diag",
                                                   "date_consultation": "date"})


def file_ranges(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows and the smallest and largest value of ``columns`` per file."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    ranges = [f(column).alias(f"{short}_{end}") for column, short in columns.items()
              for f, end in ((F.min, "min"), (F.max, "max"))]
    return table.select(name.alias("fichier"), *columns).groupBy("fichier").agg(
        F.count(F.lit(1)).alias("nb_lignes"), *ranges)
