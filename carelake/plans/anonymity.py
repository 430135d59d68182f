"""Release of patients in groups of at least k that keep as much detail as k allows.

All patients start as one group. A group is cut in two near its median of one
attribute as long as both parts keep k patients, so dense groups end narrow and
only sparse ones stay wide. Patients are first counted per combination of
attribute values, and every round of cuts works on these counts for all groups at
once; there are about as many rounds as doublings from k to the patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import salted_sha256
from carelake.operators.relational import union_all, with_surrogate_key
from carelake.session import shared_dir

ATTRIBUTES = ("age", "sexe", "code_postal")


def _numbered_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Adds the place of each attribute's value among its distinct values, NULL
    first. A window spans one attribute's values, not its rows."""
    for name in attributes:
        values = df.select(F.col(name).alias("_value")).distinct().select(
            "_value", F.row_number().over(Window.orderBy(F.col("_value").asc_nulls_first())).alias(f"_{name}"))
        df = df.join(values, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    return df


def _cuts(cells: DataFrame, attributes: Sequence[str], k: int) -> DataFrame:
    """The cut nearest to the median of each group that can be cut."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("attribute"), F.col(f"_{name}").alias("value"))
                                 for i, name in enumerate(attributes)])).alias("_v")
    counts = cells.select("_group", "_n", values).groupBy("_group", "_v.attribute", "_v.value").agg(F.sum("_n").alias("n"))
    whole = Window.partitionBy("_group", "attribute")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = counts.select("_group", "attribute", "value", F.sum("n").over(upto).alias("low"), F.sum("n").over(whole).alias("all"))
    off = F.abs(2 * F.col("low") - F.col("all"))
    return (sums.where((F.col("low") >= k) & (F.col("all") - F.col("low") >= k))
            .groupBy(F.col("_group").alias("_cut_group")).agg(F.min(F.struct(off.alias("off"), "attribute", "value")).alias("_cut")))


def finest_groups(df: DataFrame, k: int, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Every row with its ``groupe`` and the group's smallest and largest value
    of each attribute (``<attribute>_min``, ``<attribute>_max``), NULL being the
    smallest value. No group could be cut again. Fewer than ``k`` rows give none.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shared_dir(df.sparkSession)
    places = [f"_{name}" for name in attributes]
    rows = _numbered_values(df, attributes).checkpoint(eager=True)
    cells = rows.groupBy(*attributes, *places).agg(F.count(F.lit(1)).alias("_n")).withColumn("_group", F.lit(""))
    finished, total = [], rows.count()
    if total < k:
        cells = cells.limit(0)
    while True:
        cells = cells.join(_cuts(cells, attributes, k), F.col("_group") == F.col("_cut_group"), "left").checkpoint(eager=True)
        finished.append(cells.where("_cut IS NULL").drop("_cut", "_cut_group"))
        cells = cells.where("_cut IS NOT NULL")
        if cells.isEmpty():
            break
        value = F.element_at(F.array(*places), F.col("_cut.attribute") + 1)
        side = F.when(value <= F.col("_cut.value"), "0").otherwise("1")
        cells = cells.withColumn("_group", F.concat("_group", side)).drop("_cut", "_cut_group")
    done = union_all(finished)
    ends = [f(F.struct(f"_{name}", name))[name].alias(f"{name}_{end}") for name in attributes
            for f, end in ((F.min, "min"), (F.max, "max"))]
    groups = with_surrogate_key(done.groupBy("_group").agg(*ends), "groupe").checkpoint(eager=True)
    return (rows.join(done.select(*places, "_group"), places).join(groups, "_group").drop("_group", *places))


def release_in_finest_groups(dim_patient: DataFrame, salt: str, k: int) -> DataFrame:
    """The patient dimension as salted ids and the value ranges of their groups."""
    grouped = finest_groups(dim_patient.select("id_patient", *ATTRIBUTES), k)
    return grouped.select(salted_sha256(F.col("id_patient").cast("string"), salt).alias("id_patient_hash"), "groupe",
                          *[f"{name}_{end}" for name in ATTRIBUTES for end in ("min", "max")])
