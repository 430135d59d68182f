"""One person id for patients who are registered more than once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import upper_trim
from carelake.session import shared_dir


def _identity(kind: str, columns: list[str]) -> Column:
    """A key that equal persons share; NULL if any part is missing or blank."""
    parts = [F.nullif(upper_trim(F.col(c).cast("string")), F.lit("")) for c in columns]
    known = parts[0].isNotNull()
    for part in parts[1:]:
        known = known & part.isNotNull()
    return F.when(known, F.sha2(F.to_json(F.array(F.lit(kind), *parts)), 256))


def unite_records(records: DataFrame, identities: Mapping[str, list[str]]) -> DataFrame:
    """Every record (``registre``, ``id_patient``) with its ``id_personne``, the
    smallest patient id of the person, and ``nb_fiches``, the person's records.

    Records belong to one person if all columns of one of the ``identities`` are
    equal, also over other records. Each round hands the smallest record of an
    identity to all that share it and then follows that record's own smallest
    one, so long chains take few rounds. Only keys of two or more records are joined.
    """
    shared_dir(records.sparkSession)
    record = F.struct("id_patient", "registre")
    keys = F.array_compact(F.array(*[_identity(kind, columns) for kind, columns in identities.items()]))
    rows = records.select(record.alias("record"), keys.alias("keys")).checkpoint(eager=True)
    held = rows.select("record", F.explode("keys").alias("key")).distinct()
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    held = held.join(shared, "key", "left_semi").checkpoint(eager=True)
    firsts = held.select("record").distinct().withColumn("first", F.col("record")).checkpoint(eager=True)
    while True:
        of_key = held.join(firsts, "record").groupBy("key").agg(F.min("first").alias("low"))
        lower = held.join(of_key, "key").groupBy("record").agg(F.min("low").alias("low")).checkpoint(eager=True)
        onward = lower.select(F.col("record").alias("low"), F.col("low").alias("next"))
        changed = firsts.withColumnRenamed("first", "before").join(
            lower.join(onward, "low").select("record", F.col("next").alias("first")), "record").checkpoint(eager=True)
        firsts = changed.select("record", "first")
        if changed.where("first != before").isEmpty():
            break
    persons = rows.select("record").join(firsts, "record", "left").withColumn("first", F.coalesce("first", "record"))
    sizes = persons.groupBy("first").agg(F.count(F.lit(1)).alias("nb_fiches"))
    return persons.join(sizes, "first").select("record.registre", "record.id_patient",
                                               F.col("first.id_patient").alias("id_personne"), "nb_fiches")
