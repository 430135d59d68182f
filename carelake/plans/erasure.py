"""Erasing patients from every table that holds their rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.operators.relational import numbered
from carelake.sources.sinks import publish

#: Where each table holds the patient's id. Stay dates have none: they belong
#: to the admission at the same position.
PATIENT_KEYS = {"patient": "Id_patient", "consultation": "Id_patient", "admissions": "Num", "dim_patient": "id_patient",
                "fait_consultation": "id_patient", "fait_hospitalisation": "id_patient", "stays_from_admissions": "id_patient"}


def without_patients(tables: Mapping[str, DataFrame], requested: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows of the patients in ``requested`` (id_patient).

    Rows without a patient stay. A removed admission takes its stay dates with
    it, so the other pairs stay together; both tables must have equally many
    rows.
    """
    ids = requested.select(F.col("id_patient").alias("_erased")).where("_erased is not null").distinct()
    kept = {name: tables[name].join(ids, tables[name][key] == ids["_erased"], "left_anti")
            for name, key in PATIENT_KEYS.items() if name in tables}
    if "sejour_dates" in tables:
        admissions, count = numbered(tables["admissions"].select("Id", "Num"), ["Id"], "_place")
        dates, date_count = numbered(tables["sejour_dates"], ["ligne"], "_place")
        if count != date_count:
            raise ValueError(f"{count} admissions do not pair with {date_count} stay dates")
        gone = admissions.join(ids, admissions["Num"] == ids["_erased"], "left_semi").select("_place")
        kept["sejour_dates"] = dates.join(gone, "_place", "left_anti").select(tables["sejour_dates"].columns)
    return kept


def erase(spark: SparkSession, tables: Mapping[str, DataFrame], requested: DataFrame, folder: str) -> DataFrame:
    """Stores each table without the requested patients as ``{folder}/{name}``
    and leaves the given ones untouched. Returns (table_name, rows_before,
    rows_removed)."""
    report = []
    for name, rest in without_patients(tables, requested).items():
        before = tables[name].count()
        report.append((name, before, before - publish(rest, f"{folder}/{name}", rebalance=False)))
    return spark.createDataFrame(report, StructType([
        StructField("table_name", StringType()), StructField("rows_before", LongType()),
        StructField("rows_removed", LongType())]))
