"""Continuous landing of visit extracts into the cleaned visit table.

Files of raw visits arriving in a folder are read as a stream with the
declared source schema. Each micro-batch is cleaned with the batch rules and
merged into the stored table, which is partitioned by a hash bucket of the
visit id: a batch only reads the buckets its ids fall in to find copies that
are already stored. A copy is stored only when its id is new or when it is
smaller than the stored copy (the cleaned table keeps the smallest copy), so
replaying a batch after a restart stores nothing twice. Progress lives in the
stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import silver
from carelake.session import run_dir
from carelake.sources.schemas import CONSULTATION
from carelake.sources.sinks import computed_once, path_exists, read_table, write_table

ID_BUCKETS = 32
CLEAN_COLUMNS = ["id_consultation", "id_patient", "id_diagnostic", "id_professionnel",
                 "id_mutuelle", "date_consultation", "annee", "mois", "jour", "heure_debut",
                 "heure_fin", "motif"]


def id_bucket(buckets: int = ID_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("id_consultation"), F.lit(buckets)).cast("int").alias("bucket")


def merge_cleaned_batch(spark: SparkSession, batch: DataFrame, table_path: str, rewrite_path: str | None = None,
                        buckets: int = ID_BUCKETS) -> None:
    """Cleans one batch of raw visits and stores the copies that matter.

    ``rewrite_path`` is a folder of this batch alone. It holds the buckets in
    which a stored visit was replaced, complete, until they are in place. A
    repeated batch finishes an interrupted replacement if it is given the same
    folder; by default it is a new one.
    """
    rewrite_path = rewrite_path or run_dir(spark, "rewritten-visits")
    candidates = silver.clean_consultations(batch).select(*CLEAN_COLUMNS, id_bucket(buckets))
    candidates = computed_once(candidates, "arrived-visits")
    if not path_exists(spark, table_path):
        write_table(candidates, table_path, ["bucket"], "error")
        return
    # a declared schema also reads a table whose first batches had no valid visit
    table = spark.read.schema(candidates.schema)
    if path_exists(spark, f"{rewrite_path}/_SUCCESS"):
        _replace_buckets(table.parquet(rewrite_path), table_path)
    touched = [r["bucket"] for r in candidates.select("bucket").distinct().collect()]
    stored = table.parquet(table_path).where(F.col("bucket").isin(touched)).select(
        "id_consultation", F.struct(*CLEAN_COLUMNS).alias("_stored"))
    changes = computed_once(candidates.join(stored, "id_consultation", "left")
                            .where(F.col("_stored").isNull() | (F.struct(*CLEAN_COLUMNS) < F.col("_stored")))
                            .select(*candidates.columns, F.col("_stored").isNotNull().alias("_replaces")), "changed-visits")
    smaller = changes.where("_replaces").drop("_replaces")
    if rewritten := [r["bucket"] for r in smaller.select("bucket").distinct().collect()]:
        kept = (table.parquet(table_path).where(F.col("bucket").isin(rewritten))
                .join(smaller.select("id_consultation"), "id_consultation", "left_anti"))
        write_table(kept.unionByName(smaller), rewrite_path, ["bucket"])
        _replace_buckets(table.parquet(rewrite_path), table_path)
    write_table(changes.where("NOT _replaces").drop("_replaces"), table_path, ["bucket"], "append")


def _replace_buckets(rows: DataFrame, table_path: str) -> None:
    rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_path)


def current_visits(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned visit table as stored."""
    return read_table(spark, table_path).select(*CLEAN_COLUMNS)


def land_consultation_stream(spark: SparkSession, input_dir: str, table_path: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None,
                             buckets: int = ID_BUCKETS, fmt: str = "parquet",
                             options: dict | None = None):
    """Processes every file available in ``input_dir`` and returns when done.

    Run it again after more files arrive (or after a stop): the checkpoint
    makes it resume with the files not yet committed. ``fmt`` and
    ``options`` describe the extracts (for CSV: header, separator, encoding).
    """
    reader = (spark.readStream.schema(CONSULTATION).format(fmt)
              .option("recursiveFileLookup", True).options(**(options or {})))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.load(input_dir).writeStream
             .foreachBatch(lambda df, n: merge_cleaned_batch(spark, df, table_path, f"{checkpoint_dir}/rewrites/{n}", buckets))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
