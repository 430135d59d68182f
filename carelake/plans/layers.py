"""Writing and reading the three layers, and the catalog around them.

* ``land_bronze`` snapshots every raw source with lineage columns.
* ``write_silver`` stores the cleaned tables.
* ``publish_gold`` stores the star schema, facts partitioned by period.
* ``rebuild_star_schema`` chains them, skipping steps whose output already
  exists, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.plans import gold, silver
from carelake.plans.warehouse import Warehouse
from carelake.sources import schemas
from carelake.sources import sinks
from carelake.sources.raw import read_parquet_source
from carelake.sources.sinks import path_exists, publish, read_table

RUN_RECORD = StructType([StructField("source", StringType()), StructField("dataset", StringType()),
                         StructField("rows", LongType()), StructField("status", StringType())])

log = logging.getLogger(__name__)

# Partition columns of the stored facts.
PARTITIONS = {
    "fait_consultation": ["annee", "mois"],
    "fait_hospitalisation": ["annee", "mois"],
    "stays_from_admissions": ["annee", "mois"],
    "fait_deces": ["annee", "mois"],
    "fait_satisfaction": ["annee"],
}

GOLD_TABLES = ("dim_temps", "dim_patient", "dim_diagnostic", "dim_professionnel",
               "dim_etablissement", "fait_consultation", "fait_hospitalisation", "fait_deces",
               "fait_satisfaction")


def with_ingestion(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Adds the run's timestamp and its date to every row. A ``run_time``
    without a zone is in UTC."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=dt.timezone.utc)
    ts = F.lit(run_time).cast("timestamp")
    return df.withColumn("ingestion_timestamp", ts).withColumn("ingestion_date", F.to_date(ts))


def land_bronze(spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]],
                bronze_dir: str, run_time: dt.datetime) -> list[tuple[str, str, int, str]]:
    """Lands each source unchanged plus lineage; one (source, dataset, rows,
    status) record per dataset. A failure is recorded and the others go on."""
    records = []
    for name, load in loaders.items():
        origin = "postgres" if name in schemas.DATABASE_TABLES else "csv"
        try:
            df = with_ingestion(load(), run_time)
            parts = ["ingestion_date"] if origin == "postgres" else []
            rows = publish(df, f"{bronze_dir}/{name}", parts, rebalance=False)
            records.append((origin, name, rows, "SUCCESS"))
        except Exception:
            log.exception("landing %s failed", name)
            records.append((origin, name, 0, "ERROR"))
    return records


def run_record_frame(spark: SparkSession, records) -> DataFrame:
    return spark.createDataFrame(list(records), RUN_RECORD)


def read_bronze(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{bronze_dir}/{name}")


# Cleaned tables: name, raw source and cleaner.
SILVER_TABLES = {
    "patient": ("patient", silver.clean_patients),
    "consultation": ("consultation", silver.clean_consultations),
    "etablissement_sante": ("etablissement", silver.clean_facilities),
    "satisfaction_2019": ("satisfaction", silver.clean_satisfaction),
    "deces_2019": ("deces", silver.clean_deaths),
}


def silver_tables(raw: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Loaders of the cleaned tables from a raw-table reader."""
    return {name: (lambda src=src, clean=clean: clean(raw(src)))
            for name, (src, clean) in SILVER_TABLES.items()}


def write_silver(raw: Callable[[str], DataFrame], silver_dir: str, run_time: dt.datetime,
                 names=None, landed: dt.datetime | None = None) -> dict[str, tuple[int, int]]:
    """Cleans and stores each table with the date on which its source was
    ``landed``; returns (rows in, rows out) per table.

    Both counts are observed while the table is written, so the raw input is
    read once.
    """
    out = {}
    for name in (names or SILVER_TABLES):
        src, clean = SILVER_TABLES[name]
        seen = Observation(f"rows_in_{name}_{uuid.uuid4().hex[:8]}")
        cleaned = clean(raw(src).observe(seen, F.count(F.lit(1)).alias("rows")))
        df = (with_ingestion(cleaned, landed or run_time).drop("ingestion_timestamp")
              .withColumn("transformation_timestamp", F.lit(run_time.replace(tzinfo=dt.timezone.utc)).cast("timestamp")))
        rows_out = publish(df, f"{silver_dir}/{name}", rebalance=False)
        out[name] = (int(seen.get.get("rows", 0)), rows_out)
        log.info("%s: %d rows in, %d rows out", name, *out[name])
    return out


def gold_from_silver(spark: SparkSession, silver_dir: str,
                     raw: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Loaders of the gold tables from stored cleaned tables and raw lookups."""
    def s(name):
        return read_table(spark, f"{silver_dir}/{name}").drop(
            "transformation_timestamp", "ingestion_date", "ingestion_timestamp")

    def fait_consultation():
        return gold.build_fait_consultation(s("consultation"))

    return {
        "dim_temps": lambda: gold.build_dim_temps(spark),
        "dim_patient": lambda: gold.build_dim_patient(s("patient")),
        "dim_diagnostic": lambda: gold.build_dim_diagnostic(raw("diagnostic")),
        "dim_professionnel": lambda: gold.build_dim_professionnel(
            raw("professionnel_de_sante"), raw("specialites")),
        "dim_etablissement": lambda: gold.build_dim_etablissement(
            s("etablissement_sante"), raw("departements")),
        "fait_consultation": fait_consultation,
        "fait_hospitalisation": lambda: gold.build_stays_from_episodes(fait_consultation()),
        "stays_from_admissions": lambda: gold.build_stays_from_admissions(
            raw("admissions"), raw("sejour_dates")),
        "fait_deces": lambda: gold.build_fait_deces(s("deces_2019")),
        "fait_satisfaction": lambda: gold.build_fait_satisfaction(s("satisfaction_2019")),
    }


def publish_gold(loaders: Mapping[str, Callable[[], DataFrame]], gold_dir: str,
                 skip_existing: bool = False) -> dict[str, int]:
    """Publishes each gold table with a staged replace; facts are partitioned,
    dimensions are written where their rows are.

    Stays are derived from the visit fact once it is stored, instead of
    recomputing the cleaning. With ``skip_existing``, tables already
    published are left as they are, which is how an interrupted rebuild
    resumes.
    """
    out = {}
    for name, load in loaders.items():
        path = f"{gold_dir}/{name}"
        fact_path = f"{gold_dir}/fait_consultation"
        if name == "fait_hospitalisation" and "fait_consultation" in out:
            spark = SparkSession.getActiveSession()
            df = gold.build_stays_from_episodes(read_table(spark, fact_path))
        else:
            df = load()
        if skip_existing and path_exists(df.sparkSession, path):
            out[name] = read_table(df.sparkSession, path).count()
            continue
        parts = PARTITIONS.get(name, [])
        out[name] = publish(df, path, parts, rebalance=bool(parts))
    return out


def read_gold(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    names = GOLD_TABLES + ("stays_from_admissions",)
    return {n: read_table(spark, f"{gold_dir}/{n}") for n in names
            if path_exists(spark, f"{gold_dir}/{n}")}


def stored_warehouse(spark: SparkSession, gold_dir: str) -> Warehouse:
    """A warehouse whose star schema is read from ``gold_dir``, so that reports
    neither clean nor deduplicate raw sources again."""
    w = Warehouse(spark, gold_dir)
    # cached properties keep their values here
    vars(w).update(read_gold(spark, gold_dir))
    return w


def rebuild_star_schema(spark: SparkSession, source_dir: str, target_dir: str,
                        run_time: dt.datetime | None = None) -> dict[str, int]:
    """Landing, cleaning and gold build in dependency order.

    Each layer step runs only when its output is missing, so a rerun after a
    stop completes the missing work and a rerun after success changes nothing.
    Any failing step raises, and tables published before stay readable.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    bronze_dir, silver_dir, gold_dir = (f"{target_dir}/{x}" for x in ("bronze", "silver", "gold"))
    loaders = {n: (lambda n=n: read_parquet_source(spark, source_dir, n))
               for n in schemas.ALL_SOURCES}
    missing = {n: l for n, l in loaders.items() if not path_exists(spark, f"{bronze_dir}/{n}")}
    if missing:
        failed = [r for r in land_bronze(spark, missing, bronze_dir, run_time) if r[3] != "SUCCESS"]
        if failed:
            raise RuntimeError(f"landing failed for {[r[1] for r in failed]}")

    def raw(name):
        return read_bronze(spark, bronze_dir, name).drop("ingestion_timestamp", "ingestion_date")

    missing_clean = [n for n in SILVER_TABLES if not path_exists(spark, f"{silver_dir}/{n}")]
    if missing_clean:
        day = read_bronze(spark, bronze_dir, "patient").agg(F.max("ingestion_date")).first()[0]
        landed = dt.datetime.combine(day, dt.time(12)) if day else run_time
        write_silver(raw, silver_dir, run_time, missing_clean, landed)
    return publish_gold(gold_from_silver(spark, silver_dir, raw), gold_dir, skip_existing=True)


def register_tables(spark: SparkSession, tables: Mapping[str, str],
                    database: str | None = None) -> list[tuple[str, int, int]]:
    """Drops and recreates one catalog table per stored table (files are not
    rewritten), discovers partitions, and returns (name, partitions, rows)."""
    out = []
    for name, path in tables.items():
        qualified = f"{database}.{name}" if database else name
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")
        parts = PARTITIONS.get(name, [])
        if parts:
            spark.catalog.recoverPartitions(qualified)
        table = spark.table(qualified)
        n_parts = table.select(*parts).distinct().count() if parts else 0
        out.append((name, n_parts, table.count()))
    return out


# Bucket layout of the facts: (table, bucket column, buckets).
BUCKETS = [("fait_consultation", "id_patient", 32), ("fait_hospitalisation", "id_patient", 16),
           ("fait_deces", "code_lieu_deces", 16), ("fait_satisfaction", "finess", 8)]


def write_bucketed(spark: SparkSession, facts: Mapping[str, DataFrame], location: str,
                   table_prefix: str = "", layout=BUCKETS) -> list[tuple[str, str, int, int]]:
    """Stores facts as bucketed catalog tables over files under ``location``,
    so joins and groupings on the bucket column reuse the stored layout
    instead of shuffling. Returns (table, column, buckets, rows read back)."""
    out = []
    for name, column, n in layout:
        table = f"{table_prefix}{name}"
        # one task per bucket, so that each bucket is one file
        (facts[name].repartition(n, column).write.mode("overwrite").format("parquet")
         .option("path", f"{location}/{name}")
         .bucketBy(n, column).sortBy(column).saveAsTable(table))
        out.append((name, column, n, spark.table(table).count()))
    return out


def compact(spark: SparkSession, path: str, partition_by=("annee", "mois"),
            cluster_by=("annee", "mois", "id_patient")) -> int:
    """Rewrites a partitioned table into fewer, larger files, rows ordered
    within files by the common filter columns, through a staged replace.

    The rebalance on the partition columns lets adaptive execution size the
    write tasks: small periods are merged into one file, a period larger
    than the advisory partition size is split over several tasks, so no
    task ever holds a whole large period.
    """
    df = read_table(spark, path)
    clustered = df.hint("rebalance", *partition_by).sortWithinPartitions(*cluster_by)
    token = uuid.uuid4().hex[:12]
    staging, previous = f"{path}.staging-{token}", f"{path}.previous-{token}"
    clustered.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    rows = read_table(spark, staging).count()
    sinks.replace_with(spark, staging, path, previous)
    return rows


def partition_files(spark: SparkSession, path: str, partition_by=("annee", "mois")) -> DataFrame:
    """Files and rows per partition of a stored table."""
    df = read_table(spark, path).select(*partition_by, F.col("_metadata.file_path").alias("_f"))
    return (df.groupBy(*partition_by)
            .agg(F.count_distinct("_f").alias("files"), F.count(F.lit(1)).alias("rows"))
            .orderBy(*partition_by))


def count_files(spark: SparkSession, path: str) -> int:
    return read_table(spark, path).select("_metadata.file_path").distinct().count()


def mirror_sources(spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]],
                   base_uri: str, run_time: dt.datetime) -> list[tuple[str, int]]:
    """Writes each raw table with lineage as a new snapshot under
    ``{base_uri}/{name}`` and reads the latest one back; returns (dataset,
    rows read). Earlier snapshots stay as they are."""
    out = []
    for name, load in loaders.items():
        uri = f"{base_uri.rstrip('/')}/{name}"
        version = f"{run_time:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        with_ingestion(load(), run_time).write.parquet(f"{uri}/{version}")
        out.append((name, read_snapshot(spark, uri).count()))
    return out


def snapshots(spark: SparkSession, uri: str) -> list[str]:
    """The complete snapshots of a mirrored table, oldest first."""
    fs, path = sinks._fs(spark, uri)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if path_exists(spark, f"{uri}/{n}/_SUCCESS"))


def read_snapshot(spark: SparkSession, uri: str, version: str | None = None) -> DataFrame:
    """A mirrored table as of ``version``, by default the latest."""
    return spark.read.parquet(f"{uri}/{version or snapshots(spark, uri)[-1]}")


def export_tables(tables: Mapping[str, DataFrame], url: str, schema: str = "gold",
                  properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
                  num_partitions: int = 8) -> list[tuple[str, int, int, str]]:
    """Copies each table into ``{schema}.{name}`` of a database, replacing its
    content in batched inserts from ``num_partitions`` parallel connections,
    then reads each target's row count back from the database."""
    out = []
    for name, df in tables.items():
        target = f"{schema}.{name}"
        opts = {"url": url, "dbtable": target, "batchsize": str(batch_size), "truncate": "true",
                "numPartitions": str(num_partitions), **(properties or {})}
        source_rows = df.count()
        df.write.format("jdbc").options(**opts).mode("overwrite").save()
        count = (df.sparkSession.read.format("jdbc")
                 .options(**{k: v for k, v in opts.items() if k not in ("dbtable", "batchsize",
                                                                       "truncate")})
                 .option("query", f"SELECT COUNT(*) AS n FROM {target}").load().first()[0])
        out.append((name, source_rows, int(count), "OK" if int(count) == source_rows
                    else "MISMATCH"))
    return out


def describe(df: DataFrame, sample: int = 5) -> dict:
    """Row count, column count, schema and a few rows of a table."""
    return {"rows": df.count(), "columns": len(df.columns), "schema": df.schema.simpleString(),
            "sample": [r.asDict() for r in df.limit(sample).collect()]}
