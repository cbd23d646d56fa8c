"""Looking after loads: recovering refused ones, and comparing the log with the table.

The loaders refuse a load whole when one of its records lacks an aircraft id
or a country.  ``run_salvage`` appends the sound records of such loads and sets
the others aside.  ``audit_loads`` compares what each loader logged with what
it stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.plans.ingest import BATCH_PIPELINE, BatchTables, run_batch_ingest
from contrail.plans.streams import run_envelope_ingest
from contrail.schemas import ACTIVITY_LOG_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from contrail.session import configure, run_folder
from contrail.sources import audit
from contrail.sources import messages as M
from contrail.sources import snapshots as S
from contrail.sources.tables import LOAD_COLUMN, load_folder, read_or_empty, read_table
from contrail.streaming.ingest import SUBSCRIBER_PIPELINE, StreamTables, deduplicated

SALVAGE_PIPELINE = "load_salvage"
RECORD_SCHEMA = StructType([StructField("load_id", StringType())] + RAW_SCHEMA.fields)
LEDGER_SCHEMA = "load_id string, load string"
# Each loader's name in the activity log, and the source it stamps on its rows.
LOADERS = {BATCH_PIPELINE: "batch", SUBSCRIBER_PIPELINE: M.INGESTION_TYPE}


@dataclass(frozen=True)
class SalvageTables:
    """Where salvage writes; ``raw`` and ``activity_log`` can be those of the loaders."""

    raw: str
    activity_log: str
    staging: str
    set_aside: str
    ledger: str

    @classmethod
    def under(cls, folder: str) -> "SalvageTables":
        return cls(
            raw=f"{folder}/flights_raw",
            activity_log=f"{folder}/activity_log",
            staging=f"{folder}/refused_records",
            set_aside=f"{folder}/records_set_aside",
            ledger=f"{folder}/salvaged_loads",
        )


def refused_records(snapshots: DataFrame, messages: DataFrame, now: dt.datetime) -> DataFrame:
    """Every record of the responses and messages that their loader refuses whole."""
    responses = S.landed_loads(snapshots, now)
    # Emptied rather than filtered: a filter would parse each body once more.
    records = F.when(F.col("violations") > 0, F.col("records"))
    batch = responses.select(F.col("landed_file").alias("load_id"), F.explode_outer(records).alias("r"))
    batch = batch.where("r is not null").select("load_id", *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])
    classified = M.classify(deduplicated(messages))
    refused = classified.withColumn("kind", F.when(F.col("kind") == M.MISSING_REQUIRED, F.col("kind")))
    streamed = M.envelope_rows(refused, F.lit(now).cast("timestamp"), only_loadable=False)
    return batch.unionByName(streamed.select(F.col("message_id").alias("load_id"), *RAW_COLUMNS))


def run_salvage(spark: SparkSession, snapshots: DataFrame, messages: DataFrame, tables: SalvageTables) -> int:
    """Append the sound records of refused loads, each load once; returns the number of this run.

    Runs are numbered by the finished ones before them, and the ledger of
    salvaged loads is written last.  A run that breaks off so leaves its number
    to the next, which replaces all that it wrote.
    """
    configure(spark)
    ledger = read_or_empty(spark, tables.ledger, StructType.fromDDL(LEDGER_SCHEMA))
    run = ledger.select(LOAD_COLUMN).distinct().count()
    now = audit.now_utc()
    done = ledger.select("load_id")
    snapshots = snapshots.join(done.toDF("landed_file"), "landed_file", "left_anti")
    messages = messages.join(done.toDF("message_id"), "message_id", "left_anti")

    def part(table: str) -> str:
        return load_folder(table, SALVAGE_PIPELINE, run)

    refused_records(snapshots, messages, now).write.mode("overwrite").parquet(part(tables.staging))
    staged = spark.read.schema(RECORD_SCHEMA).parquet(part(tables.staging))
    sound = F.col("icao24").isNotNull() & F.col("origin_country").isNotNull()
    staged.where(sound).select(*RAW_COLUMNS).write.mode("overwrite").parquet(part(tables.raw))
    staged.where(~sound).write.mode("overwrite").parquet(part(tables.set_aside))
    counts = staged.where(sound).groupBy("load_id").agg(F.count("*").alias("records"))
    log = counts.select(*audit.log_columns(SALVAGE_PIPELINE, F.col("records"), F.lit(audit.SUCCESS), F.lit(None), now))
    audit.append_log(log, part(tables.activity_log), mode="overwrite")
    loads = staged.select("load_id").distinct()
    if not loads.isEmpty():
        loads.write.mode("overwrite").parquet(part(tables.ledger))
    return run


def salvaged(spark: SparkSession, tables: SalvageTables) -> DataFrame:
    """The recovered records of all finished runs, with the load that each came from."""
    finished = read_or_empty(spark, tables.ledger, StructType.fromDDL(LEDGER_SCHEMA)).select(LOAD_COLUMN).distinct()
    staged = read_or_empty(spark, tables.staging, StructType(RECORD_SCHEMA.fields + [StructField(LOAD_COLUMN, StringType())]))
    sound = F.col("icao24").isNotNull() & F.col("origin_country").isNotNull()
    return staged.join(finished, LOAD_COLUMN, "left_semi").where(sound).select(*RECORD_SCHEMA.fieldNames())


def failed_load_salvage(spark: SparkSession, root: str) -> DataFrame:
    """Recover the sound records of all refused loads; the records recovered."""
    configure(spark)
    tables = SalvageTables.under(run_folder(spark, "failed_load_salvage"))
    run_salvage(spark, read_table(spark, root, "snapshots"), read_table(spark, root, "feed_messages"), tables)
    return salvaged(spark, tables)


def audit_loads(raw: DataFrame, log: DataFrame) -> DataFrame:
    """One row per loader: its loads by status, the records it logged and the rows it stored."""
    spark = raw.sparkSession
    loaders = spark.createDataFrame(list(LOADERS.items()), "pipeline string, ingestion_source string")
    status = F.col("status")
    logged = log.groupBy("pipeline").agg(
        *[F.count_if(status == value).alias(f"{value.lower()}_loads") for value in (audit.SUCCESS, audit.WARNING, audit.FAILED)],
        F.sum(F.when(status == audit.SUCCESS, F.col("record_count"))).alias("logged_records"),
    )
    stored = raw.groupBy("ingestion_source").agg(F.count("*").alias("stored_rows"))
    found = loaders.join(logged, "pipeline", "left").join(stored, "ingestion_source", "left")
    counts = ["success_loads", "warning_loads", "failed_loads", "logged_records", "stored_rows"]
    return found.select("pipeline", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run both loaders into one raw table and one activity log, and compare the two."""
    configure(spark)
    folder = run_folder(spark, "load_audit")
    tables = BatchTables.under(folder)
    run_batch_ingest(spark, read_table(spark, root, "snapshots"), tables)
    run_envelope_ingest(spark, root, tables=StreamTables.under(folder))
    raw = spark.read.parquet(tables.raw).select(*RAW_COLUMNS)
    return audit_loads(raw, spark.read.parquet(tables.activity_log).select(*ACTIVITY_LOG_SCHEMA.fieldNames()))
