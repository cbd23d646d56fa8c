"""Batch ingestion of landed feed responses, the archive, and backfill.

The batch job treats each landed response as one load.  It decodes every
response once into a staging table (one row per load, its records as an
array), then derives every sink from that table: the archive, the raw
append, the quarantine of bodies that are not JSON, and the activity log.
No step shuffles; each sink is a projection of the staged loads.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import ACTIVITY_LOG_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from contrail.session import configure, run_folder
from contrail.sources import archive as A
from contrail.sources import audit
from contrail.sources import messages as M
from contrail.sources import snapshots as S
from contrail.sources.tables import LOAD_COLUMN, append_raw, ensure_table, load_folder, read_table, table_exists, to_raw_schema

BATCH_PIPELINE = "batch_ingestion"
# Files of every run, recorded before it writes anything.
PLANNED = "landed_file string, run string"


@dataclass(frozen=True)
class BatchTables:
    """Where batch runs write.  Each table holds one folder per run."""

    raw: str
    activity_log: str
    archive: str
    quarantine: str
    staging: str
    ledger: str
    planned: str

    @classmethod
    def under(cls, folder: str) -> "BatchTables":
        return cls(
            raw=f"{folder}/flights_raw",
            activity_log=f"{folder}/activity_log",
            archive=f"{folder}/batch",
            quarantine=f"{folder}/quarantine_responses",
            staging=f"{folder}/staging_loads",
            ledger=f"{folder}/loaded_responses",
            planned=f"{folder}/planned_responses",
        )


@dataclass(frozen=True)
class BatchRun:
    run_time: dt.datetime
    run_id: str | None
    loads: int
    tables: BatchTables
    archive_error: str | None
    log_error: str | None


# Ledger status of a planned file that was gone when its run was finished.
MISSING = "MISSING"


def pending_responses(spark: SparkSession, snapshots: DataFrame, ledger: str) -> DataFrame:
    """Landed responses not yet recorded as loaded in the ledger."""
    if not table_exists(spark, ledger):
        return snapshots
    loaded = spark.read.parquet(ledger).where(F.col("status") != F.lit(MISSING))
    return snapshots.join(loaded.select("landed_file"), "landed_file", "left_anti")


def unfinished_files(spark: SparkSession, tables: BatchTables) -> DataFrame:
    """``landed_file`` and ``run`` of the planned runs that have not written their ledger."""
    planned = spark.read.schema(PLANNED).parquet(tables.planned)
    if not table_exists(spark, tables.ledger):
        return planned
    finished = spark.read.parquet(tables.ledger).select(F.col(LOAD_COLUMN).alias("finished")).distinct()
    return planned.join(finished, F.concat(F.lit(f"{BATCH_PIPELINE}-"), "run") == F.col("finished"), "left_anti")


def run_id(pending: DataFrame) -> tuple[int, str]:
    """Count and a new id for a set of responses.

    The id is recorded with the run's files before it loads them, so that a
    rerun after a failure rewrites that run's folders instead of adding to them.
    """
    r = pending.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("landed_file").cast("decimal(38,0)")).alias("h")
    ).first()
    n = int(r["n"])
    digest = int(r["h"] or 0) % (1 << 64)
    return n, f"{n}_{digest:016x}_{uuid.uuid4().hex[:8]}"


def _load_status(staged: DataFrame) -> DataFrame:
    """Per load: ``status``, ``record_count`` (rows appended) and ``error_message``."""
    failed_json = ~F.col("body_is_json")
    empty = F.col("decoded") == 0
    violated = F.col("violations") > 0
    status = (
        F.when(failed_json, F.lit(audit.FAILED))
        .when(empty, F.lit(audit.WARNING))
        .when(violated, F.lit(audit.FAILED))
        .otherwise(F.lit(audit.SUCCESS))
    )
    error = (
        F.when(failed_json, F.lit("response body is not valid JSON"))
        .when(empty, F.lit(None))
        .when(violated, F.format_string("%d records lack icao24 or origin_country", F.col("violations")))
    )
    count = F.when(status == F.lit(audit.SUCCESS), F.col("decoded")).otherwise(F.lit(0))
    return staged.withColumns({"status": status, "error_message": error, "record_count": count.cast("bigint")})


def run_batch_ingest(
    spark: SparkSession,
    snapshots: DataFrame,
    tables: BatchTables,
    now: dt.datetime | None = None,
    archive: bool = True,
) -> BatchRun:
    """Decode, archive, append and log every pending landed response, one load each.

    Responses already in the ledger are skipped.  A run first records its
    files, every sink overwrites the run's own folder, and the ledger is
    written last.  A run that failed part-way is finished first, with its own
    files and folders, whatever has landed since; so each response loads once.
    Files of it that have gone meanwhile are noted as missing, and load when
    they land again.  A run that fails adds a FAILED row to the activity log;
    the runs after it still load, then its error is raised.
    ``now`` is the job's clock: the one ingestion timestamp of every row and
    the archive folder's name.  An archive failure is reported, not raised;
    a failed log write likewise.
    """
    configure(spark)
    now = now or audit.now_utc()
    ensure_tables(spark, tables)
    unfinished = unfinished_files(spark, tables)
    runs = sorted(row["run"] for row in unfinished.select("run").distinct().collect())
    pending = pending_responses(spark, snapshots, tables.ledger).join(unfinished, "landed_file", "left_anti")
    loads, new_run = run_id(pending)
    if loads:
        pending.select("landed_file", F.lit(new_run).alias("run")).write.mode("append").parquet(tables.planned)
        runs.append(new_run)
    done = BatchRun(now, None, 0, tables, None, None)
    failure = None
    for rid in runs:
        files = spark.read.schema(PLANNED).parquet(tables.planned).where(F.col("run") == rid).select("landed_file")
        try:
            archive_error, log_error = _load(spark, snapshots, files, rid, tables, now, archive)
        except Exception as exc:
            failure = failure or exc
            continue
        done = BatchRun(
            now, rid, done.loads + files.count(), tables, done.archive_error or archive_error, done.log_error or log_error
        )
    if failure is not None:
        raise failure
    return done


def ensure_tables(spark: SparkSession, tables: BatchTables) -> None:
    """Create the tables that readers expect, empty, where they are missing."""
    ensure_table(spark, load_folder(tables.raw, BATCH_PIPELINE, "created"), RAW_SCHEMA)
    ensure_table(spark, load_folder(tables.activity_log, BATCH_PIPELINE, "created"), ACTIVITY_LOG_SCHEMA)
    ensure_table(spark, tables.planned, PLANNED)


def _load(
    spark: SparkSession, snapshots: DataFrame, files: DataFrame, rid: str, tables: BatchTables, now: dt.datetime, archive: bool
) -> tuple[str | None, str | None]:
    """Load one run's responses; a failure is logged and raised."""
    try:
        return _write_run(spark, snapshots, files, rid, tables, now, archive)
    except Exception as exc:
        failed = load_folder(tables.activity_log, BATCH_PIPELINE, f"{rid}-failed-{uuid.uuid4().hex[:8]}")
        audit.append_log(audit.log_row(spark, BATCH_PIPELINE, 0, audit.FAILED, str(exc)), failed)
        raise


def _write_run(
    spark: SparkSession, snapshots: DataFrame, files: DataFrame, rid: str, tables: BatchTables, now: dt.datetime, archive: bool
) -> tuple[str | None, str | None]:
    """Write every table of one run; returns the errors of its archive and its log, if any."""

    def part(table: str) -> str:
        return load_folder(table, BATCH_PIPELINE, rid)

    pending = snapshots.join(files, "landed_file", "left_semi")
    S.landed_loads(pending, now).write.mode("overwrite").parquet(part(tables.staging))
    staged = _load_status(spark.read.parquet(part(tables.staging)))

    archive_error = None
    if archive:
        try:
            A.write_archive(spark, staged, part(tables.archive), now.strftime("%Y%m%d_%H%M%S"))
        except Exception as exc:  # a failed archive write does not stop the load
            archive_error = str(exc)
            audit.log.warning("archive write failed: %s", exc)

    accepted = staged.where(F.col("status") == F.lit(audit.SUCCESS)).select(F.inline("records"))
    to_raw_schema(accepted).write.mode("overwrite").parquet(part(tables.raw))

    staged.where(~F.col("body_is_json")).select("landed_file", "landed_at", F.col("unparsed_body").alias("body")).write.mode(
        "overwrite"
    ).parquet(part(tables.quarantine))

    log_rows = staged.select(
        *audit.log_columns(BATCH_PIPELINE, F.col("record_count"), F.col("status"), F.col("error_message"))
    )
    log_error = audit.append_log(log_rows, part(tables.activity_log), mode="overwrite")
    gone = files.join(staged, "landed_file", "left_anti").withColumn("status", F.lit(MISSING))
    ledger = staged.select("landed_file", "status").unionByName(gone)
    ledger.withColumn("loaded_at", F.lit(now).cast("timestamp")).write.mode("overwrite").parquet(part(tables.ledger))
    return archive_error, log_error


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, "snapshots")


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response as a typed snapshot, corrupt bodies flagged."""
    return S.snapshot_scan(_snapshots(spark, root))


def states_explode(spark: SparkSession, root: str) -> DataFrame:
    """Every usable state of every landed response."""
    return S.states_explode(_snapshots(spark, root))


def malformed_states(spark: SparkSession, root: str) -> DataFrame:
    """Every state that decoding skips."""
    return S.malformed_states(_snapshots(spark, root))


def states_decode(spark: SparkSession, root: str) -> DataFrame:
    """The 14 typed fields of every usable state."""
    return S.states_decode(_snapshots(spark, root))


def states_decode_flat(spark: SparkSession, root: str) -> DataFrame:
    """States decoded as the flat producer does ('' for missing text)."""
    return S.states_decode(_snapshots(spark, root), flat=True)


def ingestion_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Decoded states stamped with the batch source and one run time."""
    return S.stamp(S.states_decode(_snapshots(spark, root)), "batch", audit.now_utc())


def raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every load that passes the required-column check; counts per load.

    Creates the raw table with the declared schema first when it is missing.
    """
    tables = BatchTables.under(run_folder(spark, "raw_append"))
    loads = S.landed_loads(_snapshots(spark, root), audit.now_utc())
    loads.write.mode("errorifexists").parquet(tables.staging)
    staged = spark.read.parquet(tables.staging)
    accepted = staged.where(F.col("violations") == 0)
    append_raw(spark, accepted.select(F.inline("records")).select(*RAW_COLUMNS), tables.raw)
    return staged.select(
        "landed_file",
        F.when(F.col("violations") == 0, F.col("decoded")).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        (F.col("violations") == 0).alias("accepted"),
    )


def batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job over all landed responses; the rows it appended."""
    run = run_batch_ingest(spark, _snapshots(spark, root), BatchTables.under(run_folder(spark, "batch_ingest")))
    return spark.read.parquet(run.tables.raw).select(*RAW_COLUMNS)


def activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch job; the activity log rows it wrote, one per load."""
    run = run_batch_ingest(spark, _snapshots(spark, root), BatchTables.under(run_folder(spark, "activity_log")))
    return spark.read.parquet(run.tables.activity_log).select(*ACTIVITY_LOG_SCHEMA.fieldNames())


def archive_write(spark: SparkSession, root: str) -> DataFrame:
    """Archive every load's decoded records; one row per file written."""
    folder = run_folder(spark, "archive_write")
    now = audit.now_utc()
    loads = S.landed_loads(_snapshots(spark, root), now)
    staging = f"{folder}/staging_loads"
    loads.write.mode("errorifexists").parquet(staging)
    return A.write_archive(spark, spark.read.parquet(staging), f"{folder}/batch", now.strftime("%Y%m%d_%H%M%S"))


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Reload archive files into raw rows, appended to a raw table; the rows reloaded.

    Files that are unreadable or fail the required-column check are written
    to a failure report beside the table.
    """
    configure(spark)
    folder = run_folder(spark, "archive_backfill")
    archive = A.read_archive(read_table(spark, root, "archive_files"))
    staging = f"{folder}/staging_archive"
    archive.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    A.backfill_failures(staged).write.mode("errorifexists").parquet(f"{folder}/failed_archive_files")
    append_raw(spark, A.backfill_rows(staged), f"{folder}/flights_raw")
    return spark.read.parquet(f"{folder}/flights_raw").select(*RAW_COLUMNS)


def envelope_encode(spark: SparkSession, root: str) -> DataFrame:
    """One envelope message per landed response with states."""
    return M.envelope_encode(_snapshots(spark, root), audit.now_utc())


def flat_encode(spark: SparkSession, root: str) -> DataFrame:
    """One flat message per usable state."""
    return M.flat_encode(_snapshots(spark, root), audit.now_utc())
