"""Streaming ingestion of feed messages into raw report tables.

Messages are deduplicated by ``message_id``.  A stream remembers every id it
has loaded, so a message counts once however late it or its copies arrive.
Only the ids are kept, in the state store on the executors' disks
(``session.configure``) and in the checkpoint.

Writers use ``foreachBatch`` and write each micro-batch into its own folder,
named for the loader, its checkpoint and the batch, with overwrite; several
loaders can so share a table.  A replayed batch (after a
failure, from the checkpoint) rewrites exactly its own folders, so no
message's rows are lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.operators.dedup import KEY
from contrail.schemas import RAW_COLUMNS, RAW_SCHEMA
from contrail.sources import audit
from contrail.sources import messages as M
from contrail.session import stream_start
from contrail.sources.tables import LOAD_COLUMN, load_folder, read_or_empty

SUBSCRIBER_PIPELINE = "stream_subscriber"
FLAT_PIPELINE = "stream_flat_loader"
FIRST_WINS = "stream_first_wins"


def deduplicated(messages: DataFrame) -> DataFrame:
    """Each ``message_id`` once, however often and however late it is delivered."""
    return messages.dropDuplicates(["message_id"])


@dataclass(frozen=True)
class StreamTables:
    """Where one streaming ingest writes."""

    raw: str
    activity_log: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamTables":
        return cls(
            raw=f"{folder}/flights_raw",
            activity_log=f"{folder}/activity_log",
            quarantine=f"{folder}/quarantine_messages",
            checkpoint=f"{folder}/_checkpoint",
        )


def stream_name(pipeline: str, checkpoint: str) -> str:
    """Name of a stream that stays the same over restarts and differs for every checkpoint."""
    return f"{pipeline}-{zlib.crc32(checkpoint.encode()):08x}"


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """Every committed micro-batch of a stream-written table, without the batch column."""
    df = read_or_empty(spark, table, schema)
    return df.select(*schema.fieldNames())


def _log_rows(classified: DataFrame, pipeline: str, at: dt.datetime, loaded_kind: str, failed_kinds: list[str]) -> DataFrame:
    loaded = F.col("kind") == F.lit(loaded_kind)
    rows = classified.where(F.col("kind").isin([loaded_kind] + failed_kinds))
    count = F.when(loaded, F.size("records") if loaded_kind == M.ENVELOPE else F.lit(1)).otherwise(F.lit(0))
    status = F.when(loaded, F.lit(audit.SUCCESS)).otherwise(F.lit(audit.FAILED))
    error = F.when(~loaded, F.concat(F.lit("message "), F.col("message_id"), F.lit(": "), F.col("kind")))
    return rows.select(*audit.log_columns(pipeline, count, status, error, at))


def write_envelope_batch(batch: DataFrame, batch_id: int, tables: StreamTables) -> None:
    """Load one micro-batch of envelope messages: rows, quarantine and log."""
    now = audit.now_utc()
    stream = stream_name(SUBSCRIBER_PIPELINE, tables.checkpoint)
    classified = M.classify(batch).persist()
    try:
        rows = M.envelope_rows(classified, F.lit(now).cast("timestamp"))
        rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(load_folder(tables.raw, stream, batch_id))
        M.quarantined(classified).write.mode("overwrite").parquet(load_folder(tables.quarantine, stream, batch_id))
        log = _log_rows(classified, SUBSCRIBER_PIPELINE, now, M.ENVELOPE, [M.UNPARSEABLE, M.MISSING_REQUIRED])
        log.write.mode("overwrite").parquet(load_folder(tables.activity_log, stream, batch_id))
    finally:
        classified.unpersist()


def start_envelope_ingest(
    messages: DataFrame,
    tables: StreamTables,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the envelope subscriber over a stream of feed messages."""
    writer = (
        deduplicated(messages)
        .writeStream.foreachBatch(lambda df, bid: write_envelope_batch(df, bid, tables))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_start(messages.sparkSession):
        return writer.start()


def write_flat_batch(batch: DataFrame, batch_id: int, tables: StreamTables) -> None:
    """Load one micro-batch of flat messages: rows, quarantine and log."""
    now = audit.now_utc()
    stream = stream_name(FLAT_PIPELINE, tables.checkpoint)
    classified = M.classify(batch).persist()
    rows = M.flat_rows(classified).withColumn("_bad", M.flat_lacks_required()).persist()
    try:
        rows.where(~F.col("_bad")).select(*RAW_COLUMNS).write.mode("overwrite").parquet(load_folder(tables.raw, stream, batch_id))
        bad = rows.where(F.col("_bad")).select("message_id")
        quarantine = classified.join(bad, "message_id", "left_semi").select(
            "message_id", "publish_time", F.lit(M.MISSING_REQUIRED).alias("reason"), "data"
        )
        quarantine.write.mode("overwrite").parquet(load_folder(tables.quarantine, stream, batch_id))
        log = rows.select(
            *audit.log_columns(
                FLAT_PIPELINE,
                F.when(F.col("_bad"), F.lit(0)).otherwise(F.lit(1)),
                F.when(F.col("_bad"), F.lit(audit.FAILED)).otherwise(F.lit(audit.SUCCESS)),
                F.when(F.col("_bad"), F.concat(F.lit("message "), F.col("message_id"), F.lit(": missing_required"))),
                now,
            )
        )
        log.write.mode("overwrite").parquet(load_folder(tables.activity_log, stream, batch_id))
    finally:
        rows.unpersist()
        classified.unpersist()


def start_flat_ingest(
    messages: DataFrame,
    tables: StreamTables,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the flat-message loader over a stream of feed messages."""
    writer = (
        deduplicated(messages)
        .writeStream.foreachBatch(lambda df, bid: write_flat_batch(df, bid, tables))
        .option("checkpointLocation", tables.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_start(messages.sparkSession):
        return writer.start()


def _earliest_per_key(rows: DataFrame) -> DataFrame:
    """Within one micro-batch, the earliest row of each non-null key.

    Earliest is by publish time, then message id as a number, then position
    in flights; a partial ``min`` over a struct in that order, so a hot key is
    reduced before the shuffle.
    """
    order = F.struct(
        F.col("publish_time"),
        F.col("message_id").try_cast("decimal(38,0)").alias("message_number"),
        F.col("flight_index"),
        *[F.col(c) for c in RAW_COLUMNS],
    )
    keyed = rows.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
    return keyed.groupBy(*KEY).agg(F.min(order).alias("_first")).select(*[F.col(f"_first.{c}").alias(c) for c in RAW_COLUMNS])


def _existing_keys(spark: SparkSession, table: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys of ``candidates`` already present in ``table``.

    The table is first narrowed to the batch's time range (Parquet row groups
    outside it are skipped), then semi-joined with the batch's keys; Spark
    picks the join by their size.
    """
    keys = candidates.select(*KEY).distinct()
    bounds = keys.agg(
        F.count(F.lit(1)).alias("n"), F.min("time_position").alias("lo"), F.max("time_position").alias("hi")
    ).first()
    if not bounds["n"]:
        return spark.createDataFrame([], keys.schema)
    narrowed = table.select(*KEY).where(F.col("time_position").between(bounds["lo"], bounds["hi"]))
    return narrowed.join(keys, KEY, "left_semi").distinct()


def write_first_wins_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    appended: str,
    existing: DataFrame,
    stream: str,
) -> None:
    """Append a micro-batch's rows whose key is new to ``existing`` and to all that ``appended`` holds.

    ``stream`` names the loader, so that several can feed one table.
    """
    now = audit.now_utc()
    classified = M.classify(batch)
    rows = M.envelope_rows(classified, F.lit(now).cast("timestamp")).persist()
    first = _earliest_per_key(rows).persist()
    try:
        stored = read_or_empty(spark, appended, RAW_SCHEMA)
        if LOAD_COLUMN in stored.columns:
            # A replayed batch must not find its own earlier attempt.
            stored = stored.where(F.col(LOAD_COLUMN) != F.lit(f"{stream}-{batch_id}"))
        earlier = stored.select(*RAW_COLUMNS)
        seen = _existing_keys(spark, existing.select(*RAW_COLUMNS).unionByName(earlier), first)
        new_keyed = first.join(seen, KEY, "left_anti")
        unkeyed = rows.where(F.col("time_position").isNull() | F.col("icao24").isNull()).select(*RAW_COLUMNS)
        out = new_keyed.select(*RAW_COLUMNS).unionByName(unkeyed)
        out.write.mode("overwrite").parquet(load_folder(appended, stream, batch_id))
    finally:
        first.unpersist()
        rows.unpersist()


def start_first_wins_ingest(
    spark: SparkSession,
    messages: DataFrame,
    existing: DataFrame,
    appended: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append streamed reports only when their key is new (first write wins).

    Streams that run at the same time do not see each other's open batches;
    run those that may send the same keys one after another.
    """
    stream = stream_name(FIRST_WINS, checkpoint)
    writer = (
        deduplicated(messages)
        .writeStream.foreachBatch(lambda df, bid: write_first_wins_batch(spark, df, bid, appended, existing, stream))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_start(spark):
        return writer.start()


def appended_rows(messages: DataFrame, stamp: Column | None = None) -> DataFrame:
    """The rows the envelope subscriber appends, as a stream transform.

    Carries ``message_id``, ``publish_time`` and ``flight_index`` besides the
    16 raw columns.  ``stamp`` defaults to the micro-batch time.
    """
    classified = M.classify(deduplicated(messages))
    return M.envelope_rows(classified, stamp if stamp is not None else F.current_timestamp())

