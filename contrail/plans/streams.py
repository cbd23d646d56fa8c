"""Streaming jobs run over the landed message and response tables.

Each function starts its stream over everything landed so far
(``availableNow``), waits for it to finish, and returns what the stream
wrote, read back.  Each run uses a fresh folder and checkpoint under the
session's workspace; the same jobs run continuously with a
``processingTime`` trigger through the ``contrail.streaming`` functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from contrail.plans.anomaly import stored_model
from contrail.plans.ingest import batch_ingest
from contrail.schemas import ACTIVITY_LOG_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from contrail.session import configure, run_folder
from contrail.sources.tables import current_version, read_current, read_or_empty, read_raw, table_path
from contrail.streaming import bounded, live
from contrail.streaming import ingest as I
from contrail.streaming import producers as P
from contrail.streaming import views as V
from contrail.streaming.sources import landed_stream

QUARANTINE_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("reason", StringType()),
        StructField("data", StringType()),
    ]
)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _messages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return landed_stream(spark, table_path(root, "feed_messages"))


def _responses(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return landed_stream(spark, table_path(root, "snapshots"))


def run_envelope_ingest(
    spark: SparkSession, root: str, job: str = "stream_ingest", tables: I.StreamTables | None = None
) -> I.StreamTables:
    """Run the envelope subscriber over all landed messages; where it wrote (by default, new tables)."""
    tables = tables or I.StreamTables.under(run_folder(spark, job))
    _finish(I.start_envelope_ingest(_messages(spark, root), tables))
    return tables


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows the envelope subscriber appended."""
    tables = run_envelope_ingest(spark, root)
    return I.read_batches(spark, tables.raw, RAW_SCHEMA)


def stream_failures(spark: SparkSession, root: str) -> DataFrame:
    """Messages the envelope subscriber quarantined."""
    tables = run_envelope_ingest(spark, root, "stream_failures")
    return I.read_batches(spark, tables.quarantine, QUARANTINE_SCHEMA)


def stream_activity_log(spark: SparkSession, root: str) -> DataFrame:
    """Activity log rows the envelope subscriber wrote, one per loaded or failed message."""
    tables = run_envelope_ingest(spark, root, "stream_activity_log")
    return I.read_batches(spark, tables.activity_log, ACTIVITY_LOG_SCHEMA)


def stream_ingest_flat(spark: SparkSession, root: str) -> DataFrame:
    """Rows the flat-message loader appended."""
    tables = I.StreamTables.under(run_folder(spark, "stream_ingest_flat"))
    _finish(I.start_flat_ingest(_messages(spark, root), tables))
    return I.read_batches(spark, tables.raw, RAW_SCHEMA)


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streamed rows appended only when their key is new to flights_raw and the stream."""
    folder = run_folder(spark, "stream_dedup")
    existing = read_raw(spark, root)
    appended = f"{folder}/appended"
    _finish(I.start_first_wins_ingest(spark, _messages(spark, root), existing, appended, f"{folder}/_checkpoint"))
    return I.read_batches(spark, appended, RAW_SCHEMA)


def stream_dedup_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Streamed rows appended when their key is new to the stream's last hour; late ones are never lost."""
    folder = run_folder(spark, "stream_dedup_bounded")
    appended = f"{folder}/flights_raw"
    _finish(bounded.start_bounded_ingest(_messages(spark, root), appended, f"{folder}/_checkpoint"))
    return I.read_batches(spark, appended, bounded.APPENDED_SCHEMA)


def live_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every flight of the message feed, kept current while the stream ran."""
    tables = live.LiveTables.under(run_folder(spark, "live_flights"))
    _finish(live.start_live_flights(_messages(spark, root), tables))
    return live.read_flights(spark, tables)


def live_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised over the message feed: two aircraft closer than the usual separation."""
    tables = live.LiveTables.under(run_folder(spark, "live_encounters"))
    _finish(live.start_live_encounters(_messages(spark, root), tables))
    return live.read_encounters(spark, tables)


def _complete(spark: SparkSession, make_view, source: DataFrame, job: str) -> DataFrame:
    """Run a running view to completion; with no input at all, the view of an empty batch."""
    folder = run_folder(spark, job)
    result = f"{folder}/result"
    _finish(V.complete_to_table(make_view(source), result, f"{folder}/_checkpoint"))
    if current_version(spark, result) is not None:
        return read_current(spark, result)
    return make_view(spark.createDataFrame([], source.schema))


def _appended(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    folder = run_folder(spark, job)
    result = f"{folder}/result"
    _finish(V.append_to_table(stream, result, f"{folder}/_checkpoint"))
    return read_or_empty(spark, result, stream.schema)


def stream_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of the envelope stream."""
    return _complete(spark, V.stream_stats, _messages(spark, root), "stream_stats")


def stream_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Running hourly traffic of streamed airborne valid reports."""
    return _complete(spark, V.stream_hourly_traffic, _messages(spark, root), "stream_hourly_traffic")


def stream_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Running reports and aircraft per region of streamed airborne valid reports."""
    return _complete(spark, V.stream_region_traffic, _messages(spark, root), "stream_region_traffic")


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed aircraft's latest position."""
    return _complete(spark, V.stream_latest_positions, _messages(spark, root), "stream_latest_positions")


def stream_anomaly_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Streamed reports scored against the stored model."""
    model = stored_model(spark, root)
    return _appended(spark, V.stream_anomaly_scoring(_messages(spark, root), model), "stream_anomaly_scoring")


def envelope_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every flight of every non-empty envelope, as raw rows."""
    return _appended(spark, V.envelope_decode(_messages(spark, root)), "envelope_decode")


def flat_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every flat message, as a raw row."""
    return _appended(spark, V.flat_decode(_messages(spark, root)), "flat_decode")


def snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses with states, as a stream of snapshots."""
    return _appended(spark, P.snapshot_stream(_responses(spark, root)), "snapshot_stream")


def envelope_publish(spark: SparkSession, root: str) -> DataFrame:
    """Envelope messages published to a message folder, one per response with states."""
    return _appended(spark, P.envelope_messages(_responses(spark, root)), "envelope_publish")


def flat_publish(spark: SparkSession, root: str) -> DataFrame:
    """Flat messages published to a message folder, one per usable state."""
    return _appended(spark, P.flat_messages(_responses(spark, root)), "flat_publish")


def raw_union(spark: SparkSession, root: str) -> DataFrame:
    """Batch-loaded and stream-loaded rows as one raw row set, matched by name."""
    batch = batch_ingest(spark, root)
    stream = stream_ingest(spark, root)
    return batch.select(*RAW_COLUMNS).unionByName(stream.select(*RAW_COLUMNS))

