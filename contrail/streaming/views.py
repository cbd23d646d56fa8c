"""Running views over the envelope stream, and stateless stream outputs.

Aggregating views keep their state in the checkpoint (so they survive
restarts) and, in complete mode, rewrite a small result table each
micro-batch.  Their state is small: one row per hour, region or aircraft,
plus the message-id dedup window.  Exact distinct counts are not supported
on streams; the region view counts aircraft with a HyperLogLog++ sketch.

Every view is a plain function of a message DataFrame: given a batch of
messages it returns what the stream returns when run to completion over
them, which is how the views are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.numeric import kmh
from contrail.operators import anomaly
from contrail.operators.analytics import APPROX_RSD
from contrail.operators.cleaning import airborne_valid, clean_flights, validity_condition
from contrail.session import stream_start
from contrail.sources.tables import replace_table
from contrail.sources import messages as M
from contrail.streaming.ingest import appended_rows, deduplicated

_TRIGGER = {"availableNow": True}


def complete_to_table(view: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregating view in complete mode, publishing each batch's result.

    Each micro-batch writes a new version of the versioned table ``result``
    (named by batch id), so readers of ``read_current`` always see a whole
    result while the next one is written; a replayed batch rewrites its own
    version.
    """
    writer = (
        view.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: replace_table(df, result, f"{bid:012d}", mode="overwrite"))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _TRIGGER))
    )
    with stream_start(view.sparkSession):
        return writer.start()


def append_to_table(stream: DataFrame, result: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once, by the file sink's log)."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", result)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _TRIGGER))
    )
    with stream_start(stream.sparkSession):
        return writer.start()


def stream_stats(messages: DataFrame) -> DataFrame:
    """Messages received, records written, errors and latest publish time, one running row."""
    classified = M.classify(deduplicated(messages))
    loaded = F.col("kind") == F.lit(M.ENVELOPE)
    failed = F.col("kind").isin(M.UNPARSEABLE, M.MISSING_REQUIRED)
    return classified.agg(
        F.count(F.lit(1)).alias("messages_received"),
        F.coalesce(F.sum(F.when(loaded, F.size("records")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("records_written"),
        F.count_if(failed).alias("errors"),
        F.max("publish_time").alias("last_publish_time"),
    )


def _streamed_airborne(messages: DataFrame) -> DataFrame:
    rows = appended_rows(messages)
    return airborne_valid(clean_flights(rows))


def stream_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Running reports, speed and altitude by UTC hour over streamed airborne valid reports."""
    return (
        _streamed_airborne(messages)
        .where(F.col("hour_of_day").isNotNull())
        .groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            kmh(F.avg("velocity")).alias("avg_speed_kmh"),
            F.round(F.avg("baro_altitude"), 0).alias("avg_altitude_m"),
        )
    )


def stream_region_traffic(messages: DataFrame) -> DataFrame:
    """Running reports and sketch-counted aircraft per region over the stream."""
    return (
        _streamed_airborne(messages)
        .groupBy("geographic_region")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.approx_count_distinct("icao24", APPROX_RSD).alias("unique_aircraft"),
        )
    )


LATEST_POSITION_COLUMNS = [
    "icao24",
    "callsign",
    "origin_country",
    "time_position",
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "on_ground",
]


def stream_latest_positions(messages: DataFrame) -> DataFrame:
    """Each aircraft's latest streamed position; state is one row per aircraft.

    Latest is the greatest ``time_position``, then the later message
    (publish time, then id as a number), then the later flight position.
    """
    rows = appended_rows(messages).where(validity_condition() & F.col("time_position").isNotNull())
    order = F.struct(
        F.col("time_position"),
        F.col("publish_time"),
        F.col("message_id").try_cast("decimal(38,0)").alias("message_number"),
        F.col("flight_index"),
        *[F.col(c) for c in LATEST_POSITION_COLUMNS if c not in ("icao24", "time_position")],
    )
    latest = rows.groupBy("icao24").agg(F.max(order).alias("_latest"))
    return latest.select(
        *[F.col("icao24") if c == "icao24" else F.col(f"_latest.{c}").alias(c) for c in LATEST_POSITION_COLUMNS]
    )


def stream_anomaly_scoring(messages: DataFrame, model: anomaly.AnomalyModel) -> DataFrame:
    """Each streamed report usable as a feature row, scored against the model as it arrives."""
    rows = appended_rows(messages).where(
        validity_condition()
        & (F.col("on_ground") == F.lit(False))
        & F.col("velocity").isNotNull()
        & (F.col("velocity") >= F.lit(0.0))
        & F.col("baro_altitude").isNotNull()
        & F.col("vertical_rate").isNotNull()
    )
    scored = anomaly.score(rows, model)
    return scored.select(
        "message_id",
        "flight_index",
        "icao24",
        "time_position",
        "velocity",
        "baro_altitude",
        "vertical_rate",
        "centroid_id",
        "anomaly_score",
    )


def envelope_decode(messages: DataFrame) -> DataFrame:
    """One raw row per flight of every non-empty envelope, unchecked, with the consumer's clock."""
    classified = M.classify(deduplicated(messages))
    rows = M.envelope_rows(classified, F.current_timestamp(), only_loadable=False)
    return rows.drop("publish_time")


def flat_decode(messages: DataFrame) -> DataFrame:
    """One raw row per flat message, read by name, unchecked."""
    return M.flat_rows(M.classify(deduplicated(messages))).drop("publish_time")
