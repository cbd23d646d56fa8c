"""First-write-wins loading that remembers keys for a bounded time.

A key is an aircraft and a position time.  The stream's state holds each key
that was appended, until no repeat of it counts any more: an hour after the
appended message was published, in the clock of the messages, which runs an
hour behind the newest one.  So the state grows with the traffic of two hours
and not with the life of the stream.  A report that is new is appended however
late it comes.  Keys are looked after in a fixed number of groups, so that a
batch costs so many calls at most, however many reports it brings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from contrail.schemas import RAW_COLUMNS, RAW_SCHEMA, REPORT_COLUMNS
from contrail.session import stream_start
from contrail.sources import audit
from contrail.sources import messages as M
from contrail.sources.tables import load_folder
from contrail.streaming.ingest import stream_name

BOUNDED = "stream_first_reports"
REMEMBERED_MS = 60 * 60 * 1000

PLACE = [StructField("message_id", StringType()), StructField("flight_index", IntegerType()), StructField("publish_time", TimestampType())]
# The appended rows also tell which flight of which message they are.
APPENDED_SCHEMA = StructType(PLACE + RAW_SCHEMA.fields)

_TIMES = ("time_position", "last_contact")
_RECORD = StructType([f for f in RAW_SCHEMA.fields if f.name in REPORT_COLUMNS and f.name not in _TIMES])
_RECORD_TEXT = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in _RECORD.fields] + [f"{name} long" for name in _TIMES])


# Keys are looked after in so many groups, each of which has one entry in the stream's state.  Fixed for the life of a checkpoint.
GROUPS = 256
_ORDER = ["published_us", "number", "message_id", "flight_index", "record"]


def _first_rows(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """The first row of each key."""
    return pd.concat(parts, ignore_index=True).sort_values(_ORDER).drop_duplicates("key")


class FirstOnly(StatefulProcessor):
    """Chooses the first row of each key of a group, and none while the key is remembered."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The remembered keys with the milliseconds at which each is forgotten, as a JSON object.
        self.appended = handle.getValueState("appended", "keys string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parts, held, kept = [], 0, 0
        for batch in rows:
            parts.append(batch.assign(number=[int(name) if name.isdecimal() else -1 for name in batch["message_id"]]))
            held += len(batch)
            if held > 2 * kept + 10_000:  # repeats do not pile up
                parts = [_first_rows(parts)]
                held = kept = len(parts[0])
        if not held:
            return
        first = _first_rows(parts)
        known = self._remembered()
        new = first[~first["key"].isin(known.keys())]
        if new.empty:
            return
        # The clock will pass an hour before the newest row; what it has passed by then need not be remembered.
        clock = max(timerValues.getCurrentWatermarkInMs(), int(first["published_us"].max()) // 1000 - REMEMBERED_MS)
        forgotten = new["published_us"] // 1000 + REMEMBERED_MS
        self._remember(known | dict(zip(new["key"], forgotten.tolist(), strict=True)), clock, timed=self.appended.exists())
        yield new[["published_us", "message_id", "flight_index", "record"]]

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._remember(self._remembered(), timerValues.getCurrentWatermarkInMs(), timed=False)
        return iter(())

    def _remembered(self) -> dict[str, int]:
        return json.loads(self.appended.get()[0]) if self.appended.exists() else {}

    def _remember(self, keys: dict[str, int], clock: int, timed: bool) -> None:
        """Keep the keys that the clock has not passed.  A group with an entry always has one timer; ``timed`` if it has it already."""
        keys = {name: forgotten for name, forgotten in keys.items() if forgotten > clock}
        if keys or timed:
            self.appended.update((json.dumps(keys),))
            if not timed:
                self.handle.registerTimer(max(keys.values()))
        elif self.appended.exists():
            self.appended.clear()

    def close(self) -> None:
        pass


def first_reports(messages: DataFrame) -> DataFrame:
    """The reports of a message stream that come first with their key, without a load stamp.

    Of rows that arrive together, the first published counts, then the smaller
    message id as a number, then the place in the message.  A row without a
    position time has no key; it is remembered by its own place, so that only
    a second delivery of its message is left out.
    """
    rows = M.envelope_rows(M.classify(messages.withWatermark("publish_time", "1 hour")), F.current_timestamp())
    key = F.when(
        F.col("time_position").isNotNull(), F.concat(F.lit("report "), F.unix_micros("time_position"), F.lit(" "), "icao24")
    ).otherwise(F.concat(F.lit("place "), "flight_index", F.lit(" "), "message_id"))
    times = [F.unix_micros(name).alias(name) for name in _TIMES]
    keyed = rows.select(
        key.alias("key"),
        # As a number, the publish time does not make Spark drop late rows before they are looked at.
        F.unix_micros("publish_time").alias("published_us"),
        "message_id",
        "flight_index",
        F.to_json(F.struct(*_RECORD.fieldNames(), *times)).alias("record"),
    )
    grouped = keyed.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(GROUPS)))
    first = grouped.groupBy("group").transformWithStateInPandas(
        FirstOnly(), "published_us long, message_id string, flight_index int, record string", "Append", "EventTime"
    )
    record = F.from_json("record", _RECORD_TEXT)
    fields = [(F.timestamp_micros(record[name]) if name in _TIMES else record[name]).alias(name) for name in REPORT_COLUMNS]
    return first.select("message_id", "flight_index", F.timestamp_micros("published_us").alias("publish_time"), *fields)


def start_bounded_ingest(messages: DataFrame, appended: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each key's first report to the table ``appended``.

    Every micro-batch writes its own folder, so a replay after a failure
    replaces what the failed attempt wrote.
    """
    stream = stream_name(BOUNDED, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("ingestion_source", F.lit(M.INGESTION_TYPE)).withColumn(
            "ingestion_timestamp", F.lit(audit.now_utc()).cast("timestamp")
        )
        place = [field.name for field in PLACE]
        stamped.select(*place, *RAW_COLUMNS).write.mode("overwrite").parquet(load_folder(appended, stream, batch_id))

    writer = (
        first_reports(messages)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with stream_start(messages.sparkSession):
        return writer.start()
