"""Queue messages: encoding responses as messages, and decoding messages.

Two producers share one topic.  An *envelope* message carries one response:
``{"metadata": {...}, "flights": [record, ...]}`` with publisher attributes.
A *flat* message carries one report as a JSON object of the 16 raw columns.
The decoders take a ``data`` text column, so any message source (files,
a broker connector) can feed them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import json as J
from contrail.schemas import RAW_COLUMNS, REPORT_COLUMNS
from contrail.sources.records import lacks_required, report_struct, text_schema
from contrail.sources.snapshots import decoded_records, parse_bodies

ENVELOPE_SOURCE = "opensky-api"
ATTRIBUTE_SOURCE = "opensky"
INGESTION_TYPE = "streaming"

# Message kinds after classification.
ENVELOPE = "envelope"
FLAT = "flat"
IGNORED = "ignored"
UNPARSEABLE = "unparseable"
MISSING_REQUIRED = "missing_required"


def _time_fields(r: Column) -> list[Column]:
    """Report fields with times as epoch-second integers, for JSON output."""
    out = []
    for c in REPORT_COLUMNS:
        if c in ("time_position", "last_contact"):
            out.append(F.unix_seconds(r[c]).alias(c))
        else:
            out.append(r[c].alias(c))
    return out


def envelope_encode(snapshots: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """One envelope message per response with a non-empty states array.

    ``flights`` lists the usable states in body order (possibly none).
    ``data`` is the message text; the ``attr_*`` columns are its attributes.
    """
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    parsed = parse_bodies(snapshots).where(F.coalesce(F.size("states") > 0, F.lit(False)))
    parsed = parsed.withColumn(
        "flights",
        F.transform(decoded_records(F.col("states"), F.col("state_texts")), lambda r: F.struct(*_time_fields(r))),
    )
    flights = F.col("flights")
    metadata = F.struct(
        F.lit(ENVELOPE_SOURCE).alias("source"),
        F.lit(INGESTION_TYPE).alias("ingestion_type"),
        F.col("feed_time").alias("api_timestamp"),
        J.iso_text(ts).alias("ingestion_timestamp"),
        F.size(flights).cast("bigint").alias("flight_count"),
    )
    msg = parsed.select("landed_file", metadata.alias("metadata"), "flights")
    return msg.select(
        "landed_file",
        F.col("metadata.api_timestamp").alias("api_timestamp"),
        F.col("metadata.flight_count").alias("flight_count"),
        F.lit(ATTRIBUTE_SOURCE).alias("attr_source"),
        F.lit(INGESTION_TYPE).alias("attr_ingestion_type"),
        F.col("metadata.flight_count").cast("string").alias("attr_flight_count"),
        F.to_json(F.struct("metadata", "flights"), J.JSON_OPTIONS).alias("data"),
    )


def flat_encode(snapshots: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """One flat message per usable state, with '' for missing id, country and squawk."""
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    parsed = parse_bodies(snapshots)
    rows = parsed.select("landed_file", F.inline(decoded_records(F.col("states"), F.col("state_texts"), flat=True)))
    body = F.struct(
        *[
            (F.unix_seconds(F.col(c)) if c in ("time_position", "last_contact") else F.col(c)).alias(c)
            for c in REPORT_COLUMNS
        ],
        F.lit(INGESTION_TYPE).alias("ingestion_source"),
        J.iso_text(ts).alias("ingestion_timestamp"),
    )
    return rows.select(
        "landed_file", "state_index", "icao24", "origin_country", F.to_json(body, J.JSON_OPTIONS).alias("data")
    )


def classify(messages: DataFrame) -> DataFrame:
    """Parse each message and label its kind.

    Adds ``doc`` (variant), ``flights`` (``array<variant>``) and ``kind``:
    ``envelope`` (object with a non-empty flights array, every flight with
    an id and a country), ``missing_required`` (such an envelope with a flight
    lacking one), ``flat`` (object with an ``icao24`` key and no ``flights``
    key), ``ignored`` (any other object, including envelopes with no flights)
    or ``unparseable`` (not a JSON object).
    """
    doc = J.parse("data")
    parsed = messages.withColumn("doc", doc).withColumn("is_object", J.is_object(F.col("doc")))
    has_flights_key = J.field(F.col("doc"), "$.flights").isNotNull()
    has_icao_key = J.field(F.col("doc"), "$.icao24").isNotNull()
    flights = F.when(F.col("is_object"), J.as_array(F.col("doc"), "$.flights"))
    flight_texts = F.from_json("data", f"struct<flights: array<{text_schema()}>>")["flights"]
    empty_texts = F.array().cast(f"array<{text_schema()}>")
    zipped = F.arrays_zip(
        F.col("flights").alias("f"), F.coalesce(F.col("flight_texts"), empty_texts).alias("t")
    )
    parsed = (
        parsed.withColumn("flights", flights)
        .withColumn("flight_texts", F.when(F.col("is_object"), flight_texts))
        .withColumn("records", F.transform(zipped, lambda z: report_struct(z["f"], texts=z["t"])))
    )
    bad_flight = F.exists(F.col("records"), lambda r: lacks_required(r))
    non_empty = F.coalesce(F.size("flights") > 0, F.lit(False))
    kind = (
        F.when(~F.col("is_object"), F.lit(UNPARSEABLE))
        .when(non_empty & bad_flight, F.lit(MISSING_REQUIRED))
        .when(non_empty, F.lit(ENVELOPE))
        .when(~has_flights_key & has_icao_key, F.lit(FLAT))
        .otherwise(F.lit(IGNORED))
    )
    return parsed.withColumn("kind", kind)


def _each_once(classified: DataFrame, records: Column) -> DataFrame:
    """One row, ``r``, per record of each message, with its place in ``flight_index``.

    Unwanted messages have null instead of records.  Filtering them out first
    would copy the parsing into the filter, as would an inner explode.
    """
    rows = classified.select("message_id", "publish_time", F.posexplode_outer(records).alias("flight_index", "r"))
    return rows.where(F.col("flight_index").isNotNull())


def envelope_rows(classified: DataFrame, ts: Column, only_loadable: bool = True) -> DataFrame:
    """One raw row per flight of each envelope, with ``message_id`` and ``flight_index``.

    ``only_loadable`` keeps envelopes whose every flight has an id and a
    country; otherwise every non-empty envelope is decoded as it is.
    """
    kinds = [ENVELOPE] if only_loadable else [ENVELOPE, MISSING_REQUIRED]
    rows = _each_once(classified, F.when(F.col("kind").isin(kinds), F.col("records")))
    return rows.select(
        "message_id",
        "publish_time",
        F.col("flight_index").cast("int").alias("flight_index"),
        *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS],
        F.lit(INGESTION_TYPE).alias("ingestion_source"),
        ts.alias("ingestion_timestamp"),
    )


def flat_rows(classified: DataFrame) -> DataFrame:
    """One raw row per flat message, read by name, with ``message_id``."""
    texts = F.from_json(F.when(F.col("kind") == F.lit(FLAT), F.col("data")), text_schema(with_ingestion=True))
    flat = classified.withColumn("flat_texts", texts)
    record = report_struct(F.col("doc"), with_ingestion=True, texts=F.col("flat_texts"))
    rows = _each_once(flat, F.when(F.col("kind") == F.lit(FLAT), F.array(record)))
    return rows.select("message_id", "publish_time", *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])


def flat_lacks_required() -> Column:
    return F.col("icao24").isNull() | F.col("origin_country").isNull() | F.col("ingestion_source").isNull() | F.col(
        "ingestion_timestamp"
    ).isNull()


def quarantined(classified: DataFrame) -> DataFrame:
    """Envelope-stream messages that cannot be parsed or loaded, with a reason."""
    return classified.where(F.col("kind").isin(UNPARSEABLE, MISSING_REQUIRED)).select(
        "message_id", "publish_time", F.col("kind").alias("reason"), "data"
    )


def message_order() -> Column:
    """Delivery order of messages: publish time, then the id as a number."""
    return F.struct(F.col("publish_time"), F.col("message_id").try_cast("decimal(38,0)"))
