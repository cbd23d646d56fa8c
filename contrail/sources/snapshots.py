"""Landed feed responses ("snapshots") and their decoding into reports.

A snapshot row holds one response body: ``{"time": epoch, "states": [...]}``
where each state is a mixed-type JSON array, by position.  Decoding keeps
everything per snapshot row, as arrays transformed with higher-order
functions, so it needs no shuffle; rows are exploded only where a
one-row-per-state result is wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import json as J
from contrail.functions.text import empty_if_null, strip_callsign
from contrail.schemas import REPORT_COLUMNS

# A state needs at least this many elements to be decoded; longer ones pass.
MIN_STATE_ELEMENTS = 17

# Position of each report field in a state array, and how it is read.
STATE_POSITIONS = [
    ("icao24", 0, "text"),
    ("callsign", 1, "text"),
    ("origin_country", 2, "text"),
    ("time_position", 3, "epoch"),
    ("last_contact", 4, "epoch"),
    ("longitude", 5, "number"),
    ("latitude", 6, "number"),
    ("baro_altitude", 7, "number"),
    ("on_ground", 8, "boolean"),
    ("velocity", 9, "number"),
    ("true_track", 10, "number"),
    ("vertical_rate", 11, "number"),
    ("geo_altitude", 13, "number"),
    ("squawk", 14, "text"),
]

_READERS = {
    "text": lambda v, raw: J.text(v),
    "epoch": J.epoch_seconds,
    "number": J.number,
    "boolean": lambda v, raw: J.boolean(v),
}

# The same states read as text, for exact number values (see ``json.number``).
STATE_TEXT_SCHEMA = "struct<states: array<array<string>>>"

# Text fields the flat producer sends as '' when missing.
FLAT_EMPTY_TEXT = ["icao24", "origin_country", "squawk"]


def parse_bodies(snapshots: DataFrame) -> DataFrame:
    """Add the parsed body and its parts to each snapshot row.

    Columns added: ``doc`` (variant, null when the body is not JSON),
    ``is_corrupt`` (not a JSON object), ``feed_time``, ``states``
    (``array<variant>``, null unless ``states`` is an array) and
    ``state_texts`` (the same states as JSON texts, for exact numbers; null
    when the body does not parse as an array of arrays).
    """
    doc = J.parse("body")
    return (
        snapshots.withColumn("doc", doc)
        .withColumn("is_corrupt", ~J.is_object(F.col("doc")))
        .withColumn(
            "feed_time",
            F.when(~F.col("is_corrupt"), J.number(J.field(F.col("doc"), "$.time")).try_cast("bigint")),
        )
        .withColumn("states", F.when(~F.col("is_corrupt"), J.as_array(F.col("doc"), "$.states")))
        .withColumn(
            "state_texts",
            F.when(~F.col("is_corrupt"), F.from_json("body", STATE_TEXT_SCHEMA)["states"]),
        )
    )


def snapshot_scan(snapshots: DataFrame) -> DataFrame:
    """One typed row per landed response, flagging bodies that are not JSON objects."""
    parsed = parse_bodies(snapshots)
    count = F.when(~F.col("is_corrupt"), F.coalesce(F.size("states"), F.lit(0)))
    return parsed.select(
        "landed_file",
        "landed_at",
        "feed_time",
        count.cast("int").alias("state_count"),
        "is_corrupt",
    )


def _indexed_states(states: Column, texts: Column | None = None) -> Column:
    """``array<struct<state_index, element_count, elements, texts>>`` of every state.

    The variant states and their JSON texts are zipped outside the lambda,
    so each body's text parse is evaluated once, not once per state.
    """
    if texts is None:
        texts = F.lit(None).cast("array<array<string>>")
    zipped = F.arrays_zip(states.alias("s"), F.coalesce(texts, F.array().cast("array<array<string>>")).alias("t"))

    def one(z, i):
        arr = J.as_array(z["s"])
        return F.struct(
            i.cast("int").alias("state_index"),
            F.when(arr.isNotNull(), F.size(arr)).cast("int").alias("element_count"),
            arr.alias("elements"),
            z["t"].alias("texts"),
        )

    return F.transform(zipped, one)


def _usable(s: Column) -> Column:
    return F.coalesce(s["element_count"] >= F.lit(MIN_STATE_ELEMENTS), F.lit(False))


def decode_state(elements: Column, texts: Column, flat: bool = False) -> list[Column]:
    """The 14 typed report fields of one state array, in report order.

    ``texts`` is the same state as JSON texts, or null when unavailable.
    """
    cols = []
    for name, pos, how in STATE_POSITIONS:
        value = _READERS[how](F.get(elements, pos), F.get(texts, pos))
        if name == "callsign":
            value = strip_callsign(value)
        elif flat and name in FLAT_EMPTY_TEXT:
            value = empty_if_null(value)
        cols.append(value.alias(name))
    return cols


def decoded_records(states: Column, texts: Column, flat: bool = False) -> Column:
    """``array<struct<state_index, 14 fields>>`` of the usable states, in body order."""
    usable = F.filter(_indexed_states(states, texts), _usable)
    return F.transform(
        usable,
        lambda s: F.struct(s["state_index"].alias("state_index"), *decode_state(s["elements"], s["texts"], flat)),
    )


def states_explode(snapshots: DataFrame) -> DataFrame:
    """One row per usable state (at least 17 elements) of every valid response."""
    parsed = parse_bodies(snapshots)
    usable = F.filter(_indexed_states(F.col("states")), _usable)
    return parsed.select("landed_file", F.inline(usable)).select("landed_file", "state_index", "element_count")


def malformed_states(snapshots: DataFrame) -> DataFrame:
    """One row per state that decoding skips: null, not an array, or too short."""
    parsed = parse_bodies(snapshots)
    bad = F.filter(_indexed_states(F.col("states")), lambda s: ~_usable(s))
    return parsed.select("landed_file", F.inline(bad)).select("landed_file", "state_index", "element_count")


def states_decode(snapshots: DataFrame, flat: bool = False) -> DataFrame:
    """The 14 typed fields of every usable state, keyed by file and state index."""
    parsed = parse_bodies(snapshots)
    return parsed.select("landed_file", F.inline(decoded_records(F.col("states"), F.col("state_texts"), flat))).select(
        "landed_file", "state_index", *REPORT_COLUMNS
    )


def stamp(df: DataFrame, source: str, now: dt.datetime | Column) -> DataFrame:
    """Add ``ingestion_source`` and one ``ingestion_timestamp`` for the whole run."""
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return df.withColumns({"ingestion_source": F.lit(source), "ingestion_timestamp": ts})


def landed_loads(snapshots: DataFrame, now: dt.datetime | Column, source: str = "batch") -> DataFrame:
    """One row per snapshot: its decoded, stamped records and their load status.

    Columns: ``landed_file``, ``landed_at``, ``unparsed_body`` (the body, kept
    only when it is not JSON), ``body_is_json``, ``is_corrupt``,
    ``records`` (``array<struct<state_index, 16 raw fields>>``, empty when
    nothing decodes), ``decoded`` (record count) and ``violations`` (records
    lacking a required id or country).
    """
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    parsed = parse_bodies(snapshots)
    records = F.coalesce(decoded_records(F.col("states"), F.col("state_texts")), F.array())
    stamped = F.transform(
        records,
        lambda r: F.struct(
            r["state_index"].alias("state_index"),
            *[r[c].alias(c) for c in REPORT_COLUMNS],
            F.lit(source).alias("ingestion_source"),
            ts.alias("ingestion_timestamp"),
        ),
    )
    return parsed.select(
        "landed_file",
        "landed_at",
        F.when(F.col("doc").isNull(), F.col("body")).alias("unparsed_body"),
        F.col("doc").isNotNull().alias("body_is_json"),
        "is_corrupt",
        stamped.alias("records"),
    ).select(
        "*",
        F.size("records").alias("decoded"),
        F.size(F.filter("records", lambda r: r["icao24"].isNull() | r["origin_country"].isNull())).alias("violations"),
    )
