"""Reading report records held as JSON objects, field by field.

Envelope flights, flat messages and archive files all carry reports as JSON
objects keyed by column name.  A missing field, JSON null, or a value of
another JSON type reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions import json as J

# How each by-name field is read.
RECORD_READERS = [
    ("icao24", J.text),
    ("callsign", J.text),
    ("origin_country", J.text),
    ("time_position", J.epoch_seconds),
    ("last_contact", J.epoch_seconds),
    ("longitude", J.number),
    ("latitude", J.number),
    ("baro_altitude", J.number),
    ("on_ground", J.boolean),
    ("velocity", J.number),
    ("true_track", J.number),
    ("vertical_rate", J.number),
    ("geo_altitude", J.number),
    ("squawk", J.text),
]
INGESTION_READERS = [("ingestion_source", J.text), ("ingestion_timestamp", J.iso_timestamp)]


_TAKES_TEXT = {J.number, J.epoch_seconds}


def text_schema(with_ingestion: bool = False) -> str:
    """DDL of a record with every field read as JSON text (see ``json.number``)."""
    names = [n for n, _ in RECORD_READERS + (INGESTION_READERS if with_ingestion else [])]
    return "struct<" + ", ".join(f"{n}: string" for n in names) + ">"


def report_fields(obj: Column, with_ingestion: bool = False, texts: Column | None = None) -> list[Column]:
    """The 14 report fields (16 with the ingestion pair) of a JSON object.

    ``texts`` is the same record with its fields as JSON text, or None.
    """
    readers = RECORD_READERS + (INGESTION_READERS if with_ingestion else [])
    cols = []
    for name, read in readers:
        value = J.field(obj, f"$.{name}")
        if read in _TAKES_TEXT:
            cols.append(read(value, texts[name] if texts is not None else None).alias(name))
        else:
            cols.append(read(value).alias(name))
    return cols


def report_struct(obj: Column, with_ingestion: bool = False, texts: Column | None = None) -> Column:
    return F.struct(*report_fields(obj, with_ingestion, texts))


def lacks_required(record: Column, with_ingestion: bool = False) -> Column:
    """True when a decoded record misses a required value ('' is present)."""
    names = ["icao24", "origin_country"] + (["ingestion_source", "ingestion_timestamp"] if with_ingestion else [])
    cond = None
    for n in names:
        c = record[n].isNull()
        cond = c if cond is None else cond | c
    return cond
