"""Small raw-report frames built in tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from contrail.schemas import RAW_COLUMNS, RAW_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 6, 3, 9, 0, tzinfo=UTC)


def report(**values):
    """One raw row; unspecified columns get ordinary airborne values."""
    row = {
        "icao24": "abc123",
        "callsign": "TST1",
        "origin_country": "Testland",
        "time_position": BASE,
        "last_contact": BASE,
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 10000.0,
        "on_ground": False,
        "velocity": 230.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "geo_altitude": 10050.0,
        "squawk": "1000",
        "ingestion_source": "batch",
        "ingestion_timestamp": BASE + dt.timedelta(minutes=1),
    }
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
