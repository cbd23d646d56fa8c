"""Declared schemas of the report tables and messages.

Each schema is written once here and shared by the batch and streaming paths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 fields of one decoded report, in feed order.
REPORT_FIELDS: list[tuple[str, object]] = [
    ("icao24", StringType()),
    ("callsign", StringType()),
    ("origin_country", StringType()),
    ("time_position", TimestampType()),
    ("last_contact", TimestampType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("baro_altitude", DoubleType()),
    ("on_ground", BooleanType()),
    ("velocity", DoubleType()),
    ("true_track", DoubleType()),
    ("vertical_rate", DoubleType()),
    ("geo_altitude", DoubleType()),
    ("squawk", StringType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]

RAW_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in REPORT_FIELDS]
    + [
        StructField("ingestion_source", StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
    ]
)
RAW_COLUMNS: list[str] = RAW_SCHEMA.fieldNames()

# Columns a raw load must fill; Parquet does not enforce NOT NULL itself.
RAW_REQUIRED: list[str] = ["icao24", "origin_country", "ingestion_source", "ingestion_timestamp"]

DERIVED_FIELDS = [
    StructField("speed_category", StringType(), True),
    StructField("altitude_zone", StringType(), True),
    StructField("geographic_region", StringType(), True),
    StructField("hour_of_day", LongType(), True),
    StructField("day_of_week", LongType(), True),
    StructField("data_quality_flag", StringType(), True),
    StructField("processed_at", TimestampType(), True),
]
CLEANED_SCHEMA = StructType(RAW_SCHEMA.fields + DERIVED_FIELDS)
CLEANED_COLUMNS: list[str] = CLEANED_SCHEMA.fieldNames()

ACTIVITY_LOG_SCHEMA = StructType(
    [
        StructField("execution_timestamp", TimestampType(), False),
        StructField("pipeline", StringType(), False),
        StructField("record_count", LongType(), True),
        StructField("status", StringType(), False),
        StructField("error_message", StringType(), True),
    ]
)

# The three model features, in model order.
FEATURES: list[str] = ["velocity", "baro_altitude", "vertical_rate"]

MODEL_SCHEMA = StructType(
    [
        StructField("centroid_id", LongType(), False),
        StructField("feature", StringType(), False),
        StructField("center_value", DoubleType(), False),
        StructField("feature_mean", DoubleType(), False),
        StructField("feature_stddev", DoubleType(), False),
    ]
)

# One JSON record as the envelope and archive formats write it: times are
# epoch seconds.  Parsing reads numbers as doubles and converts afterwards.
JSON_RECORD_SCHEMA = StructType(
    [
        StructField(n, DoubleType() if isinstance(t, TimestampType) else t, True)
        for n, t in REPORT_FIELDS
    ]
)
JSON_RAW_RECORD_SCHEMA = StructType(
    JSON_RECORD_SCHEMA.fields
    + [
        StructField("ingestion_source", StringType(), True),
        StructField("ingestion_timestamp", StringType(), True),
    ]
)

ENVELOPE_METADATA_SCHEMA = StructType(
    [
        StructField("source", StringType(), True),
        StructField("ingestion_type", StringType(), True),
        StructField("api_timestamp", LongType(), True),
        StructField("ingestion_timestamp", StringType(), True),
        StructField("flight_count", LongType(), True),
    ]
)
ENVELOPE_SCHEMA = StructType(
    [
        StructField("metadata", ENVELOPE_METADATA_SCHEMA, True),
        StructField("flights", ArrayType(JSON_RECORD_SCHEMA), True),
    ]
)
