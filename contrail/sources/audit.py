"""The activity log: one audit row per load or job step.

Rows carry ``execution_timestamp``, ``pipeline``, ``record_count``,
``status`` (``SUCCESS``, ``WARNING`` or ``FAILED``) and ``error_message``.
A log write that fails is reported to the caller and the job's own log, never
raised, so auditing cannot fail a load that succeeded.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import ACTIVITY_LOG_SCHEMA

SUCCESS = "SUCCESS"
WARNING = "WARNING"
FAILED = "FAILED"

log = logging.getLogger(__name__)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def log_columns(pipeline: str | Column, record_count: Column, status: Column, error: Column, at: dt.datetime | None = None) -> list[Column]:
    when = F.lit(at or now_utc()).cast("timestamp")
    p = pipeline if isinstance(pipeline, Column) else F.lit(pipeline)
    return [
        when.alias("execution_timestamp"),
        p.alias("pipeline"),
        record_count.cast("bigint").alias("record_count"),
        status.alias("status"),
        error.cast("string").alias("error_message"),
    ]


def log_row(spark: SparkSession, pipeline: str, record_count: int, status: str, error: str | None = None) -> DataFrame:
    """A one-row log frame for a job step."""
    return spark.createDataFrame([(now_utc(), pipeline, int(record_count), status, error)], ACTIVITY_LOG_SCHEMA)


def append_log(rows: DataFrame, path: str, mode: str = "append") -> str | None:
    """Write log rows (append by default); None on success, else the error text (not raised)."""
    try:
        rows.select(*ACTIVITY_LOG_SCHEMA.fieldNames()).write.mode(mode).parquet(path)
    except Exception as exc:  # the audit must not fail the job it records
        log.warning("activity log rows could not be written to %s: %s", path, exc)
        return str(exc)
    return None
