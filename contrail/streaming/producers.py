"""Streams over landed feed responses: snapshots and published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources import messages as M
from contrail.sources import snapshots as S


def snapshot_stream(responses: DataFrame) -> DataFrame:
    """One row per response with a non-empty states array; others yield nothing."""
    parsed = S.parse_bodies(responses).where(F.coalesce(F.size("states") > 0, F.lit(False)))
    return parsed.select("landed_file", "landed_at", "feed_time", F.size("states").cast("int").alias("state_count"))


def envelope_messages(responses: DataFrame) -> DataFrame:
    """Envelope messages, one per response with states, stamped with the batch time."""
    return M.envelope_encode(responses, F.current_timestamp())


def flat_messages(responses: DataFrame) -> DataFrame:
    """Flat messages, one per usable state, stamped with the batch time."""
    return M.flat_encode(responses, F.current_timestamp())
