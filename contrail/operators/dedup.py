"""Duplicate handling over cleaned reports.

A report's logical key is ``(icao24, time_position)``.  The same report can be
loaded several times, by either loader, sometimes with changed values.

* ``merge_refresh`` copies the newest version's callsign, speed, altitude and
  stamp onto older rows of the same key.  It adds and removes no row.
* ``latest_per_key`` keeps one row per key.
* ``latest_per_aircraft`` keeps one row per aircraft.

All three pick the winner with ``max`` over a struct whose field order is the
tie-break order; Spark orders structs field by field with nulls lowest, so
the greatest struct is the winner.  ``max`` aggregates partially before the
shuffle, so a hot key (one address sent by many aircraft) is reduced on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["icao24", "time_position"]
# Fields that decide which version of a key is newest, in tie-break order.
NEWEST_ORDER = ["ingestion_timestamp", "last_contact", "callsign", "velocity", "baro_altitude"]
# Fields the merge copies from the newest version.
REFRESHED = ["callsign", "velocity", "baro_altitude", "ingestion_timestamp"]


def newest_versions(cleaned: DataFrame) -> DataFrame:
    """One row per non-null key: the key, its newest version's fields and its oldest stamp."""
    keyed = cleaned.where(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
    return keyed.groupBy(*KEY).agg(
        F.max(F.struct(*NEWEST_ORDER)).alias("_newest"), F.min("ingestion_timestamp").alias("_oldest")
    )


# Null-key rows never match; they are spread over this many join partitions
# instead of all hashing to the one partition of the null key.  The spread
# hashes a column that differs within a load and that the merge reads anyway.
NULL_KEY_SPREAD = 64


def merge_refresh(cleaned: DataFrame, flag_column: str | None = None) -> DataFrame:
    """Refresh each keyed row from the newest version of its key.

    A row whose ``ingestion_timestamp`` is strictly older than its key's newest
    takes the newest row's callsign, velocity, baro_altitude and stamp.  Every
    other column, derived ones included, keeps its value.  Rows with a null
    key never match.  Idempotent; the row count is unchanged.

    Plan: a partial-then-final aggregate builds the newest versions, keeps the
    keys whose versions differ in stamp, and a left join brings them back.  The
    join has a further key, ``_spread``, that the aggregate does not have: both
    sides are then shuffled for the join itself, which lets adaptive execution
    split a hot key's partition.  It is 0 for every key with a match, in a form
    that the optimizer cannot replace by a constant and so drop.

    ``flag_column``, when given, names an extra boolean column that is true
    on the rows the merge changed.
    """
    newest = newest_versions(cleaned).where("_oldest < _newest.ingestion_timestamp")
    return refresh_from(cleaned, newest, flag_column)


def refresh_from(cleaned: DataFrame, newest: DataFrame, flag_column: str | None = None) -> DataFrame:
    """Refresh each keyed row from its key's row of ``newest`` (``newest_versions``), if that is newer; see ``merge_refresh``."""
    always_zero = F.pmod(F.xxhash64("icao24"), F.lit(1))
    newest = newest.withColumn("_spread", always_zero)
    null_key = F.col("icao24").isNull() | F.col("time_position").isNull()
    spread = F.when(
        null_key, F.pmod(F.xxhash64("icao24", "callsign", "velocity"), F.lit(NULL_KEY_SPREAD))
    ).otherwise(always_zero)
    joined = cleaned.withColumn("_spread", spread).join(newest.drop("_oldest"), on=KEY + ["_spread"], how="left")
    older = F.col("_newest.ingestion_timestamp").isNotNull() & (
        F.col("ingestion_timestamp") < F.col("_newest.ingestion_timestamp")
    )
    cols = []
    for c in cleaned.columns:
        if c in REFRESHED:
            cols.append(F.when(older, F.col(f"_newest.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    if flag_column:
        cols.append(older.alias(flag_column))
    return joined.select(*cols)


DEDUP_MODES = ("refresh", "latest", "none")


def deduplicate(cleaned: DataFrame, mode: str = "refresh") -> DataFrame:
    """Apply one duplicate policy to cleaned reports.

    ``refresh`` (the cleaning job's merge: no row removed), ``latest`` (one
    row per key) or ``none``.
    """
    if mode == "refresh":
        return merge_refresh(cleaned)
    if mode == "latest":
        return latest_per_key(cleaned)
    if mode == "none":
        return cleaned
    raise ValueError(f"unknown dedup mode {mode!r}; expected one of {DEDUP_MODES}")


def refreshed_count(cleaned: DataFrame) -> DataFrame:
    """One row, ``updated``: how many rows ``merge_refresh`` changes."""
    newest = newest_versions(cleaned)
    return (
        cleaned.join(newest.drop("_oldest"), on=KEY, how="inner")
        .where(F.col("ingestion_timestamp") < F.col("_newest.ingestion_timestamp"))
        .agg(F.count(F.lit(1)).alias("updated"))
    )


def _pick_greatest(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Keep one row per group: the greatest by ``order`` then all other columns."""
    rest = [c for c in df.columns if c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*group).agg(F.max(ranked).alias("_pick")).select(*[F.col(f"_pick.{c}").alias(c) for c in df.columns])


def latest_per_key(cleaned: DataFrame) -> DataFrame:
    """Keep the most recently ingested row per ``(icao24, time_position)``.

    Null times form one group per aircraft.  Ties go to the greatest
    ``last_contact``, callsign, velocity, altitude, then the remaining columns
    in table order, nulls lowest.
    """
    return _pick_greatest(cleaned, KEY, NEWEST_ORDER)


def latest_per_aircraft(reports: DataFrame) -> DataFrame:
    """Keep each aircraft's report with the greatest ``time_position``.

    Ties are broken as in ``latest_per_key``.
    """
    return _pick_greatest(reports, ["icao24"], ["time_position"] + NEWEST_ORDER)
