"""Keeping ``flights_cleaned`` up to date as loads land.

The stored table is split by the UTC day of the reports.  A step takes the
reports that landed on one day, cleans them, and merges them with the stored
days that they report on; all other days stay as they are.  A step that breaks
off changes nothing, and is simply repeated (``sources.parts``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from contrail.operators import cleaning, dedup
from contrail.plans.refresh import DEDUPLICATE_PIPELINE, FAILED_PIPELINE, TRANSFORM_PIPELINE
from contrail.schemas import CLEANED_SCHEMA
from contrail.session import configure, run_folder
from contrail.sources import audit
from contrail.sources.parts import PartTable
from contrail.sources.tables import load_folder, read_raw

STORED_SCHEMA = StructType(CLEANED_SCHEMA.fields + [StructField("landed_on", DateType()), StructField("refreshed_on", DateType())])
_PART = "report_day"
_CHANGED = "_changed"


@dataclass(frozen=True)
class CleanedTables:
    """Where an incremental cleaned table lives."""

    data: str
    versions: str
    activity_log: str

    @classmethod
    def under(cls, folder: str) -> "CleanedTables":
        return cls(f"{folder}/flights_cleaned", f"{folder}/flights_cleaned_versions", f"{folder}/activity_log")

    def parts(self) -> PartTable:
        return PartTable(self.data, self.versions, _PART)


def read_cleaned(spark: SparkSession, tables: CleanedTables) -> DataFrame:
    """The cleaned table as the last finished step left it."""
    return tables.parts().read(spark, STORED_SCHEMA)


def refresh_day(spark: SparkSession, landed: DataFrame, day: dt.date, tables: CleanedTables) -> bool:
    """Bring the reports that landed on ``day`` into the cleaned table; false if that has been done.

    Steps go from the earliest day to the latest.  Reports without a position
    time refresh nothing and are kept apart, so they are never read again.
    """
    step = f"{day:%Y%m%d}"
    done = tables.parts().last_step(spark)
    if done is not None and done >= step:
        return False
    try:
        added, updated = _write_step(spark, landed, day, step, tables)
    except Exception as exc:
        audit.append_log(audit.log_row(spark, FAILED_PIPELINE, 0, audit.FAILED, str(exc)), load_folder(tables.activity_log, "failed", step))
        raise
    log = audit.log_row(spark, TRANSFORM_PIPELINE, added, audit.SUCCESS).unionByName(
        audit.log_row(spark, DEDUPLICATE_PIPELINE, updated, audit.SUCCESS)
    )
    audit.append_log(log, load_folder(tables.activity_log, "cleaning", step), mode="overwrite")
    tables.parts().commit(spark, step)
    return True


def _write_step(spark: SparkSession, landed: DataFrame, day: dt.date, step: str, tables: CleanedTables) -> tuple[int, int]:
    """Write the days that the step touches, whole; how many rows it added and how many it changed.

    Stored rows have been merged with each other, and landed before the new
    ones.  So the new rows are merged among themselves, and stored rows only
    take the newest versions of the few keys that come late to their days.
    """
    part = F.coalesce(F.date_format("time_position", "yyyyMMdd"), F.lit(f"none-{step}"))
    new = cleaning.clean_flights(landed).withColumns({"landed_on": F.lit(day), "refreshed_on": F.lit(None).cast("date")})
    touched = {row[0] for row in new.select(part).distinct().collect()} & tables.parts().held(spark)
    merged, late = dedup.merge_refresh(new, flag_column=_CHANGED), None
    if touched:
        stored = tables.parts().read(spark, STORED_SCHEMA, touched)
        # Kept while the step runs: how few they are decides how they are joined.
        late = dedup.newest_versions(new.where(part.isin(touched))).persist()
        late.count()
        merged = dedup.refresh_from(stored, late, flag_column=_CHANGED).unionByName(merged)
    later = F.col(_CHANGED) & (F.col("landed_on") < F.lit(day))
    merged = merged.withColumns({"refreshed_on": F.when(later, F.lit(day)).otherwise(F.col("refreshed_on")), _PART: part})
    seen = Observation(f"cleaned-{step}")
    merged = merged.observe(
        seen, F.count_if(F.col("landed_on") == F.lit(day)).alias("added"), F.count_if(F.col(_CHANGED)).alias("updated")
    )
    try:
        tables.parts().write(merged.select(*STORED_SCHEMA.fieldNames(), _PART), step)
    finally:
        if late is not None:
            late.unpersist()
    return int(seen.get["added"]), int(seen.get["updated"])


def refresh_landed(spark: SparkSession, raw: DataFrame, tables: CleanedTables) -> DataFrame:
    """Catch up with everything that has landed, a day at a time; the cleaned table."""
    configure(spark)
    stamp = F.col("ingestion_timestamp")
    for row in raw.select(F.to_date(stamp).alias("day")).distinct().orderBy("day").collect():
        day = row["day"]
        landed = raw.where((stamp >= F.lit(day).cast("timestamp")) & (stamp < F.lit(day + dt.timedelta(days=1)).cast("timestamp")))
        refresh_day(spark, landed, day, tables)
    return read_cleaned(spark, tables)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table after all reports have landed day by day."""
    configure(spark)
    return refresh_landed(spark, read_raw(spark, root), CleanedTables.under(run_folder(spark, "incremental_refresh")))
