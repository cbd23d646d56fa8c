"""Cleaning jobs that rebuild ``flights_cleaned``, and the report jobs.

The cleaning job is one plan: scan ``flights_raw``, filter and enrich (no
shuffle), merge duplicate keys (one aggregate and one join), and write a new
version of the cleaned table.  Row counts for the activity log come from an
``Observation`` on that same write, so nothing is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.functions import categories as cat
from contrail.operators import analytics, anomaly, cleaning, dedup
from contrail.plans.anomaly import stored_model
from contrail.plans.congestion import top_countries
from contrail.plans.ingest import BatchTables, run_batch_ingest
from contrail.plans.streams import run_envelope_ingest
from contrail.schemas import RAW_COLUMNS, RAW_SCHEMA
from contrail.session import configure, run_folder, workspace
from contrail.sources import audit
from contrail.sources.export import export_csv as write_csv
from contrail.sources.export import read_csv
from contrail.sources.tables import read_current, read_raw, read_table, replace_table
from contrail.streaming.ingest import read_batches

TRANSFORM_PIPELINE = "data_cleaning_transform"
DEDUPLICATE_PIPELINE = "data_cleaning_deduplicate"
FAILED_PIPELINE = "data_cleaning_pipeline"
_REFRESHED = "_refreshed"


@dataclass(frozen=True)
class CleanRun:
    table: str
    version_folder: str
    rows_written: int
    rows_updated: int | None
    log_error: str | None


def _version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f") + "_" + uuid.uuid4().hex[:8]


def run_clean_refresh(
    spark: SparkSession,
    raw: DataFrame,
    cleaned_root: str,
    log_path: str,
    profile: str = cat.PIPELINE,
    merge: bool = True,
) -> CleanRun:
    """Rebuild the cleaned table from all of ``raw`` as a new version, and log it.

    With ``merge`` the duplicate-key refresh follows the enrichment, and the
    log gets a ``data_cleaning_transform`` row (rows written) and a
    ``data_cleaning_deduplicate`` row (rows updated).  Any error logs a
    ``data_cleaning_pipeline`` FAILED row and is raised; the previous version
    stays current.
    """
    configure(spark)
    try:
        cleaned = cleaning.clean_flights(raw, profile)
        flagged = dedup.merge_refresh(cleaned, flag_column=_REFRESHED) if merge else cleaned.withColumn(_REFRESHED, F.lit(False))
        obs = Observation("clean_refresh")
        observed = flagged.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(_REFRESHED)).alias("updated"))
        folder = replace_table(observed.drop(_REFRESHED), cleaned_root, _version())
        metrics = obs.get
    except Exception as exc:
        audit.append_log(audit.log_row(spark, FAILED_PIPELINE, 0, audit.FAILED, str(exc)), log_path)
        raise
    rows, updated = int(metrics["rows"]), int(metrics["updated"])
    log = audit.log_row(spark, TRANSFORM_PIPELINE, rows, audit.SUCCESS)
    if merge:
        log = log.unionByName(audit.log_row(spark, DEDUPLICATE_PIPELINE, updated, audit.SUCCESS))
    log_error = audit.append_log(log, log_path)
    return CleanRun(cleaned_root, folder, rows, updated if merge else None, log_error)


def cleaned_table_root(spark: SparkSession) -> str:
    """The workspace's cleaned report table, replaced in full by each cleaning run."""
    return f"{workspace(spark)}/contrail/tables/flights_cleaned"


def _cleaning_job(spark: SparkSession, root: str, job: str, profile: str, merge: bool) -> DataFrame:
    folder = run_folder(spark, job)
    run = run_clean_refresh(spark, read_raw(spark, root), cleaned_table_root(spark), f"{folder}/activity_log", profile, merge)
    return spark.read.parquet(run.version_folder)


def clean_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job: pipeline profile plus merge; the table it wrote."""
    configure(spark)
    return _cleaning_job(spark, root, "clean_refresh", cat.PIPELINE, merge=True)


def clean_refresh_console(spark: SparkSession, root: str) -> DataFrame:
    """The console cleaning script: console profile, no merge; the table it wrote."""
    configure(spark)
    return _cleaning_job(spark, root, "clean_refresh_console", cat.CONSOLE, merge=False)


def cleaned_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the cleaned table with the cleaned rows of all raw reports; the table written."""
    configure(spark)
    return _cleaning_job(spark, root, "cleaned_replace", cat.PIPELINE, merge=False)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the top-countries report as CSV; the rows read back from the files."""
    configure(spark)
    result = top_countries(spark, root)
    path = f"{run_folder(spark, 'export_csv')}/top_countries"
    write_csv(result, path)
    return read_csv(spark, path, result.schema)


def _export_all(spark: SparkSession, folder: str, results: dict[str, DataFrame]) -> DataFrame:
    """Export each result as CSV under ``folder``; one listing row per export."""
    listing = []
    for name, df in results.items():
        obs = Observation(name)
        path = f"{folder}/{name}"
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        listing.append((name, path, int(obs.get["rows"])))
    return spark.createDataFrame(listing, "report string, path string, row_count bigint")


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the cleaned table, run the five congestion analyses on it and export each."""
    configure(spark)
    folder = run_folder(spark, "analysis_report")
    run_clean_refresh(spark, read_raw(spark, root), f"{folder}/flights_cleaned", f"{folder}/activity_log")
    airborne = cleaning.airborne_valid(read_current(spark, f"{folder}/flights_cleaned"))
    return _export_all(
        spark,
        f"{folder}/exports",
        {
            "top_countries": analytics.top_countries(airborne),
            "hourly_traffic": analytics.hourly_traffic(airborne),
            "region_altitude": analytics.region_altitude(airborne),
            "route_congestion": analytics.route_congestion(airborne),
            "speed_distribution": analytics.speed_distribution(airborne),
        },
    )


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every chart data set from a refreshed cleaned table and export them together."""
    configure(spark)
    folder = run_folder(spark, "dashboard_refresh")
    run_clean_refresh(spark, read_raw(spark, root), f"{folder}/flights_cleaned", f"{folder}/activity_log")
    merged = read_current(spark, f"{folder}/flights_cleaned")
    airborne = cleaning.airborne_valid(merged)
    features = cleaning.feature_rows(merged)
    model = stored_model(spark, root)
    return _export_all(
        spark,
        f"{folder}/exports",
        {
            "live_map": analytics.active_flights(merged),
            "regions": analytics.region_traffic(airborne),
            "hours": analytics.hourly_traffic(airborne),
            "countries": analytics.top_countries(airborne),
            "anomalies": anomaly.top_anomalies(features, model),
            "clusters": anomaly.speed_altitude_clusters(features, model),
        },
    )


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Train the model, store it, then report its quality, centres, top anomalies and clusters."""
    configure(spark)
    folder = run_folder(spark, "anomaly_report")
    run_clean_refresh(spark, read_raw(spark, root), f"{folder}/flights_cleaned", f"{folder}/activity_log")
    features = cleaning.feature_rows(read_current(spark, f"{folder}/flights_cleaned"))
    model = anomaly.train(features)
    model_path = f"{folder}/anomaly_model"
    model.to_table(spark).coalesce(1).write.mode("errorifexists").parquet(model_path)
    stored = spark.read.parquet(model_path)
    return _export_all(
        spark,
        f"{folder}/exports",
        {
            "evaluation": anomaly.evaluate(features, model),
            "centroids": anomaly.centroids(stored),
            "top_anomalies": anomaly.top_anomalies(features, model),
            "cluster_summary": anomaly.cluster_summary(features, model),
        },
    )


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Batch-ingest responses, stream-ingest messages, then rebuild and merge the cleaned table.

    Both loaders write their own raw tables; the cleaning job reads them
    together (the implicit union of one raw table fed by two loaders).
    """
    configure(spark)
    folder = run_folder(spark, "end_to_end_refresh")
    batch = run_batch_ingest(spark, read_table(spark, root, "snapshots"), BatchTables.under(f"{folder}/batch"))
    stream = run_envelope_ingest(spark, root, "end_to_end_stream")
    raw = spark.read.parquet(batch.tables.raw).select(*RAW_COLUMNS).unionByName(
        read_batches(spark, stream.raw, RAW_SCHEMA)
    )
    run_clean_refresh(spark, raw, f"{folder}/flights_cleaned", f"{folder}/activity_log")
    return read_current(spark, f"{folder}/flights_cleaned")
