"""Anomaly model jobs: training, the stored model's quality, and scoring reports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import anomaly
from contrail.plans.cleaning import feature_rows
from contrail.schemas import FEATURES
from contrail.session import configure, run_folder, workspace
from contrail.sources.tables import read_current, read_or_empty, read_table, replace_table

# Which model the scoring jobs use: ``landed`` (the table among the landed ones, the
# default) or ``trained`` (the newest that a training job stored).
MODEL_CONF = "contrail.anomaly.model"
DRIFT_COLUMNS = (
    "report_day date, centroid_id long, center_velocity double, center_baro_altitude double, "
    "center_vertical_rate double, report_count long, avg_anomaly_score double"
)


def _model_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the model that scoring jobs use; the session's setting ``MODEL_CONF`` chooses it."""
    configure(spark)
    choice = spark.conf.get(MODEL_CONF, "landed")
    if choice not in ("landed", "trained"):
        raise ValueError(f"{MODEL_CONF} must be 'landed' or 'trained', not {choice!r}")
    return read_current(spark, model_table_root(spark)) if choice == "trained" else read_table(spark, root, "anomaly_model")


def stored_model(spark: SparkSession, root: str) -> anomaly.AnomalyModel:
    """The model that scoring jobs use."""
    return anomaly.AnomalyModel.from_table(_model_table(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of the three model features."""
    return anomaly.feature_statistics(feature_rows(spark, root))


def model_table_root(spark: SparkSession) -> str:
    """Where trained models are stored: a versioned table in the workspace."""
    return f"{workspace(spark)}/contrail/tables/anomaly_model"


def kmeans_train(spark: SparkSession, root: str) -> DataFrame:
    """Train k = 5 clusters on the feature rows and replace the stored model.

    The model is written as a new version of the workspace's model table
    (never over the model it was given), which ``read_current`` then serves;
    the version written is returned.
    """
    return spark.read.parquet(_store(spark, anomaly.train(feature_rows(spark, root))))


def _store(spark: SparkSession, model: anomaly.AnomalyModel, table: str | None = None) -> str:
    """Write ``model`` as the newest version of a model table, by default the scoring jobs'; returns its folder."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f") + "_" + uuid.uuid4().hex[:8]
    return replace_table(model.to_table(spark).coalesce(1), table or model_table_root(spark), version)


def anomaly_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Train and store a new model, and score every feature row with it."""
    features = feature_rows(spark, root)
    stored = spark.read.parquet(_store(spark, anomaly.train(features)))
    return anomaly.score(features, anomaly.AnomalyModel.from_table(stored)).select(
        "icao24",
        "callsign",
        "origin_country",
        "time_position",
        "velocity",
        "baro_altitude",
        "vertical_rate",
        "geographic_region",
        "centroid_id",
        "anomaly_score",
    )


def anomaly_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's behaviour lies from a model of all earlier days."""
    return daily_drift(feature_rows(spark, root), run_folder(spark, "anomaly_drift"))


def daily_drift(reports: DataFrame, folder: str) -> DataFrame:
    """Retrain on all earlier days, store the day's model, and score the day with it; one day after the other.

    ``reports`` needs ``time_position`` and the model features; reports
    without a time take no part.  Returns one row per scored day (UTC) and
    cluster.  A day is left out while fewer than five distinct reports lie
    before it.  Every model but the first starts from the centres of the one
    before.  Each day's model becomes a version of its own table, beside
    the scoring jobs' model (``day_model_root``); these get a model of all
    days at the end.  Steps are kept in ``folder``, which must be new.
    """
    spark = reports.sparkSession
    rows = reports.where("time_position is not null").select(F.to_date("time_position").alias("report_day"), *FEATURES)
    # By range, so that a day of any size is spread over tasks and each task writes few files.
    rows.repartitionByRange("report_day", *FEATURES).write.partitionBy("report_day").parquet(f"{folder}/features")
    stored = spark.read.schema(rows.schema).parquet(f"{folder}/features")
    days = [row["report_day"] for row in stored.select("report_day").distinct().orderBy("report_day").collect()]
    model = None
    for day in days:
        earlier = stored.where(F.col("report_day") < F.lit(day))
        if model is not None:
            model = anomaly.retrain(earlier, model)
        elif earlier.select(*FEATURES).distinct().limit(anomaly.DEFAULT_K).count() == anomaly.DEFAULT_K:
            model = anomaly.train(earlier)
        if model is not None:
            _store(spark, model, day_model_root(spark, day))
            today = anomaly.cluster_drift(stored.where(F.col("report_day") == F.lit(day)), model)
            today.coalesce(1).write.parquet(f"{folder}/drift/report_day={day}")
    if days:
        _store(spark, anomaly.train(stored) if model is None else anomaly.retrain(stored, model))
    drift = read_or_empty(spark, f"{folder}/drift", DRIFT_COLUMNS)
    return drift.select("report_day", *[name for name in drift.columns if name != "report_day"])


def day_model_root(spark: SparkSession, day: dt.date) -> str:
    """Where the models that scored ``day`` are stored: a versioned table of its own."""
    return f"{model_table_root(spark)}_by_day/report_day={day}"


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The stored model's centres in original units."""
    return anomaly.centroids(_model_table(spark, root).dropDuplicates())


def kmeans_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row with its nearest cluster and distances to all clusters."""
    return anomaly.predict(feature_rows(spark, root), stored_model(spark, root))


def kmeans_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared distance and Davies-Bouldin index of the stored model."""
    return anomaly.evaluate(feature_rows(spark, root), stored_model(spark, root))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The fifty reports farthest from their cluster centre."""
    return anomaly.top_anomalies(feature_rows(spark, root), stored_model(spark, root))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and averages of each cluster."""
    return anomaly.cluster_summary(feature_rows(spark, root), stored_model(spark, root))


def speed_altitude_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Binned speed against altitude per cluster."""
    return anomaly.speed_altitude_clusters(feature_rows(spark, root), stored_model(spark, root))


def region_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Scored reports and mean and largest score per region."""
    return anomaly.region_anomaly_summary(feature_rows(spark, root), stored_model(spark, root))
