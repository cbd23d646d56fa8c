"""Anomaly scoring with a standardised k-means model.

The model is plain data: per feature a training mean and sample deviation,
and per cluster a centre in standardised units.  It is small (clusters x
features values), so scoring inlines it as literals: each report's distance
to every centre is a handful of arithmetic expressions, with no join, no
broadcast and no Python in the hot path.

A report's anomaly score is its Euclidean distance, in standardised space, to
the nearest centre; equal distances go to the lower cluster id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from contrail.functions.numeric import kmh, rounded
from contrail.schemas import FEATURES, MODEL_SCHEMA

DEFAULT_K = 5
MAX_ITERATIONS = 20
# Centres that move no farther than this, in standardised units, are final; as in MLlib.
SETTLED = 1e-4
TOP_ANOMALIES_LIMIT = 50
SPEED_BIN_MS = 25
ALTITUDE_BIN_M = 1000
# Stands for the deviation of a feature that did not vary in training, so that it adds no distance.
UNVARYING = 1e300

DISTANCE_TYPE = ArrayType(
    StructType([StructField("centroid_id", LongType(), True), StructField("distance", DoubleType(), True)])
)

PREDICT_COLUMNS = [
    "icao24",
    "callsign",
    "origin_country",
    "velocity",
    "baro_altitude",
    "vertical_rate",
    "geographic_region",
]


@dataclass(frozen=True)
class AnomalyModel:
    """Standardisation statistics and cluster centres (standardised units)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    centroid_ids: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]

    @classmethod
    def from_rows(cls, rows, features=FEATURES) -> "AnomalyModel":
        means: dict[str, float] = {}
        stddevs: dict[str, float] = {}
        centers: dict[int, dict[str, float]] = {}
        for r in rows:
            f = r["feature"]
            if f not in features:
                raise ValueError(f"model row for unknown feature {f!r}")
            for store, value, what in ((means, r["feature_mean"], "mean"), (stddevs, r["feature_stddev"], "deviation")):
                if f in store and store[f] != value:
                    raise ValueError(f"model has two {what}s for {f}")
                store[f] = float(value)
            centers.setdefault(int(r["centroid_id"]), {})[f] = float(r["center_value"])
        for f, dev in stddevs.items():
            if not (dev > 0 and math.isfinite(dev)):
                raise ValueError(f"model deviation of {f} must be positive and finite, not {dev}")
        ids = tuple(sorted(centers))
        for cid in ids:
            missing = [f for f in features if f not in centers[cid]]
            if missing:
                raise ValueError(f"cluster {cid} lacks {missing}")
        return cls(
            features=tuple(features),
            means=tuple(means[f] for f in features),
            stddevs=tuple(stddevs[f] for f in features),
            centroid_ids=ids,
            centers=tuple(tuple(centers[cid][f] for f in features) for cid in ids),
        )

    @classmethod
    def from_table(cls, model: DataFrame) -> "AnomalyModel":
        """Load a model stored as rows of ``MODEL_SCHEMA`` (copies collapse).

        A model has one row per cluster and feature.
        """
        return cls.from_rows(model.select(*MODEL_SCHEMA.fieldNames()).distinct().collect())

    def to_rows(self) -> list[tuple]:
        return [
            (cid, f, float(center[i]), float(self.means[i]), float(self.stddevs[i]))
            for cid, center in zip(self.centroid_ids, self.centers)
            for i, f in enumerate(self.features)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)

    def center_distance(self, i: int, j: int) -> float:
        a, b = self.centers[i], self.centers[j]
        total = 0.0
        for x, y in zip(a, b):
            total = total + (x - y) * (x - y)
        return math.sqrt(total)


def standardized(model: AnomalyModel, feature: str) -> Column:
    i = model.features.index(feature)
    return (F.col(feature) - F.lit(model.means[i])) / F.lit(model.stddevs[i])


def _distance(model: AnomalyModel, k: int, z: list[Column]) -> Column:
    total = None
    for zi, c in zip(z, model.centers[k]):
        d = zi - F.lit(c)
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def distances(model: AnomalyModel) -> Column:
    """Every cluster with its distance, nearest first, ties by lower id."""
    z = [standardized(model, f) for f in model.features]
    pairs = [
        F.struct(_distance(model, k, z).alias("distance"), F.lit(cid).cast("bigint").alias("centroid_id"))
        for k, cid in enumerate(model.centroid_ids)
    ]
    ordered = F.array_sort(F.array(*pairs))
    return F.transform(ordered, lambda p: F.struct(p["centroid_id"].alias("centroid_id"), p["distance"].alias("distance")))


def score(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add ``centroid_id``, ``nearest_centroids_distance`` and ``anomaly_score``."""
    scored = features.withColumn("nearest_centroids_distance", distances(model))
    nearest = F.get(F.col("nearest_centroids_distance"), 0)
    return scored.withColumn("centroid_id", nearest["centroid_id"]).withColumn("anomaly_score", nearest["distance"])


def predict(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Each feature row with its nearest cluster and the distance to every cluster."""
    return score(features, model).select(*PREDICT_COLUMNS, "centroid_id", "nearest_centroids_distance")


def top_anomalies(features: DataFrame, model: AnomalyModel, limit: int = TOP_ANOMALIES_LIMIT) -> DataFrame:
    """The reports farthest from their centre (score rounded to 4 places)."""
    scored = score(features, model).select(
        *PREDICT_COLUMNS,
        F.col("centroid_id").alias("predicted_cluster_id"),
        rounded(F.col("anomaly_score"), 4).alias("anomaly_score"),
    )
    return scored.orderBy(F.col("anomaly_score").desc(), *[F.col(c).asc() for c in PREDICT_COLUMNS]).limit(limit)


def cluster_summary(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Size and mean speed, altitude, vertical rate and score per cluster."""
    return (
        score(features, model)
        .groupBy(F.col("centroid_id").alias("cluster"))
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            kmh(F.avg("velocity")).alias("avg_speed_kmh"),
            rounded(F.avg("baro_altitude"), 0).alias("avg_altitude_m"),
            rounded(F.avg("vertical_rate"), 2).alias("avg_vertical_rate"),
            rounded(F.avg("anomaly_score"), 4).alias("avg_anomaly_score"),
        )
        .orderBy(F.col("avg_anomaly_score").desc(), F.col("cluster"))
    )


def speed_altitude_clusters(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Report counts per cluster, 25 m/s speed bin and 1000 m altitude bin."""
    return (
        score(features, model)
        .groupBy(
            F.col("centroid_id").alias("cluster"),
            (F.floor(F.col("velocity") / F.lit(SPEED_BIN_MS)) * F.lit(SPEED_BIN_MS)).cast("bigint").alias("speed_bin"),
            (F.floor(F.col("baro_altitude") / F.lit(ALTITUDE_BIN_M)) * F.lit(ALTITUDE_BIN_M))
            .cast("bigint")
            .alias("altitude_bin"),
        )
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )


def region_anomaly_summary(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Scored reports, mean and largest score per world region."""
    return (
        score(features, model)
        .groupBy("geographic_region")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            rounded(F.avg("anomaly_score"), 4).alias("avg_anomaly_score"),
            rounded(F.max("anomaly_score"), 4).alias("max_anomaly_score"),
        )
    )


def cluster_drift(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Every cluster's centre in original units, its reports and their mean score.

    A cluster that no report is nearest to has a count of 0 and no score.
    """
    centers = [
        (cid, *[mean + value * dev for mean, value, dev in zip(model.means, center, model.stddevs)])
        for cid, center in zip(model.centroid_ids, model.centers)
    ]
    names = [f"center_{feature}" for feature in model.features]
    clusters = features.sparkSession.createDataFrame(centers, "centroid_id long, " + ", ".join(f"{name} double" for name in names))
    nearest = score(features, model).groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("report_count"), F.avg("anomaly_score").alias("avg_anomaly_score")
    )
    return clusters.join(nearest, "centroid_id", "left").select(
        "centroid_id", *names, F.coalesce("report_count", F.lit(0).cast("long")).alias("report_count"), "avg_anomaly_score"
    )


def centroids(model_table: DataFrame) -> DataFrame:
    """Cluster centres in original units, rounded to 2 places, one row per cluster and feature."""
    return model_table.select(
        F.col("centroid_id").cast("bigint").alias("centroid_id"),
        "feature",
        rounded(F.col("feature_mean") + F.col("center_value") * F.col("feature_stddev"), 2).alias("center_value"),
    )


def evaluate(features: DataFrame, model: AnomalyModel) -> DataFrame:
    """Mean squared distance and Davies-Bouldin index of the model on ``features``.

    Rows are reduced to one row per cluster by a partial aggregate; the index
    is finished on those few rows with array functions, in one task whose
    input is bounded by the number of clusters.
    """
    scored = score(features, model)
    per_cluster = scored.groupBy("centroid_id").agg(
        F.avg("anomaly_score").alias("s"),
        F.sum(F.col("anomaly_score") * F.col("anomaly_score")).alias("sq"),
        F.count(F.lit(1)).alias("n"),
    )
    index = {cid: i for i, cid in enumerate(model.centroid_ids)}
    pair_distance = F.create_map(
        *[
            x
            for a, i in index.items()
            for b, j in index.items()
            if a != b
            for x in (F.lit(f"{a}:{b}"), F.lit(model.center_distance(i, j)))
        ]
    ) if len(index) > 1 else None
    clusters = per_cluster.agg(
        F.collect_list(F.struct("centroid_id", "s")).alias("c"),
        (F.sum("sq") / F.sum("n")).alias("mean_squared_distance"),
    )
    if pair_distance is None:
        db = F.lit(None).cast("double")
    else:
        def worst(a):
            others = F.filter(F.col("c"), lambda b: b["centroid_id"] != a["centroid_id"])
            ratios = F.transform(
                others,
                lambda b: (a["s"] + b["s"])
                / F.element_at(pair_distance, F.concat_ws(":", a["centroid_id"].cast("string"), b["centroid_id"].cast("string"))),
            )
            return F.array_max(ratios)

        worst_ratios = F.transform(F.col("c"), worst)
        total = F.aggregate(worst_ratios, F.lit(0.0), lambda acc, x: acc + x)
        db = F.when(F.size("c") >= 2, total / F.size("c"))
    return clusters.select(F.col("mean_squared_distance").cast("double"), db.cast("double").alias("davies_bouldin_index"))


def feature_statistics(features: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of each model feature, one row per feature."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__std")]
    wide = features.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("feature_mean"), F.col(f"{f}__std").alias("feature_stddev"))
            for f in FEATURES
        ]
    )
    return wide.select(F.inline(pairs))


def train(
    features: DataFrame,
    k: int = DEFAULT_K,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 7,
) -> AnomalyModel:
    """Fit k-means on the standardised features and return the model.

    The statistics come from ``feature_statistics`` (sample deviation).  The
    three feature columns are persisted once, so the statistics pass and
    MLlib's iterations reuse them instead of recomputing the input, and are
    released afterwards.  Clusters are numbered from 1 by ascending centre,
    velocity first.
    """
    raw = features.select(*FEATURES).persist()
    try:
        base = _standards(raw)
        z = raw.select(*[standardized(base, f).alias(f) for f in FEATURES])
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="z")
        kmeans = KMeans(k=k, maxIter=max_iterations, seed=seed, featuresCol="z", initMode="k-means||")
        fitted = kmeans.fit(vectors.transform(z).select("z"))
        if len(fitted.clusterCenters()) < k:
            # Few distinct points can leave the start short of centres; then each distinct point is drawn at most once.
            distinct = vectors.transform(z.groupBy(*FEATURES).count())
            fitted = kmeans.setInitMode("random").setWeightCol("count").fit(distinct)
    finally:
        raw.unpersist()
    return _with_centers(base, [tuple(float(x) for x in c) for c in fitted.clusterCenters()])


def _standards(features: DataFrame) -> AnomalyModel:
    """A model without clusters: only the features' means and deviations."""
    stats = {r["feature"]: (r["feature_mean"], r["feature_stddev"]) for r in feature_statistics(features).collect()}
    means = tuple(float(stats[f][0]) for f in FEATURES)
    stds = tuple(float(stats[f][1]) if stats[f][1] else UNVARYING for f in FEATURES)
    return AnomalyModel(tuple(FEATURES), means, stds, (), ())


def _with_centers(base: AnomalyModel, centers: list[tuple[float, ...]]) -> AnomalyModel:
    return replace(base, centroid_ids=tuple(range(1, len(centers) + 1)), centers=tuple(sorted(centers)))


def retrain(features: DataFrame, earlier: AnomalyModel, max_iterations: int = MAX_ITERATIONS) -> AnomalyModel:
    """Fit k-means on rows that have grown since ``earlier`` was trained, starting from its centres.

    The rows are standardised anew.  As most centres hardly move, few passes
    over the rows are needed, each of them one aggregate.  If a cluster loses
    all its rows, the model is trained from scratch.
    """
    base = _standards(features)
    old = list(zip(earlier.means, earlier.stddevs, base.means, base.stddevs, strict=True))
    centers = [tuple((m + c * s - mean) / std for c, (m, s, mean, std) in zip(center, old, strict=True)) for center in earlier.centers]
    for _ in range(max_iterations):
        model = _with_centers(base, centers)
        z = [standardized(model, f) for f in FEATURES]
        apart = features.select(*[x.alias(f) for x, f in zip(z, FEATURES)], *[_distance(model, i, z).alias(f"_{i}") for i in range(len(centers))])
        names = [f"_{i}" for i in range(len(centers))]
        nearest = F.coalesce(*[F.when(F.col(name) == F.least(*names), i) for i, name in enumerate(names)])
        found = apart.groupBy(nearest.alias("cluster")).agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        if len(found) < len(centers):
            return train(features, len(centers), max_iterations)
        centers = [tuple(row[f] for f in FEATURES) for row in sorted(found, key=lambda row: row["cluster"])]
        if all(math.dist(a, b) <= SETTLED for a, b in zip(model.centers, centers, strict=True)):
            break
    return _with_centers(base, centers)

