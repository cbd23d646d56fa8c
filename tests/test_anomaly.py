"""Scoring with a fixed model, and training on planted clusters (values made up for the tests)."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from contrail.operators import anomaly
from contrail.plans import anomaly as plans

# Mean, deviation and five centres (standardised units) of a fixed model.
FIXED = anomaly.AnomalyModel(
    features=("velocity", "baro_altitude", "vertical_rate"),
    means=(200.0, 7000.0, 0.0),
    stddevs=(128.0, 4096.0, 16.0),
    centroid_ids=(1, 2, 3, 4, 5),
    centers=((-1.0, -1.0, 0.0), (-1.0, 1.0, 0.0), (0.0, 0.0, 1.0), (1.0, -1.0, -0.5), (1.0, 1.0, -0.5)),
)


def points(spark, rows, labels=None):
    labels = labels or ["CS"] * len(rows)
    data = [("id%d" % i, labels[i], "N", v, b, r, "EUROPE") for i, (v, b, r) in enumerate(rows)]
    return spark.createDataFrame(
        data, "icao24 string, callsign string, origin_country string, velocity double, baro_altitude double, vertical_rate double, geographic_region string"
    )


def test_exact_point_scores_zero(spark):
    r = anomaly.score(points(spark, [(200.0, 7000.0, 16.0)]), FIXED).first()
    assert r["centroid_id"] == 3 and r["anomaly_score"] == 0.0
    assert [d["centroid_id"] for d in r["nearest_centroids_distance"]][0] == 3


def test_equal_distances_go_to_the_lower_id(spark):
    r = anomaly.score(points(spark, [(72.0, 7000.0, 0.0)]), FIXED).first()
    dists = r["nearest_centroids_distance"]
    assert r["centroid_id"] == 1 and r["anomaly_score"] == 1.0
    assert [(d["centroid_id"], d["distance"]) for d in dists[:2]] == [(1, 1.0), (2, 1.0)]
    assert len(dists) == 5 and all(dists[i]["distance"] <= dists[i + 1]["distance"] for i in range(4))


def test_model_table_round_trip(spark):
    assert anomaly.AnomalyModel.from_table(FIXED.to_table(spark)) == FIXED


def test_model_with_inconsistent_statistics_is_refused(spark):
    rows = FIXED.to_rows()
    rows[0] = (rows[0][0], rows[0][1], rows[0][2], rows[0][3] + 1.0, rows[0][4])
    with pytest.raises(ValueError):
        anomaly.AnomalyModel.from_rows([dict(zip(["centroid_id", "feature", "center_value", "feature_mean", "feature_stddev"], r)) for r in rows])


def test_training_recovers_planted_groups_and_ranks_the_outlier_first(spark):
    rng = random.Random(3)
    centres = [(80, 2000, 8), (150, 6000, 0), (230, 11000, 0), (260, 12500, -6), (120, 3500, -10)]
    rows = [(c[0] + rng.gauss(0, 3), c[1] + rng.gauss(0, 100), c[2] + rng.gauss(0, 0.5)) for c in centres for _ in range(60)]
    groups = [f"G{g}" for g in range(len(centres)) for _ in range(60)]
    rows.append((330.0, 9000.0, 25.0))
    groups.append("OUTLIER")
    df = points(spark, rows, groups)
    model = anomaly.train(df)
    assert len(model.centroid_ids) == 5
    # Each planted group lands in one cluster of its own.
    scored = anomaly.score(df, model).where(F.col("callsign") != "OUTLIER")
    labels = {r["callsign"]: r["ids"] for r in scored.groupBy("callsign").agg(F.collect_set("centroid_id").alias("ids")).collect()}
    assert all(len(v) == 1 for v in labels.values()) and len({v[0] for v in labels.values()}) == 5
    top = anomaly.top_anomalies(df, model, limit=1).first()
    assert top["velocity"] == 330.0
    quality = anomaly.evaluate(df, model).first()
    n = df.count()
    assert quality["mean_squared_distance"] < 3 * (n - 1) / n


def test_centroids_in_original_units(spark):
    got = {(r["centroid_id"], r["feature"]): r["center_value"] for r in anomaly.centroids(FIXED.to_table(spark)).collect()}
    assert got[(1, "velocity")] == 72.0 and got[(3, "vertical_rate")] == 16.0 and got[(4, "vertical_rate")] == -8.0


def test_model_with_zero_deviation_is_refused(spark):
    rows = [dict(zip(["centroid_id", "feature", "center_value", "feature_mean", "feature_stddev"], r)) for r in FIXED.to_rows()]
    for r in rows:
        if r["feature"] == "baro_altitude":
            r["feature_stddev"] = 0.0
    with pytest.raises(ValueError, match="positive"):
        anomaly.AnomalyModel.from_rows(rows)


def test_each_day_is_scored_with_a_model_of_earlier_days_only(spark, scratch):
    rng = random.Random(5)
    start = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)
    # Four reports on the first day, then two full days; vertical rates start to vary on the third.
    days = [[(100.0 + i, 3000.0, 0.0) for i in range(4)]]
    days += [[(rng.gauss(200, 40), rng.gauss(8000, 2500), rate * rng.random()) for _ in range(80)] for rate in (0.0, 9.0, 9.0)]
    rows = [(start + dt.timedelta(days=day), *values) for day, held in enumerate(days) for values in held]
    rows.append((None, 1.0, 1.0, 1.0))
    reports = spark.createDataFrame(rows, "time_position timestamp, velocity double, baro_altitude double, vertical_rate double")
    found = {}
    for row in plans.daily_drift(reports, f"{scratch}/drift").collect():
        found.setdefault((row["report_day"] - start.date()).days, {})[row["centroid_id"]] = row
    assert sorted(found) == [2, 3]  # fewer than five distinct reports lie before the second day
    for day, clusters in found.items():
        earlier = [values for held in days[:day] for values in held]
        deviation = [statistics.stdev(column) or math.inf for column in zip(*earlier)]
        centres = {cid: row[2:5] for cid, row in sorted(clusters.items())}
        assert list(centres) == [1, 2, 3, 4, 5] and list(centres.values()) == sorted(centres.values())

        def nearest(values):
            return min((math.hypot(*((a - b) / s for a, b, s in zip(values, centre, deviation))), cid) for cid, centre in centres.items())

        scores = {cid: [] for cid in centres}
        for values in days[day]:
            distance, cid = nearest(values)
            scores[cid].append(distance)
        for cid, row in clusters.items():
            assert row["report_count"] == len(scores[cid])
            assert row["avg_anomaly_score"] == (pytest.approx(statistics.mean(scores[cid])) if scores[cid] else None)
            own = [values for values in earlier if nearest(values)[1] == cid]
            means = [statistics.mean(column) for column in zip(*own)]
            assert all(abs(a - b) / s < 0.05 for a, b, s in zip(centres[cid], means, deviation))
        assert plans.read_current(spark, plans.day_model_root(spark, start.date() + dt.timedelta(days=day))).count() == 15
    spark.conf.set(plans.MODEL_CONF, "trained")
    try:
        newest = plans.stored_model(spark, scratch)
    finally:
        spark.conf.unset(plans.MODEL_CONF)
    assert newest.means == pytest.approx([statistics.mean(column) for column in zip(*(v for held in days for v in held))])


def test_only_the_first_day_trains_from_scratch(spark, scratch, monkeypatch):
    start = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(days=day), 40.0 * (i % 5) + day, 900.0 * (i % 7), float(i % 3)) for day in range(5) for i in range(60)]
    trained, train = [], anomaly.train
    monkeypatch.setattr(anomaly, "train", lambda *a, **b: trained.append(1) or train(*a, **b))
    reports = spark.createDataFrame(rows, "time_position timestamp, velocity double, baro_altitude double, vertical_rate double")
    found = plans.daily_drift(reports, f"{scratch}/drift").groupBy("report_day").agg({"report_count": "sum"}).collect()
    assert [row[1] for row in found] == [60] * 4 and len(trained) == 1


def test_drift_without_reports_is_empty(spark, scratch):
    reports = spark.createDataFrame([], "time_position timestamp, velocity double, baro_altitude double, vertical_rate double")
    found = plans.daily_drift(reports, f"{scratch}/drift")
    assert found.count() == 0 and found.columns[:2] == ["report_day", "centroid_id"]


def test_five_distinct_reports_give_five_clusters(spark):
    rows = [(float(i), 1000.0 * i, 0.0) for i in range(5) for _ in range(1 + 30 * (i == 0))]
    model = anomaly.train(points(spark, rows))
    assert len(model.centroid_ids) == 5
    assert anomaly.score(points(spark, rows), model).agg(F.max("anomaly_score")).first()[0] < 1e-9
