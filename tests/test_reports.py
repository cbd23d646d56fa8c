"""Report jobs: what they export equals the analyses they run."""

import pytest
from pyspark.sql import functions as F

from contrail.operators import anomaly
from contrail.plans import anomaly as anomaly_plans
from contrail.plans import anomaly_sql, cleaning, congestion, congestion_sql, refresh
from contrail.plans import ingest_sql, streams_sql
from contrail.sources.export import read_csv
from contrail.sources.tables import read_current, read_raw
from tests.oracle import diff, duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def _exports(listing):
    return {r["report"]: (r["path"], r["row_count"]) for r in listing.collect()}


def test_analysis_report_exports_the_five_analyses(spark, root, con):
    exports = _exports(refresh.analysis_report(spark, root))
    expected = {
        "top_countries": (congestion.top_countries, congestion_sql.TOP_COUNTRIES),
        "hourly_traffic": (congestion.hourly_traffic, congestion_sql.HOURLY_TRAFFIC),
        "region_altitude": (congestion.region_altitude, congestion_sql.REGION_ALTITUDE),
        "route_congestion": (congestion.route_congestion, congestion_sql.ROUTE_CONGESTION),
        "speed_distribution": (congestion.speed_distribution, congestion_sql.SPEED_DISTRIBUTION),
    }
    assert set(exports) == set(expected)
    for name, (query, sql) in expected.items():
        path, rows = exports[name]
        back = read_csv(spark, path, query(spark, root).schema)
        assert back.count() == rows
        assert diff(back, con, sql) == "", name


def test_dashboard_refresh_exports_every_chart(spark, root, con):
    exports = _exports(refresh.dashboard_refresh(spark, root))
    expected = {
        "live_map": (congestion.active_flights, congestion_sql.ACTIVE_FLIGHTS),
        "regions": (congestion.region_traffic, congestion_sql.REGION_TRAFFIC),
        "hours": (congestion.hourly_traffic, congestion_sql.HOURLY_TRAFFIC),
        "countries": (congestion.top_countries, congestion_sql.TOP_COUNTRIES),
        "anomalies": (anomaly_plans.top_anomalies, anomaly_sql.TOP_ANOMALIES),
        "clusters": (anomaly_plans.speed_altitude_clusters, anomaly_sql.SPEED_ALTITUDE_CLUSTERS),
    }
    assert set(exports) == set(expected)
    for name, (query, sql) in expected.items():
        back = read_csv(spark, exports[name][0], query(spark, root).schema)
        assert diff(back, con, sql) == "", name


def test_anomaly_report_trains_then_reports(spark, root):
    exports = _exports(refresh.anomaly_report(spark, root))
    assert {k: v[1] for k, v in exports.items()} == {"evaluation": 1, "centroids": 15, "top_anomalies": 50, "cluster_summary": 5}
    centroids = read_csv(spark, exports["centroids"][0], "centroid_id long, feature string, center_value double")
    assert sorted(r["centroid_id"] for r in centroids.select("centroid_id").distinct().collect()) == [1, 2, 3, 4, 5]


def test_trained_model_meets_its_acceptance_rules(spark, root):
    model = anomaly.AnomalyModel.from_table(anomaly_plans.kmeans_train(spark, root))
    features = cleaning.feature_rows(spark, root)
    scored = anomaly.score(features, model)
    z = [anomaly.standardized(model, f).alias(f) for f in model.features]
    per = scored.select("centroid_id", "anomaly_score", *z).groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in model.features]
    )
    rows = per.collect()
    assert sorted(r["centroid_id"] for r in rows) == [1, 2, 3, 4, 5]
    for r in rows:
        centre = model.centers[model.centroid_ids.index(r["centroid_id"])]
        assert all(abs(r[f] - centre[i]) <= 0.05 for i, f in enumerate(model.features))
    n = features.count()
    mse = scored.agg(F.avg(F.col("anomaly_score") * F.col("anomaly_score"))).first()[0]
    assert mse < 3 * (n - 1) / n
    ordered = sorted(model.centers)
    assert list(model.centers) == ordered


def test_end_to_end_refresh_cleans_both_loaders(spark, root, con):
    cleaned = refresh.end_to_end_refresh(spark, root)
    sql = f"""SELECT count(*) FROM (
        SELECT * FROM ({ingest_sql.BATCH_INGEST_BUT_STAMP}) UNION ALL SELECT * FROM ({streams_sql.STREAM_INGEST_BUT_STAMP}))
        WHERE icao24 IS NOT NULL AND origin_country IS NOT NULL
          AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"""
    assert cleaned.count() == con.execute(sql).fetchone()[0]
    assert {r["ingestion_source"] for r in cleaned.select("ingestion_source").distinct().collect()} == {"batch", "streaming"}


def test_clean_refresh_logs_both_steps(spark, root, scratch):
    folder = scratch
    run = refresh.run_clean_refresh(spark, read_raw(spark, root), f"{folder}/cleaned", f"{folder}/log")
    log = {r["pipeline"]: (r["status"], r["record_count"]) for r in spark.read.parquet(f"{folder}/log").collect()}
    assert log["data_cleaning_transform"] == ("SUCCESS", run.rows_written)
    assert log["data_cleaning_deduplicate"] == ("SUCCESS", run.rows_updated)
    assert run.rows_written == cleaning.clean_flights(spark, root).count()
    assert 0 < run.rows_updated < run.rows_written


def test_failed_clean_refresh_logs_failure_and_keeps_table(spark, root, scratch):
    raw = read_raw(spark, root)
    refresh.run_clean_refresh(spark, raw, f"{scratch}/cleaned", f"{scratch}/log")
    before = read_current(spark, f"{scratch}/cleaned").count()
    broken = raw.withColumn("velocity", F.assert_true(F.lit(False)).cast("double"))
    with pytest.raises(Exception):
        refresh.run_clean_refresh(spark, broken, f"{scratch}/cleaned", f"{scratch}/log")
    assert read_current(spark, f"{scratch}/cleaned").count() == before
    failed = spark.read.parquet(f"{scratch}/log").where("status = 'FAILED'").collect()
    assert [r["pipeline"] for r in failed] == ["data_cleaning_pipeline"]


def test_csv_keeps_line_breaks_and_quotes(spark, scratch):
    from contrail.sources.export import export_csv, read_csv

    texts = ["a\nb", 'say "hi", then\r\nleave', "back\\slash", '\\"', "", None, " padded ", "a\rb"]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    export_csv(table, f"{scratch}/csv")
    assert sorted(read_csv(spark, f"{scratch}/csv", table.schema).collect()) == sorted(table.collect())
