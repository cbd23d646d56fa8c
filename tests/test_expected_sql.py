"""Every query with expected-result SQL returns exactly the SQL's rows (DuckDB)."""

import pytest

from contrail.plans import anomaly, cleaning, congestion, ingest, refresh, streams
from contrail.plans import anomaly_sql, cleaning_sql, congestion_sql, ingest_sql, streams_sql
from tests.oracle import diff, duck

PAIRS = {
    "validity_filter": (cleaning.validity_filter, cleaning_sql.VALIDITY_FILTER),
    "speed_category": (cleaning.speed_category, cleaning_sql.SPEED_CATEGORY),
    "altitude_zone": (cleaning.altitude_zone, cleaning_sql.ALTITUDE_ZONE),
    "geographic_region": (cleaning.geographic_region, cleaning_sql.GEOGRAPHIC_REGION),
    "time_features": (cleaning.time_features, cleaning_sql.TIME_FEATURES),
    "quality_flag": (cleaning.quality_flag, cleaning_sql.QUALITY_FLAG),
    "top_countries": (congestion.top_countries, congestion_sql.TOP_COUNTRIES),
    "hourly_traffic": (congestion.hourly_traffic, congestion_sql.HOURLY_TRAFFIC),
    "region_altitude": (congestion.region_altitude, congestion_sql.REGION_ALTITUDE),
    "route_congestion": (congestion.route_congestion, congestion_sql.ROUTE_CONGESTION),
    "speed_distribution": (congestion.speed_distribution, congestion_sql.SPEED_DISTRIBUTION),
    "region_traffic": (congestion.region_traffic, congestion_sql.REGION_TRAFFIC),
    "congestion_by_region_hour": (congestion.congestion_by_region_hour, congestion_sql.CONGESTION_BY_REGION_HOUR),
    "active_flights": (congestion.active_flights, congestion_sql.ACTIVE_FLIGHTS),
    "quality_report": (congestion.quality_report, congestion_sql.QUALITY_REPORT),
    "duplicate_report": (congestion.duplicate_report, congestion_sql.DUPLICATE_REPORT),
    "emergency_squawks": (congestion.emergency_squawks, congestion_sql.EMERGENCY_SQUAWKS),
    "ingestion_lag": (congestion.ingestion_lag, congestion_sql.INGESTION_LAG),
    "traffic_grid": (congestion.traffic_grid, congestion_sql.TRAFFIC_GRID),
    "kmeans_centroids": (anomaly.kmeans_centroids, anomaly_sql.KMEANS_CENTROIDS),
    "kmeans_predict": (anomaly.kmeans_predict, anomaly_sql.KMEANS_PREDICT),
    "top_anomalies": (anomaly.top_anomalies, anomaly_sql.TOP_ANOMALIES),
    "cluster_summary": (anomaly.cluster_summary, anomaly_sql.CLUSTER_SUMMARY),
    "speed_altitude_clusters": (anomaly.speed_altitude_clusters, anomaly_sql.SPEED_ALTITUDE_CLUSTERS),
    "region_anomaly_summary": (anomaly.region_anomaly_summary, anomaly_sql.REGION_ANOMALY_SUMMARY),
    "snapshot_scan": (ingest.snapshot_scan, ingest_sql.SNAPSHOT_SCAN),
    "states_explode": (ingest.states_explode, ingest_sql.STATES_EXPLODE),
    "states_decode": (ingest.states_decode, ingest_sql.STATES_DECODE),
    "states_decode_flat": (ingest.states_decode_flat, ingest_sql.STATES_DECODE_FLAT),
    "malformed_states": (ingest.malformed_states, ingest_sql.MALFORMED_STATES),
    "raw_append": (ingest.raw_append, ingest_sql.RAW_APPEND),
    "archive_backfill": (ingest.archive_backfill, ingest_sql.ARCHIVE_BACKFILL),
    "stream_failures": (streams.stream_failures, streams_sql.STREAM_FAILURES),
    "stream_stats": (streams.stream_stats, streams_sql.STREAM_STATS),
    "flat_decode": (streams.flat_decode, streams_sql.FLAT_DECODE),
    "stream_ingest_flat": (streams.stream_ingest_flat, streams_sql.STREAM_INGEST_FLAT),
    "stream_hourly_traffic": (streams.stream_hourly_traffic, streams_sql.STREAM_HOURLY_TRAFFIC),
    "stream_latest_positions": (streams.stream_latest_positions, streams_sql.STREAM_LATEST_POSITIONS),
    "stream_anomaly_scoring": (streams.stream_anomaly_scoring, streams_sql.STREAM_ANOMALY_SCORING),
    "snapshot_stream": (streams.snapshot_stream, streams_sql.SNAPSHOT_STREAM),
    "export_csv": (refresh.export_csv, congestion_sql.TOP_COUNTRIES),
}

# Queries whose inputs the odd tables stress most: nulls, repeats, repeated keys.
ODD = [
    "validity_filter",
    "quality_flag",
    "top_countries",
    "route_congestion",
    "active_flights",
    "duplicate_report",
    "emergency_squawks",
    "ingestion_lag",
    "kmeans_predict",
    "states_decode",
    "malformed_states",
    "archive_backfill",
    "stream_failures",
    "stream_latest_positions",
    "snapshot_scan",
    "raw_append",
    "flat_decode",
    "stream_stats",
    "traffic_grid",
    "quality_report",
]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_expected_sql(spark, root, con, name):
    query, sql = PAIRS[name]
    assert diff(query(spark, root), con, sql) == ""


@pytest.mark.parametrize("name", ODD)
def test_matches_expected_sql_on_odd_tables(spark, odd_root, name):
    query, sql = PAIRS[name]
    assert diff(query(spark, odd_root), duck(odd_root), sql) == ""
