"""The merge and the dedups on the hand-worked duplicate keys."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import analytics, cleaning, dedup
from tests.rows import UTC, frame, report

T9 = dt.datetime(2025, 6, 3, 9, 0, tzinfo=UTC)
T10 = dt.datetime(2025, 6, 3, 10, 0, tzinfo=UTC)
T1005 = dt.datetime(2025, 6, 3, 10, 5, tzinfo=UTC)
RUN = dt.datetime(2025, 6, 4, 0, 0, tzinfo=UTC)


def _six(spark):
    rows = [
        report(icao24="a", time_position=T9, ingestion_timestamp=T10, callsign="OLD", velocity=40.0, baro_altitude=1000.0, longitude=1.0),
        report(icao24="a", time_position=T9, ingestion_timestamp=T1005, callsign="NEW", velocity=250.0, baro_altitude=10000.0, longitude=2.0),
        report(icao24="a", time_position=None, ingestion_timestamp=T10, callsign="N1", velocity=100.0, baro_altitude=5000.0, longitude=3.0),
        report(icao24="a", time_position=None, ingestion_timestamp=T1005, callsign="N2", velocity=110.0, baro_altitude=5000.0, longitude=4.0),
        report(icao24="b", time_position=T9, ingestion_timestamp=T10, callsign="T1", velocity=100.0, baro_altitude=5000.0, longitude=5.0),
        report(icao24="b", time_position=T9, ingestion_timestamp=T10, callsign="T2", velocity=120.0, baro_altitude=5000.0, longitude=6.0),
    ]
    return cleaning.clean_flights(frame(spark, rows), now=RUN)


def test_merge_changes_only_the_older_version(spark):
    cleaned = _six(spark)
    merged = {r["longitude"]: r for r in dedup.merge_refresh(cleaned).collect()}
    assert len(merged) == 6
    one = merged[1.0]
    assert (one["callsign"], one["velocity"], one["baro_altitude"]) == ("NEW", 250.0, 10000.0)
    assert one["ingestion_timestamp"].replace(tzinfo=UTC) == T1005
    assert (one["speed_category"], one["altitude_zone"]) == ("SLOW", "LOW")
    before = {r["longitude"]: r for r in cleaned.collect()}
    for lon in (2.0, 3.0, 4.0, 5.0, 6.0):
        assert merged[lon] == before[lon]


def test_merge_is_idempotent_and_keeps_row_count(spark):
    cleaned = _six(spark)
    once = dedup.merge_refresh(cleaned)
    twice = dedup.merge_refresh(once)
    assert once.count() == cleaned.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_flag_marks_changed_rows(spark):
    flagged = dedup.merge_refresh(_six(spark), flag_column="changed")
    assert [r["longitude"] for r in flagged.where("changed").collect()] == [1.0]


def test_latest_per_key(spark):
    kept = dedup.latest_per_key(_six(spark)).collect()
    assert sorted(r["longitude"] for r in kept) == [2.0, 4.0, 6.0]
    # Rows 5 and 6 tie on stamp and last contact; the greater callsign wins.
    assert [r["callsign"] for r in kept if r["icao24"] == "b"] == ["T2"]


def test_latest_per_key_leaves_unique_keys(spark, root):
    from contrail.plans.cleaning import latest_per_key

    df = latest_per_key(spark, root)
    dupes = df.groupBy("icao24", "time_position").count().where(F.col("count") > 1).count()
    assert dupes == 0


def test_active_flights_drops_aircraft_last_seen_on_ground(spark):
    rows = [
        report(icao24="x", time_position=T9, on_ground=False, longitude=1.0),
        report(icao24="x", time_position=T10, on_ground=True, longitude=2.0),
        report(icao24="y", time_position=T9, on_ground=True, longitude=3.0),
        report(icao24="y", time_position=T10, on_ground=False, longitude=4.0),
        report(icao24="z", time_position=T10, on_ground=None, longitude=5.0),
    ]
    merged = dedup.merge_refresh(cleaning.clean_flights(frame(spark, rows)))
    got = analytics.active_flights(merged).collect()
    assert [(r["icao24"], r["longitude"]) for r in got] == [("y", 4.0)]


def test_congestion_levels_at_their_bounds(spark):
    from contrail.functions.categories import congestion_level

    df = spark.createDataFrame([(n,) for n in (50, 51, 200, 201, 500, 501)], "n long")
    got = [r["l"] for r in df.select(congestion_level("n").alias("l")).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "VERY_HIGH"]


def test_approx_counts_within_five_percent(spark, root):
    from contrail.plans import congestion

    exact = {r["geographic_region"]: r["unique_aircraft"] for r in congestion.region_traffic(spark, root).collect()}
    approx = {r["geographic_region"]: r["unique_aircraft"] for r in congestion.approx_region_aircraft(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n
    top = congestion.top_countries(spark, root).drop("unique_aircraft").collect()
    top_approx = congestion.approx_top_countries(spark, root).drop("unique_aircraft").collect()
    assert top == top_approx
