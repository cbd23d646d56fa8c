"""Cleaning profiles on hand-worked rows, including the overlaps and bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions import categories as cat
from contrail.operators import cleaning
from tests.rows import UTC, frame, report

SPEED_CASES = [
    (None, "UNKNOWN", "VERY_FAST"),
    (-1.0, "SLOW", "SLOW"),
    (49.75, "SLOW", "SLOW"),
    (50.0, "NORMAL", "NORMAL"),
    (200.0, "FAST", "FAST"),
    (350.0, "VERY_FAST", "VERY_FAST"),
]


@pytest.mark.parametrize("velocity,pipeline,console", SPEED_CASES)
def test_speed_category(spark, velocity, pipeline, console):
    df = frame(spark, [report(velocity=velocity)])
    got = df.select(
        cat.speed_category("velocity", cat.PIPELINE).alias("p"), cat.speed_category("velocity", cat.CONSOLE).alias("c")
    ).first()
    assert (got["p"], got["c"]) == (pipeline, console)


ALTITUDE_CASES = [
    (True, None, "GROUND", "GROUND"),
    (False, None, "UNKNOWN", "VERY_HIGH"),
    (None, None, "UNKNOWN", "VERY_HIGH"),
    (False, -50.0, "LOW", "LOW"),
    (False, 3000.0, "MEDIUM", "MEDIUM"),
    (False, 9000.0, "HIGH", "HIGH"),
    (False, 12000.0, "VERY_HIGH", "VERY_HIGH"),
    (None, 100.0, "LOW", "LOW"),
]


@pytest.mark.parametrize("on_ground,altitude,pipeline,console", ALTITUDE_CASES)
def test_altitude_zone(spark, on_ground, altitude, pipeline, console):
    df = frame(spark, [report(on_ground=on_ground, baro_altitude=altitude)])
    got = df.select(
        cat.altitude_zone(profile=cat.PIPELINE).alias("p"), cat.altitude_zone(profile=cat.CONSOLE).alias("c")
    ).first()
    assert (got["p"], got["c"]) == (pipeline, console)


REGION_CASES = [
    ((-70.0, 12.0), "NORTH_AMERICA"),
    ((10.0, 35.0), "EUROPE"),
    ((120.0, -10.0), "ASIA"),
    ((-70.0, -33.0), "SOUTH_AMERICA"),
    ((0.0, 0.0), "AFRICA"),
    ((180.0, -20.0), "OCEANIA"),
    ((50.0, 40.0), "OTHER"),
    ((None, 10.0), "OTHER"),
]


@pytest.mark.parametrize("position,region", REGION_CASES)
def test_geographic_region(spark, position, region):
    lon, lat = position
    df = frame(spark, [report(longitude=lon, latitude=lat)])
    assert df.select(cat.geographic_region().alias("r")).first()["r"] == region


def test_validity_filter_drops_out_of_range_and_null_ids(spark):
    rows = [
        report(longitude=180.25, latitude=0.0),
        report(longitude=0.0, latitude=-90.25),
        report(longitude=None, latitude=10.0),
        report(icao24=None),
        report(icao24=""),
        report(origin_country=None),
        report(longitude=180.0, latitude=-90.0),
    ]
    kept = cleaning.validity_filter(frame(spark, rows)).collect()
    assert sorted((r["icao24"], r["longitude"]) for r in kept) == [("", 10.0), ("abc123", 180.0)]


def test_quality_flag_order_on_unfiltered_rows(spark):
    rows = [
        report(icao24=None, longitude=None, latitude=None, velocity=-5.0),
        report(longitude=None, latitude=None, velocity=-5.0),
        report(velocity=-5.0),
        report(velocity=None),
        report(icao24=""),
    ]
    df = frame(spark, rows)
    pipeline = [r["f"] for r in df.select(cat.quality_flag(cat.PIPELINE).alias("f")).collect()]
    console = [r["f"] for r in df.select(cat.quality_flag(cat.CONSOLE).alias("f")).collect()]
    assert pipeline == ["INVALID", "NO_POSITION", "INVALID_SPEED", "VALID", "VALID"]
    assert console == ["INVALID", "NO_POSITION", "VALID", "VALID", "VALID"]


def test_time_features_are_utc_whatever_the_session_zone(spark):
    df = frame(spark, [report(time_position=dt.datetime(2025, 6, 8, 23, 59, 59, tzinfo=UTC)), report(time_position=None)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(cat.hour_of_day().alias("h"), cat.day_of_week().alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["h"], r["d"]) for r in got] == [(23, 1), (None, None)]


def test_profiles_agree_on_complete_rows(spark):
    rows = [report(velocity=v, baro_altitude=a) for v in (0.0, 60.0, 250.0, 400.0) for a in (0.0, 5000.0, 13000.0)]
    df = frame(spark, rows)
    p = cleaning.clean_flights(df, cat.PIPELINE).drop("processed_at")
    c = cleaning.clean_flights(df, cat.CONSOLE).drop("processed_at")
    assert p.exceptAll(c).count() == 0 and c.exceptAll(p).count() == 0


def test_clean_flights_stamps_one_run_time(spark):
    df = frame(spark, [report(), report(icao24="def456")])
    stamps = cleaning.clean_flights(df).select(F.countDistinct("processed_at")).first()[0]
    assert stamps == 1
