"""Message encoding and decoding, with literal messages made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.sources import messages as M
from contrail.sources import snapshots as S
from tests.test_decoding import LANDED, snaps, state

PUBLISHED = dt.datetime(2025, 6, 3, 12, 0, tzinfo=dt.timezone.utc)


def msgs(spark, items):
    rows = [(mid, PUBLISHED, None, d if isinstance(d, str) else json.dumps(d)) for mid, d in items]
    return spark.createDataFrame(
        rows, "message_id string, publish_time timestamp, attributes struct<source:string,ingestion_type:string,flight_count:string>, data string"
    )


FLIGHT = {"icao24": "a1", "callsign": "X", "origin_country": "N", "time_position": 100, "last_contact": 101,
          "longitude": 1.0, "latitude": 2.0, "baro_altitude": 3.0, "on_ground": False, "velocity": 4.0,
          "true_track": 5.0, "vertical_rate": -0.0, "geo_altitude": 6.0, "squawk": "0001"}


def test_classify_kinds(spark):
    items = [
        ("1", {"metadata": {}, "flights": [FLIGHT]}),
        ("2", {"metadata": {}, "flights": []}),
        ("3", {"metadata": {}}),
        ("4", "keepalive"),
        ("5", ""),
        ("6", "null"),
        ("7", {"metadata": {}, "flights": [FLIGHT, dict(FLIGHT, icao24=None)]}),
        ("8", {"metadata": {}, "flights": [dict(FLIGHT, origin_country=None)]}),
        ("9", dict(FLIGHT, ingestion_source="streaming", ingestion_timestamp="2025-06-03T12:00:00.000001+00:00")),
        ("10", '{"flights": [{"icao24": "a1"'),
    ]
    kinds = {r["message_id"]: r["kind"] for r in M.classify(msgs(spark, items)).collect()}
    assert kinds == {"1": "envelope", "2": "ignored", "3": "ignored", "4": "unparseable", "5": "unparseable",
                     "6": "unparseable", "7": "missing_required", "8": "missing_required", "9": "flat", "10": "unparseable"}


def test_flat_rows_read_by_name(spark):
    body = dict(FLIGHT, icao24="", velocity=None, ingestion_source="streaming",
                ingestion_timestamp="2025-06-03T12:00:00.000001+00:00")
    del body["squawk"]
    r = M.flat_rows(M.classify(msgs(spark, [("1", body)]))).first()
    assert r["icao24"] == "" and r["velocity"] is None and r["squawk"] is None
    assert r["ingestion_timestamp"] == dt.datetime(2025, 6, 3, 12, 0, 0, 1)
    assert str(r["vertical_rate"]) == "-0.0"


def test_envelope_round_trip(spark):
    responses = snaps(spark, [{"time": 10, "states": [state(), state(icao="a2", p3=None), state(length=3)]},
                              {"time": 11, "states": [state(length=3)]}, {"time": 12, "states": []}])
    encoded = M.envelope_encode(responses, LANDED)
    assert sorted((r["api_timestamp"], r["flight_count"], r["attr_flight_count"]) for r in encoded.collect()) == [
        (10, 2, "2"), (11, 0, "0")]
    as_messages = encoded.select(F.col("landed_file").alias("message_id"), F.lit(PUBLISHED).alias("publish_time"), "data")
    decoded = M.envelope_rows(M.classify(as_messages), F.lit(LANDED).cast("timestamp"))
    direct = S.states_decode(responses)
    cols = [c for c in direct.columns if c not in ("landed_file", "state_index")]
    assert decoded.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(decoded.select(*cols)).count() == 0


def test_flat_round_trip(spark):
    responses = snaps(spark, [{"time": 10, "states": [state(), state(icao=None, p14=None)]}])
    encoded = M.flat_encode(responses, LANDED)
    as_messages = encoded.select(F.col("state_index").cast("string").alias("message_id"), F.lit(PUBLISHED).alias("publish_time"), "data")
    rows = M.flat_rows(M.classify(as_messages))
    direct = S.states_decode(responses, flat=True)
    cols = [c for c in direct.columns if c not in ("landed_file", "state_index")]
    assert rows.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert rows.where(F.col("ingestion_source") != "streaming").count() == 0


def test_iso_stamps_are_utc_in_any_session_zone(spark):
    from contrail.functions.json import iso_text

    instant = dt.datetime(2025, 6, 3, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(iso_text(F.col("t"))).first()[0] == "2025-06-03T10:00:00.123456+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
