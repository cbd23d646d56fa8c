"""Queries stamped with a run time, compared with expected-result SQL on every other column."""

import pytest
from pyspark.sql import functions as F

from contrail.plans import cleaning, cleaning_sql, ingest, ingest_sql, streams, streams_sql
from tests.oracle import diff, duck

PAIRS = {
    "clean_flights": (cleaning.clean_flights, cleaning_sql.CLEAN_FLIGHTS_BUT_STAMP, "processed_at"),
    "clean_flights_console": (cleaning.clean_flights_console, cleaning_sql.CLEAN_FLIGHTS_CONSOLE_BUT_STAMP, "processed_at"),
    "merge_refresh": (cleaning.merge_refresh, cleaning_sql.MERGE_REFRESH_BUT_STAMP, "processed_at"),
    "airborne_valid": (cleaning.airborne_valid, cleaning_sql.AIRBORNE_VALID_BUT_STAMP, "processed_at"),
    "feature_rows": (cleaning.feature_rows, cleaning_sql.FEATURE_ROWS_BUT_STAMP, "processed_at"),
    "latest_per_key": (cleaning.latest_per_key, cleaning_sql.LATEST_PER_KEY_BUT_STAMP, "processed_at"),
    "batch_ingest": (ingest.batch_ingest, ingest_sql.BATCH_INGEST_BUT_STAMP, "ingestion_timestamp"),
    "ingestion_stamp": (ingest.ingestion_stamp, ingest_sql.INGESTION_STAMP_BUT_STAMP, "ingestion_timestamp"),
    "stream_ingest": (streams.stream_ingest, streams_sql.STREAM_INGEST_BUT_STAMP, "ingestion_timestamp"),
    "envelope_decode": (streams.envelope_decode, streams_sql.ENVELOPE_DECODE_BUT_STAMP, "ingestion_timestamp"),
}


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_expected_sql_but_the_stamp(spark, root, con, name):
    query, sql, stamp = PAIRS[name]
    df = query(spark, root)
    assert df.select(F.countDistinct(stamp)).first()[0] == 1
    assert diff(df.drop(stamp), con, sql) == ""


def test_raw_union_keeps_both_sources(spark, root, con):
    union = streams.raw_union(spark, root)
    batch = con.execute(f"SELECT count(*) FROM ({ingest_sql.BATCH_INGEST_BUT_STAMP})").fetchone()[0]
    stream = con.execute(f"SELECT count(*) FROM ({streams_sql.STREAM_INGEST_BUT_STAMP})").fetchone()[0]
    counts = {r["ingestion_source"]: r["count"] for r in union.groupBy("ingestion_source").count().collect()}
    assert counts == {"batch": batch, "streaming": stream}


def test_stream_region_traffic_within_five_percent(spark, root, con):
    got = {r["geographic_region"]: r for r in streams.stream_region_traffic(spark, root).collect()}
    sql = f"""WITH {streams_sql.MESSAGES_CTE}, {streams_sql.STREAM_AIRBORNE_CTE}
      SELECT geographic_region, count(*), count(DISTINCT icao24) FROM streamed_airborne GROUP BY 1"""
    want = {r[0]: (r[1], r[2]) for r in con.execute(sql).fetchall()}
    assert got.keys() == want.keys()
    for region, (rows, aircraft) in want.items():
        assert got[region]["flight_count"] == rows
        assert abs(got[region]["unique_aircraft"] - aircraft) <= 0.05 * aircraft


def test_stream_dedup_laws(spark, root):
    appended = streams.stream_dedup(spark, root)
    keyed = appended.where(F.col("time_position").isNotNull())
    assert keyed.groupBy("icao24", "time_position").count().where("count > 1").count() == 0
    raw_keys = cleaning.raw_reports(spark, root).select("icao24", "time_position").distinct()
    assert keyed.join(raw_keys, ["icao24", "time_position"], "left_semi").count() == 0
