"""Streams over landed message files: restarts, redeliveries and first-write-wins."""

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.schemas import RAW_SCHEMA
from contrail.sources.tables import read_current
from contrail.streaming import ingest as I
from contrail.streaming.sources import landed_stream
from tests.test_messages import FLIGHT

T0 = dt.datetime(2025, 6, 3, 12, 0, tzinfo=dt.timezone.utc)
SCHEMA = "message_id string, publish_time timestamp, attributes struct<source:string,ingestion_type:string,flight_count:string>, data string"


def land(spark, folder, name, items):
    rows = [(mid, T0 + dt.timedelta(seconds=int(mid)), None, json.dumps(d) if not isinstance(d, str) else d) for mid, d in items]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def envelope(*flights):
    return {"metadata": {"source": "opensky-api"}, "flights": list(flights)}


def _run(spark, landing, tables):
    messages = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    q = I.start_envelope_ingest(messages, tables)
    q.awaitTermination()
    return I.read_batches(spark, tables.raw, RAW_SCHEMA)


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    tables = I.StreamTables.under(f"{scratch}/out")
    land(spark, landing, "a", [("1", envelope(FLIGHT, FLIGHT)), ("2", envelope(FLIGHT)), ("3", "not json")])
    assert _run(spark, landing, tables).count() == 3
    # A redelivery of message 1 and a new message land later.
    land(spark, landing, "b", [("1", envelope(FLIGHT, FLIGHT)), ("4", envelope(FLIGHT))])
    assert _run(spark, landing, tables).count() == 4
    assert _run(spark, landing, tables).count() == 4
    log = I.read_batches(spark, tables.activity_log, spark.read.parquet(tables.activity_log).drop("load").schema)
    assert sorted((r["status"], r["record_count"]) for r in log.collect()) == [
        ("FAILED", 0), ("SUCCESS", 1), ("SUCCESS", 1), ("SUCCESS", 2)]


def test_first_write_wins(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, "a", [
        ("5", envelope(dict(FLIGHT, icao24="k1", callsign="LATE"))),
        ("2", envelope(dict(FLIGHT, icao24="k1", callsign="EARLY"), dict(FLIGHT, icao24="k2"))),
        ("3", envelope(dict(FLIGHT, icao24="k3", time_position=None), dict(FLIGHT, icao24="k3", time_position=None))),
        ("4", envelope(dict(FLIGHT, icao24="old"))),
    ])
    old = spark.createDataFrame(
        [("old", "X", "N", dt.datetime.fromtimestamp(100, dt.timezone.utc), None, None, None, None, None, None, None, None, None, None, "batch", T0)],
        RAW_SCHEMA,
    )
    messages = spark.readStream.schema(SCHEMA).parquet(f"{landing}/*")
    q = I.start_first_wins_ingest(spark, messages, old, f"{scratch}/appended", f"{scratch}/ck")
    q.awaitTermination()
    got = sorted((r["icao24"], r["callsign"]) for r in I.read_batches(spark, f"{scratch}/appended", RAW_SCHEMA).collect())
    assert got == [("k1", "EARLY"), ("k2", "X"), ("k3", "X"), ("k3", "X")]


def test_landed_stream_reads_a_single_file(spark, root):
    stream = landed_stream(spark, f"{root}/feed_messages.parquet")
    assert stream.isStreaming and "message_id" in stream.columns


def _view_twice(spark, scratch, make_view, files):
    """Run a complete-mode view over landed files, restarting after each file."""
    from contrail.streaming.views import complete_to_table

    landing = f"{scratch}/landing"
    for name, items in files:
        land(spark, landing, name, items)
        view = make_view(spark.readStream.schema(SCHEMA).parquet(f"{landing}/*"))
        complete_to_table(view, f"{scratch}/result", f"{scratch}/ck").awaitTermination()
    return read_current(spark, f"{scratch}/result")


def _one_pass(spark, scratch, make_view, files):
    from contrail.streaming.views import complete_to_table

    landing = f"{scratch}/landing_once"
    for name, items in files:
        land(spark, landing, name, items)
    view = make_view(spark.readStream.schema(SCHEMA).parquet(f"{landing}/*"))
    complete_to_table(view, f"{scratch}/result_once", f"{scratch}/ck_once").awaitTermination()
    return read_current(spark, f"{scratch}/result_once")


MOVES = [
    ("a", [("1", envelope(dict(FLIGHT, icao24="p1", time_position=100, longitude=1.0),
                          dict(FLIGHT, icao24="p2", time_position=100, longitude=30.0, latitude=45.0)))]),
    ("b", [("2", envelope(dict(FLIGHT, icao24="p1", time_position=200, longitude=2.0))),
           ("1", envelope(dict(FLIGHT, icao24="p1", time_position=100, longitude=1.0),
                          dict(FLIGHT, icao24="p2", time_position=100, longitude=30.0, latitude=45.0))),
           ("3", envelope(dict(FLIGHT, icao24="p2", time_position=50, longitude=9.0)))]),
]


def test_latest_positions_survive_restarts(spark, scratch):
    from contrail.streaming.views import stream_latest_positions

    twice = _view_twice(spark, scratch, stream_latest_positions, MOVES)
    once = _one_pass(spark, scratch, stream_latest_positions, MOVES)
    got = sorted((r["icao24"], r["longitude"]) for r in twice.collect())
    assert got == [("p1", 2.0), ("p2", 30.0)]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_region_traffic_survives_restarts(spark, scratch):
    from contrail.streaming.views import stream_region_traffic

    twice = _view_twice(spark, scratch, stream_region_traffic, MOVES)
    once = _one_pass(spark, scratch, stream_region_traffic, MOVES)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sum(r["flight_count"] for r in twice.collect()) == 4


def test_views_equal_their_batch_form(spark, root):
    from contrail.plans import streams
    from contrail.streaming import views

    messages = spark.read.parquet(f"{root}/feed_messages.parquet")
    pairs = [
        (streams.stream_stats, views.stream_stats),
        (streams.stream_hourly_traffic, views.stream_hourly_traffic),
        (streams.stream_region_traffic, views.stream_region_traffic),
        (streams.stream_latest_positions, views.stream_latest_positions),
    ]
    for run, view in pairs:
        streamed = run(spark, root)
        batch = view(messages)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0, view.__name__


def test_stream_totals_of_no_messages(spark, scratch):
    from contrail.streaming import views

    empty = spark.createDataFrame([], SCHEMA)
    row = views.stream_stats(empty).collect()
    assert [(r["messages_received"], r["records_written"], r["errors"]) for r in row] == [(0, 0, 0)]


def test_batch_failed_midway_is_replayed_without_duplicates(spark, scratch, monkeypatch):
    import pytest
    from pyspark.errors import StreamingQueryException

    landing = f"{scratch}/landing"
    tables = I.StreamTables.under(f"{scratch}/out")
    land(spark, landing, "a", [("1", envelope(FLIGHT, FLIGHT)), ("2", envelope(FLIGHT)), ("3", "not json")])
    original = I.write_envelope_batch

    def crash_after_rows(batch, batch_id, tables):
        classified = I.M.classify(batch)
        rows = I.M.envelope_rows(classified, I.F.current_timestamp())
        rows.select(*I.RAW_COLUMNS).write.mode("overwrite").parquet(
            I.load_folder(tables.raw, I.stream_name(I.SUBSCRIBER_PIPELINE, tables.checkpoint), batch_id)
        )
        raise RuntimeError("lost the executor after the rows were written")

    monkeypatch.setattr(I, "write_envelope_batch", crash_after_rows)
    with pytest.raises(StreamingQueryException, match="lost the executor"):
        _run(spark, landing, tables)
    assert spark.read.parquet(tables.raw).count() == 3
    monkeypatch.setattr(I, "write_envelope_batch", original)
    assert _run(spark, landing, tables).count() == 3
    log = spark.read.parquet(tables.activity_log).collect()
    assert sorted((r["status"], r["record_count"]) for r in log) == [("FAILED", 0), ("SUCCESS", 1), ("SUCCESS", 2)]



def test_publisher_restart_neither_skips_nor_repeats(spark, scratch):
    from contrail.streaming.producers import envelope_messages
    from contrail.streaming.views import append_to_table
    from tests.test_decoding import snaps, state

    landing = f"{scratch}/responses"
    schema = "landed_file string, landed_at timestamp, body string"

    def land_responses(name, bodies):
        snaps(spark, bodies).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")

    def publish():
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        append_to_table(envelope_messages(stream), f"{scratch}/topic", f"{scratch}/ck").awaitTermination()
        return spark.read.parquet(f"{scratch}/topic")

    land_responses("a", [{"time": 1, "states": [state()]}, {"time": 2, "states": []}])
    assert publish().count() == 1
    land_responses("b", [{"time": 3, "states": [state(), state(length=4)]}])
    topic = publish()
    assert sorted((r["api_timestamp"], r["flight_count"]) for r in topic.collect()) == [(1, 1), (3, 1)]
    assert publish().count() == 2


def test_late_message_after_restart_is_loaded_once(spark, scratch):
    tables = I.StreamTables.under(f"{scratch}/t")
    landing = f"{scratch}/landing"
    land(spark, landing, "a", [("1", envelope(dict(FLIGHT, icao24="k1")))])
    assert _run(spark, landing, tables).count() == 1
    late = spark.read.schema(SCHEMA).parquet(f"{landing}/a").withColumn("publish_time", F.expr("publish_time - interval 10 days"))
    late.withColumn("message_id", F.lit("2")).union(late).write.parquet(f"{landing}/b")
    assert _run(spark, landing, tables).count() == 2


def test_batch_and_stream_loaders_share_tables(spark, scratch):
    from dataclasses import replace

    from contrail.plans import ingest
    from tests.test_decoding import snaps, state

    batch = ingest.BatchTables.under(f"{scratch}/t")
    tables = replace(I.StreamTables.under(f"{scratch}/t"), raw=batch.raw, activity_log=batch.activity_log)
    land(spark, f"{scratch}/landing", "a", [("1", envelope(dict(FLIGHT, icao24="k1")))])
    _run(spark, f"{scratch}/landing", tables)
    ingest.run_batch_ingest(spark, snaps(spark, [{"time": 1, "states": [state()]}]), batch)
    assert spark.read.parquet(batch.raw).count() == 2
    assert spark.read.parquet(batch.activity_log).where("status = 'SUCCESS'").count() == 2


def test_two_first_write_streams_feed_one_table(spark, scratch):
    none = spark.createDataFrame([], RAW_SCHEMA)
    for name, flights in {"a": ["k1", "k2"], "b": ["k2", "k3"]}.items():
        land(spark, f"{scratch}/{name}", "m", [("1", envelope(*[dict(FLIGHT, icao24=k, callsign=name) for k in flights]))])
        messages = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/{name}/*")
        I.start_first_wins_ingest(spark, messages, none, f"{scratch}/appended", f"{scratch}/ck-{name}").awaitTermination()
    got = sorted((r["icao24"], r["callsign"]) for r in I.read_batches(spark, f"{scratch}/appended", RAW_SCHEMA).collect())
    assert got == [("k1", "a"), ("k2", "a"), ("k3", "b")]
