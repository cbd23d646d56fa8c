"""Decoding literal feed responses and the batch job's per-load outcomes.

All bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from contrail.functions import json as J
from contrail.plans import ingest
from contrail.plans.ingest import BatchTables, run_batch_ingest
from contrail.schemas import RAW_COLUMNS
from contrail.sources import snapshots as S
from contrail.sources.archive import backfill_rows, read_archive

UTC = dt.timezone.utc
LANDED = dt.datetime(2025, 6, 3, 12, 0, tzinfo=UTC)


def state(icao="a00001", callsign="FL12    ", country="Nation", length=17, **over):
    s = [icao, callsign, country, 1704671998, 1704671999, 8.5, 47.25, 10500.0, False, 230.5, 90.0, -1.25, None,
         10525.0, "0421", False, 0]
    for k, v in over.items():
        s[int(k[1:])] = v
    return (s + [1] * 5)[:length]


def snaps(spark, bodies):
    rows = [(f"responses/{i:03d}.json", LANDED, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "landed_file string, landed_at timestamp, body string")


def test_short_states_skipped_long_states_kept(spark):
    df = snaps(spark, [{"time": 1, "states": [state(length=16), state(length=18), None, 7]}])
    usable = S.states_explode(df).collect()
    bad = S.malformed_states(df).orderBy("state_index").collect()
    assert [(r["state_index"], r["element_count"]) for r in usable] == [(1, 18)]
    assert [(r["state_index"], r["element_count"]) for r in bad] == [(0, 16), (2, None), (3, None)]


def test_callsign_strip_and_null(spark):
    df = snaps(spark, [{"time": 1, "states": [state(callsign="FL12    "), state(callsign="\tFL12\n"), state(callsign=None),
                                              state(callsign=" Ab c　")]}])
    got = [r["callsign"] for r in S.states_decode(df).orderBy("state_index").collect()]
    assert got == ["FL12", "FL12", "", "Ab c"]


def test_types_are_checked_by_position(spark):
    df = snaps(spark, [{"time": 1, "states": [state(p5="8.5", p0=12345, p8=1, p9=230, p11=-0.0)]}])
    r = S.states_decode(df).first()
    assert r["longitude"] is None and r["icao24"] is None and r["on_ground"] is None
    assert r["velocity"] == 230.0
    assert str(r["vertical_rate"]) == "-0.0"


def test_flat_profile_fills_empty_text(spark):
    df = snaps(spark, [{"time": 1, "states": [state(icao=None, country=None, p14=None)]}])
    plain = S.states_decode(df).first()
    flat = S.states_decode(df, flat=True).first()
    assert (plain["icao24"], plain["origin_country"], plain["squawk"]) == (None, None, None)
    assert (flat["icao24"], flat["origin_country"], flat["squawk"]) == ("", "", "")


def test_snapshot_scan_flags_corrupt_bodies(spark):
    df = snaps(spark, ['{"time": 5, "states": [["a"', "[]", '"x"', {"time": 7}, {"time": 8, "states": None},
                       {"time": 9, "states": [None, state()]}])
    got = [(r["feed_time"], r["state_count"], r["is_corrupt"]) for r in S.snapshot_scan(df).orderBy("landed_file").collect()]
    assert got == [(None, None, True), (None, None, True), (None, None, True), (7, 0, False), (8, 0, False), (9, 2, False)]


def test_batch_job_logs_each_load(spark, scratch):
    bodies = [
        {"time": 1, "states": [state(), state(icao="a00002")]},
        {"time": 2, "states": []},
        {"time": 3, "states": None},
        {"time": 4},
        {"time": 5, "states": [state(length=10)]},
        '{"time": 6, "states": [',
        {"time": 7, "states": [state(), state(country=None)]},
        {"time": 8, "states": [state(), state()]},
    ]
    run = run_batch_ingest(spark, snaps(spark, bodies), BatchTables.under(scratch), now=LANDED)
    assert run.archive_error is None and run.log_error is None
    log = spark.read.parquet(run.tables.activity_log).collect()
    statuses = sorted((r["status"], r["record_count"], r["error_message"] is None) for r in log)
    assert statuses == sorted(
        [("SUCCESS", 2, True), ("WARNING", 0, True), ("WARNING", 0, True), ("WARNING", 0, True), ("WARNING", 0, True),
         ("FAILED", 0, False), ("FAILED", 0, False), ("SUCCESS", 2, True)]
    )
    raw = spark.read.parquet(run.tables.raw).select(*RAW_COLUMNS)
    assert raw.count() == 4
    assert raw.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
    assert raw.where(F.col("ingestion_source") != "batch").count() == 0
    quarantine = spark.read.parquet(run.tables.quarantine).collect()
    assert [r["landed_file"] for r in quarantine] == ["responses/005.json"]


def test_archive_round_trip(spark, scratch):
    bodies = [{"time": 1, "states": [state(), state(icao="a00002", p3=None, p11=-0.0)]}, {"time": 2, "states": [state(country=None)]}]
    run = run_batch_ingest(spark, snaps(spark, bodies), BatchTables.under(scratch), now=LANDED)
    files = spark.read.text(f"{scratch}/batch").select("value", F.input_file_name().alias("path"))
    archive = files.select("path", F.col("value").alias("content"))
    texts = archive.collect()
    assert len(texts) == 2 and all("20250603_120000" in r["path"] for r in texts)
    reloaded = backfill_rows(read_archive(archive))
    appended = spark.read.parquet(run.tables.raw).select(*RAW_COLUMNS)
    # The load with a missing country is archived but not appended, and fails the backfill too.
    assert reloaded.exceptAll(appended).count() == 0 and appended.exceptAll(reloaded).count() == 0


def test_landing_folders_feed_the_same_decoders(spark, scratch):
    from contrail.sources.archive import read_archive as parse_archive
    from contrail.sources.landing import read_archive_files, read_response_files, stream_response_files

    folder = f"{scratch}/responses"
    import os

    os.makedirs(folder)
    bodies = [{"time": 1, "states": [state(), state(icao="a00002")]}, {"time": 2, "states": []}]
    for i, b in enumerate(bodies):
        with open(f"{folder}/2025060{i}_000000.json", "w") as fh:
            json.dump(b, fh, indent=2)
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a response")
    landed = read_response_files(spark, folder)
    assert landed.count() == 2
    scan = {r["feed_time"]: r["state_count"] for r in S.snapshot_scan(landed).collect()}
    assert scan == {1: 2, 2: 0}

    stream = stream_response_files(spark, folder)
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/streamed").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/streamed").count() == 2

    run = run_batch_ingest(spark, landed, BatchTables.under(f"{scratch}/run"), now=LANDED)
    archive = read_archive_files(spark, f"{scratch}/run/batch")
    assert archive.count() == 1
    reloaded = backfill_rows(parse_archive(archive))
    assert reloaded.exceptAll(spark.read.parquet(run.tables.raw).select(*RAW_COLUMNS)).count() == 0


def test_batch_rerun_after_failure_loads_each_response_once(spark, scratch, monkeypatch):
    import pytest

    from contrail.plans import ingest
    from contrail.sources import audit

    tables = BatchTables.under(scratch)
    bodies = [{"time": 1, "states": [state(), state(icao="a00002")]}, {"time": 2, "states": [state(icao="a00003")]}]
    landed = snaps(spark, bodies)

    def lost_before_logging(rows, path, mode="append"):
        raise RuntimeError("job lost after the rows were written")  # made-up failure for the test

    monkeypatch.setattr(audit, "append_log", lost_before_logging)
    with pytest.raises(RuntimeError):
        ingest.run_batch_ingest(spark, landed, tables, now=LANDED)
    monkeypatch.undo()
    first = run_batch_ingest(spark, landed, tables, now=LANDED)
    assert first.loads == 2
    assert spark.read.parquet(tables.raw).count() == 3
    assert spark.read.parquet(tables.activity_log).count() == 2
    # Nothing is pending any more; a new landing loads on its own.
    again = run_batch_ingest(spark, landed, tables, now=LANDED)
    assert again.loads == 0 and spark.read.parquet(tables.raw).count() == 3
    more = snaps(spark, bodies + [{"time": 3, "states": [state(icao="a00004")]}])
    third = run_batch_ingest(spark, more, tables, now=LANDED)
    assert third.loads == 1 and spark.read.parquet(tables.raw).count() == 4


def test_json_must_be_one_whole_value(spark):
    cases = {'{"a":1}': True, '{"a":1} x': False, '{"a":1}{"a":2}': False, "1],[2": False, "": False, ' {"a":1,"a":2} ': True, '1}': False}
    rows = spark.createDataFrame([(text,) for text in cases], "body string")
    found = {row["body"]: row["whole"] for row in rows.select("body", J.parse("body").isNotNull().alias("whole")).collect()}
    assert found == cases


def test_failed_run_is_finished_before_new_responses(spark, scratch, monkeypatch):
    tables = ingest.BatchTables.under(scratch)
    both = snaps(spark, [{"time": 1, "states": [state()]}, {"time": 2, "states": [state(), state()]}])
    first = both.where(F.col("landed_file") == both.agg(F.min("landed_file")).first()[0])
    with monkeypatch.context() as patch:
        patch.setattr(ingest.audit, "log_columns", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.run_batch_ingest(spark, first, tables)
    ingest.run_batch_ingest(spark, both, tables)
    assert spark.read.parquet(tables.raw).count() == 3
    assert ingest.run_batch_ingest(spark, both, tables).loads == 0


def test_rerun_ends_when_a_planned_response_has_gone(spark, scratch, monkeypatch):
    tables = ingest.BatchTables.under(scratch)
    landed = snaps(spark, [{"time": i, "states": [state()]} for i in range(3)])
    files = sorted(row["landed_file"] for row in landed.select("landed_file").collect())
    with monkeypatch.context() as patch:
        patch.setattr(ingest.audit, "log_columns", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.run_batch_ingest(spark, landed.where(F.col("landed_file").isin(files[:2])), tables)
    # One file of the failed run is moved away before the rerun, and comes back later.
    assert ingest.run_batch_ingest(spark, landed.where(F.col("landed_file").isin(files[1:])), tables).loads == 3
    assert spark.read.parquet(tables.raw).count() == 2
    assert ingest.run_batch_ingest(spark, landed, tables).loads == 1
    assert ingest.run_batch_ingest(spark, landed, tables).loads == 0
    assert spark.read.parquet(tables.raw).count() == 3


def test_a_run_that_keeps_failing_does_not_block_newer_responses(spark, scratch, monkeypatch):
    tables = ingest.BatchTables.under(scratch)
    landed = snaps(spark, [{"time": 1, "states": [state()]}, {"time": 2, "states": [state(), state()]}])
    first = landed.where(F.col("landed_file") == landed.agg(F.min("landed_file")).first()[0])
    write = ingest._write_run

    def fails_for_one_file(spark, snapshots, files, *rest):
        if files.join(first, "landed_file").count():
            raise RuntimeError("a made-up response that no run can load")
        return write(spark, snapshots, files, *rest)

    monkeypatch.setattr(ingest, "_write_run", fails_for_one_file)
    for snapshots in (first, landed):
        with pytest.raises(RuntimeError, match="made-up response"):
            ingest.run_batch_ingest(spark, snapshots, tables)
    assert spark.read.parquet(tables.raw).count() == 2
    monkeypatch.undo()
    ingest.run_batch_ingest(spark, landed, tables)
    assert spark.read.parquet(tables.raw).count() == 3
