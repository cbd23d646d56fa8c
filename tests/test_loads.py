"""Refused loads are recovered once, and the loaders' log agrees with what they stored."""

import pytest

from contrail.plans import loads
from contrail.plans.ingest import BatchTables, run_batch_ingest
from contrail.schemas import RAW_COLUMNS
from tests.test_decoding import snaps, state
from tests.test_messages import FLIGHT
from tests.test_streaming import envelope, land


def messages(spark, scratch, name, items):
    land(spark, scratch, name, items)
    return spark.read.parquet(f"{scratch}/{name}")


def test_sound_records_of_refused_loads_are_appended_once(spark, scratch, monkeypatch):
    bodies = [
        {"time": 1, "states": [state(), state(country=None), state(icao=""), state(length=3)]},
        {"time": 2, "states": [state()]},
        {"time": 3, "states": [state(icao=None)]},
        "not json",
    ]
    bad = envelope(FLIGHT, dict(FLIGHT, icao24=None), FLIGHT)
    feed = messages(spark, scratch, "m", [("1", bad), ("1", bad), ("2", envelope(FLIGHT)), ("3", "not json"), ("4", envelope())])
    tables = loads.SalvageTables.under(f"{scratch}/t")

    # The first run breaks off before its ledger is written; more has landed when it is repeated.
    with monkeypatch.context() as patch:
        patch.setattr(loads.audit, "append_log", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.run_salvage(spark, snaps(spark, bodies[:1]), feed, tables)
    assert loads.salvaged(spark, tables).count() == 0
    for _ in range(2):
        loads.run_salvage(spark, snaps(spark, bodies), feed, tables)
        found = loads.salvaged(spark, tables).collect()
        assert sorted((r["load_id"], r["icao24"], r["ingestion_source"]) for r in found) == [
            ("1", "a1", "streaming"), ("1", "a1", "streaming"), ("responses/000.json", "", "batch"), ("responses/000.json", "a00001", "batch"),
        ]
        assert spark.read.parquet(tables.raw).count() == 4
        aside = spark.read.parquet(tables.set_aside)
        assert sorted(r["load_id"] for r in aside.collect()) == ["1", "responses/000.json", "responses/002.json"]
        log = spark.read.parquet(tables.activity_log).where("status = 'SUCCESS'")
        assert [r["record_count"] for r in log.collect()] == [2, 2]


def test_loaders_and_salvage_store_every_sound_record(spark, scratch):
    responses = snaps(spark, [{"time": 1, "states": [state(), state(icao=None)]}, {"time": 2, "states": [state()]}, {"time": 3, "states": []}])
    tables = BatchTables.under(scratch)
    run_batch_ingest(spark, responses, tables)
    found = {r["pipeline"]: tuple(r)[1:] for r in loads.audit_loads(spark.read.parquet(tables.raw), spark.read.parquet(tables.activity_log)).collect()}
    assert found == {"batch_ingestion": (1, 1, 1, 1, 1), "stream_subscriber": (0, 0, 0, 0, 0)}
    feed = messages(spark, scratch, "m", [("1", envelope(FLIGHT))])
    loads.run_salvage(spark, responses, feed, loads.SalvageTables.under(scratch))
    assert spark.read.parquet(tables.raw).select(*RAW_COLUMNS).count() == 2


def test_logged_records_equal_stored_rows(spark, root):
    rows = loads.load_audit(spark, root).collect()
    assert sorted(r["pipeline"] for r in rows) == ["batch_ingestion", "stream_subscriber"]
    assert all(r["logged_records"] == r["stored_rows"] > 0 for r in rows)
