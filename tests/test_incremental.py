"""The cleaned table kept up to date step by step equals a full rebuild."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning, dedup
from contrail.plans import incremental
from contrail.sources import parts
from tests.rows import BASE, frame, report


def test_steps_equal_a_full_rebuild(spark, scratch, monkeypatch):
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    rows = [
        report(callsign="OLD"), report(callsign="OLD"), report(callsign="NEWER", ingestion_timestamp=BASE + hour),
        report(icao24="b", time_position=None), report(icao24="c", time_position=BASE + day, ingestion_timestamp=BASE + day),
        # Two days later: a late version of the first report, a late report of the same day, and one without a time.
        report(callsign="LATE", velocity=None, ingestion_timestamp=BASE + 2 * day), report(icao24="d", ingestion_timestamp=BASE + 2 * day),
        report(icao24="b", time_position=None, callsign="N", ingestion_timestamp=BASE + 2 * day),
        report(icao24=None, ingestion_timestamp=BASE + 2 * day),
    ]
    raw = frame(spark, rows)
    tables = incremental.CleanedTables.under(scratch)
    until = F.col("ingestion_timestamp") < F.lit(BASE + 2 * day - hour)
    assert incremental.refresh_landed(spark, raw.where(until), tables).count() == 5
    untouched = f"{tables.data}/step=20250604/report_day=20250604"
    before = {name: os.stat(f"{untouched}/{name}").st_mtime_ns for name in os.listdir(untouched)}

    # The next step writes its rows and then breaks off.
    with monkeypatch.context() as patch:
        patch.setattr(parts, "replace_table", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_landed(spark, raw, tables)
    assert incremental.read_cleaned(spark, tables).count() == 5
    for _ in range(2):
        found = incremental.refresh_landed(spark, raw, tables)
        whole = dedup.merge_refresh(cleaning.clean_flights(raw))
        columns = [c for c in whole.columns if c != "processed_at"]
        assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, whole.select(*columns).collect()))
    assert before == {name: os.stat(f"{untouched}/{name}").st_mtime_ns for name in os.listdir(untouched)}
    first, third = BASE.date(), (BASE + 2 * day).date()
    dates = sorted((row["icao24"], row["landed_on"], str(row["refreshed_on"])) for row in found.collect())
    assert dates == sorted(
        [("abc123", first, str(third))] * 3 + [("abc123", third, "None"), ("b", first, "None"), ("b", third, "None")]
        + [("c", (BASE + day).date(), "None"), ("d", third, "None")]
    )
    log = spark.read.parquet(tables.activity_log).where("status = 'SUCCESS'").groupBy("pipeline").agg(F.count("*"), F.sum("record_count"))
    assert sorted(map(tuple, log.collect())) == [("data_cleaning_deduplicate", 3, 5), ("data_cleaning_transform", 3, 8)]


def test_a_step_merges_only_the_rows_that_landed(spark, scratch, monkeypatch):
    day = dt.timedelta(days=1)
    rows = [report(icao24=f"a{i}") for i in range(6)] + [report(icao24="a0", callsign="LATE", ingestion_timestamp=BASE + day)]
    merged, merge = [], dedup.merge_refresh
    monkeypatch.setattr(dedup, "merge_refresh", lambda cleaned, *a, **b: merged.append(cleaned.count()) or merge(cleaned, *a, **b))
    found = incremental.refresh_landed(spark, frame(spark, rows), incremental.CleanedTables.under(scratch))
    assert merged == [6, 1]
    assert sorted(row["callsign"] for row in found.collect()) == ["LATE"] * 2 + ["TST1"] * 5
