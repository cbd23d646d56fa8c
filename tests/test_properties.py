"""Laws of the merge and the dedup on generated rows (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators import cleaning, dedup
from tests.rows import UTC, frame, report

RUN = dt.datetime(2025, 6, 4, tzinfo=UTC)
BASE = dt.datetime(2025, 6, 3, 9, tzinfo=UTC)

row = st.builds(
    lambda icao, tp, ing, cs, v, a: report(
        icao24=icao,
        time_position=None if tp is None else BASE + dt.timedelta(minutes=tp),
        ingestion_timestamp=BASE + dt.timedelta(minutes=ing),
        callsign=cs,
        velocity=v,
        baro_altitude=a,
    ),
    st.sampled_from(["a", "b", "000000", ""]),
    st.one_of(st.none(), st.integers(0, 2)),
    st.integers(0, 3),
    st.sampled_from(["X", "Y", "", "Z "]),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 120.0, 250.5])),
    st.one_of(st.none(), st.sampled_from([0.0, 3000.0, 11000.0])),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_merge_keeps_rows_and_is_idempotent(spark, rows):
    cleaned = cleaning.clean_flights(frame(spark, rows), now=RUN)
    once = dedup.merge_refresh(cleaned)
    twice = dedup.merge_refresh(once)
    assert once.count() == cleaned.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Every keyed row now carries its key's newest stamp.
    keyed = once.where(F.col("time_position").isNotNull())
    stamps = keyed.groupBy("icao24", "time_position").agg(F.countDistinct("ingestion_timestamp").alias("n"))
    assert stamps.where("n > 1").count() == 0


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_latest_per_key_keeps_one_row_per_group(spark, rows):
    cleaned = cleaning.clean_flights(frame(spark, rows), now=RUN)
    latest = dedup.latest_per_key(cleaned)
    groups = cleaned.select("icao24", "time_position").distinct().count()
    assert latest.count() == groups
    assert latest.exceptAll(cleaned).count() == 0
