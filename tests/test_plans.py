"""The physical plans keep their shape: pruned scans, pushed filters, no needless shuffles."""

import contextlib
import datetime as dt
import io
import re

from contrail.plans import congestion
from contrail.sources import messages, snapshots
from contrail.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan):
    return [cols.split(",") for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_analyses_read_only_the_columns_they_need(spark, root):
    plan = _plan(congestion.top_countries(spark, root))
    for cols in _scans(plan):
        names = {c.split("#")[0] for c in cols}
        assert not names & {"squawk", "true_track", "geo_altitude", "ingestion_source"}, names
    formatted = _formatted(congestion.top_countries(spark, root))
    assert "IsNotNull(icao24)" in formatted and "GreaterThanOrEqual(longitude,-180.0)" in formatted
    assert "Not(EqualTo(on_ground,true))" in formatted


def test_decoding_never_shuffles(spark, root):
    now = dt.datetime.now(dt.timezone.utc)
    for df in [
        snapshots.landed_loads(read_table(spark, root, "snapshots"), now),
        snapshots.states_decode(read_table(spark, root, "snapshots")),
        messages.envelope_rows(messages.classify(read_table(spark, root, "feed_messages")), snapshots.F.lit(now)),
    ]:
        assert "Exchange" not in _plan(df)


def test_distinct_counts_pre_aggregate_on_group_and_aircraft(spark, root):
    plan = _plan(congestion.top_countries(spark, root))
    assert re.search(r"Exchange hashpartitioning\(origin_country#\d+, icao24#\d+", plan)
    assert plan.count("HashAggregate") >= 4



def test_each_message_is_parsed_once(spark, root):
    from contrail.streaming import views

    messages = spark.read.parquet(f"{root}/feed_messages.parquet")
    for view in (views.envelope_decode, views.flat_decode, views.stream_hourly_traffic, views.stream_latest_positions):
        plan = view(messages)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") + plan.count("parse_json") == 1, view.__name__
