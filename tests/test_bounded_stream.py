"""First-write-wins loading with a bounded memory: late reports, restarts and forgotten keys."""

from collections import Counter

import pytest

from contrail.plans import streams
from contrail.session import configure
from contrail.streaming import bounded
from contrail.streaming.ingest import read_batches
from tests.test_messages import FLIGHT
from tests.test_streaming import SCHEMA, envelope, land


@pytest.fixture
def stateful(spark):
    """The settings the jobs assume, with what the session had before restored afterwards."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    yield configure(spark)
    spark.conf.set(name, before)


def flight(key, callsign="X", **values):
    return dict(FLIGHT, icao24=key, callsign=callsign, **values)


def test_first_reports_are_kept_and_old_keys_forgotten(stateful, scratch):
    spark = stateful
    landing, hour = f"{scratch}/landing", 3600

    def run():
        messages = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        query = bounded.start_bounded_ingest(messages, f"{scratch}/t", f"{scratch}/ck")
        query.awaitTermination()
        rows = read_batches(spark, f"{scratch}/t", bounded.APPENDED_SCHEMA).collect()
        return query, sorted((row["icao24"], row["callsign"], int(row["message_id"])) for row in rows)

    unkeyed = flight("n", "N", time_position=None)
    # A message is published as many seconds after noon as its id says.
    land(spark, landing, "a", [("600", envelope(flight("k1", "LATER"))), ("9", envelope(flight("k1", "FIRST"), flight("k1"), unkeyed, unkeyed))])
    want = [("k1", "FIRST", 9), ("n", "N", 9), ("n", "N", 9)]
    assert run()[1] == want

    # After a restart: a second delivery, a repeat within the hour, and a new key.
    land(spark, landing, "b", [("9", envelope(flight("k1", "FIRST"), flight("k1"), unkeyed, unkeyed)), ("3000", envelope(flight("k1"), flight("k2", "B")))])
    want += [("k2", "B", 3000)]
    assert run()[1] == sorted(want)

    # Ten hours later the old keys are forgotten, but a new report that is nine hours late is not lost.
    land(spark, landing, "c", [(str(10 * hour), envelope(flight("k3", "C")))])
    run()
    land(spark, landing, "d", [(str(hour), envelope(flight("k4", "D"))), (str(10 * hour + 60), envelope(flight("k3"), flight("k5", "E")))])
    query, found = run()
    assert found == sorted(want + [("k3", "C", 10 * hour), ("k4", "D", hour), ("k5", "E", 10 * hour + 60)])
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 2


def test_many_keys_share_a_state_entry(stateful, scratch):
    spark = stateful
    names = [f"{i:06x}" for i in range(1000)]
    for part, message in (("a", "5"), ("b", "900")):
        # The second message repeats all reports of the first and brings as many new ones.
        new = [flight(name, f"N{message}") for name in names] if part == "a" else [flight(f"{name}x", f"N{message}") for name in names]
        repeats = [] if part == "a" else [flight(name, "AGAIN") for name in names]
        land(spark, f"{scratch}/landing", part, [(message, envelope(*repeats, *new))])
        query = bounded.start_bounded_ingest(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing/*"), f"{scratch}/t", f"{scratch}/ck")
        query.awaitTermination()
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= bounded.GROUPS
    found = read_batches(spark, f"{scratch}/t", bounded.APPENDED_SCHEMA).groupBy("callsign").count().collect()
    assert sorted(map(tuple, found)) == [("N5", 1000), ("N900", 1000)]


def test_every_key_of_the_feed_appears_once(stateful, root):
    found = streams.stream_dedup_bounded(stateful, root)
    everything = streams.stream_ingest(stateful, root)
    report = [c for c in everything.columns if c != "ingestion_timestamp"]
    assert found.select(*report).exceptAll(everything.select(*report)).isEmpty()
    keyed = found.where("time_position is not null").select("icao24", "time_position").collect()
    assert max(Counter(keyed).values()) == 1
    assert set(keyed) == set(everything.where("time_position is not null").select("icao24", "time_position").distinct().collect())
    missing = "time_position is null"
    assert found.where(missing).count() == everything.where(missing).count()
