"""Live flights and encounters equal the batch operators, whatever order and batches the messages come in."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from contrail.functions.categories import geographic_region
from contrail.operators import flights
from contrail.streaming import live
from tests.test_messages import FLIGHT
from tests.test_streaming import SCHEMA, T0, envelope

START = 1748844000


def made_up_messages(seed, count):
    """Made-up messages of both kinds: short hops of few aircraft, repeated instants, and late ones."""
    rng, found = random.Random(seed), []
    for number in range(count):
        records = []
        for _ in range(rng.randrange(1, 4)):
            at = START + (number // 4) * 700 + rng.choice([0, 5, 12, 300, -9000])
            records.append(dict(
                FLIGHT, icao24=rng.choice(["000000", "000000", "a", "b", "c"]), time_position=at, callsign=rng.choice([None, "", "AB"]),
                longitude=179.99 * rng.choice([1, -1]), latitude=rng.uniform(0, 0.05), baro_altitude=rng.choice([None, 9000.0, 9100.0]),
                on_ground=rng.random() < 0.15, velocity=rng.choice([None, 200.0, 210.0, 220.0, -1.0]),
            ))
        if len(records) == 1:
            data = dict(records[0], ingestion_source="streaming", ingestion_timestamp="2025-06-03T12:00:00+00:00")
        else:
            data = envelope(*records)
        found.append((str(number), T0 + dt.timedelta(seconds=number // 2), None, json.dumps(data)))
    return found


def expected(spark, rows):
    """The reports that count, chosen by a plain walk through the messages."""
    first = {}
    for number, published, _, data in sorted(rows, key=lambda r: (r[1], int(r[0]))):
        data = json.loads(data)
        for record in data.get("flights", [data]):
            if record["velocity"] is None or record["velocity"] >= 0:
                first.setdefault((record["icao24"], record["time_position"]), (record, published))
    columns = ["callsign", "longitude", "latitude", "baro_altitude", "on_ground"]
    reports = [
        (key[0], dt.datetime.fromtimestamp(key[1], dt.timezone.utc), published, "VALID", r["callsign"] or "", *[r[c] for c in columns[1:]])
        for key, (r, published) in first.items()
    ]
    schema = (
        "icao24 string, time_position timestamp, publish_time timestamp, data_quality_flag string, callsign string, "
        "longitude double, latitude double, baro_altitude double, on_ground boolean"
    )
    return spark.createDataFrame(reports, schema).withColumn("geographic_region", geographic_region("longitude", "latitude"))


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def texts(rows):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in rows.collect())


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def shuffled(spark, folder, rows):
    """Land all messages but the last batch, in mixed order and some of them twice; return the last batch."""
    rng = random.Random(5)
    mixed = rows + rng.sample(rows, 20)
    rng.shuffle(mixed)
    for start in (0, 60, 120):
        land(spark, folder, f"part{start}", mixed[start : start + 60])
    return mixed[180:]


def test_live_flights_equal_the_batch_result(spark, scratch, monkeypatch):
    rows = made_up_messages(1, 240)
    rest = shuffled(spark, f"{scratch}/in", rows)
    tables = live.LiveTables.under(f"{scratch}/t")
    live.start_live_flights(stream(spark, f"{scratch}/in"), tables).awaitTermination()
    before = texts(live.read_flights(spark, tables))

    # The next batch breaks off after it wrote its rows, and is repeated after the restart.
    land(spark, f"{scratch}/in", "rest", rest)
    with monkeypatch.context() as patch:
        patch.setattr(live.PartTable, "commit", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            live.start_live_flights(stream(spark, f"{scratch}/in"), tables).awaitTermination()
    assert texts(live.read_flights(spark, tables)) == before
    live.start_live_flights(stream(spark, f"{scratch}/in"), tables).awaitTermination()

    found = live.read_flights(spark, tables)
    reports = expected(spark, rows)
    assert texts(found.drop("is_open")) == texts(flights.flight_legs(reports))
    clock = reports.agg(F.max("time_position")).first()[0]
    latest = dict(reports.groupBy("icao24").agg(F.max("time_position")).collect())
    for row in found.collect():
        heard = clock - row["end_time"] <= dt.timedelta(minutes=30)
        assert row["is_open"] == (heard and latest[row["icao24"]] == row["end_time"])
    assert {row["is_open"] for row in found.collect()} == {True, False}


def test_live_encounters_equal_the_batch_result(spark, scratch):
    rows = made_up_messages(2, 240)
    rest = shuffled(spark, f"{scratch}/in", rows)
    tables = live.LiveTables.under(f"{scratch}/t")
    live.start_live_encounters(stream(spark, f"{scratch}/in"), tables).awaitTermination()
    land(spark, f"{scratch}/in", "rest", rest)
    live.start_live_encounters(stream(spark, f"{scratch}/in"), tables).awaitTermination()
    found = live.read_encounters(spark, tables)
    reports = expected(spark, rows)
    pairs = flights.close_encounters(reports)
    assert texts(found.drop("alert_time")) == texts(pairs) and pairs.count() > 20
    published = {(r["icao24"], r["time_position"]): r["publish_time"] for r in reports.collect()}
    for r in found.collect():
        assert r["alert_time"] == max(published[r["icao24_a"], r["time_a"]], published[r["icao24_b"], r["time_b"]])


def test_a_feed_without_reports_gives_no_flights(spark, scratch):
    land(spark, f"{scratch}/in", "a", [("1", T0, None, "keepalive"), ("2", None, None, None)])
    tables = live.LiveTables.under(f"{scratch}/t")
    live.start_live_flights(stream(spark, f"{scratch}/in"), tables).awaitTermination()
    assert live.read_flights(spark, tables).count() == 0
    assert live.read_encounters(spark, tables).count() == 0
