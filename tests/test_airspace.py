"""Hourly positions, busy areas, periods and tracks against plain loops over made-up reports."""

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from contrail.operators import airspace, tracks
from tests.test_flights import SCHEMA, START, km, reports


def unit(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def plain_positions(rows, hours):
    found = {}
    valid = sorted((r for r in rows if r[8] == "VALID" and r[6] is not None), key=lambda r: r[2])
    for name in {r[0] for r in valid}:
        own = [r for r in valid if r[0] == name]
        for i in range(hours + 1):
            hour = START + dt.timedelta(hours=i)
            exact = [r for r in own if r[2] == hour]
            before, after = [r for r in own if r[2] < hour], [r for r in own if r[2] > hour]
            if exact and not exact[0][6]:
                found[hour, name] = unit(*exact[0][3:5]), exact[0][5]
            elif not exact and before and after:
                a, b = before[-1], after[0]
                if not a[6] and not b[6] and b[2] - a[2] <= dt.timedelta(minutes=30):
                    share, p, q = (hour - a[2]) / (b[2] - a[2]), unit(*a[3:5]), unit(*b[3:5])
                    angle = math.acos(max(-1, min(1, sum(x * y for x, y in zip(p, q)))))
                    point = [(x * math.sin((1 - share) * angle) + y * math.sin(share * angle)) / math.sin(angle) for x, y in zip(p, q)]
                    found[hour, name] = tuple(point), None if None in (a[5], b[5]) else a[5] + (b[5] - a[5]) * share
    return found


def test_positions_on_the_hour(spark):
    rows = reports(3, 500, ["a", "b", "000000"], 8 * 3600, lambda rng: (rng.choice([-179.5, 179.0, 12.0]), rng.uniform(40, 80)))
    rows = [r for r in rows if r[2] != START + dt.timedelta(hours=2)] + [("b", "", START + dt.timedelta(hours=2), 5.0, 6.0, None, False, "ASIA", "VALID")]
    want = plain_positions(rows, 8)
    found = airspace.positions_on_the_hour(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(row["hour"].replace(tzinfo=dt.timezone.utc), row["icao24"]): row for row in found}
    assert len(want) > 10 and got.keys() == want.keys()
    for key, (point, altitude) in want.items():
        assert math.dist(unit(got[key]["longitude"], got[key]["latitude"]), point) < 1e-9
        assert got[key]["baro_altitude"] == altitude or math.isclose(got[key]["baro_altitude"], altitude)


def test_areas_join_cells_across_the_date_line(spark):
    cells = {(179.5, 10.2): 30, (-179.5, 11.0): 20, (180.0, 10.9): 15, (50.0, 90.0): 40, (-130.0, 89.5): 25, (20.5, 30.5): 1, (60.1, 5.0): 12}
    cells |= {(float(lon), -60.0): 1 for lon in range(-100, 100, 3)}
    rows = [(lon, lat, f"a{i % 11}", [None, 7, 8, 8][i % 4]) for (lon, lat), count in cells.items() for i in range(count)]
    found = airspace.congestion_areas(spark.createDataFrame(rows, "longitude double, latitude double, icao24 string, hour_of_day long")).collect()
    assert sorted(tuple(row) for row in found) == [
        (-130, 89, 1, 25, 11, 8), (50, 89, 1, 40, 11, 8), (60, 5, 1, 12, 11, 8), (179, 10, 3, 65, 11, 8)
    ]


def test_periods_from_daily_sketches(spark):
    rng = random.Random(1)
    rows = [(START + dt.timedelta(days=rng.choice([0, 1, 4]), hours=5), rng.choice(["EUROPE", "ASIA"]), f"{rng.randrange(9000):x}") for _ in range(20000)]
    rows += [(START + dt.timedelta(days=4), "AFRICA", ""), (START + dt.timedelta(days=4), "AFRICA", "000000"), (None, "AFRICA", "x")]
    table = spark.createDataFrame(rows, "time_position timestamp, geographic_region string, icao24 string")
    found = {tuple(row)[:3]: row for row in airspace.aircraft_by_period(airspace.daily_aircraft(table)).collect()}
    days = [(START + dt.timedelta(days=i)).date() for i in (0, 1, 4)]
    want = {}
    for i, first in enumerate(days):
        for last in days[i:]:
            for region in ("EUROPE", "ASIA", "AFRICA"):
                held = [r[2] for r in rows if r[0] and r[1] == region and first <= r[0].date() <= last]
                if held:
                    want[first, last, region] = len(held), len(set(held))
    assert found.keys() == want.keys()
    for key, (count, aircraft) in want.items():
        assert found[key]["flight_count"] == count and abs(found[key]["unique_aircraft"] - aircraft) <= 0.05 * aircraft


def plain_tracks(rows):
    places = sorted({(r[0], r[2], r[3], r[4]) for r in rows if r[6] is False and r[8] == "VALID"})

    def follows(a, b):
        gap = (b[1] - a[1]).total_seconds()
        return a[0] == b[0] and 0 < gap <= 1800 and km(a[2:], b[2:]) <= 0.35 * gap

    after = {a: min((b for b in places if follows(a, b)), key=lambda b: (b[1], km(a[2:], b[2:]), b[2:]), default=None) for a in places}
    before = {b: min((a for a in places if follows(a, b)), key=lambda a: (b[1] - a[1], km(a[2:], b[2:]), a[2:]), default=None) for b in places}
    found = Counter()
    for place in places:
        if before[place] is None or after[before[place]] != place:
            chain = [place]
            while after[chain[-1]] is not None and before[after[chain[-1]]] == chain[-1]:
                chain.append(after[chain[-1]])
            found[place[0], *place[1:], *chain[-1][1:], len(chain)] += 1
    return found


def test_tracks_of_aircraft_that_share_an_address(spark):
    rows = []
    # Made-up aircraft on steady courses, one over the 180th meridian, and a few stray reports.
    for i, (lon, lat, east) in enumerate([(179.0, 50.0, 0.15), (-40.0, 10.0, 0.1), (-39.0, 10.5, -0.1), (10.0, 80.0, 0.5), (-40.1, 10.0, 0.1)]):
        for minute in range(0, 150, 1 + i):
            if not 60 < minute < 60 + 12 * i:
                place = ((lon + east * minute + 180) % 360 - 180, lat + 0.01 * minute)
                rows.append(("000000" if i < 4 else "abc", "", START + dt.timedelta(minutes=minute), *place, None, False, "ASIA", "VALID"))
    rows += reports(5, 150, ["000000", "abc"], 9000, lambda rng: (rng.uniform(-45, -30), rng.uniform(8, 12))) + rows[:20]
    found = tracks.aircraft_tracks(spark.createDataFrame(rows, SCHEMA), folder_of(spark)).collect()
    utc = dt.timezone.utc
    got = Counter(tuple(v.replace(tzinfo=utc) if isinstance(v, dt.datetime) else v for v in row) for row in found)
    assert got == plain_tracks(rows) and max(row["report_count"] for row in found) > 50


def test_dense_traffic_of_one_address(spark):
    # Made-up reports of one address, so dense that most followers are not among the next few reports.
    rows = reports(7, 1200, ["000000"], 5400, lambda rng: (rng.uniform(-60, -20), rng.choice([0.0, rng.uniform(-20, 20)])))
    table = spark.createDataFrame(rows, SCHEMA)
    found = tracks.aircraft_tracks(table, folder_of(spark)).collect()
    utc = dt.timezone.utc
    assert Counter(tuple(v.replace(tzinfo=utc) if isinstance(v, dt.datetime) else v for v in row) for row in found) == plain_tracks(rows)


def test_a_report_is_sent_to_two_tasks_at_most(spark):
    half_hour = tracks.GAP_US
    times = spark.range(0, 40).selectExpr(f"id * {half_hour} div 2 as t")
    sent = {row["t"]: row["slots"] for row in tracks.dealt(times).groupBy("t").agg(F.collect_set("slot").alias("slots")).collect()}
    assert len(sent) == 40 and max(map(len, sent.values())) == 2
    for t, slots in sent.items():
        assert {(t - half_hour) // tracks.SLOT_US, t // tracks.SLOT_US, (t + half_hour) // tracks.SLOT_US} == set(slots)


def folder_of(spark):
    from contrail.session import run_folder

    return run_folder(spark, "tracks-test")
