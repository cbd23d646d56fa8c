"""Flights and encounters against plain loops over made-up reports."""

import datetime as dt
import math
import random

from contrail.operators import flights

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
SCHEMA = (
    "icao24 string, callsign string, time_position timestamp, longitude double, latitude double, "
    "baro_altitude double, on_ground boolean, geographic_region string, data_quality_flag string"
)


def km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (tuple(map(math.radians, p)) for p in (a, b))
    part = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def reports(seed, count, aircraft, seconds, place):
    """Made-up reports, at most one per aircraft and second."""
    rng, rows = random.Random(seed), {}
    for _ in range(count):
        name, second = rng.choice(aircraft), rng.randrange(seconds)
        lon, lat = place(rng)
        rows[name, second] = (
            name, rng.choice(["", "AB1", "CD2"]), START + dt.timedelta(seconds=second), lon, lat,
            rng.choice([None, rng.uniform(9000, 10000)]), rng.choice([True, False, False, False, False, False, None]),
            rng.choice(["EUROPE", "ASIA"]), rng.choice(["VALID"] * 9 + ["INVALID_SPEED"]),
        )
    return list(rows.values())


def plain_flights(rows):
    found, current, before = [], None, None
    valid = [r for r in rows if r[8] == "VALID" and r[6] is not None]
    for row in sorted(valid, key=lambda r: (r[0], r[2])):
        if row[6]:
            current = None
        elif current and before[0] == row[0] and (row[2] - before[2]).total_seconds() <= 1800:
            current.append(row)
        else:
            current = [row]
            found.append(current)
        before = row
    return {
        (f[0][0], f[0][2]): (
            f[-1][2], next((r[1] for r in f if r[1]), ""), f[0][7], f[-1][7], len(f),
            round(sum(km(a[3:5], b[3:5]) for a, b in zip(f, f[1:])), 4),
        )
        for f in found
    }


def test_flights_equal_a_plain_walk_through_each_history(spark):
    rows = reports(1, 1500, ["000000", "a", "b", ""], 5 * 86400, lambda rng: (rng.uniform(-180, 180), rng.uniform(-90, 90)))
    # Reports exactly half an hour apart are one flight; one second more parts them.
    rows += [
        ("edge", "", START + dt.timedelta(seconds=s), 1.0, 2.0, None, False, "EUROPE", "VALID") for s in (0, 1800, 3600, 5401)
    ]
    found = flights.flight_legs(spark.createDataFrame(rows, SCHEMA))
    got = {
        (r.icao24, r.start_time.astimezone(dt.timezone.utc)): (
            r.end_time.astimezone(dt.timezone.utc), r.callsign, r.start_region, r.end_region, r.report_count, round(r.distance_km, 4),
        )
        for r in found.collect()
    }
    assert got == plain_flights(rows)
    assert sum(r.flight_count for r in flights.route_traffic(found).collect()) == len(got)


def test_encounters_equal_all_pairs(spark):
    def place(rng):  # around the 180th meridian, near a pole, and at a plain place
        lon, lat = rng.choice([(179.99, 0.0), (-179.99, 0.0), (rng.uniform(-180, 180), 89.97), (10.0, 50.0)])
        return lon + rng.uniform(-0.01, 0.01) * (abs(lon) < 179), lat + rng.uniform(-0.03, 0.03)

    rows = reports(2, 600, ["a", "b", "c", "d"], 1200, place)
    usable = [r for r in rows if r[6] is False and r[8] == "VALID" and r[5] is not None]
    expected = {
        (a[0], a[2], b[0], b[2])
        for a in usable
        for b in usable
        if a[0] < b[0]
        and abs((a[2] - b[2]).total_seconds()) <= 15
        and abs(a[5] - b[5]) < 304.8
        and km(a[3:5], b[3:5]) < 9.26
    }
    found = flights.close_encounters(spark.createDataFrame(rows, SCHEMA)).collect()
    utc = dt.timezone.utc
    assert len(found) == len(expected) > 20
    assert {(r.icao24_a, r.time_a.astimezone(utc), r.icao24_b, r.time_b.astimezone(utc)) for r in found} == expected
