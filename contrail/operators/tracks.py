"""Telling apart aircraft that send the same address.

Two reports belong together if one aircraft could have flown from the first to
the second, and each is the other's best choice.  Every address's reports are
dealt out by slots of two hours, each with the half hour before and after it,
so a busy address is spread over many tasks and a report is sent to two at
most.  A slot's task links its reports into pieces of tracks; only pieces that
go on in another slot are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.flights import EARTH_RADIUS_KM, LONGEST_GAP_S

FASTEST_KM_S = 0.35
GAP_US = LONGEST_GAP_S * 1_000_000
SLOT_US = 4 * GAP_US
ROWS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000
# So many next reports are tried one by one; in denser traffic, followers are looked for by place.
TRIED = 16
# The first span of time in which they are looked for by place; every further one is twice as long.
FIRST_SPAN_US = GAP_US // 256

_PLACE = ("t", "longitude", "latitude")
_PIECE = ", ".join(["icao24 string", *[f"{end}_t long, {end}_longitude double, {end}_latitude double" for end in ("start", "end", "next")]])
PIECE_SCHEMA = f"{_PIECE}, follows boolean, report_count long"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Reports:
    """Reports of several groups, in order of group and time; only reports of one group can follow each other."""

    def __init__(self, group: np.ndarray, t: np.ndarray, longitude: np.ndarray, latitude: np.ndarray):
        self.group, self.t, self.longitude, self.latitude = group, t, longitude, latitude

    def km(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Great-circle distances between reports."""
        lat_a, lat_b = self.latitude[a], self.latitude[b]
        half_lat = np.sin(np.radians(lat_b - lat_a) / 2)
        half_lon = np.sin(np.radians(self.longitude[b] - self.longitude[a]) / 2)
        part = half_lat * half_lat + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * half_lon * half_lon
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(part, 1)))

    def followers(self) -> np.ndarray:
        """The earliest report that can follow each one, then the nearest; -1 if none can."""
        best, best_km = np.full(len(self.t), -1), np.full(len(self.t), np.inf)
        seekers = np.arange(len(self.t))
        for step in range(1, TRIED + 1):
            seekers = seekers[seekers + step < len(self.t)]
            gap = self.t[seekers + step] - self.t[seekers]
            chosen = best[seekers]
            latest = np.where(chosen < 0, GAP_US, self.t[chosen] - self.t[seekers])
            going = (self.group[seekers + step] == self.group[seekers]) & (gap <= latest)
            seekers, gap = seekers[going], gap[going]
            km = self.km(seekers, seekers + step)
            better = (gap > 0) & (km <= gap / 1e6 * FASTEST_KM_S) & (km < best_km[seekers])
            best[seekers[better]], best_km[seekers[better]] = seekers[better] + step, km[better]
        if len(seekers):
            best[seekers] = -1
            crowded = np.flatnonzero(np.isin(self.group, self.group[seekers]))
            part = _Reports(self.group[crowded], self.t[crowded], self.longitude[crowded], self.latitude[crowded])
            found, other = part._by_place(np.searchsorted(crowded, seekers))
            best[crowded[found]] = crowded[other]
        return best

    def _by_place(self, seekers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The seekers that have a follower, and the followers; looked for in growing spans of time."""
        lat, lon = np.radians(self.latitude), np.radians(self.longitude)
        at = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]) * EARTH_RADIUS_KM
        since = self.t - self.t[np.searchsorted(self.group, self.group)]
        found, after, until = [], 0, FIRST_SPAN_US
        while len(seekers) and after < GAP_US:
            who, other = self._within(seekers, at, since, after, until)
            found.append((who, other))
            seekers = np.setdiff1d(seekers, who, assume_unique=True)
            after, until = until, 2 * until
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    def _within(self, seekers: np.ndarray, at: np.ndarray, since: np.ndarray, after: int, until: int) -> tuple[np.ndarray, np.ndarray]:
        """Followers ``after`` to ``until`` microseconds later, from the blocks of space that can hold them."""
        reach = until / 1e6 * FASTEST_KM_S + 0.01

        def block(x: np.ndarray, group: np.ndarray) -> np.ndarray:
            x = np.floor(x / (2 * reach)).astype(np.int64) + 2048
            return ((group * 4096 + x[0]) * 4096 + x[1]) * 4096 + x[2]

        blocks, number = np.unique(block(at, self.group), return_inverse=True)
        key = (number << 35) + since
        order = np.argsort(key, kind="stable")
        key = key[order]
        who, start, count = [], [], []
        for side in product((-reach, reach), repeat=3):
            wanted = block(at[:, seekers] + np.array(side)[:, None], self.group[seekers])
            place = np.minimum(np.searchsorted(blocks, wanted), len(blocks) - 1)
            held = blocks[place] == wanted
            low = (place[held] << 35) + since[seekers[held]]
            first = np.searchsorted(key, low + after, "right")
            who.append(seekers[held])
            start.append(first)
            count.append(np.searchsorted(key, low + until, "right") - first)
        who, start, count = (np.concatenate(part) for part in (who, start, count))
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1
        pairs = []
        for a, b, n in zip(np.split(who, cuts), np.split(start, cuts), np.split(count, cuts), strict=True):
            other = order[np.arange(n.sum()) + np.repeat(b - np.cumsum(n) + n, n)]
            a = np.repeat(a, n)
            km = self.km(a, other)
            near = km <= (self.t[other] - self.t[a]) / 1e6 * FASTEST_KM_S
            pairs.append((a[near], other[near], km[near]))
        who, other, km = (np.concatenate(part) for part in zip(*pairs, strict=True))
        best = np.lexsort((self.latitude[other], self.longitude[other], km, self.t[other], who))
        who, first = np.unique(who[best], return_index=True)
        return who, other[best][first]


def _choices(group: np.ndarray, t: np.ndarray, longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    order = np.lexsort((latitude, longitude, t, group))
    found = _Reports(group[order], t[order], longitude[order], latitude[order]).followers()
    choice = np.full(len(t), -1)
    choice[order] = np.where(found < 0, -1, order[found])
    return choice


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in larger tables, none of which ends within an address's slot."""
    held, enough = None, ROWS_AT_ONCE
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if len(held) >= enough:
            last = pc.and_(pc.equal(held["icao24"], held["icao24"][-1]), pc.equal(held["slot"], held["slot"][-1]))
            ended = len(held) - pc.sum(last).as_py()
            if ended:
                yield held.slice(0, ended)
            held = held.slice(ended)
            enough = max(ROWS_AT_ONCE, 2 * len(held))
    if held is not None and len(held):
        yield held


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches):
        name = table["icao24"].combine_chunks()
        slot, t, longitude, latitude = (table[c].to_numpy() for c in ("slot", *_PLACE))
        code = name.dictionary_encode().indices.to_numpy()
        group = np.append(0, np.cumsum((np.diff(code) != 0) | (np.diff(slot) != 0)))
        follower, leader = _choices(group, t, longitude, latitude), _choices(group, -t, longitude, latitude)
        every = np.arange(len(t))
        after = np.where((follower >= 0) & (leader[follower] == every), follower, -1)
        before = np.where((leader >= 0) & (follower[leader] == every), leader, -1)
        own = t // SLOT_US == slot
        head = np.where((before >= 0) & own[before], before, every)
        while not np.array_equal(head, further := head[head]):
            head = further
        start = np.flatnonzero(own & (head == every))
        end = np.full(len(t), -1)
        ends = np.flatnonzero(own & ~((after >= 0) & own[after]))
        end[head[ends]] = ends
        end = end[start]
        goes_on = after[end] >= 0
        places = [pa.array(x[i], mask=mask) for i, mask in ((start, None), (end, None), (after[end], ~goes_on)) for x in (t, longitude, latitude)]
        count = np.bincount(head[own], minlength=len(t))[start]
        columns = [name.take(pa.array(start)), *places, pa.array(before[start] >= 0), pa.array(count)]
        yield from pa.table(columns, [field.split()[0] for field in PIECE_SCHEMA.split(", ")]).to_batches()


def dealt(reports: DataFrame) -> DataFrame:
    """Every report with each ``slot`` that needs it: its own, and one that begins or ends within half an hour."""
    slots = F.sequence(*[F.floor((F.col("t") + F.lit(margin)) / F.lit(SLOT_US)) for margin in (-GAP_US, GAP_US)])
    return reports.withColumn("slot", F.explode(slots))


def _first_of_chain(links: DataFrame, folder: str) -> DataFrame:
    """The first piece of every linked piece's chain: ``id``, ``head``.

    Each round doubles the distance that a piece looks back.
    """
    heads = _written(links.select("id", F.col("other").alias("head")), f"{folder}/round-0")
    step = 0
    while True:
        step += 1
        further = heads.select(F.col("id").alias("head"), F.col("head").alias("further"))
        joined = heads.join(further, "head", "left").select("id", F.coalesce("further", "head").alias("head"), F.col("further").isNotNull().alias("moved"))
        heads = _written(joined, f"{folder}/round-{step}")
        if heads.where("moved").isEmpty():
            return heads.select("id", "head")


def _place(end: str, *more: str) -> Column:
    return F.struct(*more, *[F.col(f"{end}_{c}").alias(c) for c in _PLACE])


def aircraft_tracks(cleaned: DataFrame, folder: str) -> DataFrame:
    """One row per track: a longest chain of reports that one aircraft could have sent.

    Takes the distinct airborne valid reports with a position time.  A report
    can follow another of its address if it is later by at most 30 minutes and
    no farther than an aircraft flies at 350 m/s.  Its follower is the earliest
    that can, its leader the latest; both must choose each other.  Steps are
    written under ``folder``.
    """
    reports = (
        cleaned.where(~F.col("on_ground") & (F.col("data_quality_flag") == "VALID") & F.col("time_position").isNotNull())
        .select("icao24", F.unix_micros("time_position").alias("t"), "longitude", "latitude")
        .distinct()
    )
    slots = dealt(reports).repartition("icao24", "slot").sortWithinPartitions("icao24", "slot")
    pieces = _written(slots.mapInArrow(_pieces, PIECE_SCHEMA), f"{folder}/pieces")
    alone = ~F.col("follows") & F.col("next_t").isNull()
    parts = pieces.where(~alone).withColumn("id", _place("start", "icao24"))
    links = parts.where("next_t is not null").select(_place("next", "icao24").alias("id"), F.col("id").alias("other"))
    joined = (
        parts.join(_first_of_chain(links, f"{folder}/chains"), "id", "left")
        .groupBy(F.coalesce("head", "id").alias("head"))
        .agg(F.max(_place("end")).alias("last"), F.sum("report_count").alias("report_count"))
        .select("head.icao24", F.col("head").alias("first"), "last", "report_count")
    )
    whole = pieces.where(alone).select("icao24", _place("start", "icao24").alias("first"), _place("end").alias("last"), "report_count")
    return whole.unionByName(joined).select(
        "icao24",
        *[
            column
            for name, end in (("start", "first"), ("end", "last"))
            for column in (
                F.timestamp_micros(f"{end}.t").alias(f"{name}_time"),
                F.col(f"{end}.longitude").alias(f"{name}_longitude"),
                F.col(f"{end}.latitude").alias(f"{name}_latitude"),
            )
        ],
        "report_count",
    )
