"""Near-duplicate documents by ProbMinHash over weighted shingles.

A document is the multiset of its five-word shingles, each weighted by how
often it occurs.  Two documents are near copies when their probability
Jaccard similarity is at least 0.8; a class is a set of documents joined by
chains of near copies.

Steps: documents with the same words form one node; nodes that agree on a
band of their signatures share a bucket; candidates are verified on their
whole texts.  A crowded bucket is not paired with itself.  Its members are
compared with a leader.  Those that are then still in different components
are near copies only if they also share something that the leader lacks, or
if one is smaller than the leader: they move to new buckets, by the rarest
shingles that they hold beside the leader's.  New buckets that are crowded
are split in the same way, by leaders of their own, until what is left to
compare outright is no more than the documents' bands.  So the candidates of many
altered copies of one text, or of many texts with one passage, grow with
their number.  Pairs that merely share a passage part on a sketch, one bit
for each of many registers, before they are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import text as tx
from contrail.llm.components import connected_components
from contrail.llm.tables import saved, text_identity

WIDTH = 5
SIMILARITY = 0.8
ROUNDING = 1e-9
BANDS, ROWS = 26, 5  # a pair at similarity 0.8 shares a band with probability 0.9999
# Bits of the sketch, and how many may differ.  At similarity 0.8 a tenth differs; more than this
# differ in one pair of ten thousand.  Texts that share a third are as close in one pair of a thousand.
SKETCH_BITS, MOST_DIFFERENT = 128, 27
PAIRS_PER_TASK = 2000
CROWD = 16  # members of a bucket that are still compared with each other outright

SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]


def signatures(values: np.ndarray, owner: np.ndarray, weight: np.ndarray, count: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` weighted sets, ``size`` values each.

    Every element sends arrivals at a rate equal to its weight, each to a
    random register, which keeps the element that arrives first.  An element
    stops once its next arrival is later than all registers of its set.
    Two sets agree in a register with their probability Jaccard similarity.
    """
    first = np.full((count, size), np.inf)
    kept = np.zeros((count, size), np.uint64)
    stream, time = values.copy(), np.zeros(len(values))
    limit = np.full(count, np.inf)
    while len(values):
        stream = tx.mix(stream + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((stream >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        register = (tx.mix(stream) % np.uint64(size)).astype(np.int64)
        earlier = np.flatnonzero(time < first[owner, register])
        earlier = earlier[np.argsort(-time[earlier], kind="stable")]  # the earliest is written last
        first[owner[earlier], register[earlier]] = time[earlier]
        kept[owner[earlier], register[earlier]] = values[earlier]
        open_sets = np.unique(owner[earlier])
        limit[open_sets] = first[open_sets].max(axis=1)
        going = time < limit[owner]
        values, owner, weight, stream, time = (x[going] for x in (values, owner, weight, stream, time))
    return kept


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets.

    Each set is its sorted distinct values and their weights.
    """
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at_b = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    at_a = np.flatnonzero(b[0][at_b] == a[0])
    at_b = at_b[at_a]
    if not len(at_a):
        return 0.0
    wa, wb = a[1][at_a].astype(float), b[1][at_b].astype(float)
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    ratio = wb / wa
    order = np.argsort(ratio, kind="stable")
    wa, wb, ratio = wa[order], wb[order], ratio[order]
    last = np.searchsorted(ratio, ratio, side="right")
    from_a = only_a + np.append(0, np.cumsum(wa))[last]
    from_b = only_b + wb.sum() - np.append(0, np.cumsum(wb))[last]
    return float((1 / (from_a / wa + from_b / wb)).sum())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles in order, as 32-bit fingerprints, and their weights."""
    for batch in batches:
        for start, stop in tx.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            value, owner = tx.shingles(*tx.word_hashes(part.column("text")), WIDTH)
            value, owner, weight = tx.counted(value >> np.uint64(32), owner)
            at = np.searchsorted(owner, np.arange(len(part) + 1))
            value, weight = value.astype(np.uint32), weight.astype(np.uint32)
            spans = list(zip(at[:-1], at[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("node"),
                    pa.array([value[i:j].tobytes() for i, j in spans], pa.binary()),
                    pa.array([weight[i:j].tobytes() for i, j in spans], pa.binary()),
                ],
                ["node", "shingles", "weights"],
            )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in tx.slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            words, bounds = tx.word_hashes(part.column("text"))
            value, owner, weight = tx.counted(*tx.shingles(words, bounds, WIDTH))
            found = signatures(value, owner, weight, len(part), BANDS * ROWS).reshape(len(part), BANDS, ROWS)
            band = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                band = tx.mix(band * np.uint64(0xD1342543DE82EF95) + found[:, :, row])
            bits = np.packbits((tx.mix(found.reshape(len(part), -1)[:, :SKETCH_BITS]) & np.uint64(1)).astype(bool), axis=1)
            empty = np.diff(bounds) == 0
            keys = tx.sequence_keys(words, bounds).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_hash"),
                    pa.array([None if none else keys[16 * i : 16 * i + 16] for i, none in enumerate(empty)], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(part) + 1) * BANDS, pa.int32()), pa.array(band.reshape(-1).view(np.int64))
                    ),
                    *[pa.array(side) for side in bits.view(np.int64).T.copy()],
                ],
                ["doc_id", "text_hash", "words_key", "bands", *SKETCH],
            )


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sets(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for shingles, weights in zip(batch.column(f"shingles_{side}"), batch.column(f"weights_{side}"), strict=True):
            yield np.frombuffer(shingles.as_buffer(), np.uint32), np.frombuffer(weights.as_buffer(), np.uint32)

    for batch in batches:
        pairs = zip(sets(batch, "a"), sets(batch, "b"), strict=True)
        similarity = pa.array([probability_jaccard(a, b) for a, b in pairs], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), similarity], ["a", "b", "similarity"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every document; one output row per input row.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``text_hash`` (tells apart rows that share
    an id), ``class_id`` (smallest id of the class), ``class_size`` (its
    rows) and ``kept`` (true on the one text that stands for the class).

    Letter case, spaces and punctuation play no part.  Texts of fewer than
    five words match only the same words.  A null text, or one without a
    word, is a class of its own and kept.  Rows without an id take part;
    ``class_id`` is null if no row of the class has one.  Repeated rows get
    equal results, so both carry ``kept``.  An empty table gives no rows.
    """
    rows = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_identity().alias("text_hash"), "text").mapInArrow(
            _describe, "doc_id long, text_hash long, words_key binary, bands array<long>, " + ", ".join(f"{c} long" for c in SKETCH)
        ),
        "signatures",
    )
    nodes = saved(
        rows.where("words_key is not null")
        .groupBy("words_key")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"),
            F.first("bands").alias("bands"),
            *[F.first(side).alias(side) for side in SKETCH],
            F.count("*").alias("rows"),
        )
        .select("words_key", "first.doc_id", "first.text_hash", "bands", *SKETCH, "rows")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
        2 * rows.count(),
    )
    count = nodes.count()
    grouped = _link(docs, nodes)
    classes = nodes.join(grouped, "node", "left").select(
        "words_key", "doc_id", "text_hash", "rows", F.coalesce("component", "node").alias("component")
    )
    classes = saved(classes, "classes", count)
    named = saved(
        classes.groupBy("component").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"),
            F.sum("rows").alias("class_size"),
        ),
        "named",
        count,
    )
    members = saved(classes.select("words_key", "component").join(named, "component").drop("component"), "members", count)
    return rows.drop("bands", *SKETCH).join(members, "words_key", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (
            F.col("first").isNull()
            | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
        ).alias("kept"),
    )


def _link(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component of every node that is a near copy of another: ``node``, ``component``."""
    members = nodes.select("node", F.col("node").alias("component"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    shared = saved(shared, "buckets", BANDS * nodes.count())
    members = saved(members.join(shared, "bucket"), "candidates", BANDS * nodes.count())
    count = members.count()
    sets = _weighted_sets(docs, nodes, members.select("node").distinct())
    sketches = nodes.select("node", *SKETCH)
    links, grouped, pairs, before = None, None, None, None
    while True:
        led = _with_leaders(members, count)
        met = led.where("component <> leading").select(F.col("node").alias("a"), F.col("leader").alias("b"))
        found = _near_copies(met, sketches, sets, count)
        if links is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            grouped = saved(connected_components(links), "components", count)
        # A leader has met its whole bucket; what is left are pairs of other members in different components.
        left = _unsettled(led.drop("component", "leading").join(grouped, "node", "left"), count)
        crowded = left.where(F.col("held") > CROWD)
        outright = crowded.agg(F.sum("held")).first()[0] or 0
        # Copies of many sources need a split for each source; one that no longer halves the work is the last.
        last = outright <= count or (before is not None and 2 * outright > before)
        few = _all_pairs(left if last else left.where(F.col("held") <= CROWD))
        pairs = few if pairs is None else pairs.union(few)
        if last:
            break
        before = outright
        beside = _beside_leaders(crowded, grouped, sets, count)
        pairs = pairs.union(_smaller_texts(beside))
        members = _unsettled(_rare_shingles(beside), count)
    return connected_components(links.union(_near_copies(pairs, sketches, sets, count)))


def _with_leaders(members: DataFrame, count: int) -> DataFrame:
    """The members of each bucket beside one of them, its ``leader``, of the component ``leading``."""
    # The text that many others were copied from shares the most buckets: it leads, as its copies are closest to it.
    reach = members.groupBy("node").agg(F.sum("held").alias("reach"))
    leaders = members.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node", "component")).alias("first"))
    leaders = leaders.select("bucket", F.col("first.node").alias("leader"), F.col("first.component").alias("leading"))
    return saved(members.drop("held").join(saved(leaders, "leaders", count), "bucket").where("node <> leader"), "led", count)


def _unsettled(members: DataFrame, count: int) -> DataFrame:
    """Members of buckets with several components, and how many each bucket has (``held``)."""
    members = saved(members.drop("held").withColumn("component", F.coalesce("component", "node")), "members", count)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("held"),
        F.bit_xor(F.xxhash64("node")).alias("content"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    # Neighbouring shingles are often held by the same texts: of buckets with equal members one is enough.
    buckets = buckets.where("least < most").groupBy("held", "content").agg(F.min("bucket").alias("bucket"))
    return saved(members.join(buckets.select("bucket", "held"), "bucket"), "unsettled", count)


def _all_pairs(members: DataFrame) -> DataFrame:
    """Members of the same bucket and different components, as ``a`` and ``b``."""
    a = members.select("bucket", F.col("node").alias("a"), F.col("component").alias("component_a"))
    b = members.select("bucket", F.col("node").alias("b"), F.col("component").alias("component_b"))
    return a.join(b, "bucket").where("a > b and component_a <> component_b").select("a", "b")


def _near_copies(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, count: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are near copies."""
    pairs = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs", count)
    different = sum(F.bit_count(F.col(f"{side}_a").bitwiseXOR(F.col(f"{side}_b"))) for side in SKETCH)
    pairs = pairs.join(sketches.toDF("a", *[f"{side}_a" for side in SKETCH]), "a")
    pairs = pairs.join(sketches.toDF("b", *[f"{side}_b" for side in SKETCH]), "b").where(different <= MOST_DIFFERENT)
    pairs = saved(pairs.select("a", "b"), "pairs", count)
    verified = (
        pairs.join(sets.toDF("a", "shingles_a", "weights_a"), "a")
        .join(sets.toDF("b", "shingles_b", "weights_b"), "b")
        .coalesce(1 + pairs.count() // PAIRS_PER_TASK)
        .mapInArrow(_verify, "a long, b long, similarity double")
    )
    return saved(verified.where(F.col("similarity") >= SIMILARITY - ROUNDING).select("a", "b"), "links", count)


def _beside_leaders(crowded: DataFrame, grouped: DataFrame, sets: DataFrame, count: int) -> DataFrame:
    """What each text of a crowded bucket holds beside the shingles of its leader."""
    # Any text can be set beside a bucket.  The one that leads most of its members elsewhere is likely their common source.
    following = crowded.groupBy("leader").agg(F.count("*").alias("following"))
    source = crowded.join(following, "leader").groupBy("node").agg(F.max(F.struct("following", "leader")).alias("most"))
    source = crowded.join(source, "node").groupBy("bucket").agg(F.mode("most.leader").alias("leader"))
    crowded = crowded.drop("leader").join(source, "bucket")
    pairs = saved(crowded.select("leader", "node", "component").distinct(), "beside", count)
    own = grouped.select(F.col("node").alias("leader"), F.col("component").alias("leading"))
    beside = (
        pairs.join(sets, "node")
        .join(sets.toDF("leader", "leader_shingles", "leader_weights"), "leader")
        .select("leader", "node", "component", "shingles", "weights", "leader_shingles", "leader_weights")
        .coalesce(1 + pairs.count() // PAIRS_PER_TASK)
        .mapInArrow(
            _set_beside,
            "leader long, node long, component long, mass long, size double, partner double, "
            "others array<struct<shingle: long, weight: long>>",
        )
    )
    return saved(beside.join(own, "leader", "left").withColumn("leading", F.coalesce("leading", "leader")), "beside", count)


def _set_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text's shingles into its leader's and others.

    Let two texts have the shares a and b of their weight in shingles that
    the other lacks.  Their similarity is at most (1 - a)(1 - b) / (1 - ab).
    When all that they share is in the leader too, one of them can share no
    more than the other covers of the leader.  So they are near copies only
    if the ``size`` of each is at most the ``partner`` size of the other.
    """
    for batch in batches:
        rows, at = [], [0]
        shingles, weights = [], []
        for row in range(len(batch)):
            value, lead = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint32) for c in ("shingles", "leader_shingles"))
            weight, lead_weight = (
                np.frombuffer(batch.column(c)[row].as_buffer(), np.uint32).astype(np.int64) for c in ("weights", "leader_weights")
            )
            place = np.minimum(np.searchsorted(lead, value), len(lead) - 1)
            inside = lead[place] == value
            covered = lead_weight[place[inside]]
            surplus = np.maximum(weight[inside] - covered, 0).sum()
            mass = weight.sum()
            share = weight[inside].sum() / mass
            partner = 0.0
            if share >= SIMILARITY - ROUNDING:
                partner = covered.sum() * (share - SIMILARITY * (1 - share)) / (SIMILARITY * share) * (1 + ROUNDING)
            rows.append((mass, mass - surplus / SIMILARITY, partner))
            shingles.append(value[~inside])
            weights.append(weight[~inside])
            at.append(at[-1] + len(shingles[-1]))
        if not rows:
            continue
        mass, size, partner = zip(*rows, strict=True)
        others = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(shingles).astype(np.int64)), pa.array(np.concatenate(weights))], ["shingle", "weight"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(c) for c in ("leader", "node", "component")],
                pa.array(mass, pa.int64()),
                pa.array(size, pa.float64()),
                pa.array(partner, pa.float64()),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), others),
            ],
            ["leader", "node", "component", "mass", "size", "partner", "others"],
        )


def _smaller_texts(beside: DataFrame) -> DataFrame:
    """Pairs that can be near copies without sharing a shingle that their leader lacks."""
    # One of the two is outside the leader's class; such a text's partners are smaller than the leader.
    outside = beside.where("component <> leading and partner > 0")
    largest = outside.groupBy("leader").agg(F.max("partner").alias("largest"))
    inner = beside.where("partner > 0").join(largest, "leader").where("size <= largest")
    a = outside.select("leader", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "size", "partner")])
    b = inner.select("leader", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "partner")])
    met = a.join(b, "leader").where("component_a <> component_b and size_a <= partner_b and size_b <= partner_a")
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _rare_shingles(beside: DataFrame) -> DataFrame:
    """Buckets of texts that share one of their rarest shingles beside the same leader.

    Near copies miss at most a fifth of each other's weight.  Taken from the
    rarest on, the first shingle that they share lies within that fifth.
    """
    each = beside.select("leader", "node", "component", "mass", F.explode("others").alias("other"))
    each = saved(each.select("leader", "node", "component", "mass", "other.shingle", "other.weight"), "shingles")
    held = each.groupBy("leader", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    alone = beside.select("leader", "node", F.aggregate("others", F.lit(0).cast("long"), lambda total, x: total + x.weight).alias("all"))
    of_text = Window.partitionBy("leader", "node")
    before = of_text.orderBy("held", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    common = each.join(held, ["leader", "shingle"]).join(alone, ["leader", "node"])
    passed = F.col("all") - F.sum("weight").over(of_text) + F.coalesce(F.sum("weight").over(before), F.lit(0))
    common = common.withColumn("passed", passed).where(F.col("passed") <= (1 - SIMILARITY + ROUNDING) * F.col("mass"))
    return saved(common.select(F.xxhash64("leader", "shingle").alias("bucket"), "node", "component", "held"), "rare")


def _weighted_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The weighted shingles of each wanted node's whole text: ``node``, ``shingles``, ``weights``."""
    places = saved(nodes.join(wanted, "node").select("node", "doc_id", "text_hash"), "places", nodes.count())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_identity().alias("text_hash"), "text")
    same = rows["doc_id"].eqNullSafe(places["doc_id"]) & (rows["text_hash"] == places["text_hash"])
    found = rows.join(places.hint("shuffle_hash"), same).select("node", "text")
    found = saved(found.mapInArrow(_pack, "node long, shingles binary, weights binary"), "sets")
    if found.count() > places.count():  # the landed table repeats rows
        found = saved(found.dropDuplicates(["node"]), "sets")
    return found


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, whole, with one left of each class; columns unchanged.

    Which one stays, and what happens to null and empty texts, is told by
    ``near_duplicates``.  Of rows equal in id and text, one stays.
    """
    found = near_duplicates(docs).where("kept").groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"))
    found = saved(found, "kept")
    hashed = docs.withColumn("__text_hash", text_identity())
    same = hashed["doc_id"].eqNullSafe(found["doc_id"]) & (hashed["__text_hash"] == found["text_hash"])
    once = hashed.join(found.where("rows = 1").hint("shuffle_hash"), same, "left_semi")
    repeated = found.where("rows > 1")
    if repeated.isEmpty():
        return once.drop("__text_hash")
    again = hashed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "__text_hash"])
    return once.union(again).drop("__text_hash")
