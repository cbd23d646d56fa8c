"""How filters interact: what each removes, wasted or not, in every order they can be applied in.

A document's outcome depends only on its mask, the set of filters that it
fails.  A mask stands for one wide integer with a 64-bit field for each step of
each order (600 for five filters), which is 1 at the step that removes the
document.  The sum of these integers over a part of the corpus holds every
count of the report; no count can reach the next field.  Rows of equal mask are
counted before they are added up, so a part of any size brings few rows to its
task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import saved

FIELD_BYTES = 8
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)

FEWEST_WORDS = 100
SYMBOLS = "[#$%&*|]"


def wide_outcome(mask: int, orders: Sequence[Sequence[int]]) -> int:
    """The wide integer of a mask: bit ``i`` of ``mask`` is set if filter ``i`` is failed."""
    packed = 0
    for place, order in enumerate(orders):
        for step, number in enumerate(order):
            if mask >> number & 1:
                packed |= 1 << (8 * FIELD_BYTES * (place * len(order) + step))
                break
    return packed


def _unpacked(total: int, orders: Sequence[Sequence[int]]) -> np.ndarray:
    """Removed rows by order and step."""
    shape = (len(orders), len(orders[0]))
    return np.frombuffer(total.to_bytes(FIELD_BYTES * shape[0] * shape[1], "little"), "<i8").reshape(shape)


def interactions(documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``documents`` has the string column ``part``, a boolean column for each of
    up to six filters that is true where a document fails it, and the booleans
    ``good`` and ``toxic``; null counts as false, and a null part as ``''``.
    ``filter_order`` joins the filters' names.  Each row tells of its step's
    filter: documents ``removed`` there and ``kept`` after it, ``redundant``
    (failing it but removed earlier), ``unique_fails`` (failing no other),
    ``good_lost`` and ``toxic_lost`` (good and toxic ones removed here) and
    ``shapley`` (removed by this filter, summed over all orders).
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[number] for number in order) for order in orders]
    first = [next(i for i, order in enumerate(orders) if order[0] == number) for number in range(len(filters))]
    last = [next(i for i, order in enumerate(orders) if order[-1] == number) for number in range(len(filters))]

    def report(part: pa.Table) -> pa.Table:
        held = {"all": 0, "good": 0, "toxic": 0}
        for row in part.to_pylist():
            wide = row["documents"] * wide_outcome(row["mask"], orders)
            held["all"] += wide
            held["good"] += row["good"] * wide
            held["toxic"] += row["toxic"] * wide
        removed, good, toxic = (_unpacked(total, orders) for total in held.values())
        number = np.array(orders)
        failing, alone = removed[first, 0][number], removed[last, -1][number]
        share = np.zeros(len(filters), np.int64)
        np.add.at(share, number, removed)
        kept = sum(part["documents"].to_pylist()) - np.cumsum(removed, axis=1)
        counts = [kept, removed, failing - removed, alone, good, toxic, share[number]]
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        return pa.table(
            {
                "part": pa.array([part["part"][0].as_py()] * len(steps), pa.string()),
                "filter_order": pa.array(np.repeat(names, len(filters)).tolist(), pa.string()),
                "step": steps,
                **{name: count.reshape(-1) for name, count in zip(COUNTS, counts, strict=True)},
            }
        )

    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    flags = [F.when(F.col(name), 1).otherwise(0).alias(name) for name in ("good", "toxic")]
    counted = documents.select(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask"), *flags)
    counted = counted.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("documents"))
    return counted.groupBy("part").applyInArrow(report, REPORT)


def _text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: too short, too repetitive, too many capitals, symbols."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < FEWEST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of five common filters, for each language of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A text
    fails A with fewer than 100 words, B if less than 80 % of its words are
    different, C if more than 10 % of its characters are capitals, D if it
    holds a symbol, and E if a document with a smaller id has the same text.

    A null text is an empty one.  Repeated rows all count, and have the same
    outcome; a row without an id fails no E and has no label.  Of several
    labels of one document, any that says good or toxic counts.  No documents
    give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("lang").cast("string").alias("part"),
            F.unhex(F.sha2(text, 256)).alias("text_key"),
            *[failed.alias(name) for name, failed in _text_failures(text).items()],
        ),
        "failures",
    )
    firsts = found.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    # Both joins are on the document, so copies of one text stay spread.
    joined = found.join(firsts, ["doc_id", "text_key"], "left").join(known, "doc_id", "left")
    return interactions(joined.withColumn("E", F.col("doc_id").isNotNull() & F.col("is_first").isNull()), "ABCDE")
