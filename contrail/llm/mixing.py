"""Sample documents so that their tokens match target shares.

The corpus is summed into cells of equal source, language and topic.  The
cells' token weights are raked (iterative proportional fitting): scaled to the
target of each source, then of each language, then of each topic, again and
again until no weight moves.  No target or weight exceeds the tokens there are;
what one value or cell cannot give is shared among those that still have room.
A document's chance to be sampled is its cell's weight over the cell's tokens.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import saved

DIMENSIONS = ("source", "lang", "topic")
# Topics by the first pattern found in the text; all other texts are general.
TOPICS = {
    "licences": r"(?i)\blicen[cs]ed?\b|\bcopyright\b",
    "accounts": r"(?i)password|api_?key|@[a-z0-9.]+\.[a-z]",
    "tables": r" \| ",
}
FRACTION = 0.8  # of all tokens, to be sampled
TEMPER = 0.7  # without stated shares, a value's share goes with its tokens to this power
TOLERANCE = 1e-3
# Rounds in one job, and after how many to give up on targets that contradict each other.
ROUNDS_AT_ONCE, MOST_ROUNDS = 5, 200
CELLS_PER_TASK = 1_000_000

log = logging.getLogger(__name__)


def topic_of(text: Column) -> Column:
    """Topic of a text by its words and layout; null texts are general."""
    found = F.lit("general")
    for topic, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), topic).otherwise(found)
    return found


def _described(docs: DataFrame) -> DataFrame:
    """Text replaced by its tokens and topic; a missing source or language is a value of its own."""
    text = F.col("text")
    tokens = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))
    return docs.select(
        "doc_id",
        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in DIMENSIONS[:2]],
        topic_of(text).alias("topic"),
        tokens.cast("long").alias("tokens"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _level(rows: DataFrame, part: str, room: str, total: float) -> float:
    """Factor at which ``part`` sums to ``total`` while no row gets more than its ``room``."""
    level = 0.0
    while True:
        full = F.col(part) * F.lit(level) >= F.col(room)
        given, free = rows.where(F.col(part) > 0).agg(F.sum(F.when(full, F.col(room))), F.sum(F.when(~full, F.col(part)))).first()
        higher = (total - (given or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-9):
            return level
        level = higher


def _stated(name: str, shares: dict[str, float]) -> Column:
    stated = F.create_map(*[F.lit(x) for value, share in shares.items() for x in (value, float(share))])
    return F.coalesce(stated[F.col(name)], F.lit(0.0))


def _target(cells: DataFrame, name: str, shares: dict[str, float] | None, total: float, rows: int) -> DataFrame:
    """Tokens that each value of one dimension should have, at most those it holds."""
    held = cells.groupBy(name).agg(F.sum("room").alias("held"))
    raw = F.pow("held", F.lit(TEMPER)) if shares is None else _stated(name, shares)
    held = saved(held.withColumn("raw", F.when(F.col("held") > 0, raw).otherwise(0.0)), f"held-{name}", rows)
    level = _level(held, "raw", "held", total)
    return held.select(name, F.least(F.col("raw") * F.lit(level), F.col("held")).alias("target"))


def rake(cells: DataFrame, shares: dict[str, dict[str, float]], fraction: float) -> DataFrame:
    """Add ``weight`` to the cells: the tokens to sample from each.

    ``cells`` has the three dimensions and ``tokens``.  A weight never exceeds
    the cell's tokens.  The weights sum to ``fraction`` of all tokens, or to
    all tokens of the values with a share where those are fewer; where that
    and the targets cannot all be met, the targets give way.
    """
    wanted = F.lit(True)
    for name, stated in shares.items():
        wanted &= _stated(name, stated) > 0
    cells = cells.withColumn("room", F.when(wanted, F.col("tokens")).otherwise(0))
    held, room, rows = cells.agg(F.sum("tokens"), F.sum("room"), F.count("*")).first()
    total = min(fraction * (held or 0), room or 0)
    cells = cells.withColumn("weight", F.col("room") * F.lit(float(fraction)))
    targets = [_target(cells, name, shares.get(name), total, rows).withColumnRenamed("target", f"target_{name}") for name in DIMENSIONS]
    for name, target in zip(DIMENSIONS, targets, strict=True):
        cells = cells.join(target, name)
    cells = saved(cells, "cells", rows)
    for _ in range(0, MOST_ROUNDS, ROUNDS_AT_ONCE):
        # In one task, as long as that can hold them, the sums need no shuffle.
        cells = cells.coalesce(1 + rows // CELLS_PER_TASK)
        for _ in range(ROUNDS_AT_ONCE):
            cells = cells.withColumn("before", F.col("weight"))
            for name in DIMENSIONS:
                cells = cells.withColumn("held", F.sum("weight").over(Window.partitionBy(name)))
                cells = cells.withColumn("weight", F.least(F.col("weight") * _ratio(f"target_{name}", "held"), F.col("room")))
        cells = saved(cells, "cells", rows)
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
        if moved <= TOLERANCE * total:
            break
    else:
        log.warning("the target shares contradict each other: %.2g of all tokens still move after %d rounds", moved / total, MOST_ROUNDS)
    cells = cells.select(*DIMENSIONS, "tokens", "room", "weight")
    level = _level(cells, "weight", "room", total)
    return cells.withColumn("weight", F.least(F.col("weight") * F.lit(level), F.col("room"))).drop("room")


def mixture(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, fraction: float = FRACTION) -> DataFrame:
    """Chance and outcome of the draw for every document; one row per input row.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other
    columns are ignored.  ``shares`` states target token shares for values of
    ``source``, ``lang`` or ``topic``; in a dimension it names, other values
    get none.  What a value holds too little for goes to the others with a
    share.  ``fraction`` is the share of all tokens to sample.  Returns
    ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens`` (words),
    ``probability`` and ``sampled``.

    A null source or language is returned as ``''`` and treated as a value.
    Null and empty texts hold no tokens and are never sampled.  The draw
    hashes id and text, so it can be repeated, and repeated rows share it.
    """
    described = _described(docs)
    cells = saved(described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = rake(cells, shares or {}, fraction)
    draw = F.pmod("draw", F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        described.join(weights.withColumnRenamed("tokens", "cell_tokens"), list(DIMENSIONS))
        .withColumn("probability", F.when(F.col("tokens") > 0, _ratio("weight", "cell_tokens")).otherwise(0.0))
        .select("doc_id", *DIMENSIONS, "tokens", "probability", (draw < F.col("probability")).alias("sampled"))
    )


def sample(docs: DataFrame, shares: dict[str, dict[str, float]] | None = None, fraction: float = FRACTION) -> DataFrame:
    """The sampled documents, whole and with their own columns; see ``mixture``."""
    described = _described(docs).select(*DIMENSIONS, "tokens")
    cells = saved(described.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    rates = rake(cells, shares or {}, fraction).where("tokens > 0").select(
        *[F.col(name).alias(f"__{name}") for name in DIMENSIONS], _ratio("weight", "tokens").alias("__rate")
    )
    same = topic_of(docs["text"]) == rates["__topic"]
    for name in DIMENSIONS[:2]:
        same &= F.coalesce(docs[name].cast("string"), F.lit("")) == rates[f"__{name}"]
    draw = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return docs.where(F.col("text").rlike(r"\S")).join(rates, same & (draw < rates["__rate"]), "left_semi")
