"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import saved


def _smallest(links: DataFrame, rows: int) -> DataFrame:
    """Each ``a`` with its smallest neighbour, counting itself."""
    return saved(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest", rows)


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every node that has a link.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component``, the
    smallest node of its component.

    Nodes are hung under ever smaller neighbours until each component is a
    star (alternating large-star and small-star steps).  The table never
    outgrows the links, and a hub's links are only aggregated and joined, so
    no task needs all of them.
    """
    rows = links.count()
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
        rows,
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both, rows), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = saved(large.distinct(), "links", rows)
        least = _smallest(large, rows)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least.select("a", F.col("least").alias("b"))).where("a <> b")
        links = saved(small.distinct(), "links", rows)
