"""Connected components of a link table, without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.plans.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``), the smallest node it is connected to.

    Returns ``node`` and ``component``. Nodes without links are absent; links from a
    node to itself and links with a null end are ignored.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to the smallest node around it, then its smaller neighbours likewise. Each step
    keeps components whole, and chains shorten by about half a round. A node's
    neighbours are only ever reduced to their minimum, so one with very many is no burden.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = cut_lineage(links.where("a <> b").select(high, low).distinct())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = cut_lineage(_to_smallest_below(_to_smallest_around(stars)))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _to_smallest_around(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    around = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _to_smallest_below(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).unionByName(moved).distinct()
