"""Connected components of a link table, in rounds of joins.

Every round points nodes at smaller neighbours: first each node hands its
smallest neighbour to its larger ones, then to its smaller ones.  The links
shrink to one star per component, whose centre is its smallest node.  Each
round is written to the shared checkpoint folder, so neither the links nor
the components ever pass through one machine, and a busy node is split by
Spark's skew join like any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    """Per node ``a``: the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))


def _point(links: DataFrame) -> DataFrame:
    """Links from larger to smaller node, each once."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a <> b").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that the links ``(a, b)`` touch.

    ``root`` is the smallest node of the component.  Repeated links, links
    in both directions and links of a node to itself are allowed; a node
    linked only to itself is left out.  No links give no rows.
    """
    stars = stage(_point(links))
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select("b", "a"))
        large = _point(both.join(_smallest_neighbours(both), "a")
                       .filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = _smallest_neighbours(large)
        handed = large.join(low, "a").select("b", F.col("low").alias("a"))
        stars = stage(_point(handed.unionByName(low.select("a", F.col("low").alias("b")))))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(stars.select("b", "b").distinct()))
