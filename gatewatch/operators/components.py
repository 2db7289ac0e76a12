"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Returns one row per node (``node``, ``component``); nodes without a link
    to another node are left out, and links with a null end are ignored.

    Each round hangs the higher end of every link below the lowest neighbour
    of its lower end, then does the same for the lower ends, until nothing
    changes. The number of rounds grows with the logarithm of the longest
    chain. Each round's links are written to the checkpoint folder, so a node
    with very many links can be split between tasks in the joins.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col("high") > F.col("low")))
                   .distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        jumped = stored(_below(links, "low").select("high", F.coalesce("floor", "low").alias("low"))
                        .distinct(), "links")
        hung = _below(jumped, "high")
        links = stored(hung.select("high", F.col("floor").alias("low"))
                       .union(hung.where("low > floor").select("low", "floor"))
                       .distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _below(links: DataFrame, end: str) -> DataFrame:
    """Add ``floor``: the lowest neighbour below the node at ``end``, or null."""
    floors = stored(links.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("floor")), "floors")
    return links.join(floors, links[end] == floors["of"], "left").drop("of")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
