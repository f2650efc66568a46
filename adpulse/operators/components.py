"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import written


def connected_components(links: DataFrame) -> DataFrame:
    """`id, component_id` for every id in the links `a, b`; component_id is the smallest id reachable.

    Alternates two steps until nothing changes: every id hangs its larger neighbours, then its smaller ones,
    on the smallest id it knows. Each step keeps at most as many links as there were, and the number of
    steps grows with the logarithm of the largest distance. A row with a null end is no link; a link from an
    id to itself makes it a component of its own.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = links.select("a").where("a = b").distinct()
    links, before = written(links.where("a > b").distinct(), "links"), None
    while (state := _state(links)) != before:
        before = state
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.greatest("b", "least").alias("a"), F.col("least").alias("b"))
        links = written(smaller.union(least.select("a", "least")).where("a > b").distinct(), "links")
    ids = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = links.select("b").union(alone.select("a")).distinct()
    roots = roots.join(links, roots["b"] == links["a"], "left_anti")
    return ids.union(roots.select("b", "b"))


def _state(links: DataFrame) -> tuple[int, ...]:
    """Counts and sums that differ between two different sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(mixed), F.lit(0)), F.coalesce(F.sum(mixed % (1 << 30)), F.lit(0))).first())
