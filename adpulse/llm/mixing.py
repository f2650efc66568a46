"""Mixing of sources to target weights by temperature.

The natural share of each source is raised to an exponent between 0 (all sources equal) and 1 (as they
are) and made to add up to 1 again. The exponent is found by bisection, so that the weights meet a target
entropy, or no source is repeated more often than a limit. A source then gives its documents in epochs,
each a new permutation of its blocks, until its part of the budget is full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.workspace import written


BLOCKS = 1024
MAX_SOURCES = 100_000


def tempered(shares: Sequence[float], exponent: float) -> list[float]:
    """The shares raised to an exponent, as weights that add up to 1."""
    powers = [s**exponent if s > 0 else 0.0 for s in shares]
    return [p / math.fsum(powers) for p in powers]


def entropy(weights: Sequence[float]) -> float:
    """The entropy of weights, in nats."""
    return -math.fsum(w * math.log(w) for w in weights if w > 0)


def most_epochs(shares: Sequence[float], exponent: float) -> float:
    """How often the most repeated source is read while the least repeated one is read once."""
    epochs = [w / s for w, s in zip(tempered(shares, exponent), shares, strict=True) if s > 0]
    return max(epochs) / min(epochs)


def lowest_exponent(holds: Callable[[float], bool]) -> float:
    """The lowest exponent in 0..1 for which a condition holds that holds from some point on; else 1."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def word_count(text: Column) -> Column:
    """Words of a text, as a rough measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    size: Column,
    max_epochs: float | None = None,
    target_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """`docs` mixed by `source`, with `epoch, place, weight` added: one row for each time a document is read.

    `size` gives the tokens of a document. Give one of `max_epochs`, the most times that any source is read,
    and `target_entropy` of the weights in nats; the least repetition that meets it is not changed further:
    with `max_epochs` the weights are as even as the limit allows, with `target_entropy` as natural as the
    target allows. `budget` is the number of tokens to read; by default it is the least that reads every
    document at least once. A last epoch that is not full takes whole blocks, 1/1024 of the source each.
    Reading the rows in the order of `epoch, place` mixes the blocks of all sources; see `in_reading_order`.

    Documents without a source form one source. Those without tokens, and with no budget to fill, are read
    once. Repeated rows are mixed as they are. An empty table stays empty. Columns of `docs` that are called
    `epoch`, `place` or `weight` are replaced.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")
    source, block = F.xxhash64("source"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    sized = docs.select(source.alias("source_key"), block.alias("block"), size.alias("size"))
    blocks = written(sized.groupBy("source_key", "block").agg(F.sum("size").alias("size")), "blocks")
    totals = blocks.groupBy("source_key").agg(F.sum("size").alias("size")).orderBy("source_key").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    corpus = sum(r["size"] for r in totals)
    shares = [r["size"] / max(1, corpus) for r in totals]
    if max_epochs is not None:
        exponent = lowest_exponent(lambda x: most_epochs(shares, x) <= max_epochs) if corpus else 1.0
    else:
        exponent = 1 - lowest_exponent(lambda x: entropy(tempered(shares, 1 - x)) >= target_entropy) if corpus else 1.0
    weights = tempered(shares, exponent) if corpus else shares
    budget = max((r["size"] / w for r, w in zip(totals, weights, strict=True) if w), default=0) if budget is None else budget
    plan = []
    for row, weight in zip(totals, weights, strict=True):
        epochs = weight * budget / row["size"] if row["size"] else 1.0
        full = math.floor(epochs + 1e-9)
        plan.append((row["source_key"], weight, full, max(0.0, epochs - full) * row["size"]))
    # One row for each source, whose number is limited above.
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "source_key long, weight double, full_epochs long, rest double"))

    def place(epoch: Column) -> Column:
        """Where a block stands in the permutation of an epoch: an odd factor permutes 0..1023."""
        random = F.xxhash64("source_key", epoch.cast("long"), F.lit(seed))
        odd = F.pmod(random, F.lit(BLOCKS // 2)) * 2 + 1
        return F.pmod(F.col("block") * odd + F.pmod(F.shiftright(random, 20), F.lit(BLOCKS)), F.lit(BLOCKS))

    last = blocks.join(plan, "source_key").withColumn("place", place(F.col("full_epochs")))
    before = F.sum("size").over(Window.partitionBy("source_key").orderBy("place")) - F.col("size") / 2
    cuts = last.withColumn("before", before).where("before < rest").groupBy("source_key").agg(F.max("place").alias("cut"))
    plan = F.broadcast(plan.join(cuts, "source_key", "left"))
    names = [n for n in docs.columns if n.lower() not in ("epoch", "place", "weight")]
    planned = docs.select(F.struct("*").alias("doc"), source.alias("source_key"), block.alias("block")).join(plan, "source_key")
    epochs = F.col("full_epochs") + F.when(place(F.col("full_epochs")) <= F.col("cut"), 1).otherwise(0)
    read = planned.withColumn("epochs", epochs).where("epochs > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs") - 1)))
    return read.select(*(F.col("doc").getField(n).alias(n) for n in names), "epoch", place(F.col("epoch")).alias("place"), "weight")


def in_reading_order(mixed: DataFrame) -> DataFrame:
    """The rows of `mix_sources` sorted by `epoch, place`, so that a table written from them is read in that order."""
    order = ["epoch", "place", F.xxhash64("doc_id")]  # the documents of a block are many, so they are dealt as well
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
