"""Per-hour placement digest: every collector line's placement joined into one text.

The digest of a (date, hour) pair lists every item, repeats kept, in ascending code-point
order, joined by ``", "``, with every ``[`` and ``]`` removed afterwards. A pair can hold a
large share of all lines, so the text is assembled in pieces rather than by collecting the
pair's items into one task:

1. identical items are counted (map-side partial aggregation);
2. the distinct (pair, item) rows are range-partitioned on (pair, item), so a large pair
   is cut into ordered chunks spread over many tasks;
3. each chunk joins its own items; only the chunk texts, one per task that held the pair,
   meet in the final concatenation, ordered by chunk number.

Spark string ordering is byte order of UTF-8, which equals code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.parse import pipe_parts

# Zero-based line positions of the digest: the date, the hour and the five placement fields.
DIGEST_DATE, DIGEST_HOUR = 1, 2
DIGEST_ITEM_POSITIONS = (4, 6, 7, 5, 9)  # media_id, video_resource_id, video_name, scene_id, style_id


def digest_items(lines: DataFrame, min_fields: int = 10, value: str = "value") -> DataFrame:
    """(log_data, log_time, item) per line with at least ``min_fields`` fields."""
    parts = lines.select(pipe_parts(value).alias("_p")).where(F.size("_p") >= min_fields)
    item = F.concat_ws("|", *[F.get(F.col("_p"), i) for i in DIGEST_ITEM_POSITIONS])
    return parts.select(F.get(F.col("_p"), DIGEST_DATE).alias("log_data"),
                        F.get(F.col("_p"), DIGEST_HOUR).alias("log_time"),
                        item.alias("item"))


def ordered_concat(items: DataFrame, keys, item: str = "item", sep: str = ", ",
                   limit: int | None = None, chunks: int | None = None,
                   out: str = "text") -> DataFrame:
    """Per group of ``keys``, all ``item`` values (repeats kept) sorted and joined.

    With ``limit``, only the first ``limit`` items in sorted order are joined.
    ``chunks`` is the number of range partitions (default: the shuffle partition count).
    """
    keys = list(keys)
    spark = items.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = items.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counted.repartitionByRange(n, *keys, item).withColumn("_chunk", F.spark_partition_id())
    pieces = ranged.groupBy(*keys, "_chunk").agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("v"), F.col("_n").alias("n")))).alias("_items"),
        F.sum("_n").alias("_count"))
    if limit is not None:
        # Each distinct item counts at least once, so a chunk needs no more than its first ones.
        pieces = pieces.withColumn("_items", F.slice("_items", 1, limit))
        before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0)))
        pieces = pieces.where(F.col("_before") < limit)
        room = F.lit(limit) - F.col("_before")
        repeated = F.transform("_items", lambda x: F.array_repeat(x["v"], F.least(x["n"], room).cast("int")))
        texts = F.slice(F.flatten(repeated), F.lit(1), room.cast("int"))
    else:
        texts = F.flatten(F.transform("_items", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    pieces = pieces.select(*keys, "_chunk", F.array_join(texts, sep).alias("_text"))
    joined = pieces.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_pieces"))
    return joined.select(*keys, F.array_join(F.transform("_pieces", lambda x: x["_text"]), sep).alias(out))


def placement_digest(lines: DataFrame, limit: int | None = None, min_fields: int = 10) -> DataFrame:
    """(log_data, log_time, log_info): the sorted placement items of each date and hour."""
    items = digest_items(lines, min_fields)
    joined = ordered_concat(items, ["log_data", "log_time"], limit=limit, out="log_info")
    return joined.select("log_data", "log_time", F.translate("log_info", "[]", "").alias("log_info"))
