"""Tokenised corpora in binary files, and their readers.

`write_token_files` encodes documents and writes their ids by doc_id or in reading order, packed in patched
frame-of-reference blocks (see `packed_ids`). The files are Parquet tables with one row per packed chunk,
so Spark commits them task by task and they can lie in any store that Spark reaches. A document never
spans two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.llm.packed_ids import pack, unpack
from adpulse.llm.tokenizer import text_encoder

CHUNK_TOKENS = 1 << 19
CHUNKS = "shard int, shard_start long, n_tokens long, doc_ids array<long>, lengths array<long>, packed binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, chunk_tokens: int = CHUNK_TOKENS, by_id: bool = True) -> None:
    """Encodes `doc_id, text` of every document and writes the ids to `path` in ascending doc_id order.

    Without `by_id`, documents stay in the order in which Spark reads them, one stretch of rows after another,
    for a table that was written in the order in which it is to be read.

    `end_id` closes every document. A null text counts as empty and gives `end_id` alone. Documents without
    an id come first; repeated rows are all kept, side by side. Other columns are ignored. An empty table
    gives a table without chunks.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            lengths = [len(x) for x in ids]
            row = {"shard": shard, "shard_start": written, "n_tokens": held, "doc_ids": doc_ids, "lengths": lengths, "packed": pack(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in text_slices(batches):
            encoded = encoder.ids([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                own = np.append(own, np.uint32(end_id))
                if held and held + len(own) > chunk_tokens:
                    yield chunk()
                    written += held
                    doc_ids, ids, held = [], [], 0
                doc_ids.append(doc_id)
                ids.append(own)
                held += len(own)
        if held:
            yield chunk()

    schema = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(chunks, CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a table of token files: `doc_id, start, n_tokens, ids`.

    `start` counts the ids of all documents before it; `ids` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(CHUNKS).parquet(path)
    # One row per written shard, so these totals are small enough for one task and a broadcast.
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(starts), "shard").select((F.col("before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "packed")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, packed = (c[i] for c in batch.columns)
                data, lengths = unpack(packed.as_py()).tobytes(), np.array(lengths.as_py())
                ends = np.cumsum(lengths)
                ids = [data[4 * a : 4 * b] for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
