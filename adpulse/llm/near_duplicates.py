"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full shingle sets decide.

1. Each document gives its set of word shingles, MinHash samples of the set, and an odd sketch: a bitmap
   with the parity of the samples that fall on each bit. Two sketches differ in the more bits the less
   similar the sets are.
2. Documents with equal sets form one class, of which only the first goes on.
3. Classes that agree in a band of samples share a bucket. Sketches that are close enough tie the classes
   of a bucket into candidate groups. The ties of a bucket form a forest, never all its pairs.
4. Within each candidate group the full sets are compared. Large groups are cut into blocks, and what is
   not yet linked to the main part of its group is compared with every block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import key_runs, text_slices
from adpulse.llm.components import dense_components
from adpulse.llm.wordhash import mix, shingle_sets
from adpulse.operators.components import connected_components
from adpulse.workspace import written

BANDS = 24
BAND_ROWS = 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
SKETCH_MARGIN = 0.22  # at 80 and 85 % similarity, sketches then lose less than a tenth of what the bands do
BUCKET_DOCS = 2048
BLOCK_DOCS = 4096
BLOCK_SHINGLES = 4_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_XOR = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SAMPLE_NO = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a non-empty set of shingle hashes."""
    out = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 1 << 14):
        np.minimum(out, ((high[i : i + (1 << 14), None] ^ _XOR) * _FACTOR).min(axis=0), out=out)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples, one row of bytes for each row of samples."""
    bits = mix(samples.astype(np.uint64) + _SAMPLE_NO) % np.uint64(SKETCH_BITS)
    places = bits.astype(np.int64) + SKETCH_BITS * np.arange(len(samples))[:, None]
    counts = np.bincount(places.ravel(), minlength=SKETCH_BITS * len(samples))
    return np.packbits((counts & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def similar_sketches(sketches: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sketches may belong to sets of at least this similarity."""
    signs = 1 - 2 * np.unpackbits(sketches, axis=1).astype(np.float32)
    differing = (SKETCH_BITS - signs @ signs.T) / 2
    expected = 2 * SAMPLES * (1 - max(0.0, similarity - SKETCH_MARGIN))
    return differing <= SKETCH_BITS / 2 * (1 - np.exp(-2 * expected / SKETCH_BITS))


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets of distinct values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    sizes = np.diff(np.append(starts, len(values)))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if len(starts):
        # Values that lie in the same sets count together, as one column with a weight.
        codes = np.concatenate([[0], np.cumsum(mix(np.arange(1, len(sets) + 1, dtype=np.uint64))[owner], dtype=np.uint64)])
        _, kinds, weights = np.unique(codes[starts + sizes] - codes[starts], return_index=True, return_counts=True)
        step = max(1, (1 << 24) // len(sets))
        for i in range(0, len(kinds), step):
            some = kinds[i : i + step]
            member = np.zeros((len(sets), len(some)), dtype=np.float32)
            for k, (a, n) in enumerate(zip(starts[some], sizes[some], strict=True)):
                member[owner[a : a + n], k] = 1
            out += (member * weights[i : i + step].astype(np.float32)) @ member.T
    return out


def document_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: `doc_id, n_shingles, set_key, bands, sketch`; the last three are null for an empty set."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            samples = np.array([minhash(s) if len(s) else np.zeros(SAMPLES, np.uint32) for s in sets])
            rows = samples.reshape(-1, BANDS, BAND_ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(3) + rows[:, :, k])
            empty = [k is None for k in keys]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array([None if e else b for e, b in zip(empty, bands.view(np.int64), strict=True)], pa.list_(pa.int64())),
                    pa.array([None if e else s.tobytes() for e, s in zip(empty, odd_sketches(samples), strict=True)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def _candidate_ties(classes: DataFrame, similarity: float) -> DataFrame:
    """Ties `a, b` between classes that share a bucket and may be similar enough."""
    entries = classes.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    found = written(entries.join(buckets, "bucket"), "buckets")
    # Buckets too large for one task tie all their classes to the first, without a look at the sketches:
    # candidate groups may be too large, never too small.
    large = found.where(F.col("n") > BUCKET_DOCS).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    small = found.where(F.col("n") <= BUCKET_DOCS).join(classes.select("doc_id", "sketch"), "doc_id")

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "bucket"):
            ids = run.column("doc_id").to_numpy()
            sketches = np.frombuffer(b"".join(run.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            roots = dense_components(similar_sketches(sketches, similarity))
            own = roots != np.arange(len(ids))
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[roots[own]])], ["a", "b"])

    sorted_rows = small.select("bucket", "doc_id", "sketch").repartition("bucket").sortWithinPartitions("bucket")
    return sorted_rows.mapInArrow(ties, "a long, b long").union(large).distinct()


def _compare(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links `a, b, n_links` within each value of `block` of `block, doc_id, text`, from the full sets.

    Every document is linked with the first of its part of the block; n_links counts all its links there.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "block"):
            ids, sets = run.column("doc_id").to_numpy(), []
            for part in text_slices([run]):
                sets += shingle_sets(part.column("text").to_pylist(), width)
            shared, sizes = shared_sizes(sets), np.array([len(s) for s in sets])
            links = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
            np.fill_diagonal(links, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[dense_components(links)]), pa.array(links.sum(axis=1))], ["a", "b", "n_links"])

    return members.select("block", "doc_id", "text").repartition("block").sortWithinPartitions("block").mapInArrow(linked, "a long, b long, n_links long")


def _verified_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, width: int, percent: int, block_docs: int) -> DataFrame:
    """Links `a, b` that connect what is similar within the candidate groups `id, component_id`."""
    groups = groups.withColumnsRenamed({"id": "doc_id", "component_id": "group"})
    sized = groups.join(classes.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    placed = groups.join(sized.groupBy("group").agg(blocks), "group").withColumn("place", F.pmod(F.xxhash64("doc_id"), "blocks"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id")
    members = written(texts.withColumn("block", F.xxhash64("group", "place")), "candidates")
    first = written(_compare(members, width, percent), "links")
    cut = members.where("blocks > 1")
    if cut.isEmpty():
        return first.select("a", "b")
    # Groups of several blocks: the best linked document of each block meets all blocks, then whatever is
    # still outside the main part of its group does.
    hubs = cut.join(first, cut["doc_id"] == first["a"]).groupBy("group", "place").agg(F.max_by("doc_id", "n_links").alias("doc_id"))
    links = first.select("a", "b").union(_meet_blocks(cut, hubs.select("doc_id"), width, percent, block_docs))
    parts = connected_components(links)
    parts = written(cut.select("doc_id", "group").join(parts, cut["doc_id"] == parts["id"]).select("doc_id", "group", "component_id"), "parts")
    main = parts.groupBy("group", "component_id").count().groupBy("group").agg(F.max_by("component_id", "count").alias("main"))
    outside = parts.join(main, "group").where("component_id <> main").select("doc_id")
    return links.union(_meet_blocks(cut, outside, width, percent, block_docs))


def _meet_blocks(members: DataFrame, chosen: DataFrame, width: int, percent: int, block_docs: int) -> DataFrame:
    """Links between the chosen documents and all blocks of their groups, a bounded number at a time."""
    chosen = members.join(chosen, "doc_id").select("doc_id", "text", "group", "blocks")
    counts = chosen.groupBy("group").agg(F.ceil(F.count("*") / block_docs).alias("lots"))
    chosen = chosen.join(counts, "group").withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit(1)), "lots"))
    guests = chosen.withColumn("place", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    hosts = members.join(counts, "group").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
    together = [x.select(F.xxhash64("group", "place", "lot").alias("block"), "doc_id", "text") for x in (guests, hosts)]
    return written(_compare(together[0].union(together[1]), width, percent), "links").select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Per document: `doc_id, n_shingles, component_id, kept`.

    Documents are linked if `100 * shared >= percent * united` holds for their sets of `width`-word
    shingles. component_id is the smallest doc_id that links lead to, the document's own included, and
    `kept` marks the documents that have it. A text with fewer words than `width` has its whole word sequence
    as its one shingle; a text that is null or has no words has none and is linked with nothing. Other
    columns are ignored. doc_id has to be unique; documents without one are left out.
    """
    sketches = written(document_sketches(docs.where("doc_id IS NOT NULL"), width), "sketches")
    firsts = sketches.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    classes = sketches.join(firsts, F.col("doc_id") == F.col("first"), "left_semi")
    groups = written(connected_components(_candidate_ties(classes, percent / 100)), "groups")
    links = _verified_links(docs, classes, groups, width, percent, block_docs)
    linked = connected_components(links).withColumnRenamed("id", "first")
    roots = firsts.join(linked, "first", "left").select("set_key", F.coalesce("component_id", "first").alias("root"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
