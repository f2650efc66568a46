"""Removal of text that occurs more than once in a corpus, down to the byte.

A string of `length` bytes is repeated if it starts anywhere else. To bring equal strings together without
moving every one of them, each string is filed under its anchor: the part of half its length with the least
hash. Equal strings have equal anchors in the same place, and neighbouring strings share theirs, so a run of
strings with one anchor moves as one row.

Runs that are equal as a whole are repeated. Where runs of one anchor differ, at the ends of what is
repeated, a suffix array over them shows which of their strings are equal.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.arrow import key_runs, text_slices
from adpulse.llm.suffix_array import suffix_array
from adpulse.llm.wordhash import BASE, BASE_INVERSE, BYTE_CODES, mix, powers
from adpulse.workspace import written

LENGTH = 200
GROUP_RUNS = 500  # runs in one suffix array at most; strings of larger groups are counted one by one


class HashedText:
    """Hashes of all parts of a byte string."""

    def __init__(self, raw: bytes):
        values = np.frombuffer(raw, dtype=np.uint8)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[values] * powers(BASE, len(values)), out=self.sums[1:])
        self.shifts = powers(BASE_INVERSE, len(values) + 1)

    def parts(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.shifts[begins] + (ends - begins).astype(np.uint64))


def _least_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring keys."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :])


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first start, number of starts, anchor's place, its hash, the run's hash."""
    anchor = length // 2
    raw, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
    if len(raw) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashed = HashedText(raw)
    places = np.arange(len(raw) - anchor + 1)
    hashes = hashed.parts(places, places + anchor)
    # The place in the lower half lets the first of equal hashes win.
    least = _least_in_window((hashes >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), length - anchor + 1)
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchors) + 1, dtype=np.int64)
    fits = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    new = np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(anchors[starts]) != 0)])
    texts_of = np.searchsorted(bounds, starts, side="right") - 1
    new[1:] |= np.diff(texts_of) != 0
    first = np.flatnonzero(new)
    begins, counts = starts[first], np.diff(np.append(first, len(starts)))
    own, at = texts_of[first], anchors[starts[first]]
    return own, begins - bounds[own], counts, at - begins, hashes[at].view(np.int64), hashed.parts(begins, begins + counts - 1 + length).view(np.int64)


def equal_strings(runs: list[tuple[bytes, int]], length: int) -> list[list[int]]:
    """For runs of one anchor (bytes, anchor's place): which of their strings also start elsewhere in the runs."""
    anchor = length // 2
    symbols: list[int] = []
    owner: dict[int, tuple[int, int]] = {}
    size = length - anchor + 1  # of a string whose anchor is one symbol
    for i, (text, place) in enumerate(runs):
        for k in range(len(text) - length + 1):
            owner[len(symbols) + k] = i, k
        symbols += [*text[:place], 256, *text[place + anchor :], -1 - i]
    found: list[set[int]] = [set() for _ in runs]
    order = [x for x in suffix_array(symbols) if x in owner]
    for x, y in itertools.pairwise(order):
        if symbols[x : x + size] == symbols[y : y + size]:
            for i, k in (owner[x], owner[y]):
                found[i].add(k)
    return [sorted(f) for f in found]


_RUN = "doc_id long, begin int, starts int, place int, anchor long, content long"


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            own, *columns = anchored_runs(texts, length)
            kinds = pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "begin", "starts", "place", "anchor", "content"],
            )

    return docs.mapInArrow(runs, _RUN)


def _cut_runs(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of runs; those of large groups are cut into their strings, and these into hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                raw = text.encode("utf-8", "surrogatepass")
                hashed = HashedText(raw) if any(r["large"] for r in runs) else None
                for r in runs:
                    if r["large"]:
                        at = np.arange(r["begin"], r["begin"] + r["starts"])
                        rows += [(h, doc_id, b, 0, None) for h, b in zip(hashed.parts(at, at + length).view(np.int64).tolist(), at.tolist(), strict=True)]
                    else:
                        rows.append((r["anchor"], doc_id, r["begin"], r["place"], raw[r["begin"] : r["begin"] + r["starts"] - 1 + length]))
            if rows:
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["key", "doc_id", "begin", "place", "piece"])

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "begin", "starts", "place", "large")).alias("runs"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "runs").mapInArrow(cut, "key long, doc_id long, begin int, place int, piece binary")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """`doc_id, begin, past`: spans that cover all bytes of repeated strings; they may overlap."""
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    counted = _runs(docs, length).repartition("anchor").withColumn("n", F.count("*").over(same_anchor)).where("n > 1")
    counted = counted.withColumn("equal", F.count("*").over(same_run)).withColumn("first", F.min(F.struct("doc_id", "begin")).over(same_run))
    # One of each kind of run stands for all in the comparison of runs that differ.
    one = F.struct("doc_id", "begin") == F.col("first")
    kinds, single = F.count(F.when(one, 1)).over(same_anchor), F.count(F.when(F.col("equal") == 1, 1)).over(same_anchor)
    counted = counted.withColumn("one", one).withColumn("kinds", kinds).withColumn("single", single)
    found = written(counted.drop("first", "n"), "runs")
    past = (F.col("begin") + F.col("starts") - 1 + length).alias("past")
    whole = found.where("equal > 1").select("doc_id", "begin", past)

    wanted = found.where("one AND kinds > 1 AND single > 0").withColumn("large", F.col("kinds") > GROUP_RUNS)
    pieces = written(_cut_runs(docs, wanted, length), "pieces")
    strings = pieces.where("piece IS NULL").select("key", "doc_id", "begin")
    often = strings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    counted_strings = strings.join(often, "key").select("doc_id", "begin", (F.col("begin") + length).alias("past"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "key"):
            doc_ids, begins, places, texts = (run.column(c).to_pylist() for c in ("doc_id", "begin", "place", "piece"))
            rows = []
            for doc_id, begin, equal in zip(doc_ids, begins, equal_strings(list(zip(texts, places, strict=True)), length), strict=True):
                rows += [(doc_id, begin + k, begin + k + length) for k in equal]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "begin", "past"])

    differing = pieces.where("piece IS NOT NULL").repartition("key").sortWithinPartitions("key")
    return whole.union(counted_strings).union(differing.mapInArrow(compared, "doc_id long, begin int, past int"))


def drop_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: `doc_id, kept, n_bytes, n_removed, n_spans`.

    Texts are taken as UTF-8. Each byte is removed that is covered by a string of `length` bytes that also
    starts anywhere else, in the same document or another; overlapping places count, and strings are judged
    on the input. All occurrences go, the first one too. `kept` has the other bytes and can end in the middle
    of a character; n_spans counts the maximal runs of removed bytes. A null text counts as empty. Other
    columns are ignored. doc_id has to be unique; documents without one are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "past")).alias("spans"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, at, runs = [], 0, 0
                for begin, past in sorted((s["begin"], s["past"]) for s in spans or ()):
                    runs += begin > at or not runs
                    kept.append(raw[at:begin])
                    at = max(at, past)
                kept = b"".join([*kept, raw[at:]])
                rows.append((kept, len(raw), len(raw) - len(kept), runs))
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cleaned, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
