"""Benchmark items that leaked into documents, found by edit distance in words.

The edit distance is turned into a Hamming distance: a random walk reads a text and at each step stays on a
word or moves on, as a random function of the step and the word says. Walks over two similar texts read the
same word at most steps. Items and document windows whose walks agree in a few sampled steps are compared
exactly. This is repeated with other walks and steps until the wanted recall is reached. Walks drift apart as
edits add up, so long items are searched in parts: one part at least has no more than its share of the edits.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.llm.wordhash import mix, word_hashes

WALKS = 64
SAMPLED_STEPS = 3
GRAM = 3
BLOCK_WORDS = 500_000
#: Longer items are cut into equal parts of about PART_WORDS.
WHOLE_WORDS, PART_WORDS = 60, 40
_WINDOWS = 4096
_GRAM_BITS = 22


def edits_allowed(n_words: int, similarity: float) -> int:
    """Word edits up to which a text still has the similarity to an item of n_words."""
    return int((1 - similarity) * n_words + 1e-9)


def least_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between an item and any part of a text, and where the first such part ends."""
    row, steps = np.zeros(len(text) + 1, dtype=np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Finds windows that are similar to one of a bounded number of items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], similarity: float):
        self.similarity = similarity
        self.items = items
        self.vocabulary = np.unique(np.concatenate([words for _, words in items]))
        self.sizes = np.array([len(words) for _, words in items])
        #: What is searched for: the item, and where its part begins and ends.
        cuts = [np.linspace(0, n, 1 if n <= WHOLE_WORDS else -(-n // PART_WORDS), endpoint=False).astype(int).tolist() + [n] for n in self.sizes.tolist()]
        self.parts = np.array([(i, a, b) for i, own in enumerate(cuts) for a, b in itertools.pairwise(own)])

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Small numbers for the words of the items, and 0 for all others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    @functools.cached_property
    def coded(self) -> list[np.ndarray]:
        return [self.codes(words) for _, words in self.items]

    @staticmethod
    def _grams(codes: np.ndarray) -> np.ndarray:
        n = max(0, len(codes) - GRAM + 1)
        gram = np.zeros(n, dtype=np.uint64)
        for k in range(GRAM):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n].astype(np.uint64)
        return (mix(gram) >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)

    @functools.cached_property
    def known_grams(self) -> np.ndarray:
        known = np.zeros(1 << _GRAM_BITS, dtype=bool)
        for codes in self.coded:
            known[self._grams(codes)] = True
        return known

    @functools.cached_property
    def moves(self) -> np.ndarray:
        """For each step and word, one bit for each walk: whether it moves on."""
        steps = int(1.5 * (self.parts[:, 2] - self.parts[:, 1]).max())
        words = np.arange(len(self.vocabulary) + 1, dtype=np.uint64)
        return mix(mix(np.arange(1, steps + 1, dtype=np.uint64))[:, None] + words)

    @functools.cached_property
    def classes(self) -> list[tuple[int, int, int, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Parts of similar size: words in a window, known word runs it must have, steps, sampled walks, keys, parts."""
        part_sizes = self.parts[:, 2] - self.parts[:, 1]
        coded = [self.coded[item][a:b] for item, a, b in self.parts.tolist()]
        found, low, random = [], int(part_sizes.min()), np.random.Generator(np.random.PCG64(11))
        while low <= part_sizes.max():
            high = int(low * 1.25) + 1
            own = np.flatnonzero((part_sizes >= low) & (part_sizes < high))
            if len(own):
                sizes = part_sizes[own].tolist()
                edits = [edits_allowed(n, self.similarity) for n in sizes]
                # Each edit breaks at most GRAM of a part's runs of GRAM words; the others are in the window.
                least = max(0, min(n - GRAM + 1 - GRAM * k for n, k in zip(sizes, edits, strict=True)))
                steps = max(1, int(1.5 * low))
                sampled = [[] for _ in range(steps)]
                for walk in range(WALKS):
                    for step in random.choice(steps, min(SAMPLED_STEPS, steps), replace=False):
                        sampled[step].append(walk)
                sampled = [np.array(s, dtype=np.int64) for s in sampled]
                text = np.concatenate([np.append(coded[i], np.zeros(steps, dtype=np.int64)) for i in own])
                starts = np.cumsum([0, *(len(coded[i]) + steps for i in own)])[:-1]
                keys = self._keys(text, starts, sampled).ravel()
                order = np.argsort(keys)
                found.append((max(n + k for n, k in zip(sizes, edits, strict=True)), least, steps, sampled, keys[order], np.repeat(own, WALKS)[order]))
            low = high
        return found

    def _keys(self, text: np.ndarray, starts: np.ndarray, sampled: list[np.ndarray]) -> np.ndarray:
        """For each start and walk, a hash of the words read at the walk's sampled steps."""
        walks = np.arange(WALKS, dtype=np.uint64)
        keys = np.tile(mix(walks), (len(starts), 1))
        at = np.repeat(starts[:, None], WALKS, axis=1)
        for step, some in enumerate(sampled):
            words = text[at]
            if len(some):
                keys[:, some] = mix(keys[:, some] + words[:, some].astype(np.uint64))
            at += (self.moves[step][words] >> walks & np.uint64(1)).astype(np.int64)
        return keys

    def candidates(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of windows in coded words, and the parts whose walks agree with theirs."""
        known = np.concatenate([[0], np.cumsum(self.known_grams[self._grams(text)])])
        n = len(known) - 1
        for window, least, steps, sampled, keys, parts in self.classes:
            ends = np.minimum(np.arange(n) + window - GRAM + 1, n)
            starts = np.flatnonzero(known[ends] - known[:-1] >= least)
            padded = np.append(text, np.zeros(steps + 1, dtype=np.int64))
            for i in range(0, len(starts), _WINDOWS):
                some = starts[i : i + _WINDOWS]
                own = self._keys(padded, some, sampled).ravel()
                first = np.searchsorted(keys, own)
                hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == own)
                counts = np.searchsorted(keys, own[hits], side="right") - first[hits]
                places = np.repeat(first[hits], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                yield some[np.repeat(hits, counts) // WALKS], parts[places]

    def leaks(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Document number, item id, word past the leak, edits and item words, for each leak in hashed documents."""
        text = self.codes(hashes)
        found = [np.unique(np.stack([parts, starts]), axis=1) for starts, parts in self.candidates(text)]
        parts, starts = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        docs = np.searchsorted(bounds, starts, side="right") - 1
        # From here on, a window begins where the whole item would.
        item, before, _ = self.parts[parts].T
        pairs, own = np.unique(np.stack([item, np.maximum(starts - before, bounds[docs])]), axis=1, return_index=True)
        docs = docs[own]
        # Windows of one document and item that overlap are compared with the item together.
        new = np.ones(pairs.shape[1] + 1, dtype=bool)
        new[1:-1] = (np.diff(pairs[0]) != 0) | (np.diff(docs) != 0) | (np.diff(pairs[1]) > self.sizes[pairs[0, 1:]])
        for a, b in itertools.pairwise(np.flatnonzero(new)):
            item, doc, size = pairs[0, a], docs[a], int(self.sizes[pairs[0, a]])
            allowed = edits_allowed(size, self.similarity)
            begin = max(bounds[doc], pairs[1, a] - allowed)
            end = min(bounds[doc + 1], pairs[1, b - 1] + size + allowed)
            edits, past = least_edits(self.coded[item], text[begin:end])
            if edits <= allowed:
                yield int(doc), self.items[item][0], int(begin + past - bounds[doc]), edits, size


def _item_blocks(benchmark: DataFrame, min_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with enough words, hashed, in blocks of a bounded number of words."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        words, _ = word_hashes([row["text"]])
        if len(words) >= min_words:
            block.append((row["item_id"], words))
            held += len(words)
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """Leaks of benchmark items in documents: `doc_id, item_id, past_word, edits, item_words`.

    An item (`item_id, text`) has leaked into a document if some part of the document is at most
    `(1 - similarity) * item_words` inserted, deleted or replaced words away from it. past_word counts the
    document's words up to the end of the part. Words are separated by white space, and A-Z count as a-z.
    Items that are null or have fewer than `min_words` words are never found, nor is anything in a null or
    empty text. An item that leaks into several places of a document gives a row for each; repeated items and
    documents give a row each. All items are compared with all documents, a block of items at a time.
    """
    schema = "doc_id long, item_id long, past_word long, edits int, item_words int"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark, min_words):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, similarity))

        def leaks(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                leaked = list(shared.value.leaks(*word_hashes(batch.column("text").to_pylist())))
                if leaked:
                    doc, item, past, edits, size = zip(*leaked, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(doc)), pa.array(item, pa.int64()), pa.array(past, pa.int64()), pa.array(edits, pa.int32()), pa.array(size, pa.int32())],
                        ["doc_id", "item_id", "past_word", "edits", "item_words"],
                    )

        found = found.union(rows.mapInArrow(leaks, schema))
    return found
