"""The best documents for each of a set of texts, by weighted common terms.

Documents are indexed in segments, each with one list of documents for every term. A sparse table over the
lists gives the greatest impact of a term in any interval of documents at once. The sum over a text's terms bounds
the score of every document in the interval. The search opens the intervals with the highest bounds first,
splits them at the document of greatest impact, scores that document, and ends when no bound reaches the best
scores found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.llm.wordhash import LOWER, find_words
from adpulse.workspace import written

#: ASCII characters other than letters and digits separate terms.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Size of the filter of wanted terms that every task gets, in 64-bit words.
FILTER_WORDS = 1 << 16
#: A segment ends with the document that takes it to so many occurrences of wanted terms.
SEGMENT_TERMS = 1 << 20
#: Terms of texts that are searched in one go; more texts take several passes over the index.
BLOCK_TERMS = 1 << 18
#: Terms of texts times documents of a segment that are searched at once, which bounds the open intervals.
SEARCHED = 1 << 24
#: Stands for a missing doc_id within the index, so that it comes first among equal scores as null does.
NO_ID = -(1 << 63)

SEGMENT = (
    "n_docs bigint, n_terms bigint, docs array<bigint>, sizes array<bigint>, terms array<bigint>, lists array<int>, places array<int>, times array<int>"
)


def _text_terms(texts: DataFrame) -> DataFrame:
    """`item, term, times` for the distinct terms of every row of `item, text`."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text").to_pylist(), SEPARATORS, LOWER)
            item = batch.column("item").to_numpy()[np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))]
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(words.hashes.view(np.int64))], ["item", "term"])

    return texts.mapInArrow(counted, "item bigint, term bigint").groupBy("item", "term").agg(F.count("*").alias("times"))


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for every wanted term at a place that its hash gives; it has the same size for any number of terms."""
    slot, bit = F.col("term").bitwiseAND(64 * FILTER_WORDS - 1), F.col("term").bitwiseAND(63).cast("int")
    bits = terms.groupBy(F.shiftright(slot, 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits"))
    found = bits.toPandas()
    wanted = np.zeros(FILTER_WORDS, dtype=np.int64)
    wanted[found["slot"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return wanted.view(np.uint64)


def _segment(ids: list[np.ndarray], sizes: list[np.ndarray], terms: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    """One row of SEGMENT from the documents' ids, numbers of terms, wanted terms in order and numbers of these."""
    doc_ids, doc_sizes, occurrences, wanted = map(np.concatenate, (ids, sizes, terms, counts))
    used = wanted > 0
    place = np.repeat(np.arange(used.sum(), dtype=np.int32), wanted[used])
    occurrences = occurrences.view(np.int64)
    order = np.argsort(occurrences, kind="stable")
    term, place = occurrences[order], place[order]
    new_term = np.append(True, term[1:] != term[:-1])[: len(term)]
    first = np.flatnonzero(new_term | np.append(True, place[1:] != place[:-1])[: len(term)])
    times = np.diff(np.append(first, len(term)))
    starts = np.flatnonzero(new_term[first])
    lists = np.diff(np.append(starts, len(first)))
    arrays = [doc_ids[used], doc_sizes[used], term[first][starts], lists.astype(np.int32), place[first], times.astype(np.int32)]
    columns = [pa.array([(doc_sizes > 0).sum()]), pa.array([doc_sizes.sum()])]
    columns += [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays]
    return pa.RecordBatch.from_arrays(columns, ["n_docs", "n_terms", "docs", "sizes", "terms", "lists", "places", "times"])


def index_documents(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Segments of an index of all documents (`doc_id, text`) for the terms that the filter lets through.

    `n_docs` and `n_terms` count the segment's documents with terms and all their terms. `docs` and `sizes` give
    the id and number of terms of the documents with wanted terms; `lists` the number of documents of
    each of the `terms`, which follow each other in `places` and `times`.
    """
    filtered = docs.sparkSession.sparkContext.broadcast(wanted)

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, parts, held = filtered.value, [], 0
        for batch in text_slices(batches):
            words = find_words(batch.column("text").to_pylist(), SEPARATORS, LOWER)
            slot = words.hashes & np.uint64(64 * FILTER_WORDS - 1)
            kept = np.concatenate([[0], np.cumsum(bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))])
            ids = pc.fill_null(batch.column("doc_id").cast(pa.int64()), NO_ID).to_numpy()
            parts.append((ids, np.diff(words.bounds), words.hashes[np.diff(kept) > 0], np.diff(kept[words.bounds]).astype(np.int64)))
            held += len(parts[-1][2])
            if held >= SEGMENT_TERMS:
                yield _segment(*zip(*parts, strict=True))
                parts, held = [], 0
        if parts:
            yield _segment(*zip(*parts, strict=True))

    return docs.select("doc_id", "text").mapInArrow(indexed, SEGMENT)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, .. for each of several groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class _Segment:
    """The lists of one segment, with sparse tables of their greatest impacts."""

    def __init__(self, row: dict[str, np.ndarray], n_docs: int, n_terms: int):
        self.ids, self.terms = row["docs"], row["terms"]
        self.bounds = np.concatenate([[0], np.cumsum(row["lists"])])
        length = 25 + 75 * row["sizes"] * n_docs // max(1, n_terms)
        times, places = row["times"].astype(np.int64), row["places"].astype(np.int64)
        self.impact = 1_000_000_000 * times // (1000 * times + 8 * length[places])
        #: Lists and their documents in one ascending sequence.
        self.keys = np.repeat(np.arange(len(self.terms)), row["lists"]) * len(self.ids) + places
        # The place is in the lower half, so that the first of equal impacts is the greatest.
        self.greatest = self._table((self.impact << 32) + (1 << 32) - 1 - places, int(row["lists"].max(initial=1)), np.maximum)
        self.first_id = self._table(self.ids, len(self.ids), np.minimum)

    @staticmethod
    def _table(values: np.ndarray, longest: int, best: np.ufunc) -> np.ndarray:
        """Row k holds the best of the 2**k values from each place on."""
        table = np.empty((max(1, longest.bit_length()), len(values)), dtype=np.int64)
        table[0] = values
        for k in range(1, len(table)):
            half = 1 << (k - 1)
            table[k] = table[k - 1]
            best(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
        return table

    @staticmethod
    def best(table: np.ndarray, a: np.ndarray, b: np.ndarray, best: np.ufunc) -> np.ndarray:
        """The best value from each a to before b."""
        k = np.frexp((b - a).astype(np.float64))[1] - 1
        return best(table[k, a], table[k, b - (1 << k)])

    def search(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """`item, doc_id, score` with the k best documents of each item that score at least `least[item]` and over 0.

        `item` ascends; each row is one of its terms, with the factor of the term's impact.
        """
        place = np.searchsorted(self.terms, term)
        known = np.flatnonzero(np.append(self.terms, 0)[place] == term) if len(self.terms) else place[:0]
        item, lists, weight = item[known], place[known], weight[known]
        best = _Best(k, least)
        new = np.append(True, item[1:] != item[:-1])[: len(item)]
        owner = np.cumsum(new) - 1
        opened = _Open(self, best)
        items = item[new]
        opened.add(items, np.zeros(len(items), dtype=np.int64), np.full(len(items), len(self.ids)), owner, lists, self.bounds[lists], self.bounds[lists + 1], weight)
        while (taken := opened.take()) is not None:
            items, low, high, cut, owner, lists, a, b, weight = taken
            at = np.searchsorted(self.keys, lists * len(self.ids) + cut[owner])
            hit = (at < b) & (self.keys[np.minimum(at, len(self.keys) - 1)] == lists * len(self.ids) + cut[owner])
            scores = np.zeros(len(items), dtype=np.int64)
            np.add.at(scores, owner[hit], weight[hit] * self.impact[at[hit]])
            best.add(items, self.ids[cut], scores)
            n = len(items)
            opened.add(
                np.concatenate([items, items]), np.concatenate([low, cut + 1]), np.concatenate([cut, high]), np.concatenate([owner, owner + n]),
                np.concatenate([lists, lists]), np.concatenate([a, at + hit]), np.concatenate([at, b]), np.concatenate([weight, weight]),
            )
        return best.item, best.id, best.score


class _Best:
    """The k best documents of each item so far, and what another one has to reach."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least, self.last_id = k, least.copy(), np.full(len(least), np.iinfo(np.int64).max)
        self.item = self.id = self.score = np.zeros(0, dtype=np.int64)

    def add(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        good = (score > 0) & self.reached(item, doc_id, score)
        if not good.any():
            return
        item, doc_id, score = (np.concatenate([old, new[good]]) for old, new in ((self.item, item), (self.id, doc_id), (self.score, score)))
        order = np.lexsort([doc_id, -score, item])
        item, doc_id, score = item[order], doc_id[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        top, last = rank < self.k, rank == self.k - 1
        self.least[item[last]], self.last_id[item[last]] = score[last], doc_id[last]
        self.item, self.id, self.score = item[top], doc_id[top], score[top]

    def reached(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Whether a score, at that doc_id, is good enough to be among the best."""
        return (score > self.least[item]) | ((score == self.least[item]) & (doc_id <= self.last_id[item]))


class _Open:
    """Intervals of documents that may hold some of the best ones, with the parts of their terms' lists."""

    def __init__(self, segment: _Segment, best: _Best):
        self.segment, self.best_found = segment, best
        self.intervals = np.zeros((8, 0), dtype=np.int64)  # item, low, high, cut, bound, first id, first part, parts
        self.parts = np.zeros((4, 1 << 16), dtype=np.int64)  # list, a, b, weight
        self.used = 0

    def add(self, item, low, high, owner, lists, a, b, weight) -> None:
        """Adds the intervals that reach the best found; those of one document are scored by their bound."""
        rows = np.flatnonzero(a < b)
        owner, lists, a, b, weight = owner[rows], lists[rows], a[rows], b[rows], weight[rows]
        greatest = self.segment.best(self.segment.greatest, a, b, np.maximum)
        value = weight * (greatest >> 32)
        parts = np.bincount(owner, minlength=len(item))
        filled = np.flatnonzero(parts)
        first = (np.cumsum(parts) - parts)[filled]
        if not len(filled):
            return
        bound = np.add.reduceat(value, first)
        top = np.maximum.reduceat(value, first)
        cut = np.zeros(len(item), dtype=np.int64)
        at_top = value == np.repeat(top, parts[filled])
        cut[owner[at_top]] = (1 << 32) - 1 - (greatest[at_top] & ((1 << 32) - 1))
        item, low, high, cut, parts = item[filled], low[filled], high[filled], cut[filled], parts[filled]
        first_id = self.segment.best(self.segment.first_id, low, high, np.minimum)
        single = high - low == 1
        self.best_found.add(item[single], first_id[single], bound[single])
        good = np.flatnonzero(~single & (bound > 0) & self.best_found.reached(item, first_id, bound))
        rows = np.repeat(first[good], parts[good]) + _within(parts[good])
        while self.used + len(rows) > self.parts.shape[1]:
            self.parts = np.concatenate([self.parts, np.empty_like(self.parts)], axis=1)
        self.parts[:, self.used : self.used + len(rows)] = lists[rows], a[rows], b[rows], weight[rows]
        starts = self.used + np.cumsum(parts[good]) - parts[good]
        self.used += len(rows)
        new = np.stack([item[good], low[good], high[good], cut[good], bound[good], first_id[good], starts, parts[good]])
        self.intervals = np.concatenate([self.intervals, new], axis=1)

    def take(self):
        """Takes out the intervals with the highest bounds of each item; None if none is left."""
        item, _, _, _, bound, first_id, _, _ = self.intervals
        self.intervals = self.intervals[:, self.best_found.reached(item, first_id, bound)]
        item, bound = self.intervals[0], self.intervals[4]
        if not len(item):
            return None
        least = self.best_found.least
        highest = np.zeros(len(least), dtype=np.int64)
        np.maximum.at(highest, item, bound)
        chosen = bound >= (highest[item] + least[item]) // 2
        item, low, high, cut, _, _, first, parts = self.intervals[:, chosen]
        self.intervals = self.intervals[:, ~chosen]
        rows = np.repeat(first, parts) + _within(parts)
        return item, low, high, cut, np.repeat(np.arange(len(item)), parts), *self.parts[:, rows]


def _search_segments(n_docs: int, n_terms: int, k: int):
    """Searches every segment for the texts of the block beside it. What a task has found so far bounds its later searches."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in ("docs", "sizes", "terms", "lists", "places", "times", "query")}
                query = row.pop("query").flatten()
                items, item = np.unique(query[0].to_numpy(), return_inverse=True)
                order = np.argsort(item, kind="stable")
                item, term, weight = item[order], query[1].to_numpy()[order], query[2].to_numpy()[order]
                segment = _Segment({name: values.to_numpy() for name, values in row.items()}, n_docs, n_terms)
                needed = least.setdefault(batch.column("block")[i].as_py(), np.ones(len(items), dtype=np.int64))
                at_once = max(1, SEARCHED // max(1, len(segment.ids)))
                cuts = np.unique(np.searchsorted(item, item[::at_once]))
                for a, b in zip(cuts, [*cuts[1:], len(item)], strict=True):
                    who, doc_id, score = segment.search(item[a:b], term[a:b], weight[a:b], k, needed)
                    last = np.flatnonzero(np.arange(len(who)) - np.searchsorted(who, who) == k - 1)
                    needed[who[last]] = score[last]
                    yield pa.RecordBatch.from_arrays([pa.array(items[who]), pa.array(doc_id), pa.array(score)], ["item", "doc_id", "score"])

    return found


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """`item_id, rank, doc_id, score`: the k best of `docs` (`doc_id, text`) for each row of `items` (`item_id, text`).

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z. Let N
    documents have terms, L in all, and df of them a given one. It weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).
    In a document with n terms, tf times the given one, it adds w (10^9 tf div (1000 tf + 8 m)) for each time that the
    item has it, where m = 25 + 75 n N div L. Documents with the score 0 are no results. Equal scores are ranked
    by doc_id; a null one comes first. Null and empty texts, and those without terms, find nothing and are not found.
    Repeated rows count and are ranked each. Other columns are left out. Terms are compared by 64-bit hashes.
    """
    items = written(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "search-items")
    terms = written(_text_terms(items.select("item", "text")), "search-terms")
    index = written(index_documents(docs, _term_filter(terms)), "search-index")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    lists = index.select(F.explode(F.arrays_zip("terms", "lists")).alias("list"))
    df = lists.groupBy(F.col("list.terms").alias("term")).agg(F.sum("list.lists").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))) * F.col("times")
    n_blocks = 1 + terms.count() // BLOCK_TERMS
    block = F.pmod(F.hash("item"), F.lit(n_blocks)).alias("block")
    query = terms.join(df, "term").select(block, F.struct("item", "term", weight.cast("bigint").alias("weight")).alias("part"))
    blocks = written(query.groupBy("block").agg(F.collect_list("part").alias("query")), "search-blocks")

    # Every segment meets every block of texts; within a segment only the lists of a text's terms are read.
    asked = index.where(F.size("docs") > 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(blocks, "block")
    found = asked.mapInArrow(_search_segments(n_docs, n_terms, k), "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", doc_id, "score")
