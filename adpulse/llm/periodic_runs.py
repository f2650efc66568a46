"""Periodic runs: stretches of words that repeat with a fixed period, and texts with one period of each left.

The words of a batch of documents are compressed to a grammar. Each round replaces the recurring pairs of
neighbours that are more frequent than the pairs they overlap, as Re-Pair does one pair at a time. What is left
is joined two by two, so that each document becomes one symbol. A run lies within the text of some symbol and
crosses the boundary between its two parts, so it is enough to look for runs there, once for each distinct
symbol, and to carry them over to all places where the symbol occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.arrow import text_slices
from adpulse.llm.wordhash import AS_IS, BASE, SPACE, Words, find_words, mix, powers

#: A run has at least so many words, and at least so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: The larger part of a run on either side of any place in it has half of these, and holds this many words twice.
HALF, GRAM = MIN_WORDS // 2, 4
#: Replacing pairs ends with a round that shortens the text by less than this share.
LEAST_GAIN = 1 / 256
#: Pairs of places compared at once.
PAIRS = 1 << 21


class Runs(NamedTuple):
    """Stretches of words from `start` to before `end` in which words `period` apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(*(column[rows] for column in self))


class Symbols(NamedTuple):
    """Occurrences of grammar symbols: the symbol's name, and where its text, its second part and what follows begin."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _chosen(pairs: np.ndarray, joinable: np.ndarray) -> np.ndarray:
    """Where to replace pairs: the recurring ones that are more frequent than both overlapping pairs."""
    rank = np.zeros(len(pairs) + 2, dtype=np.uint64)
    live = np.flatnonzero(joinable)
    _, place, count = np.unique(pairs[live], return_inverse=True, return_counts=True)
    count = np.minimum(count, (1 << 20) - 1).astype(np.uint64)[place]
    rank[live + 1] = np.where(count > 1, count << np.uint64(44) | pairs[live] >> np.uint64(20), np.uint64(0))
    # Only a pair of equal symbols overlaps itself; then every second one is replaced.
    cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
    first, last = cuts[:-1], cuts[1:]
    best = (rank[first] > rank[first - 1]) & (rank[first] > rank[last])
    first, length = first[best], (last - first)[best]
    times = (length + 1) // 2
    return np.repeat(first - 1, times) + 2 * _within(times)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, .. for each of several groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def grammar(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """All occurrences of symbols with the text of at least MIN_WORDS words, up to one symbol for each document."""
    names, starts = words, np.arange(len(words))
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    unique = np.zeros(len(words), dtype=bool)
    found: list[Symbols] = []
    replacing = True
    while True:
        together = document[1:] == document[:-1]
        if not together.any():
            break
        pairs = mix(names[:-1] * np.uint64(3) + names[1:])
        if replacing:
            at = _chosen(pairs, together)
            replacing = len(at) > LEAST_GAIN * len(names)
        if not replacing:
            place = np.arange(len(names)) - np.searchsorted(document, document)
            at = np.flatnonzero(together & (place[:-1] % 2 == 0))
        ends = np.append(starts[1:], len(words))
        long = at[ends[at + 1] - starts[at] >= MIN_WORDS]
        found.append(Symbols(pairs[long], starts[long], starts[long + 1], ends[long + 1]))
        names = names.copy()
        names[at] = pairs[at]
        kept = np.ones(len(names), dtype=bool)
        kept[at + 1] = False
        names, starts, document = names[kept], starts[kept], document[kept]
    return Symbols(*(np.concatenate(column) for column in zip(*found, strict=True))) if found else Symbols(*[np.zeros(0, dtype=np.int64)] * 4)


class _Sequence:
    """A sequence of words whose parts can be compared in constant time."""

    def __init__(self, words: np.ndarray):
        self.powers = powers(BASE, len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * self.powers[:-1], dtype=np.uint64)])

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether `size` words from `a` on equal those from `b` on, for a < b."""
        return (self.sums[a + size] - self.sums[a]) * self.powers[b - a] == self.sums[b + size] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many words from `a` and `b` on (step 1) or before them (step -1) are equal, up to `limit`."""
        size = np.zeros(len(a), dtype=np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            more = size + (1 << bit)
            fits = np.flatnonzero(more <= limit)
            back = more[fits] if step < 0 else 0
            same = self.equal(a[fits] - back, b[fits] - back, more[fits])
            size[fits[same]] = more[fits[same]]
        return size


def _crossing_runs(sequence: _Sequence, grams: np.ndarray, symbols: Symbols) -> tuple[np.ndarray, Runs]:
    """The runs within each symbol's text that cross its boundary, and the symbol of each.

    One side of the boundary has half of the run, so a few words beside the boundary recur there a period away.
    """
    _, start, middle, end = symbols
    third = (end - start) // MIN_PERIODS
    owners, runs = [], []
    for side, room in ((1, end - middle), (-1, middle - start)):
        periods = np.where(room >= HALF, np.minimum(third, room * 2 // 3), 0)
        cuts = np.searchsorted(np.cumsum(periods), np.arange(PAIRS, periods.sum() + PAIRS, PAIRS)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(periods)], strict=True):
            sizes = periods[low:high]
            owner = np.repeat(np.arange(low, low + len(sizes)), sizes)
            period = _within(sizes) + 1
            a = middle[owner] if side > 0 else middle[owner] - GRAM - period
            same = np.flatnonzero(grams[a] == grams[a + period])
            a, owner, period = a[same], owner[same], period[same]
            right = sequence.common(a, a + period, end[owner] - a - period, 1)
            left = sequence.common(a, a + period, a - start[owner], -1)
            found = Runs(a - left, a + period + right, period)
            long = found.end - found.start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            owners.append(owner[long])
            runs.append(found.take(long))
    owner, found = np.concatenate(owners), Runs(*map(np.concatenate, zip(*runs, strict=True)))
    order = np.lexsort([found.period, found.end, found.start, owner])
    owner, found = owner[order], found.take(order)
    new = _changes(owner, found.start, found.end)
    return owner[new], found.take(new)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the row before it."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs of the documents that lie between the `bounds` of a sequence of word hashes, by start and period.

    A run has its smallest period, and no neighbouring word of the document continues it.
    """
    symbols = grammar(words, bounds)
    _, first, same, times = np.unique(symbols.name, return_index=True, return_inverse=True, return_counts=True)
    sequence = _Sequence(words)
    whole = max(0, len(words) - GRAM + 1)
    grams = (sequence.sums[GRAM:] - sequence.sums[:whole]) * powers(pow(BASE, -1, 2**64), whole) if whole else words[:0]
    owner, runs = _crossing_runs(sequence, grams, Symbols(*(column[first] for column in symbols)))

    # A run of a symbol occurs wherever the symbol does.
    places = np.argsort(same, kind="stable")
    begins = np.cumsum(times) - times
    repeats = times[owner]
    shift = symbols.start[places[np.repeat(begins[owner], repeats) + _within(repeats)]] - np.repeat(symbols.start[first][owner], repeats)
    start, end, period = (np.repeat(column, repeats) for column in runs)
    runs = Runs(start + shift, end + shift, period)

    # A symbol's text may cut a run off; the whole run then starts no later and ends no earlier.
    runs = runs.take(np.lexsort([-runs.end, runs.start, runs.period]))
    reach = runs.end + runs.period * (len(words) + 1)
    longer = np.ones(len(reach), dtype=bool)
    longer[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    runs = runs.take(longer)
    runs = runs.take(np.lexsort([runs.period, runs.end, runs.start]))
    runs = runs.take(_changes(runs.start, runs.end))
    return runs.take(np.lexsort([runs.period, runs.start]))


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the stretches."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def _texts(words: Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    buffer = words.buffer.copy()
    buffer[words.ends] = 0x20
    document = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[kept]
    starts, ends = words.starts[kept], words.ends[kept] + 1
    ends[np.append(document[1:] != document[:-1], True)[: len(ends)]] -= 1
    sizes = np.bincount(document, weights=ends - starts, minlength=len(words.bounds) - 1).astype(np.int64)
    data = buffer[_covered(starts, ends, len(buffer))]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id, n_words, runs, text` for every row of `docs` (`doc_id, text`).

    Words are what white space (space, tab to carriage return) separates; case counts. A run is a stretch of
    at least 24 words in which the words a period apart are equal, three periods long or longer, with its smallest
    period, that no neighbouring word continues. `runs` lists `start, length, period` by start and period, words
    being numbered from 0. `text` holds the words joined by one space, without those that any run has after its
    first period. A null or empty text has no words, no runs and an empty `text`. Repeated rows are judged each,
    and other columns of `docs` are left out. Words are compared by 64-bit hashes.
    """

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text").to_pylist(), SPACE, AS_IS)
            runs = find_runs(words.hashes, words.bounds)
            kept = ~_covered(runs.start + runs.period, runs.end, len(words.hashes))
            document = np.searchsorted(words.bounds, runs.start, side="right") - 1
            columns = [runs.start - words.bounds[document], runs.end - runs.start, runs.period]
            each = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            offsets = np.searchsorted(document, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), each)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()), lists, _texts(words, kept)], ["doc_id", "n_words", "runs", "text"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapsed, columns)
