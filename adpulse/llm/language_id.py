"""Language identification with bit-sliced Bloom filters over character n-grams.

All languages share one filter whose slots are bit masks with one bit per language. Looking up an n-gram
combines a few slots and gives every language that contains it, at the cost of one language. Each 64
languages have a layer of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.llm.wordhash import BASE, BASE_INVERSE, BYTE_CODES, mix, powers
from adpulse.operators.reports import top_k_per_group
from adpulse.workspace import written

UNDETERMINED = "und"
NGRAM_BYTES = 5
SLOTS_LOG2 = 20
HASHES = 3
MASK_BITS = 64

_LETTER = regex.compile(r"\p{L}")
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalpha()]] = 0x20


def ngram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts in lower case, and where those of each text begin.

    Everything in ASCII but letters counts as a space, and each text has one before and after it.
    """
    raw = [b" %b " % t.lower().encode("utf-8", "surrogatepass") for t in texts]
    buf = _PLAIN[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[buf] * powers(BASE, len(buf)), out=sums[1:])
    n = max(0, len(buf) - NGRAM_BYTES + 1)
    hashes = mix((sums[NGRAM_BYTES:] - sums[:n]) * powers(BASE_INVERSE, n))
    ends = np.cumsum([len(r) for r in raw])
    starts = np.concatenate([[0], ends])
    inside = np.ones(n, dtype=bool)
    for k in range(1, NGRAM_BYTES):
        inside[(ends - k)[(ends - k >= 0) & (ends - k < n)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return hashes[inside], before[np.minimum(starts, n)]


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (hashes >> np.uint64(k * SLOTS_LOG2)).astype(np.int64) & ((1 << SLOTS_LOG2) - 1)


@dataclass
class LanguageFilter:
    """A filled filter: the languages in order of their bits, and the layers of slots."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, contains: np.ndarray) -> LanguageFilter:
        """A filter from n-grams and a column for each language that says which of them it contains."""
        layers = range(0, len(languages), MASK_BITS)
        slots = np.zeros((len(layers), 1 << SLOTS_LOG2), dtype=np.uint64)
        for layer, first in zip(slots, layers, strict=True):
            own = contains[:, first : first + MASK_BITS].astype(np.uint64)
            masks = (own << np.arange(own.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            for places in _slots(hashes):
                np.bitwise_or.at(layer, places, masks)
        return cls(languages, slots)

    def _has(self, masks: np.ndarray, language: int) -> np.ndarray:
        """The bit of a language, from the masks of its layer."""
        return masks >> np.uint64(language % MASK_BITS) & np.uint64(1)

    def false_positives(self) -> np.ndarray:
        """How often each language seems to contain an n-gram that it doesn't."""
        filled = [np.mean(self._has(self.slots[i // MASK_BITS], i)) for i in range(len(self.languages))]
        return np.array(filled) ** HASHES

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most likely language of each text, and the share of its n-grams that this language contains."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        own = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if not own or not self.languages:
            return found
        hashes, starts = ngram_hashes([texts[i] for i in own])
        masks = np.full((len(self.slots), len(hashes)), 2**64 - 1, dtype=np.uint64)
        for places in _slots(hashes):
            for layer, found_in in zip(self.slots, masks, strict=True):
                found_in &= layer[places]
        sizes = np.diff(starts)
        wrong = self.false_positives()
        rates = np.zeros((len(own), len(self.languages)))
        for k in range(len(self.languages)):
            hits = np.concatenate([[0], np.cumsum(self._has(masks[k // MASK_BITS], k))])
            rates[:, k] = (hits[starts[1:]].astype(float) - hits[starts[:-1]]) / np.maximum(sizes, 1)
        rates = np.clip((rates - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
        for i, best, row in zip(own, rates.argmax(axis=1), rates, strict=True):
            found[i] = self.languages[best], float(row[best])
        return found


def learn_languages(labelled: DataFrame, docs_per_language: int = 2_000, ngrams_per_language: int = 50_000) -> LanguageFilter:
    """Learns the languages of `text, lang` from at most `docs_per_language` whole documents of each.

    The sample is the same for the same rows. Each language gives its `ngrams_per_language` most frequent n-grams; one
    of these is contained in every language that uses it at least half as often as the one that uses it most. Rows
    without text or language teach nothing, and repeated rows no more than one. Languages are ordered by their
    documents, so that a text without any known n-gram gets the most frequent one.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("*").alias("draw"))
    languages = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    # Only the hashes are ranked; the texts stay where they are until the sample is known.
    first = top_k_per_group(rows.select("lang", "draw").distinct(), "lang", [F.col("draw")], docs_per_language, item="draw")
    last = F.broadcast(first.groupBy("lang").agg(F.max("draw").alias("last")))  # one row for each language
    sample = rows.join(last, "lang").where("draw <= last").dropDuplicates(["lang", "draw"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array(batch.column("text").to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                hashes, n = np.unique(ngram_hashes(texts[langs == lang].tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "ngram", "n"])

    counted = sample.select("lang", "text").mapInArrow(counts, "lang string, ngram long, n long")
    summed = written(counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams")
    totals = {r["lang"]: r["n"] for r in summed.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    top = top_k_per_group(summed, "lang", [F.desc("n"), F.col("ngram")], ngrams_per_language, item="ngram").select("ngram").distinct()
    found = summed.join(top, "ngram", "left_semi").toArrow()

    ngrams, row = np.unique(found["ngram"].to_numpy(), return_inverse=True)
    column = np.array([languages.index(lang) for lang in found["lang"].to_pylist()], dtype=np.int64)
    rates = np.zeros((len(ngrams), len(languages)), dtype=np.float32)
    rates[row, column] = found["n"].to_numpy() / np.array([totals.get(lang, 1) for lang in languages] or [1])[column]
    contains = (rates > 0) & (rates >= 0.5 * rates.max(axis=1, initial=0, keepdims=True))
    return LanguageFilter.build(languages, ngrams.view(np.uint64), contains)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """`docs` with two more columns: `lang_pred` and `score` (0 to 1), in place of any that it has by these names.

    A text that is null or has no letter is `und` with score 0. Equal scores go to the language with more
    documents in the sample. Only `text` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.drop("lang_pred", "score").select("*", F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = shared.value.predict(batch.column("text").to_pylist())
            columns = [*batch.columns[:-2], pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return out.mapInArrow(predicted, out.schema)


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of documents that is kept apart to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
