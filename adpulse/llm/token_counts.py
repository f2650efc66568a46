"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would cut tokens at their borders and give other counts than the model sees.
Here a document is encoded once, and the character spans of its tokens are joined with those of its
sections.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.arrow import text_slices
from adpulse.llm.tokenizer import text_encoder

SECTION_END = r"\n"


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text with the tokenizer that `write_token_files` takes, without an end mark; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder, counts = text_encoder(tokenizer), []
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            counts += map(len, encoder.ids([t or "" for t in part.column("text").to_pylist()]))
        return pa.array(counts, pa.int64())

    return count(text)


def allocate(begins: np.ndarray, ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token span; section i reaches from section_ends[i - 1] to section_ends[i].

    A token that crosses a border goes to the section that holds most of its characters, and to the
    earliest of several that hold as many.
    """
    first = np.searchsorted(section_ends, begins, side="right")
    last = np.searchsorted(section_ends, np.maximum(ends - 1, begins), side="right")
    for i in np.flatnonzero(first != last):
        borders = np.clip(section_ends[first[i] : last[i] + 1], begins[i], ends[i])
        first[i] += np.argmax(np.diff(borders, prepend=begins[i]))
    return first


def count_section_tokens(docs: DataFrame, tokenizer: str, section_end: str = SECTION_END) -> DataFrame:
    """Per document and section: `doc_id, section, first_char, n_chars, n_tokens`.

    A section ends with a match of the pattern `section_end`, by default a line feed, or with the text.
    The match belongs to the section, so that the counts of a document's sections add up to those of its
    whole text. `tokenizer` is the file of a byte-level tokenizer. A null or empty text has one section
    without characters and tokens. Repeated rows are counted each; other columns are ignored.
    """
    pattern = re.compile(section_end)

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = []
            for text, (begins, ends) in zip(texts, encoder.spans(texts), strict=True):
                borders = [m.end() for m in pattern.finditer(text) if 0 < m.end() < len(text)]
                borders = np.unique([*borders, len(text)])
                found.append((borders, np.bincount(allocate(begins, ends, borders), minlength=len(borders))))
            sizes = [len(b) for b, _ in found]
            starts = np.concatenate([[0, *b[:-1]] for b, _ in found])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                    pa.array(np.concatenate([np.arange(n) for n in sizes]), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(np.concatenate([b for b, _ in found]) - starts, pa.int64()),
                    pa.array(np.concatenate([n for _, n in found]), pa.int64()),
                ],
                ["doc_id", "section", "first_char", "n_chars", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sections, "doc_id long, section int, first_char long, n_chars long, n_tokens long")
