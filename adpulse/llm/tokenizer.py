"""Encoding of whole texts with a saved tokenizer, each distinct piece of text only once.

The tokenizers used here never form a token across the start of a word, so a text's tokens are those of
its pieces (words with the white space before them) one after another. Pieces repeat far more often than
texts do; their tokens are remembered in a bounded table, which makes encoding several times faster.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import os
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

REMEMBERED_PIECES = 450_000

# White space as the tokenizers define it; Python's own \s also covers four control characters.
_WS = r"\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(rf" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# How a byte-level model writes each byte of a text: those without a visible character get one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = itertools.count(0x100)
_BYTE_CHARS = "".join(chr(b if b in _VISIBLE else next(_HIDDEN)) for b in range(256))

_OTHER, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _chars in ((_LETTER, string.ascii_letters), (_DIGIT, string.digits), (_MARK, string.punctuation), (_APOSTROPHE, "'"), (_SPACE, " \n")):
    _KINDS[list(_chars.encode())] = _kind
# Between which kinds a text is cut. An apostrophe may form a token with the letters after it.
_CUTS = np.zeros((8, 8), bool)
_CUTS[:, _SPACE] = True
_CUTS[_LETTER, [_DIGIT, _MARK, _APOSTROPHE]] = _CUTS[_DIGIT, [_LETTER, _DIGIT, _MARK, _APOSTROPHE]] = _CUTS[_MARK, [_LETTER, _DIGIT]] = True
_CUTS = _CUTS.ravel()
# First bytes of the two-byte letters from U+00C0 to U+027F and from U+0400 to U+047F.
_LETTER_LEADS = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])


def _cut_words(texts: pa.Array, special: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Cuts texts into words, digits and marks, with the space before them; also gives the first piece of each text.

    The letters A-Z become small, but not before a character that could combine with them. Texts with special
    tokens are cut at white space only and keep their letters.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    if not ends[-1]:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, ends[-1])
    kinds, after = _KINDS[data], np.append(data[1:], np.uint8(0))
    leads = np.flatnonzero(_LETTER_LEADS[data])
    # The signs × and ÷ are no letters, and the small form of İ ends with a mark.
    leads = leads[~np.isin(data[leads].astype(np.uint16) << 8 | after[leads], [0xC397, 0xC3B7, 0xC4B0])]
    kinds[leads] = kinds[leads + 1] = _LETTER
    cuts = np.append(True, _CUTS[kinds[:-1] * np.uint8(8) + kinds[1:]])
    capital = (data - np.uint8(65) < 26) & (after < 0x80)
    for row in np.flatnonzero(np.any([pc.match_substring(texts, s) for s in special], axis=0)) if special else ():
        own = slice(ends[row], ends[row + 1])
        cuts[own], capital[own] = kinds[own] == _SPACE, False
    cuts[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(cuts)
    data = data + capital * np.uint8(32)
    data[data == 10] = 32
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]), np.searchsorted(starts, ends)


def _in_small_letters(word: str) -> str:
    """A word in lower case if it is plain; others could be special tokens, or have lower-case forms that depend
    on the letters around or that hold marks besides letters."""
    lower = unicodedata.normalize("NFC", word.lower())
    return lower if word.isalpha() and lower.isalpha() and "Σ" not in word else word


class TextEncoder:
    """Encodes texts with the tokenizer in one file of the `tokenizers` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids: dict[bytes, bytes] = {}
        self._older_ids: dict[bytes, bytes] = {}
        self._spans: dict[str, bytes] = {}

    def ids(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text, for byte-level tokenizers that lower the case, drop white space and never join
        letters, digits and marks, or two digits."""
        pieces, firsts = _cut_words(pa.array(texts, pa.string()), self._special)
        coded = pieces.dictionary_encode()
        found = self._ids_of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The ids of the distinct pieces lie one after another; each piece of the texts takes a stretch of them.
        sizes, which = np.fromiter(map(len, found), np.int64, len(found)) // 4, coded.indices.to_numpy()
        taken = sizes[which]
        ends = np.cumsum(taken)
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + taken, taken)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), dtype="<u4")[places]
        return [ids[a:b] for a, b in itertools.pairwise(np.append(0, ends)[firsts].tolist())]

    def spans(self, texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """First and past-the-end characters of the tokens of each text, for byte-level tokenizers."""
        # White space is cut differently before special tokens, so a text that holds any is one piece.
        split = [[t] if any(s in t for s in self._special) else _PIECES.findall(t) for t in texts]
        known = self._remember(self._spans, split, self._locate_tokens)
        out = []
        for pieces in split:
            found = [known[p] for p in pieces]
            spans = np.frombuffer(b"".join(found), dtype="<i4").reshape(-1, 2)
            begins = np.cumsum([0, *map(len, pieces)])[:-1]
            spans = spans + np.repeat(begins, [len(f) // 8 for f in found])[:, None]
            out.append((spans[:, 0], spans[:, 1]))
        return out

    @staticmethod
    def _remember(known: dict[str, bytes], split: list[list[str]], encode: Callable[[list[str]], Iterator[bytes]]) -> dict[str, bytes]:
        needed = set(itertools.chain.from_iterable(split))
        if len(known) > REMEMBERED_PIECES:
            recent = {p: known[p] for p in needed if p in known}
            known.clear()
            known.update(recent)
        new = list(needed.difference(known))
        known.update(list(zip(new, encode(new), strict=True)))
        return known

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words. Those that were not met for long are forgotten."""
        if len(self._ids) > REMEMBERED_PIECES // 2:
            self._ids, self._older_ids = {}, self._ids
        known, older = self._ids, self._older_ids
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = older.get(words[i])
        new = [i for i in missing if found[i] is None]
        for i, ids in zip(new, self._encode_words([words[i] for i in new]), strict=True):
            found[i] = ids
        known.update((words[i], found[i]) for i in missing)
        return found

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, which may have a space before it."""
        words = [w.strip(b" ") for w in words]
        small = {w: w if w.isascii() else _in_small_letters(w.decode()).encode() for w in set(words)}
        # Normalising and splitting leave a word of small letters as it is, so it goes straight to the model.
        # Letters of younger scripts may be unknown to the library's patterns.
        plain, rest = [], []
        for word in set(small.values()):
            is_plain = word.isalpha() and word.islower() if word.isascii() else max(word) < 0xD4 and (w := word.decode()).isalpha() and w.islower()
            (plain if is_plain else rest).append(word)
        found, cuts, tokenize = [], [0], self._model.tokenize
        for word in plain:
            found += [token.id for token in tokenize(word.decode() if word.isascii() else codecs.charmap_decode(word, "strict", _BYTE_CHARS)[0])]
            cuts.append(4 * len(found))
        data = np.array(found, dtype="<u4").tobytes()
        ids = dict(zip(plain, (data[a:b] for a, b in itertools.pairwise(cuts)), strict=True))
        for i in range(0, len(rest), 1000):
            some = [w.decode() for w in rest[i : i + 1000]]
            code = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in some])
            cuts = 4 * np.searchsorted(np.fromiter((a for a, _ in code.offsets), np.int64), ends)
            data = np.array(code.ids, dtype="<u4").tobytes()
            ids.update(zip(rest[i : i + 1000], (data[a:b] for a, b in itertools.pairwise([0, *cuts.tolist()])), strict=True))
        return [ids[small[w]] for w in words]

    def _locate_tokens(self, pieces: list[str]) -> Iterator[bytes]:
        for code in self._tokenizer.encode_batch(pieces, add_special_tokens=False):
            yield np.array(code.offsets, dtype="<i4").tobytes()


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return TextEncoder(path)
