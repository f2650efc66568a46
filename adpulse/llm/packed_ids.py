"""Patched frame-of-reference blocks: a compact binary form for sequences of token ids.

Layout, little-endian:

    magic b"PFOR", uint32 number of values, uint32 values in a block, uint32 number of blocks
    uint32 starts[blocks + 1]   where each block begins, counted from the end of this index
    block: uint32 least value, uint8 bit width, uint16 number of exceptions,
           packed differences to the least value, uint16 exception places, uint32 exception differences

A block's width is what `percentile` of its differences need; wider ones are exceptions.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFOR"
BLOCK = 256
PERCENTILE = 0.9
_HEAD = 7


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, .. (sizes[i] of them) for every i, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def pack(ids: np.ndarray, block: int = BLOCK, percentile: float = PERCENTILE) -> bytes:
    """The binary form of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    n, blocks = len(ids), -(-len(ids) // block)
    head = MAGIC + np.array([n, block, blocks], dtype="<u4").tobytes()
    if not n:
        return head + np.zeros(1, dtype="<u4").tobytes()
    rows = np.concatenate([ids, np.full(blocks * block - n, ids[-1], dtype="<u4")]).reshape(blocks, block)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    at = min(block - 1, int(percentile * block))
    widths = np.frexp(np.partition(rows, at, axis=1)[:, at].astype(np.float64))[1].astype(np.int64)
    over = rows.astype(np.uint64) >> widths[:, None].astype(np.uint64) != 0
    patches = over.sum(axis=1)
    packed_sizes = -(-block * widths // 8)
    starts = np.concatenate([[0], np.cumsum(_HEAD + packed_sizes + 6 * patches)])
    out = np.zeros(starts[-1], dtype=np.uint8)
    first = starts[:-1]
    out[first[:, None] + np.arange(4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[first + 4] = widths
    out[first[:, None] + np.arange(5, 7)] = patches.astype("<u2").view(np.uint8).reshape(-1, 2)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(rows[own].astype("<u4").view(np.uint8).reshape(len(own), block, 4), axis=2, bitorder="little", count=int(width))
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[(first[own] + _HEAD)[:, None] + np.arange(packed.shape[1])] = packed
    which, place = np.nonzero(over)
    if len(which):
        tail = first + _HEAD + packed_sizes
        out[_places(tail, 2 * patches)] = place.astype("<u2").view(np.uint8)
        out[_places(tail + 2 * patches, 4 * patches)] = rows[which, place].astype("<u4").view(np.uint8)
    return head + starts.astype("<u4").tobytes() + out.tobytes()


def unpack(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a packed sequence, or of its blocks first_block..last_block-1 only."""
    if data[:4] != MAGIC:
        raise ValueError("these bytes are not a packed id sequence")
    n, block, blocks = (int(x) for x in np.frombuffer(data, dtype="<u4", count=3, offset=4))
    last_block = blocks if last_block is None else min(last_block, blocks)
    index = np.frombuffer(data, dtype="<u4", count=blocks + 1, offset=16).astype(np.int64)
    body = np.frombuffer(data, dtype=np.uint8, offset=16 + 4 * (blocks + 1))
    first = index[first_block:last_block]
    if not len(first):
        return np.zeros(0, dtype="<u4")
    least = body[first[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    widths = body[first + 4].astype(np.int64)
    patches = body[first[:, None] + np.arange(5, 7)].copy().view("<u2")[:, 0].astype(np.int64)
    packed_sizes = -(-block * widths // 8)
    rows = np.zeros((len(first), block), dtype="<u4")
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        packed = body[(first[own] + _HEAD)[:, None] + np.arange(-(-block * int(width) // 8))]
        bits = np.unpackbits(packed, axis=1, bitorder="little", count=block * int(width)).reshape(len(own), block, -1)
        wide = np.zeros((len(own), block, 32), dtype=np.uint8)
        wide[:, :, :width] = bits
        rows[own] = np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]
    if patches.any():
        tail = first + _HEAD + packed_sizes
        place = body[_places(tail, 2 * patches)].copy().view("<u2")
        rows[np.repeat(np.arange(len(first)), patches), place] = body[_places(tail + 2 * patches, 4 * patches)].copy().view("<u4")
    rows += least[:, None]
    return rows.reshape(-1)[: n - first_block * block]
