"""Simple-8b: packs varying numbers of small integers into 64-bit words.

The top four bits of a word select how many values it holds and how wide they
are. Values are packed in blocks of ``BLOCK``; the first word of each block is
listed, so any run of blocks can be decoded alone and whole arrays at a time.
A value too wide for a word is kept in a list of escapes and its word holds the
place there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 1024
PAYLOAD = 60
ESCAPE = 0
# Selector: values in a word. Each value gets an equal part of the 60 bits.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0])


class Packed(NamedTuple):
    words: np.ndarray  # uint64
    offsets: np.ndarray  # first word of each block, and the number of words
    escapes: np.ndarray  # uint64


def encode(values: np.ndarray) -> Packed:
    """Pack unsigned integers of up to 64 bits."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    width = np.frexp(values.astype(np.float64))[1].astype(np.uint8)  # in bits; rounding may only add one
    block_end = np.minimum((np.arange(0, n, BLOCK) + BLOCK), n)
    left = (np.repeat(block_end, np.diff(np.append(np.arange(0, n, BLOCK), n))) - np.arange(n)).astype(np.int16)
    selector = np.where(width > PAYLOAD, ESCAPE, 1).astype(np.uint8)
    for s in range(2, 15):  # a word that holds more values needs a run that also fits with fewer
        count = int(COUNTS[s])
        if count > n:
            break
        wide = np.zeros(n + 1, np.int32)
        np.cumsum(width > PAYLOAD // count, out=wide[1:])
        fits = (wide[count:] == wide[:-count]) & (left[: n - count + 1] >= count)
        if not fits.any():
            break
        selector[: n - count + 1][fits] = s
    # Follow the words of all blocks at once, one word of each block at a time.
    at, ends, starts = np.arange(0, n, BLOCK), block_end, []
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    kind = selector[starts]
    words = kind.astype(np.uint64) << np.uint64(PAYLOAD)
    for s in np.unique(kind[kind != ESCAPE]):
        own, count = np.flatnonzero(kind == s), int(COUNTS[s])
        for i in range(count):
            words[own] |= values[starts[own] + i] << np.uint64(i * (PAYLOAD // count))
    own = np.flatnonzero(kind == ESCAPE)
    words[own] |= np.arange(len(own), dtype=np.uint64)
    offsets = np.append(np.searchsorted(starts, np.arange(0, n, BLOCK)), len(words))
    return Packed(words, offsets, values[starts[own]])


def decode(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` up to, but not including, ``last`` (all by default)."""
    words = packed.words[packed.offsets[first] : packed.offsets[len(packed.offsets) - 1 if last is None else last]]
    kind = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    end = np.cumsum(COUNTS[kind])
    out = np.empty(int(end[-1]) if len(end) else 0, np.uint64)
    for s in np.unique(kind):
        own, count = np.flatnonzero(kind == s), int(COUNTS[s])
        start, bits = end[own] - count, PAYLOAD // count
        for i in range(count):
            out[start + i] = words[own] >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
        if s == ESCAPE:
            out[start] = packed.escapes[out[start].astype(np.int64)]
    return out
