"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab to carriage return), with the
letters A-Z lower-cased. :func:`hash_words` hashes every word of an Arrow text column without a
Python loop over words: the column's bytes are weighted by powers of an odd number, summed once,
and a word's hash is the difference of two sums, scaled back to the word's own start. Equal words
get equal hashes wherever they stand; different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_SLICE_BYTES = 1 << 19

#: Bytes that end a word: ASCII white space, or everything in ASCII but letters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that all output bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its head and the hash of what follows."""
    return scramble(left * np.uint64(_BASE) + right)


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return scramble(codes + np.uint64(0x5851F42D4C957F2D))


_VALUE = _byte_values()


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and the n + 1 places where texts begin.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in parts that hold half a megabyte of text each, or one text that is longer."""
    bounds = text_bytes(batch[column])[1]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _hash_slice(data: np.ndarray, starts: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjacent texts and the byte place of each word."""
    solid = ~gaps[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    starts = starts[starts < len(data)]
    first[starts] = solid[starts]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.zeros(0, np.uint64), begin
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    end = np.flatnonzero(last)
    up, down = _POWERS.upto(len(data))
    sums = np.cumsum(_VALUE[data] * up, dtype=np.uint64)
    before = np.where(begin > 0, sums[np.maximum(begin, 1) - 1], np.uint64(0))
    return scramble((sums[end] - before) * down[begin] + (end - begin).astype(np.uint64)), begin


def hash_words(
    texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the n + 1 places where each text's begin.

    Whole texts are hashed in slices of half a megabyte, so that working memory follows the
    longest text, not the batch. ``gaps`` tells which bytes end a word.
    """
    data, bounds = text_bytes(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1)
        starts = bounds[at : to + 1] - bounds[at]
        found, places = _hash_slice(data[bounds[at] : bounds[to]], starts[:-1], gaps)
        hashes.append(found)
        counts.append(np.diff(np.searchsorted(places, starts)))
        at = to
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = words[:n]
    for k in range(1, size):
        out = chain(out, words[k : k + n])
    return np.unique(out)
