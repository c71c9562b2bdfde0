"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are read straight from the batch's
UTF-8 buffer, so no Python object is made for a word, and memory follows the
batch, not the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial over a word's bytes.
BASE = 0x9E3779B97F4A7C13
#: Bytes hashed at a time; only the working arrays depend on it, not the result.
BLOCK = 1 << 15
#: Bytes of text that a slice of a batch holds.
SLICE = 1 << 22

_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """hashes: a word each, text after text; starts: where each text's words begin, and the end."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    if not _TABLES:
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(BLOCK + 1, factor, np.uint64)
            steps[0] = 1
            _TABLES[name] = np.multiply.accumulate(steps)
    return _TABLES["up"], _TABLES["down"]


def _in_word(data: np.ndarray) -> np.ndarray:
    return (data != 32) & ((data < 9) | (data > 13))


def _values(data: np.ndarray, lower: bool) -> np.ndarray:
    """Bytes as the polynomial's coefficients: none is 0, so that length counts."""
    if lower:
        data = data | (((data - np.uint8(65)) < 26).view(np.uint8) << np.uint8(5))
    values = data.astype(np.uint64)
    values += np.uint64(1)
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offset in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text each, so that working arrays follow ``size``; a longer text is alone."""
    ends = text_bytes(batch[column])[1][1:]
    at, done = 0, 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes, and where each text's words begin."""
    part = _in_word(data)
    begins, ends = part.copy(), part.copy()
    begins[1:] &= ~part[:-1]
    ends[:-1] &= ~part[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text's end also ends its last word
    begins[edges] |= part[edges]
    ends[edges - 1] |= part[edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def hash_words(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text, with A-Z in lower case where asked."""
    data, offsets = text_bytes(texts)
    first, last, starts = word_bounds(data, offsets)
    up, down = _powers()
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        # A block of whole words; a word longer than a block is hashed piece by piece below.
        stop = max(at + 1, int(np.searchsorted(last, first[at] + BLOCK, "right")))
        begin, end = int(first[at]), int(last[stop - 1])
        if end - begin > BLOCK:
            value = 0
            for piece in range(begin, end, BLOCK):
                part = _values(data[piece : min(end, piece + BLOCK)], lower)
                value = (value + int((part * up[: len(part)]).sum()) * pow(BASE, piece - begin, 1 << 64)) % (1 << 64)
            hashes[at] = value
        else:
            part = _values(data[begin:end], lower)
            part *= up[: len(part)]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=sums[1:])
            from_, to = first[at:stop] - begin, last[at:stop] - begin
            hashes[at:stop] = (sums[to] - sums[from_]) * down[from_]
        at = stop
    return Words(mix(hashes), starts)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words that begin at each place; the last n - 1 places have none."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : i + len(total)]
    return mix(total)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text, sorted, and where each text's begin.

    A text of fewer words has its whole sequence as the only shingle; a text
    without words has none.
    """
    counts = np.diff(words.starts)
    all_grams = ngrams(words.hashes, n)
    sets, sizes = [], np.zeros(len(counts) + 1, np.int64)
    for i, count in enumerate(counts):
        begin = words.starts[i]
        if count >= n:
            own = np.sort(all_grams[begin : begin + count - n + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif count:
            own = ngrams(words.hashes[begin : begin + count], int(count))
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)
