"""Vectorised words and word n-grams of whole Arrow text columns, as 64-bit hashes.

A text is split on the UTF-8 bytes of its column buffer: separators are ASCII,
so no byte of a longer character can be mistaken for one. Two different words
share a hash with a probability of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(is_word: np.ndarray) -> np.ndarray:
    lowered = np.arange(256)
    lowered[65:91] += 32
    codes = mix(lowered.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    codes[~is_word] = 0
    return codes


# Words end at ASCII white space; A-Z count as a-z.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
CODES = _byte_codes(NOT_SPACE)
# For classifiers: words end at anything but digits, letters and non-ASCII characters.
ALPHANUMERIC = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
PLAIN_CODES = _byte_codes(ALPHANUMERIC)
STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


class Words(NamedTuple):
    """Hashes of all words in order; text k owns hashes[bounds[k]:bounds[k + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    # First byte of each word, counted from the first text of the column.
    starts: np.ndarray | None = None


def read_words(texts: pa.Array, codes: np.ndarray = CODES) -> Words:
    """Words of every text of a column; null texts have none. Bytes whose code is 0 separate words."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets.astype(np.int64) - int(offsets[0])
    inside = codes[data] != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), STEP, dtype=np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(codes[data[starts[0] :]] * powers[place], starts - starts[0])
    return Words(mix(sums), np.searchsorted(starts, offsets), starts)


def in_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of text (one longer text stands alone)."""
    for batch in batches:
        texts = batch.column(column)
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset + 1 : texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            base = int(ends[start - 1]) if start else int(ends[0])
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def ngrams(words: Words, width: int) -> np.ndarray:
    """Hash of the `width` words from each word on; only those that stay within a text are meaningful."""
    count = len(words.hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums, power = np.zeros(count, np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(width):
            sums += words.hashes[k : k + count] * power
            power = power * STEP
    return mix(sums)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct `width`-word shingles of each text.

    A text of fewer words has its whole sequence as one shingle, an empty text none.
    """
    grams = ngrams(words, width)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(grams[start : end - width + 1])
        elif end > start:
            part = Words(words.hashes[start:end], np.array([0, end - start]))
            yield ngrams(part, end - start) ^ np.uint64(end - start)
        else:
            yield np.zeros(0, np.uint64)
