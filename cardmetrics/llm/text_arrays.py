"""Whole Arrow columns of text as NumPy arrays: word hashes, counts per word and word n-grams.

Words are maximal runs of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return; every other character, whatever its script, is
part of a word. Texts are read in chunks that end between words, so the scratch
arrays stay small however long a text is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
IN_WORD = ~np.isin(_BYTES, np.frombuffer(WHITE_SPACE, np.uint8))
#: First bytes of UTF-8 characters, so that their number is the number of code points.
LEADING = (_BYTES & 0xC0) != 0x80
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every input bit changes about half of the output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODES = np.where(IN_WORD, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


class Words(NamedTuple):
    """Words of several texts in order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    counts: tuple[np.ndarray, ...]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets where its texts start and end; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), ends


def _chunks(data: np.ndarray, start: int, stop: int, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    while start < stop:
        end = min(start + CHUNK_BYTES, stop)
        while end < stop and inside[data[end]]:
            blank = np.flatnonzero(~inside[data[end:min(end + 4096, stop)]])
            end = end + int(blank[0]) if blank.size else min(end + 4096, stop)
        yield start, end
        start = end


def words(column: pa.Array, fold_case: bool = False, count: tuple[np.ndarray, ...] = (),
          prefix: int | None = None, in_word: np.ndarray = IN_WORD) -> Words:
    """Hash every word of every text to 64 bits.

    ``fold_case`` treats A-Z as a-z; with ``prefix``, only so many first bytes of
    a word count. Each table in ``count`` flags byte values;
    the result then holds, per word, how many of its bytes are flagged. Words are
    runs of the byte values that ``in_word`` flags, no white space among them.
    """
    data, offsets = utf8(column)
    table = np.where(in_word, _FOLDED if fold_case else _CODES, np.uint64(0))
    hashes, starts, counts = [], [], [[] for _ in count]
    for low, high in _chunks(data, int(offsets[0]), int(offsets[-1]), in_word):
        part = data[low:high]
        inside = in_word[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        first[edges] = inside[edges]
        at = np.flatnonzero(first)
        if not at.size:
            continue
        part, begin = part[at[0]:], at - at[0]
        spans = np.diff(begin, append=part.size)
        place = np.arange(part.size) - np.repeat(begin, spans)
        powers = np.cumprod(np.full(int(spans.max()), _MULTIPLIER))
        codes = table[part] * powers[place]
        if prefix is not None:
            codes[place >= prefix] = 0
        hashes.append(mix(np.add.reduceat(codes, begin)))
        starts.append(at + low)
        for found, flags in zip(counts, count, strict=True):
            found.append(np.add.reduceat((flags & in_word)[part], begin, dtype=np.int64))
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return Words(joined(hashes, np.uint64), np.searchsorted(joined(starts, np.int64), offsets),
                 tuple(joined(x, np.int64) for x in counts))


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter non-empty text gives one hash of its whole sequence."""
    if not hashes.size:
        return hashes
    runs = max(1, hashes.size - size + 1)
    total = np.zeros(runs, np.uint64)
    for k, weight in enumerate(np.cumprod(np.full(min(size, hashes.size), _MULTIPLIER))):
        total += hashes[k:k + runs] * weight
    return mix(total)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def slices(batch: pa.RecordBatch, column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of ``batch`` with their texts, in runs of about ``max_bytes`` of text or one longer text.

    Afterwards freed memory goes back to the system: Python workers outlive their
    tasks, and what idle ones keep is missing to those at work.
    """
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start), column.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
