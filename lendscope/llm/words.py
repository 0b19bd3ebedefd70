"""Vectorised words of many texts: positions, fingerprints, and runs of words.

A word is a maximal run of bytes other than space and the five control
characters from tab to carriage return. Texts come as one UTF-8 buffer with
offsets (the layout of an Arrow binary column), so a whole batch is cut and
fingerprinted by a few numpy passes instead of a Python loop over words.

Fingerprints have 64 bits. They are sums over a table of random values with
position weights, so equal words have equal fingerprints wherever they stand,
and two different words collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Each byte, with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C13
_RUN_STEP = 0xD6E8FEB86659FD93
_WEIGHTS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of text handled by one numpy pass; a longer text is a pass of its own.
PASS_BYTES = 500_000


def _weights(n: int) -> list[np.ndarray]:
    """Powers of the position step and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_WEIGHTS[0]) < n:
        size = max(n, PASS_BYTES + 1)
        for k, step in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _WEIGHTS[k] = np.cumprod(steps)
    return _WEIGHTS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Some texts as bytes: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array, pass_bytes: int = PASS_BYTES) -> Iterator[Texts]:
    """Cut a binary column into runs of whole texts of about ``pass_bytes``; nulls read as empty.

    ``first`` is the row of the run's first text. An empty column gives nothing.
    """
    if column.null_count:
        column = column.fill_null(b"")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(bounds, bounds[low] + pass_bytes, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Texts(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], low)
        low = high


@dataclass
class Words:
    """Words of some texts: byte spans, fingerprints, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the fingerprint of any span of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _weights(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of byte spans, the same for equal bytes at any place."""
    return mix((sums[ends] - sums[starts]) * _weights(len(sums))[1][starts])


def words_of(texts: Texts, lower: bool = False, sums: np.ndarray | None = None, breaks: np.ndarray = SPACES) -> Words:
    """Cut texts into words at the bytes marked in ``breaks``; ``lower`` reads A-Z as a-z."""
    data = LOWER[texts.data] if lower else texts.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A text's end also ends a word, even where the next text begins with one.
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(prefix_sums(data) if sums is None else sums, starts, stops)
    return Words(starts, stops, hashes, np.searchsorted(starts, texts.offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of ``length`` neighbouring values, by the run's first place.

    Runs are not cut at text ends; the caller keeps those that lie within one text.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total, done, part, size = None, 0, hashes, 1
    while True:
        if length & size:
            if total is None:
                total, done = part, size
            else:
                # what is done so far stands behind the new part
                room = len(part) - done
                total = part[:room] + total[size : size + room] * np.uint64(pow(_RUN_STEP, size, 2**64))
                done += size
        if size * 2 > length:
            return mix(total[: len(hashes) - length + 1])
        part = part[:-size] + part[size:] * np.uint64(pow(_RUN_STEP, size, 2**64))
        size *= 2


def within_text(offsets: np.ndarray, length: int) -> np.ndarray:
    """For each place where a run of ``length`` words can start, whether it ends in the same text."""
    n = int(offsets[-1])
    inside = np.zeros(max(0, n - length + 1), bool)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    inside[:] = left[: len(inside)] >= length
    return inside
