"""Filters of fixed size that tell which 64-bit values can occur more than once.

A filter is a bit per value modulo its size. It never misses a repeated value; a value that
occurs once passes only if it shares a bit with a repeated one. Tasks get the filter whole,
so most rows that can't match anything are dropped where they are read, before a shuffle. On
more data than the bits can tell apart, more rows pass, and the results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 20


def bit_filter(values: DataFrame, bits: int = 27) -> np.ndarray:
    """A filter with ``2**bits`` bits that all values of the long column ``value`` pass."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            places = batch.column("value").to_numpy().view(np.uint64) & np.uint64(2**bits - 1)
            places = np.unique(places).astype(np.int64)
            owners = places >> BLOCK_BITS
            for block in np.unique(owners):
                own = places[owners == block] & (2**BLOCK_BITS - 1)
                marks = np.zeros(2**BLOCK_BITS, bool)
                marks[own] = True
                blocks[int(block)] = blocks.get(int(block), 0) | np.packbits(marks)
        if blocks:
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks)), pa.array([x.tobytes() for x in blocks.values()], pa.binary())], names=["block", "marks"])

    dealt = values.select("value").repartition(2 ** max(0, bits - BLOCK_BITS), F.shiftright("value", BLOCK_BITS).bitwiseAND(2 ** max(0, bits - BLOCK_BITS) - 1))
    found = np.zeros(2 ** max(bits, BLOCK_BITS) // 8, np.uint8)
    for row in dealt.mapInArrow(mark, "block long, marks binary").collect():
        start = row.block * 2**BLOCK_BITS // 8
        found[start : start + 2**BLOCK_BITS // 8] |= np.frombuffer(row.marks, np.uint8)
    return found


def repeated_filter(values: DataFrame, bits: int = 27) -> np.ndarray:
    """A filter that all values pass of which the counts ``n`` come to two or more."""
    return bit_filter(values.groupBy("value").agg(F.sum("n").alias("n")).where("n > 1"), bits)


def passes(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values pass a filter."""
    places = (values.view(np.uint64) & np.uint64(len(found) * 8 - 1)).astype(np.int64)
    return (found[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1


def counted(values: np.ndarray) -> pa.RecordBatch:
    """Distinct values of an array with their counts, as rows for :func:`repeated_filter`."""
    distinct, n = np.unique(values, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], names=["value", "n"])


def bits_set(found: np.ndarray) -> int:
    """About how many different values were put into a filter."""
    size = len(found) * 8
    free = max(1, size - int(np.bitwise_count(found).sum(dtype=np.int64)))
    return round(-size * np.log(free / size))
