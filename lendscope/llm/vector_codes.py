"""Vectors as short codes: one byte for each part, the number of the nearest codebook entry.

Components are turned into integers, and all distances, sums and means are exact. A run gives
the same codes on any cluster, however the rows are dealt. Distances come from matrix products
in double precision: integers are split into limbs so small that no sum of products reaches
2**53, where doubles stop being exact, and the products of limbs are put together as integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.stored import per_batch, stored

#: Vectors whose distances are computed at once.
TILE = 8192


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as a sum of ``limb * 2**(bits * place)``, lowest limb first."""
    limbs = []
    while True:
        if np.abs(values).max(initial=0) < 2**bits:
            return [*limbs, values.astype(np.float64)]
        limbs.append((values & (2**bits - 1)).astype(np.float64))
        values = values >> bits


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exact as long as the results fit in 64 bits."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << np.int64(bits * (i + j))
    return total


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest codebook entry, the first of equally near ones, and its squared distance."""
    # The row's own square is the same for all entries, so it is added after the choice.
    partial = (codebook * codebook).sum(axis=1) - 2 * exact_products(parts, codebook)
    code = partial.argmin(axis=1)
    return code, partial[np.arange(len(parts)), code] + (parts * parts).sum(axis=1)


def _integers(batch: pa.RecordBatch, scale: int) -> Iterator[np.ndarray]:
    """The batch's vectors as integer matrices of a few thousand rows."""
    length = len(batch.column("vector")[0])
    values = batch.column("vector").flatten().to_numpy().reshape(len(batch), length)
    for row in range(0, len(batch), TILE):
        yield np.floor(values[row : row + TILE] * scale).astype(np.int64)


@dataclass
class Codebooks:
    """Entries of each part (``parts x entries x width`` integers), and the scale of vector components."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """Components of a vector that can be encoded."""
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers by row and part, and each row's squared distance from its entries."""
        width = self.entries.shape[2]
        found = [nearest(vectors[:, k * width : (k + 1) * width], codebook) for k, codebook in enumerate(self.entries)]
        return np.stack([code for code, _ in found], axis=1), sum(error for _, error in found)


def _usable(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of all rows without null or non-finite components."""
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _fits(length: int, parts: int, scale: int) -> Column:
    """Whether a vector has the codebooks' length, and distances to it fit in 64 bits."""
    limit = isqrt((2**63 - 1) // (4 * max(1, length // parts))) // scale
    return (F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x) < limit)


def fit_codebooks(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Learn a codebook for each of ``parts`` equal parts of the vectors.

    Codebooks begin with the vectors of the smallest ids. In each round all vectors choose their
    nearest entries, and each entry becomes the mean of its parts, rounded down; an entry that
    none chose stays. Only sums and counts leave the tasks, a row for each entry component.

    The first vector sets the length; others can't be encoded. It must be a multiple of ``parts``.
    Vectors without an id come last. Of no vectors come empty codebooks.
    """
    rows = _usable(vectors, id_column, vector_column, label_column)
    order = [F.col("id").asc_nulls_last(), "vector"]
    head = rows.select("id", "vector").orderBy(*order).limit(1).first()
    length = len(head.vector) if head else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    rows = rows.where(_fits(length, parts, scale)) if length else rows.limit(0)
    first = [row.vector for row in rows.select("id", "vector").orderBy(*order).limit(entries).collect()]
    first = np.floor(np.array(first, float).reshape(len(first), parts, width) * scale).astype(np.int64)
    books = Codebooks(first.transpose(1, 0, 2).copy(), scale)

    for _ in range(rounds if len(first) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], np.int64)
            for batch in batches:
                for values in _integers(batch, scale) if len(batch) else ():
                    codes, _ = books.encode(values)
                    for part in range(parts):
                        np.add.at(sums[part], codes[:, part], values[:, part * width : (part + 1) * width])
                        counts[part] += np.bincount(codes[:, part], minlength=counts.shape[1])
            used = np.repeat(counts.ravel(), width)
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(used[at])], names=["at", "total", "n"])

        totals = rows.select("vector").mapInArrow(add_up, "at long, total long, n long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        means = books.entries.copy()
        for row in totals.collect():
            means.reshape(-1)[row["at"]] = int(row["total"]) // row["n"]
        books = Codebooks(means, scale)
    return books


def encode_vectors(
    vectors: DataFrame, books: Codebooks, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Encode all vectors: one row for each that has no null or non-finite component.

    Returns the id, ``code`` (two hex digits a part), ``error`` (squared distance from the code's
    entries) and ``label_error`` (errors summed over rows of the same label; null is a label too).
    A vector of another length than the codebooks', or so large that distances leave 64 bits, has
    a null code and a null error.
    """
    parts = books.entries.shape[0]
    rows = _usable(vectors, id_column, vector_column, label_column)
    fits = _fits(books.length, parts, books.scale) if books.entries.size else F.lit(False)
    types = {field.name: field.dataType.simpleString() for field in rows.schema}

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = batch.column("vector").is_valid()
        codes, errors = [], []
        usable = batch.filter(known)
        for values in _integers(usable, books.scale) if len(usable) else ():
            code, error = books.encode(values)
            digits = code.astype(np.uint8).tobytes().hex()
            codes += [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            errors += error.tolist()
        place = pc.if_else(known, pc.subtract(pc.cumulative_sum(known.cast(pa.int64())), 1), None)
        columns = [pa.array(codes, pa.string()).take(place), pa.array(errors, pa.int64()).take(place)]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns], names=["id", "label", "code", "error"])

    schema = f"id {types['id']}, label {types['label']}, code string, error long"
    coded = stored(rows.withColumn("vector", F.when(fits, F.col("vector"))).mapInArrow(per_batch(encode), schema), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(F.col("id").alias(id_column), "code", "error", "label_error")
