"""Near-duplicate embeddings: all pairs by cosine, in small-integer tiles with exact error bounds.

Each unit vector is rounded to 8-bit integers and a scale. Products of tiles of such
vectors are exact integers; the rounding error of each vector bounds how far a product can
be from the true cosine. Only pairs that may reach the threshold are computed again in
double precision.

Vectors are dealt to blocks, and each pair of blocks is a task's work. A task sums up links
per vector and keeps at most one tie per vector for the components, so a group of a
thousand near copies gives a thousand rows and not a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.stored import stored

TILE = 1024


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, the length of each rounded vector, and of what rounding took off."""
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    rounded = codes * scales[:, None]
    return codes, scales, np.linalg.norm(rounded, axis=1), np.linalg.norm(units - rounded, axis=1)


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Tie ends of links to their smallest common root."""
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        while (root[root] != root).any():
            root = root[root]


def linked(units: np.ndarray, weights: np.ndarray, first: np.ndarray, within: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted number of links of each vector, and a root that its component shares.

    ``first`` marks the first block. If ``within``, pairs lie inside it; else each pair has one vector of either block.
    """
    codes, scales, lengths, errors = quantised(units)
    links, root = np.zeros(len(units), np.int64), np.arange(len(units))
    left = np.flatnonzero(first)
    right = left if within else np.flatnonzero(~first)
    for i in range(0, len(left), TILE):
        rows = left[i : i + TILE]
        own = codes[rows].astype(np.float32)
        for j in range(i if within else 0, len(right), TILE):
            columns = right[j : j + TILE]
            # Below 2**24, sums of integers are exact in single precision: up to 1040 dimensions.
            about = (own @ codes[columns].T.astype(np.float32)) * scales[rows, None] * scales[columns]
            slack = errors[rows, None] * (lengths[columns] + errors[columns]) + lengths[rows, None] * errors[columns]
            possible = about + slack >= threshold - 1e-5
            r, c = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
            if not len(r):
                continue
            exact = units[rows[r]] @ units[columns[c]].T >= threshold
            exact &= possible[np.ix_(r, c)]
            a, b = np.nonzero(exact)
            a, b = rows[r[a]], columns[c[b]]
            if within:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, weights[b], len(units)).astype(np.int64) + np.bincount(b, weights[a], len(units)).astype(np.int64)
            if len(a):
                root = _roots(root, a, b)
    return links, root


def link_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    block_vectors: int = 8192,
    least_blocks: int = 8,
) -> DataFrame:
    """Link all vectors whose cosine reaches ``threshold``: one row per input row.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable by links, the own one included) and ``kept`` (whether that is the own id).

    A vector that is null or all zero, or has a null or non-finite component, links with
    nothing; so do vectors of different lengths. Equal vectors are linked and are compared with
    others once. A row with a null id counts as a link of others, but has no component of its own.

    The work grows with the square of the number of different vectors, the shuffled rows with
    the number of vectors times that of blocks.
    """
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(sound, vector).alias("vector"))
    # A vector that only rows without an id have gets a number above all ids.
    stand_in = F.xxhash64("vector").bitwiseAND(2**62 - 1).bitwiseOR(2**62)
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    classes = stored(classes.select("vector", F.coalesce(F.col("least").cast("long"), stand_in).alias("class"), "copies"), "vectors")
    blocks = max(least_blocks, -(-classes.count() // block_vectors))
    unit_of = lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b"))
    units = (
        classes.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int"))
        .withColumn("unit", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), unit_of)))
        .withColumn("at", (F.col("unit.b") * (F.col("unit.b") + 1) / 2 + F.col("unit.a")).cast("int"))
        .select("class", "copies", "vector", "at", (F.col("block") == F.col("unit.a")).alias("first"), (F.col("unit.a") == F.col("unit.b")).alias("within"))
        .repartitionById(blocks * (blocks + 1) // 2, F.col("at"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        sizes = np.diff(table["vector"].combine_chunks().offsets.to_numpy())
        ids, copies = table["class"].to_numpy(), table["copies"].to_numpy()
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            part = table.take(pa.array(own))
            matrix = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(own), size)
            # Scaling first keeps very large and very small components from leaving the range of doubles.
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            links, root = linked(matrix, copies[own], part["first"].to_numpy(), part["within"][0].as_py(), threshold)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[own[found]]), pa.array(links[found]), pa.array(ids[own[root[found]]])], names=["class", "links", "root"])

    found = stored(units.mapInArrow(compare, "class long, links long, root long"), "vector_links")
    joined = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = (
        classes.join(links, "class", "left")
        .join(joined, F.col("class") == F.col("node"), "left")
        .select(
            F.col("vector").alias("known"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component"),
        )
    )
    return rows.join(known, F.col("vector") == F.col("known"), "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).cast("long").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
