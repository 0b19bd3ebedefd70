"""Scoring texts with a maximum-entropy language model trained on the corpus.

The probability of a word is that of its class in the context, times that of its part of the
class in the context, times its share of the part. The first two are softmaxes over hashed
n-gram and skip features, trained by gradient steps; the last follows from smoothed counts.

Training works on blocks of neighbouring texts, all at the same time. Each block makes gradient
steps over its own texts and returns its weights, and Spark averages them per feature, by how
often each block saw it. So no text is shuffled for it.

Every word that a block has several times gets weights of its own as a context, so they grow
with the corpus and stay in a table, beside the counts of all words. Other words share weights
by a hash. To score texts, each block of them is joined with the rows of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.class_model import (
    CLASSES, END, OWN_CLASSES, PARTS, SCALE, SHARED, WIDTH, WORD_ROWS, Classes, Tokens, contexts, found_at, log10_words, packed, tokens_of, train,
    unpacked,
)
from lendscope.llm.stored import per_batch, stored, text_rows
from lendscope.llm.words import texts_of

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2**25

#: Words that a task trains on at least, if the corpus has so many. Small partitions are put together for it.
TASK_WORDS = 3_000_000

#: How often a block must have a word for giving it weights of its own.
OFTEN = 3

RATE = 1.0

#: Rows of weights that are packed or averaged at once.
BATCH_ROWS = 10_000

#: What is known of a context: how often it was trained, and its weights as bytes.
WEIGHTS = "key long, seen long, weights binary"


@dataclass
class LanguageModel:
    """Counts and weights of all words (``key``, ``n``, ``weights``), and what all texts share."""

    words: DataFrame
    shared: np.ndarray
    classes: Classes
    train_tokens: int
    distinct_tokens: int


def _count(rows: DataFrame) -> DataFrame:
    """Counts of all words, with their spelling group."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = [tokens_of(texts) for texts in texts_of(batch.column("text"))]
        words, first, n = np.unique(np.concatenate([x.values for x in tokens]), return_index=True, return_counts=True)
        groups = np.concatenate([x.groups for x in tokens])[first]
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(groups), pa.array(n)], names=["word", "spelled", "n"])

    found = rows.select("text").mapInArrow(per_batch(count), "word long, spelled long, n long")
    return stored(found.groupBy("word", "spelled").agg(F.sum("n").alias("n")), "word_counts")


def _classes(counts: DataFrame) -> Classes:
    """Classes for the most frequent words, and the sizes of all parts of classes: the counts of their words, each plus one."""
    most = counts.where(F.col("word") != int(END)).orderBy(F.col("n").desc(), "word").limit(OWN_CLASSES).collect()
    sizes = np.ones((CLASSES, PARTS))
    for row in counts.groupBy("spelled", F.pmod("word", F.lit(PARTS)).alias("part")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        sizes[1 + OWN_CLASSES + row.spelled, row.part] += row.size
    own = np.sort(np.array([row.word for row in most], np.int64).view(np.uint64))
    special = counts.where(F.col("word").isin([int(END), *map(int, own.view(np.int64))]))
    for row in special.collect():
        # The end and the most frequent words are classes of their own and leave those of their spelling.
        sizes[1 + OWN_CLASSES + row.spelled, row.word % PARTS] -= row.n + 1
        sizes[0 if row.word == int(END) else 1 + np.searchsorted(own, np.uint64(row.word % 2**64)), row.word % PARTS] += row.n + 1
    return Classes(own, sizes)


def _tokens(texts: list[pa.Array]) -> Iterator[Tokens]:
    """The words of all texts, some texts at a time; a block's words all at once would take much memory."""
    return (tokens_of(x) for column in texts for x in texts_of(column))


def _weight_rows(keys: np.ndarray, seen: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    data, offsets = packed(weights)
    column = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen.astype(np.int64)), column], names=["key", "seen", "weights"])


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Weights of each row of a binary column, in steps."""
    values = column.to_pylist()
    return unpacked(b"".join(values), np.fromiter(map(len, values), np.int64, len(values)))


def _learn(texts: list[pa.Array], classes: Classes) -> Iterator[pa.RecordBatch]:
    """Weights after gradient steps over some texts: the shared ones, and those of the words that stand there often."""
    words, n = np.unique(np.concatenate([tokens.values for tokens in _tokens(texts)]), return_counts=True)
    own = words[n >= OFTEN]
    weights = np.zeros(((SHARED + len(own)) * WORD_ROWS, WIDTH), np.float32)
    seen = np.ones(len(weights), np.float32)
    for tokens in _tokens(texts):
        train(weights, seen, contexts(tokens, own), tokens, classes, RATE)
    times = seen.reshape(-1, WORD_ROWS).max(axis=1) - 1
    keys = np.append(np.arange(SHARED), own.view(np.int64))
    weights = weights.reshape(len(times), -1)
    for start in range(0, len(times), BATCH_ROWS):
        used = start + np.flatnonzero(times[start : start + BATCH_ROWS])
        yield _weight_rows(keys[used], times[used], weights[used])


def _train(rows: DataFrame, classes: Classes, tasks: int) -> DataFrame:
    """Weights of all contexts, averaged over the blocks that trained them."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            column = batch.column("text")
            texts, size = [*texts, column], size + column.nbytes
            if size >= BLOCK_BYTES:
                yield from _learn(texts, classes)
                texts, size = [], 0
        if sum(map(len, texts)):
            yield from _learn(texts, classes)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen, sums = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, WORD_ROWS * WIDTH), np.float32)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                count = batch.column("seen").to_numpy()
                keys, seen = np.append(keys, batch.column("key").to_numpy()), np.append(seen, count)
                sums = np.concatenate([sums, _vectors(batch.column("weights")) * (count[:, None] / np.float32(SCALE))])
                first = np.flatnonzero(np.append(True, np.diff(keys) != 0))
                keys, seen, sums = keys[first], np.add.reduceat(seen, first), np.add.reduceat(sums, first, axis=0)
                # The next rows may go on with the last key.
                yield _weight_rows(keys[:-1], seen[:-1], sums[:-1] / seen[:-1, None])
                keys, seen, sums = keys[-1:], seen[-1:], sums[-1:]
        if len(keys):
            yield _weight_rows(keys, seen, sums / seen[:, None])

    # Sorted, so that sums don't depend on which task ended first.
    found = rows.select("text").coalesce(tasks).mapInArrow(learn, WEIGHTS).repartition("key").sortWithinPartitions("key", "seen", "weights")
    return found.mapInArrow(average, WEIGHTS)


def fit_language_model(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LanguageModel:
    """Count all words of ``documents`` and train the weights of their contexts on all of them.

    A null or blank text is just its end. Without documents, all words are equally unknown.
    """
    rows = text_rows(documents, id_column, text_column)
    counts = _count(rows)
    classes = _classes(counts)
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens = total.tokens or 0
    weights = _train(rows, classes, max(1, tokens // TASK_WORDS)).drop("seen")
    words = stored(counts.select(F.col("word").alias("key"), "n").join(weights, "key", "full"), "context_weights")
    # Only shared weights have no count. Their number is fixed.
    found = words.where("n IS NULL").select("key", "weights").toArrow()
    shared = np.zeros((SHARED, WORD_ROWS * WIDTH), np.int8)
    shared[found["key"].to_numpy()] = _vectors(found["weights"])
    return LanguageModel(words.where("n IS NOT NULL"), shared, classes, tokens, total.distinct)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of the block of neighbouring texts that each belongs to."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, done = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = done + np.cumsum(sizes)
            yield batch.append_column("block", pa.array(first + (ends - sizes) // BLOCK_BYTES))
            done = int(ends[-1]) if len(ends) else done

    id_type = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(number, f"id {id_type}, text binary, block long"), "text_blocks")


def score_texts(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text, one row per input row.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (by smoothed counts alone) and ``score`` (by the model).
    A null or blank text is just its end. Null ids and repeated rows are scored like others.
    """
    rows = _in_blocks(text_rows(documents, id_column, text_column))
    shared = documents.sparkSession.sparkContext.broadcast((model.shared, model.classes))
    all_words = math.log10(model.train_tokens + model.distinct_tokens + 1)

    def needed(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks, found = batch.column("block").to_numpy(), []
        for block in np.unique(blocks):
            texts = batch.column("text").filter(pa.array(blocks == block))
            words = np.unique(np.concatenate([tokens.values for tokens in _tokens([texts])]))
            found.append((np.full(len(words), block), words.view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["block", "key"])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        shared_weights, classes = shared.value
        found = found.take(np.argsort(found["key"].to_numpy().view(np.uint64)))
        words, counts = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
        trained = found["weights"].is_valid()
        own = words[trained.to_numpy()]
        weights = np.concatenate([shared_weights, _vectors(found["weights"].filter(trained))]).reshape(-1, WIDTH)
        parts = []
        for tokens in _tokens(texts["text"].chunks):
            place = found_at(tokens.values, words)
            n = np.where(place >= 0, np.append(counts, 0)[place], 0)
            chances = log10_words(weights, contexts(tokens, own), tokens, n, classes)
            each = (n > 0, np.log10(n + 1) - all_words, chances)
            parts.append([np.diff(tokens.offsets), *(np.add.reduceat(x, tokens.offsets[:-1], dtype=float) for x in each)])
        n_tokens, known, base, chance = (np.concatenate(x) for x in zip(*parts, strict=True))
        columns = [texts["id"], *map(pa.array, (n_tokens, known.astype(np.int64), base, chance))]
        return pa.table(columns, names=["id", "n_tokens", "n_known", "base_score", "score"])

    # Partitioned by word for the join already, so that finding distinct ones needs no shuffle more.
    keys = rows.select("block", "text").mapInArrow(per_batch(needed), "block long, key long").repartition("key").distinct()
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    scored = rows.groupBy("block").cogroup(keys.join(model.words, "key").groupBy("block")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
