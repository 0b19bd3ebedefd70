"""Document quality by the votes of similar labelled documents.

Texts become counts of hashed words and of character patterns, and a singular value
decomposition of the labelled ones gives a small space of latent features. In it, each
document is compared with every labelled one by cosine; the most similar vote for their
label with the weight of their similarity.

The labelled vectors are a bounded table that each task gets whole. Documents are scored
where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.stored import per_batch, text_rows
from lendscope.llm.words import Texts, texts_of, words_of

WORD_FEATURES, PATTERN_FEATURES = 384, 512
FEATURES = WORD_FEATURES + PATTERN_FEATURES + 16


def _kinds() -> np.ndarray:
    """A kind from 0 to 7 for each byte: other, small letter, capital, digit, blank, line feed, punctuation, symbol."""
    kinds = np.full(256, 7, np.int64)
    kinds[128:] = 0
    for kind, characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"()-?"), 1):
        kinds[list(characters)] = kind
    return kinds


KINDS = _kinds()


def features(texts: Texts) -> np.ndarray:
    """Feature counts of each text: hashed words, patterns of three kinds of characters, and repetition."""
    words = words_of(texts, lower=True)
    n, text = len(texts), words.text_of_word()
    counts = np.bincount(text * FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64), minlength=n * FEATURES)
    kinds = KINDS[texts.data]
    if len(kinds) > 2:
        patterns = kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:]
        owner = np.repeat(np.arange(n), np.diff(texts.offsets))[2:]
        counts = counts + np.bincount(owner * FEATURES + WORD_FEATURES + patterns, minlength=n * FEATURES)
    rows = counts.reshape(n, FEATURES).astype(np.float32)
    # Words that equal the word one to eight places before show texts that go round in circles.
    for back in range(1, 9):
        same = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back]) if len(text) > back else np.zeros(0, bool)
        rows[:, FEATURES - 16 + back] = np.bincount(text[back:][same], minlength=n)
    sizes = np.maximum(words.counts, 1)
    rows[:, :WORD_FEATURES] /= sizes[:, None]
    rows[:, WORD_FEATURES:-16] /= np.maximum(np.diff(texts.offsets), 1)[:, None]
    rows[:, -16:] /= sizes[:, None]
    rows[words.counts == 0] = 0
    return np.sqrt(rows)


@dataclass
class Votes:
    """Labelled vectors in the latent space, and how to get there."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    power: float

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        latent = (rows - self.centre) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
        scores = np.empty(len(rows))
        k = min(self.neighbours, len(self.labels))
        for i in range(0, len(rows), 512):
            cosines = self.place(rows[i : i + 512]) @ self.vectors.T
            nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3) ** self.power
            weights = weights.astype(np.float64)
            # Products in single precision differ in their last digits by the size of a batch.
            scores[i : i + 512] = np.round((weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 5)
        return scores


def _text_features(documents: DataFrame) -> DataFrame:
    """Features of ``text`` as single-precision bytes, beside ``id`` and ``label``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row.tobytes() for texts in texts_of(batch.column("text")) for row in features(texts)]
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])

    return documents.mapInArrow(per_batch(work), "label int, features binary")


def fit_votes(
    documents: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", text_column: str = "text",
    max_labelled: int = 6000, latent: int = 64, neighbours: int = 15, power: float = 4.0,
) -> Votes | None:
    """Place up to ``max_labelled`` labelled documents, picked by a hash of their id, in a latent space.

    Rows without an id, a label or a text don't take part. Without any, there is no model.
    """
    marks = labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    picked = marks.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_labelled)
    rows = text_rows(documents, id_column, text_column).where("text is not null")
    found = _text_features(rows.join(F.broadcast(picked), F.col("id") == F.col("label_id"))).toArrow()
    if not len(found):
        return None
    matrix = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(len(found), FEATURES)
    order = np.lexsort(matrix[:, ::97].T)  # rows arrive in any order; sums in a fixed one give equal results
    matrix, marks = matrix[order], found["label"].to_numpy()[order].astype(np.float64)
    centre = matrix.mean(axis=0)
    _, axes = np.linalg.eigh((matrix - centre).T.astype(np.float64) @ (matrix - centre))
    votes = Votes(centre, axes[:, -latent:].astype(np.float32), np.zeros(0), marks, neighbours, power)
    votes.vectors = votes.place(matrix)
    return votes


def score_documents(documents: DataFrame, votes: Votes | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score`` of every document, from 0 to 1; higher means that label 1 is likelier.

    Texts that are null or have no words are placed like any other, by their lack of features.
    Without a model every score is 0.5. One row per input row; ids may be null or repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(votes)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = shared.value
        scores = [votes.score(features(texts)) if votes else np.full(len(texts), 0.5) for texts in texts_of(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(scores))], names=["id", "score"])

    rows = text_rows(documents, id_column, text_column)
    scored = rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)
