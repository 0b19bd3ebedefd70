"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after another. The linear model of each reads the terms of a
text and the probabilities that the chain gave the categories before it. While the chain is
trained, those probabilities come from models that have not seen the text (out-of-fold), so
that a later model learns to trust them only as far as they hold on new texts.

A term is a word, or the beginning of a longer one, so that inflected and compound words
count too. Models are fitted on a bounded sample of labelled documents. Documents are scored
where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.stored import per_batch, stored, text_rows
from lendscope.llm.words import Texts, mix, prefix_sums, span_hashes, texts_of, words_of

#: Lengths in bytes of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6, 7, 8)


def _letters() -> np.ndarray:
    """What each byte reads as: small letters for capitals, itself for other letters, a blank for the rest."""
    read = np.full(256, 0x20, np.uint8)
    read[0x80:] = np.arange(0x80, 0x100)
    read[0x61:0x7B] = read[0x41:0x5B] = np.arange(0x61, 0x7B)
    return read


LETTERS = _letters()
SYMBOLS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"))


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms with the number of their text: words, their beginnings, and single symbols."""
    letters = Texts(LETTERS[texts.data], texts.offsets, texts.first)
    sums = prefix_sums(letters.data)
    words = words_of(letters, sums=sums)
    text = words.text_of_word()
    found, owner = [words.hashes], [text]
    for length in BEGINNINGS:
        longer = words.ends - words.starts > length
        starts = words.starts[longer]
        found.append(span_hashes(sums, starts, starts + length))
        owner.append(text[longer])
    symbols = np.flatnonzero(SYMBOLS[texts.data])
    found.append(mix(texts.data[symbols].astype(np.uint64)))
    owner.append(np.searchsorted(texts.offsets, symbols, "right") - 1)
    return np.concatenate(found), np.concatenate(owner)


def term_features(texts: Texts, chosen: np.ndarray) -> np.ndarray:
    """Logarithmic counts of the terms in ``chosen`` (sorted), one row per text."""
    if not len(chosen):
        return np.zeros((len(texts), 0), np.float32)
    found, owner = terms(texts)
    place = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
    hit = chosen[place] == found
    counts = np.bincount(owner[hit] * len(chosen) + place[hit], minlength=len(texts) * len(chosen))
    return np.log1p(counts.reshape(len(texts), len(chosen))).astype(np.float32)


def _chances(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities by a linear model; its last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def fit_linear(rows: np.ndarray, marks: np.ndarray, ridge: float, steps: int = 12) -> np.ndarray:
    """Logistic regression with a squared penalty, by Newton steps. Without rows all weights are 0."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 0.01
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chances = _chances(rows[:, :-1], weights)
        slope = rows.T @ (chances - marks) + penalty * weights
        bend = (rows * (chances * (1 - chances))[:, None]).T @ rows + np.diag(penalty)
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


@dataclass
class ToxicityChain:
    """Categories in their order, the terms that all models read, and each model's weights."""

    categories: list[str]
    chosen: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each category, a column each."""
        rows = rows.astype(np.float64)
        for weights in self.weights:
            rows = np.column_stack([rows, _chances(rows, weights)])
        return rows[:, len(self.chosen) :]


def train_chain(categories: list[str], chosen: np.ndarray, rows: np.ndarray, marks: np.ndarray, folds: int, ridge: float) -> ToxicityChain:
    """Fit the models in order. ``marks`` has a column per category, NaN where a label is missing."""
    chain, rows = ToxicityChain(categories, chosen), rows.astype(np.float64)
    # Texts with equal features share a fold, so no model is asked about a copy of what it learned from.
    _, first, same = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    fold = first.argsort().argsort()[same.ravel()] % folds
    for i in range(len(categories)):
        known = ~np.isnan(marks[:, i])
        chain.weights.append(fit_linear(rows[known], marks[known, i], ridge))
        if i + 1 < len(categories):
            unseen = np.empty(len(rows))
            for k in range(folds):
                others = known & (fold != k)
                unseen[fold == k] = _chances(rows[fold == k], fit_linear(rows[others], marks[others, i], ridge))
            rows = np.column_stack([rows, unseen])
    return chain


def _telling_terms(sample: DataFrame, categories: list[str], count: int) -> np.ndarray:
    """For each category, the ``count`` terms whose presence goes most with its labels."""
    names = [f"{side}_{i}" for i in range(len(categories)) for side in ("with", "without")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, owner = [], []
        for texts in texts_of(batch.column("text")):
            values, text = terms(texts)
            order = np.lexsort((values, text))
            values, text = values[order], text[order]
            fresh = np.append(True, (np.diff(text) != 0) | (values[1:] != values[:-1]))[: len(values)]
            found.append(values[fresh])
            owner.append(text[fresh] + texts.first)
        distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        owner = np.concatenate(owner)
        counts = []
        for i in range(len(categories)):
            marks = batch.column(f"mark_{i}").to_numpy(zero_copy_only=False).astype(np.float64)[owner]
            counts += [np.bincount(place[marks == side], minlength=len(distinct)) for side in (1, 0)]
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], names=["term", *names])

    found = sample.mapInArrow(per_batch(work), ", ".join(["term long", *(f"{x} long" for x in names)]))
    found = stored(found.groupBy("term").agg(*(F.sum(x).cast("double").alias(x) for x in names)), "term_counts")
    sizes = sample.agg(*(F.count_if(F.col(f"mark_{i}") == side).cast("double") for i in range(len(categories)) for side in (1, 0))).first()
    chosen = []
    for i in range(len(categories)):
        yes, no, all_yes, all_no = F.col(f"with_{i}"), F.col(f"without_{i}"), *map(F.lit, sizes[2 * i : 2 * i + 2])
        rest = all_yes + all_no - yes - no
        link = F.pow(yes * all_no - no * all_yes, F.lit(2)) / ((yes + no) * rest)
        told = found.where((yes + no > 2) & (rest > 0)).orderBy(link.desc(), "term").limit(count)
        chosen += [row.term for row in told.select("term").collect()]
    return np.unique(np.array(chosen, np.int64).view(np.uint64))


def fit_toxicity_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text_column: str = "text",
    max_labelled: int = 10000, terms_each: int = 300, folds: int = 3, ridge: float = 1.0,
) -> ToxicityChain:
    """Train a chain over the label columns ``categories``, 0 or 1 each, in that order.

    Learns from up to ``max_labelled`` labelled documents, picked by a hash of their id. Missing
    labels are left out for their own category only. Rows without an id or a text don't take
    part. A category without any label gets probability 0.5 everywhere.
    """
    marks = labels.select(F.col(id_column).alias("label_id"), *(F.col(c).cast("int").alias(f"mark_{i}") for i, c in enumerate(categories)))
    names = [f"mark_{i}" for i in range(len(categories))]
    marks = marks.where(F.coalesce(*names).isNotNull()).orderBy(F.xxhash64("label_id"), "label_id", *names).limit(max_labelled)
    rows = text_rows(documents, id_column, text_column).where("text is not null")
    sample = stored(rows.join(F.broadcast(marks), F.col("id") == F.col("label_id")).select("text", *names), "toxicity_sample")
    chosen = _telling_terms(sample, categories, terms_each)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row.tobytes() for texts in texts_of(batch.column("text")) for row in term_features(texts, chosen)]
        return pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), pa.array(rows, pa.binary())], names=[*names, "features"])

    schema = ", ".join([*(f"{x} int" for x in names), "features binary"])
    # Rows arrive in any order; a fixed one gives equal folds and sums.
    found = sample.mapInArrow(per_batch(work), schema).orderBy(F.xxhash64("features"), *names).toArrow()
    matrix = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(len(found), len(chosen))
    known = np.array([found[x].to_pandas().to_numpy(np.float64, na_value=np.nan) for x in names]).T
    return train_chain(categories, chosen, matrix, known, folds, ridge)


def score_toxicity(documents: DataFrame, chain: ToxicityChain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability of every category for every document, as ``<category>_score``.

    Null and blank texts are scored by their lack of terms. One row per input row; ids may be
    null or repeated.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [f"{c}_score" for c in chain.categories]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        chain = shared.value
        # Sums differ in their last digits by the size of a batch.
        scores = np.concatenate([chain.score(term_features(texts, chain.chosen)) for texts in texts_of(batch.column("text"))]).round(6)
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, scores.T.copy())], names=["id", *names])

    rows = text_rows(documents, id_column, text_column)
    schema = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"`{x}` double" for x in names)])
    return rows.mapInArrow(per_batch(work), schema).withColumnRenamed("id", id_column)
