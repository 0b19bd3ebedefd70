"""From raw documents to a tokenized training mix.

``STAGES`` lists the steps in order. Each takes a session, the documents that the step before
kept, and the data folder, and returns the documents that go on; the last returns token ids.
``run`` applies all of them to the folder's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.jobs import PIECE_MODEL
from lendscope.llm.mixing import mixed_documents
from lendscope.llm.pieces import encode_pieces
from lendscope.llm.repetition import repetition_rules
from lendscope.llm.set_join import link_sets
from lendscope.llm.shared_passages import remove_shared_passages
from lendscope.llm.stored import ROW_MARKS, keyed_rows, stored, table


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short or mostly repeat themselves.

    Each row is judged by its own text; a null text is too short.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return repetition_rules(rows, id_column="row").where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep one; of equal rows, one too.

    The smallest id stays. Rows without an id, and rows that share one, are documents like
    others and come last. A text without words is like no other.
    """
    rows = keyed_rows(docs, "doc_id")
    found = link_sets(rows.select("key", "row.text"), id_column="key", shingle_words=5, percent=80)
    kept = stored(found.where("key = component_id").select(F.col("key").alias("kept_key")).distinct(), "kept-keys")
    rows = rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi")
    # Only rows without an id of their own can be copies of each other in every column.
    copies = rows.where(F.col("key") >= ROW_MARKS).dropDuplicates(["key"])
    return rows.where(F.col("key") < ROW_MARKS).unionByName(copies).select("row.*")


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that stand in several places; documents of which nothing is left go.

    A text without such passages stays as it is. Equal texts lose all that they share.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    cut = remove_shared_passages(docs.select(others, "text"), id_column="row", keep_spacing=True).where("n_removed < n_words")
    own = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of all sources by their weights; a text that is taken several times has several rows.

    Rows without a source are a source of their own.
    """
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of every text; none for a null or empty one."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).select("doc_id", "ids")


STAGES = [
    ("quality rules", drop_repetitive),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", drop_shared_passages),
    ("mixing sources", mix_by_source),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
