"""One function per corpus job: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.archives import read_archive, write_archive
from lendscope.llm.benchmark_overlap import benchmark_overlap
from lendscope.llm.language_model import fit_language_model, score_texts
from lendscope.llm.middle_spans import move_middles, restored_text
from lendscope.llm.mixing import mix_sources
from lendscope.llm.neighbour_votes import fit_votes, score_documents
from lendscope.llm.pieces import encode_pieces, encoding_digests
from lendscope.llm.repetition import repetition_rules
from lendscope.llm.set_join import link_sets
from lendscope.llm.shared_passages import remove_shared_passages
from lendscope.llm.stored import table
from lendscope.llm.toxicity import fit_toxicity_chain, score_toxicity
from lendscope.llm.vector_codes import encode_vectors, fit_codebooks
from lendscope.llm.vector_links import link_vectors
from lendscope.session import work_location

PIECE_MODEL = "piece_bpe_32k.model"


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, by component."""
    return link_vectors(table(spark, data_dir, "embeddings"))


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition_rules(table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return encoding_digests(encode_pieces(table(spark, data_dir, "documents"), model_file))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = work_location(spark, "pages")
    write_archive(table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).drop("payload")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labelled ones, by a checksum of the id, is held out of fitting."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    votes = fit_votes(documents, labels.where(~held_out), "quality")
    scored = score_documents(documents, votes)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of both labels for every document, quality first in the chain, and whether it is toxic."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    chain = fit_toxicity_chain(documents, labels, ["quality", "toxic"])
    return score_toxicity(documents, chain).withColumn("toxic", F.col("toxic_score") > 0.5)


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85% of their four-word shingles, by component."""
    return link_sets(table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that stand elsewhere too, as a digest of what is left."""
    kept = remove_shared_passages(table(spark, data_dir, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one in seven, by a checksum of the id, is held out of training."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, fit_language_model(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the words and benchmark items that they share in runs of ten words."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document with its middle lines moved to the end, and of the text restored from that."""
    moved = move_middles(table(spark, data_dir, "documents"))
    restored = restored_text(F.col("form"), F.col("output"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored).alias("restored_sha256"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error and a digest of the codebooks."""
    vectors = table(spark, data_dir, "embeddings")
    books = fit_codebooks(vectors)
    return encode_vectors(vectors, books).withColumn("codebooks_sha256", F.lit(books.digest()))
