"""Mixing sources to target weights: how many words each document gives to a training mix.

Every source gets a target number of words from its weight. Targets are cut into blocks
of equal size, and the blocks are apportioned by the Sainte-Laguë method: the next block
goes to the source with the highest quotient of its target and twice its blocks plus one.
A source's blocks are then dealt to shards of its documents, and each shard takes its
quota from its documents in a seeded order, starting over when a source repeats.

A large source has many shards, so no task orders more than about ``shard_documents``
documents. Only sums per source and per shard are gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.stored import keyed_rows, per_batch
from lendscope.llm.words import Texts, words_of

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. No target exceeds
    ``max_repeats`` times the source's size: sources are filled in the order in which they
    reach that limit, and what they can't take is shared by the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
        .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("total", F.sum("source_size").over(all_rows) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("per_weight", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("full", F.col("limit") <= F.col("per_weight") * F.col("weight"))
        # The first source in filling order that isn't full sets the words per weight of all the rest.
        .withColumn("at", F.row_number().over(filling))
        .withColumn("open", F.min(F.when(~F.col("full"), F.struct("at", "per_weight"))).over(all_rows))
        .withColumn("target", F.when(F.col("at") < F.coalesce("open.at", F.lit(2**31 - 1)), F.col("limit")).otherwise(F.col("open.per_weight") * F.col("weight")))
        .select("source", "source_size", "documents", "target")
    )


def apportion(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks`` to each source: whole blocks by highest quotients, as many as fill all targets together.

    Rounding at a slightly coarser and at a slightly finer block size bounds each source's
    blocks from both sides; only the quotients between the bounds are compared.
    """
    totals = targets.agg(F.sum("target").alias("words"), F.count("*").alias("n"))
    bounds = (
        targets.crossJoin(F.broadcast(totals))
        .withColumn("all_blocks", F.round(F.col("words") / block_words))
        .withColumn("exact", F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0))
        .withColumn("sure", F.floor(F.greatest(F.lit(0), F.col("all_blocks") - F.col("n")) * F.col("exact") + 0.5))
        .withColumn("most", F.floor((F.col("all_blocks") + F.col("n")) * F.col("exact") + 0.5) + 1)
    )
    open_blocks = bounds.agg((F.max("all_blocks") - F.sum("sure")).alias("open"))
    order = Window.orderBy(F.col("quotient").desc(), F.col("source").asc_nulls_last())
    won = (
        bounds.select("source", "target", F.explode(F.sequence("sure", "most")).alias("has"))
        .withColumn("quotient", F.col("target") / (2 * F.col("has") + 1))
        .where("quotient > 0")
        .withColumn("at", F.row_number().over(order))
        .crossJoin(F.broadcast(open_blocks))
        .where("at <= open")
        .groupBy("source")
        .agg(F.count("*").alias("won"))
        .withColumnRenamed("source", "winner")
    )
    return bounds.join(won, F.col("source").eqNullSafe(F.col("winner")), "left").select(
        *targets.columns, (F.col("sure") + F.coalesce("won", F.lit(0))).cast("long").alias("blocks")
    )


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    shard_documents: int = 4096,
    seed: int = 17,
    key_column: str | None = None,
) -> DataFrame:
    """What each document gives to the mix, one row per input row.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its source), ``taken``
    (words taken, repeats counted), ``copies`` (times the whole text is taken) and the word
    spans taken once more: ``[from_word, to_word)`` and, where a quota wraps around its
    shard, ``[0, wrapped_to)``. All of it depends only on the rows and the seed.

    A null text has size 0 and gives nothing. A null source is a source of its own. Repeated
    rows count each for itself, and rows with a null id are taken like others. ``key_column``
    names a column to return as ``key``, by which a row can be found again.
    """
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.col(key_column) if key_column else F.lit(None).cast("long")).alias("key"),
    )
    # Rows without an id are dealt by what else is known of them, not all to one shard.
    dealt = lambda seed: F.when(F.col("id").isNotNull(), F.xxhash64("id", F.lit(seed))).otherwise(F.xxhash64("size", "key", F.lit(seed)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = apportion(source_targets(sizes, weights, share, max_repeats), block_words)
    sources = sources.withColumn("shards", F.ceil(F.col("documents") / shard_documents)).withColumnRenamed("source", "name")
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(dealt(seed), F.col("shards"))
    )

    by_shard = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.round(F.col("blocks") * F.col("to_here") / F.col("source_size"))
    quotas = (
        placed.groupBy("source", "shard", "blocks", "source_size")
        .agg(F.sum("size").alias("shard_size"))
        .where("shard_size > 0")
        .withColumn("to_here", F.sum("shard_size").over(by_shard))
        .withColumn("reached", reached)
        .withColumn("quota", F.col("reached") - F.coalesce(F.lag("reached").over(Window.partitionBy("source").orderBy("shard")), F.lit(0)))
        .withColumn("words", F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats).cast("long"))
        .select(
            F.col("source").alias("in_source"),
            F.col("shard").alias("in_shard"),
            "shard_size",
            F.floor(F.col("words") / F.col("shard_size")).alias("copies"),
            (F.col("words") % F.col("shard_size")).alias("rest"),
            (F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("shard_size"))).alias("first"),
        )
    )
    seeded = Window.partitionBy("source", "shard").orderBy(dealt(seed + 1), "id", "size", "key")
    ends = placed.withColumn("end", F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    begin, end = F.col("end") - F.col("size"), F.col("end")
    last = F.col("first") + F.col("rest")
    found = (
        ends.join(quotas, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")), "left")
        .withColumn("from_word", F.least(F.greatest(F.col("first") - begin, F.lit(0)), F.col("size")))
        .withColumn("to_word", F.greatest(F.least(last, end) - begin, F.col("from_word")))
        .withColumn("wrapped_to", F.greatest(F.least(last - F.col("shard_size"), end) - begin, F.lit(0)))
    )
    whole = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("copies", "from_word", "to_word", "wrapped_to")]
    return found.select(F.col("id").alias(id_column), "size", "source_size", "target", *whole, *(["key"] if key_column else [])).withColumn(
        "taken", F.col("copies") * F.col("size") + F.col("to_word") - F.col("from_word") + F.col("wrapped_to")
    )


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **settings) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row for each time that a text or a part of it is taken.

    ``settings`` go to :func:`mix_sources`. Each row counts by itself, whatever its id; equal
    rows get the takes of all of them.
    """
    keyed = keyed_rows(documents, id_column)
    own = {"id": id_column, "text": text_column, "source": source_column}
    sized = keyed.select("key", *(F.col(f"row.`{c}`").alias(name) for name, c in own.items()))
    takes = mix_sources(sized, "id", key_column="key", **settings).where("taken > 0").select(F.col("key").alias("take_key"), "copies", "from_word", "to_word", "wrapped_to")
    names = documents.columns
    joined = keyed.dropDuplicates(["key"]).join(takes, F.col("key") == F.col("take_key"))
    own_text = f"c{names.index(text_column)}"
    plain = [F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(names)]
    joined = joined.select(*plain, "copies", "from_word", "to_word", "wrapped_to")
    schema = joined.select(*(f"c{i}" for i in range(len(names)))).schema

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, texts = [], []
        spans = zip(*(batch.column(c).to_pylist() for c in (own_text, "copies", "from_word", "to_word", "wrapped_to")), strict=True)
        for row, (text, copies, start, stop, wrapped) in enumerate(spans):
            parts = [text] * copies
            if stop > start or wrapped:
                data = np.frombuffer(text.encode(), np.uint8)
                words = words_of(Texts(data, np.array([0, len(data)]), 0))
                for a, b in ((start, stop), (0, wrapped)):
                    if b > a:
                        parts.append(data[words.starts[a] : words.ends[b - 1]].tobytes().decode())
            rows += [row] * len(parts)
            texts += parts
        out = batch.take(pa.array(rows, pa.int64()))
        columns = [pa.array(texts, field.type) if field.name == own_text else out.column(field.name) for field in out.schema]
        return pa.RecordBatch.from_arrays(columns, names=out.schema.names).select([f"c{i}" for i in range(len(names))])

    return joined.mapInArrow(per_batch(cut), schema).toDF(*names)
