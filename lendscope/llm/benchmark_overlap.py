"""Benchmark items that stand in documents, found by a prefix-filtered join of word shingles.

An item is cut into windows of a fixed number of words, and a window into shingles. A document
that holds the window holds all its shingles, so it is enough to join one of them: the one that
is rarest in the documents. Where that shingle stands in a document tells where the window would
begin and end. A match must lie inside the document, and all its words must be equal.

Documents are read twice: to count the shingles that benchmark items have, and to find the rare
ones. Only places of rare shingles travel, each with the few words around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.filters import bit_filter, counted, passes
from lendscope.llm.stored import per_batch, stored, text_rows
from lendscope.llm.words import Texts, Words, run_hashes, texts_of, within_text, words_of

#: Bytes that end a word: ASCII other than digits and letters.
BREAKS = np.ones(256, bool)
BREAKS[0x30:0x3A] = BREAKS[0x41:0x5B] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False

#: Words of a shingle; an item with fewer words is one shingle.
SHINGLE_WORDS = 5

#: Bits of the filters that tell which shingles can matter, as a power of two.
FILTER_BITS = 25


def _ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of neighbouring values, each by its first place and its size."""
    offsets = np.append(0, np.cumsum(sizes))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[places]))


def _cut(texts: Texts) -> Words:
    return words_of(texts, lower=True, breaks=BREAKS)


def _item_windows(window_words: int, shingle_words: int):
    """Words and shingles of every window of benchmark items."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for texts in texts_of(batch.column("text")):
            words = _cut(texts)
            for size in np.unique(np.minimum(words.counts, window_words)):
                if not size:
                    continue
                # Long items have a window at every place, a short one has a single window.
                own = np.repeat(np.minimum(words.counts, window_words) == size, words.counts)
                first = np.flatnonzero(within_text(words.offsets, size))
                first = first[own[first]]
                shingle = min(size, shingle_words)
                count = np.full(len(first), size)
                owner = np.searchsorted(words.offsets, first, "right") - 1 + texts.first
                columns = [
                    batch.column("item").take(pa.array(owner)),
                    _ragged(words.hashes.view(np.int64), first, count),
                    _ragged(run_hashes(words.hashes, shingle).view(np.int64), first, count - shingle + 1),
                    pa.array(np.full(len(first), shingle, np.int32)),
                ]
                parts.append(pa.RecordBatch.from_arrays(columns, names=["item", "window", "shingles", "shingle_words"]))
        return pa.concat_batches(parts) if parts else None

    def run(batches):
        for batch in batches:
            found = cut(batch)
            if found is not None:
                yield found

    return run


def _hit_words(spans: Column) -> Column:
    """How many words lie in at least one span; spans may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    add = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["reach"]))).alias("n"),
        F.greatest(span["stop"], done["reach"]).alias("reach"),
    )
    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["n"])


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find every run of ``window_words`` words of a benchmark item in the documents.

    Returns, for each document row, the id, ``n_words``, ``n_hit`` (words inside any run that was
    found) and ``items`` (ids of the items they come from, as sorted strings). Words are runs of
    letters and digits; A-Z count as a-z. An item with fewer words must be found whole.

    Null and empty texts have no words and match nothing. Repeated documents each get the full
    result, and repeated items count once. An item without an id marks words, but isn't listed.
    """
    context = documents.sparkSession.sparkContext
    rows = text_rows(documents, id_column, text_column)
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("binary").alias("text"))
    shingle_words = min(shingle_words, window_words)
    schema = "item string, window array<long>, shingles array<long>, shingle_words int"
    windows = stored(items.mapInArrow(_item_windows(window_words, shingle_words), schema).distinct(), "benchmark_windows")
    sizes = [row[0] for row in windows.select("shingle_words").distinct().collect()]

    def shingles(words: Words, known: np.ndarray):
        """Size, places and hashes of the shingles that pass a filter."""
        for size in sizes:
            hashes = run_hashes(words.hashes, size)
            at = np.flatnonzero(passes(known, hashes))
            at = at[within_text(words.offsets, size)[at]]
            yield size, at, hashes[at]

    tokens = windows.select("window", F.posexplode("shingles").alias("offset", "value")).distinct()
    in_items = context.broadcast(bit_filter(tokens, FILTER_BITS))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [hashes for texts in texts_of(batch.column("text")) for _, _, hashes in shingles(_cut(texts), in_items.value)]
        return counted(np.concatenate([np.zeros(0, np.uint64), *found]))

    frequency = rows.select("text").mapInArrow(per_batch(count), "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has can't be found.
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "value", "offset"))
    prefixes = tokens.join(frequency, "value", "left").groupBy("window").agg(rarest.alias("rarest")).where("rarest.n > 0")
    prefixes = stored(prefixes.select("window", "rarest.value", "rarest.offset"), "benchmark_prefixes")
    rare = context.broadcast(bit_filter(prefixes, FILTER_BITS))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, owners, parts = [], [], []
        for texts in texts_of(batch.column("text")):
            words = _cut(texts)
            counts.append(words.counts)
            for size, at, hashes in shingles(words, rare.value):
                owner = np.searchsorted(words.offsets, at, "right") - 1
                # Only shingles of full size stand in longer windows.
                around = window_words - size if size == shingle_words else 0
                low = np.maximum(at - around, words.offsets[owner])
                high = np.minimum(at + size + around, words.offsets[owner + 1])
                owners.append(owner + texts.first)
                fields = [pa.array(low - words.offsets[owner], pa.int32()), pa.array(at - low, pa.int32()), pa.array(hashes.view(np.int64)), _ragged(words.hashes.view(np.int64), low, high - low)]
                parts.append(pa.RecordBatch.from_arrays(fields, names=["first", "place", "value", "around"]))
        columns = [batch.column("id"), batch.column("text_key"), pa.array(np.concatenate(counts))]
        if not parts:
            places = pa.nulls(len(batch), place_list)
        else:
            owner = np.concatenate(owners)
            found = pa.concat_batches(parts).take(pa.array(np.argsort(owner, kind="stable")))
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(batch))))
            places = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found.to_struct_array())
        return pa.RecordBatch.from_arrays([*columns, places], names=["id", "text_key", "n_words", "places"])

    place_list = pa.list_(pa.struct([("first", pa.int32()), ("place", pa.int32()), ("value", pa.int64()), ("around", pa.list_(pa.int64()))]))
    place_type = "array<struct<first: int, place: int, value: long, around: array<long>>>"
    id_type = rows.schema["id"].dataType.simpleString()
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    scanned = stored(keyed.mapInArrow(per_batch(find), f"id {id_type}, text_key long, n_words long, places {place_type}"), "benchmark_places")

    begin, length = F.col("place") - F.col("offset"), F.size("window")
    inside = (begin >= 0) & (begin + length <= F.size("around"))
    equal = F.slice("around", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window")
    hits = scanned.select("id", "text_key", F.inline("places")).join(prefixes, "value").where(inside & equal)
    span = F.struct((F.col("first") + begin).alias("start"), (F.col("first") + begin + length).alias("stop"))
    keys = [F.col("id").alias("hit_id"), F.col("text_key").alias("hit_text")]
    marked = stored(hits.groupBy(*keys).agg(_hit_words(F.collect_set(span)).alias("n_hit"), F.collect_set("window").alias("windows")), "benchmark_hits")
    listed = (
        marked.select("hit_id", "hit_text", F.explode("windows").alias("window"))
        .join(windows.select("window", "item"), "window")
        .groupBy(F.col("hit_id").alias("item_id"), F.col("hit_text").alias("item_text"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    same = lambda a, b: F.col("id").eqNullSafe(F.col(a)) & F.col("text_key").eqNullSafe(F.col(b))
    found = scanned.drop("places").join(marked.drop("windows"), same("hit_id", "hit_text"), "left").join(listed, same("item_id", "item_text"), "left")
    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
