"""Removing passages that stand more than once in a corpus, word for word.

A window is a run of a fixed number of words. Every word that lies in a window found more
than once, in any document, is removed.

Windows are sent to the shard of their anchor: the run of words in them with the smallest
hash. Equal windows have equal anchors, so a shard sees all copies of its windows. Neighbouring
windows mostly share an anchor and travel as one segment; equal segments are sent once with
their number. Each shard builds a compressed index over its segments and streams them through
it, which tells exactly which windows repeat.

Before that, two filters of fixed size drop most windows that occur once: by anchor, and then
by the whole window. That keeps a passage with thousands of different surroundings from sending
them all to one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from lendscope.llm.filters import bit_filter, bits_set, counted, passes, repeated_filter
from lendscope.llm.fm_index import Index
from lendscope.llm.stored import per_batch, stored, text_rows
from lendscope.llm.words import Texts, Words, prefix_sums, run_hashes, span_hashes, texts_of, within_text, words_of

#: Words of an anchor, as a share of the window: longer ones repeat by chance less often, shorter ones make fewer and longer segments.
ANCHOR_SHARE = 0.2

#: Different repeated windows that one shard indexes.
SHARD_WINDOWS = 200_000

#: Bits of the filter of texts that have repeated windows, as a power of two.
TEXT_FILTER_BITS = 25


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, with the place and the hash of each window's anchor."""
    inside = np.flatnonzero(within_text(words.offsets, length))
    if not len(inside):
        return inside, inside, np.zeros(0, np.uint64)
    size = max(1, int(length * ANCHOR_SHARE))
    runs = run_hashes(words.hashes, size)
    room = length - size + 1
    # The smallest of each stretch, by doubling it; the first of equal ones.
    best, reach = np.arange(len(runs)), 1
    while reach < room:
        step = min(reach, room - reach)
        other = best[step:]
        own = best[: len(other)]
        best = np.where(runs[other] < runs[own], other, own)
        reach += step
    place = best[inside]
    return inside, place, runs[place]


def _segments(words: Words, length: int, anchors: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first word, end, and anchor hash."""
    first, place, anchor = _anchors(words, length)
    kept = passes(anchors, anchor)
    first, place, anchor = first[kept], place[kept], anchor[kept]
    kept = passes(windows, run_hashes(words.hashes, length)[first]) if len(first) else kept[:0]
    first, place, anchor = first[kept], place[kept], anchor[kept]
    cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(place) != 0))
    begins, ends = np.append(0, cut + 1)[: max(1, len(first))], np.append(cut, len(first) - 1)
    if not len(first):
        return first, first, anchor
    return first[begins], first[ends] + length, anchor[begins]


def _repeated_in_shard(length: int):
    """Streams a shard's segments through its index; gives the repeated words of each as a string of bits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, copies = [], [], []
        for batch in batches:
            keys.append(batch.select(["anchor", "key"]))
            texts.append(batch.column("segment"))
            copies.append(batch.column("copies").to_numpy())
        if not keys:
            return
        cut = [words_of(x) for column in texts for x in texts_of(column)]
        _, symbols = np.unique(np.concatenate([x.hashes for x in cut]), return_inverse=True)
        symbols = symbols + 1
        offsets = np.append(0, np.cumsum(np.concatenate([x.counts for x in cut])))
        index = Index(symbols, offsets, np.concatenate(copies))
        repeated = np.concatenate([index.repeated(symbols[offsets[i] : offsets[min(i + 20_000, len(offsets) - 1)]], offsets[i : i + 20_001] - offsets[i], length) for i in range(0, len(offsets) - 1, 20_000)])
        marks = pa.array([np.packbits(repeated[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
        found = pa.Table.from_batches(keys).append_column("marks", marks)
        any_repeated = np.append(0, np.cumsum(repeated))
        yield from found.filter(pa.array(any_repeated[offsets[1:]] > any_repeated[offsets[:-1]])).to_batches()

    return search


def remove_shared_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 50,
    shard_windows: int = SHARD_WINDOWS,
    keep_spacing: bool = False,
) -> DataFrame:
    """Remove all words in windows of ``window_words`` words that stand anywhere else too, the same text included.

    Returns, for each input row, the id, ``n_words``, ``n_removed`` and ``kept_text``: the words
    that are left, joined by one space. With ``keep_spacing``, a text that loses nothing is
    returned as it is. All windows are judged on the input. A null text has no words. Repeated
    rows are copies of each other, whatever their id, and lose their shared words.

    The id may have any type, also a struct of other columns: it is only passed on.
    """
    rows = text_rows(documents, id_column, text_column).select("id", F.coalesce("text", F.lit(b"")).alias("text"))
    context = documents.sparkSession.sparkContext

    def scan(work):
        return lambda batch: pa.concat_batches([work(x, words_of(x)) for x in texts_of(batch.column("text"))])

    def count_anchors(_: Texts, words: Words) -> pa.RecordBatch:
        _, place, anchor = _anchors(words, window_words)
        return counted(anchor[np.append(True, np.diff(place) != 0)[: len(anchor)]])

    anchors = context.broadcast(repeated_filter(rows.select("text").mapInArrow(per_batch(scan(count_anchors)), "value long, n long")))

    def count_windows(_: Texts, words: Words) -> pa.RecordBatch:
        first, _, anchor = _anchors(words, window_words)
        first = first[passes(anchors.value, anchor)]
        return counted(run_hashes(words.hashes, window_words)[first] if len(first) else np.zeros(0, np.uint64))

    repeated_windows = repeated_filter(rows.select("text").mapInArrow(per_batch(scan(count_windows)), "value long, n long"))
    windows = context.broadcast(repeated_windows)

    def cut(batch: pa.RecordBatch, with_text: bool) -> pa.RecordBatch:
        owners, columns, segments = [], [], []
        for texts in texts_of(batch.column("text")):
            sums = prefix_sums(texts.data)
            words = words_of(texts, sums=sums)
            begin, end, anchor = _segments(words, window_words, anchors.value, windows.value)
            start, stop = words.starts[begin], words.ends[end - 1]
            if with_text:
                data = texts.data.tobytes()
                segments += [data[a:b] for a, b in zip(start, stop, strict=True)]
            owner = np.searchsorted(words.offsets, begin, "right") - 1
            owners.append(owner + texts.first)
            columns.append([anchor.view(np.int64), span_hashes(sums, start, stop).view(np.int64), begin - words.offsets[owner]])
        anchor, key, first = (pa.array(np.concatenate(x)) for x in zip(*columns, strict=True))
        if with_text:
            return pa.RecordBatch.from_arrays([anchor, key, pa.array(segments, pa.binary())], names=["anchor", "key", "segment"])
        owner = batch.column("text_key").take(pa.array(np.concatenate(owners)))
        return pa.RecordBatch.from_arrays([anchor, key, first, owner], names=["anchor", "key", "first", "text_key"])

    # What is removed follows from the text alone, so texts are known by their fingerprint and size.
    text_key = F.struct(F.xxhash64("text").alias("hash"), F.length("text").alias("size"))
    keyed = rows.select("text", text_key.alias("text_key"))
    # Texts are cut twice: the shards need the words of each different segment once, the documents only its key.
    segments = rows.select("text").mapInArrow(per_batch(partial(cut, with_text=True)), "anchor long, key long, segment binary")
    places = keyed.mapInArrow(per_batch(partial(cut, with_text=False)), "anchor long, key long, first long, text_key struct<hash: long, size: int>")
    distinct = segments.groupBy("anchor", "key", "segment").agg(F.count("*").alias("copies"))
    shards = distinct.repartition(max(8, -(-bits_set(repeated_windows) // shard_windows)), "anchor")
    repeated = stored(shards.mapInArrow(_repeated_in_shard(window_words), "anchor long, key long, marks binary"), "repeated_segments")

    spans = places.join(repeated, ["anchor", "key"]).groupBy(F.col("text_key").alias("of_text")).agg(F.collect_set(F.struct("first", "marks")).alias("spans"))
    spans = stored(spans, "repeated_spans")
    # Only texts that may have such spans are shuffled to meet them.
    touched = context.broadcast(bit_filter(spans.select(F.col("of_text.hash").alias("value")), TEXT_FILTER_BITS))

    def touched_rows(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(passes(touched.value, batch.column("text_hash").to_numpy()))

    def pick(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(touched_rows(batch))

    def strip(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, removed, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        spans = batch.column("spans") if "spans" in batch.schema.names else None
        for texts in texts_of(batch.column("text")):
            words = words_of(texts)
            gone = np.zeros(len(words.hashes), bool)
            for i in range(len(texts)) if spans is not None else ():
                for span in spans[texts.first + i].as_py() or ():
                    marks = np.unpackbits(np.frombuffer(span["marks"], np.uint8)).view(bool)
                    own = gone[words.offsets[i] + span["first"] : words.offsets[i + 1]][: len(marks)]
                    own |= marks[: len(own)]
            counts.append(words.counts)
            left = np.append(0, np.cumsum(~gone))[words.offsets]
            removed.append(words.counts - np.diff(left))
            own = _joined(texts.data, words.starts[~gone], words.ends[~gone], left)
            if keep_spacing:
                data = texts.data.tobytes()
                own = [text if n else data[a:b] for text, n, a, b in zip(own, removed[-1], texts.offsets[:-1], texts.offsets[1:], strict=True)]
            kept += own
        columns = [pa.array(np.concatenate(counts)), pa.array(np.concatenate(removed)), pa.array(kept, pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n_words", "n_removed", "kept_text"])

    def pass_on(batch: pa.RecordBatch) -> pa.RecordBatch:
        return strip(batch.filter(pc.invert(touched_rows(batch))))

    hashed = rows.select("id", "text", F.xxhash64("text").alias("text_hash"))
    found_schema = StructType([rows.schema["id"], StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", BinaryType())])
    met = hashed.mapInArrow(per_batch(pick), hashed.schema).withColumn("text_key", text_key).join(spans, F.col("text_key") == F.col("of_text"), "left")
    found = met.select("id", "text", "spans").mapInArrow(per_batch(strip), found_schema).unionByName(hashed.mapInArrow(per_batch(pass_on), found_schema))
    return found.select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept_text").cast("string").alias("kept_text"))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The words of each text, joined by one space."""
    # Each word and the byte behind it are copied; that byte then becomes the space.
    sizes = ends - starts + 1
    stops = np.append(0, np.cumsum(sizes))
    source = np.arange(stops[-1]) + np.repeat(starts - stops[:-1], sizes)
    text = np.append(data, np.uint8(0x20))[source]
    text[stops[1:] - 1] = 0x20
    whole = text.tobytes()
    return [whole[stops[a] : max(stops[a], stops[b] - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
