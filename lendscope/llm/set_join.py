"""Near-duplicate documents: an exact join of shingle sets by Jaccard similarity.

Documents with equal sets are one class. Classes are listed under the rarest shingles of
their set; two similar sets must share several of these. Lists are not compared member by
member. Similar sets have similar answers, so each is used to derive the other's:

1. Every class is compared with one leader per round, a class that shares its lists. If the
   two are similar, the class follows the leader and leaves the lists to it. A list of a
   thousand near copies so shrinks to a few entries.
2. Leaders that share enough lists are compared. All sets list their shingles in one order, so
   the place of a shared entry in a set limits how much the set can share.
   Lists are read in blocks of set size, and blocks and entries beyond that limit are skipped.
3. The overlap of two leaders and the few shingles by which followers differ from them bound
   the overlap of any two followers. Groups whose followers can still be similar, and that no
   chain of links joins yet, get one common leader. Every member is compared with it. Members
   that differ from it are then listed under these differences: two of them are only similar if
   they differ from the common leader alike, so a crowd of near copies just below the threshold
   is ruled out without pairing it.

No link between different groups is lost, and no group is expanded into its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.filters import bit_filter, counted, passes, repeated_filter
from lendscope.llm.stored import per_batch, stored, text_rows
from lendscope.llm.words import Texts, mix, run_hashes, texts_of, within_text, words_of

#: Counters by which shingles are told rare or common, and levels that these become.
COUNTERS, LEVELS = 2**20, 2**11
COUNTER_BLOCKS = 64

#: Bits of the filters that tell whose texts are needed, as a power of two.
CLASS_FILTER_BITS = 25


def shingles(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` words with the number of their text; a shorter text is one run."""
    words = words_of(texts, lower=True)
    inside = within_text(words.offsets, length)
    found = run_hashes(words.hashes, length)[inside]
    text = words.text_of_word()[: len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        own = [run_hashes(words.hashes[words.offsets[i] : words.offsets[i + 1]], int(words.counts[i]))[0] for i in short]
        found, text = np.append(found, np.array(own, np.uint64)), np.append(text, short)
    return found, text


def _counter(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def shingle_levels(rows: DataFrame, length: int) -> np.ndarray:
    """How common the shingles of each counter are, from 0 for the rarest: a table of fixed size over all texts.

    It only decides under which shingles a set is listed, so counters may be shared.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                totals += np.bincount(_counter(shingles(texts, length)[0]), minlength=COUNTERS)
        yield blocks_of(enumerate(totals.reshape(COUNTER_BLOCKS, -1)))

    def blocks_of(blocks) -> pa.RecordBatch:
        names, totals = zip(*((i, x.tobytes()) for i, x in blocks), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(totals, pa.binary())], names=["block", "totals"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, totals in zip(batch.column("block").to_pylist(), batch.column("totals"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(totals.as_buffer(), np.int64)
        if sums:
            yield blocks_of(sums.items())

    schema = "block int, totals binary"
    totals = np.zeros((COUNTER_BLOCKS, COUNTERS // COUNTER_BLOCKS), np.int64)
    for row in rows.mapInArrow(count, schema).repartition(COUNTER_BLOCKS, "block").mapInArrow(add, schema).collect():
        totals[row.block] = np.frombuffer(row.totals, np.int64)
    totals = totals.ravel()
    steps = np.unique(np.quantile(totals, np.linspace(0, 1, LEVELS)[1:-1]))
    return np.searchsorted(steps, totals).astype(np.uint64)


def _sets(rows: DataFrame, levels: Broadcast, length: int, percent: int, shared: int) -> DataFrame:
    """Per document: size of its set, a 128-bit fingerprint of it, and its rarest shingles."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for texts in texts_of(batch.column("text")):
            found, text = shingles(texts, length)
            key = (levels.value[_counter(found)] << np.uint64(53)) | (found >> np.uint64(11))
            order = np.lexsort((key, text))
            found, text, key = found[order], text[order], key[order]
            fresh = np.append(True, (np.diff(text) != 0) | (found[1:] != found[:-1]))[: len(found)]
            found, text, key = found[fresh], text[fresh], key[fresh]
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            marks = [np.append(np.uint64(0), np.cumsum(mix(found ^ np.uint64(salt)))) for salt in (0, 0x5BD1E995)]
            sizes = np.diff(bounds)
            listed = np.minimum(sizes, sizes - (percent * sizes + 99) // 100 + shared)
            lists = [key[start : start + n].tobytes() for start, n in zip(bounds[:-1], listed, strict=True)]
            parts.append([sizes, *((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in marks), np.array(lists, object)])
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        columns = [*map(pa.array, columns[:3]), pa.array(columns[3], pa.binary())]
        return pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "n", "mark_1", "mark_2", "lists"])

    return stored(rows.mapInArrow(per_batch(work), "id long, n long, mark_1 long, mark_2 long, lists binary"), "shingle_sets")


def _entries(classes: DataFrame, percent: int) -> DataFrame:
    """List entries of all classes, without lists that have one entry: ``token``, ``class``, ``n`` and ``room``.

    ``room`` is the most that the set can share with another in the same list: its size without the
    earlier shingles that are listed for it alone. A set that has one of those too, and this one, would
    be listed under both, as all sets keep the same order. Entries without enough room are left out.
    """

    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        return counted(np.frombuffer(b"".join(batch.column("lists").to_pylist()), np.uint64))

    repeated = repeated_filter(classes.select("lists").mapInArrow(per_batch(tokens), "value long, n long"))
    shared = classes.sparkSession.sparkContext.broadcast(repeated)

    def expand(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("lists").to_pylist()
        token = np.frombuffer(b"".join(lists), np.uint64)
        owner = np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists])
        listed = passes(shared.value, token)
        size = batch.column("n").to_numpy()
        alone = np.append(0, np.cumsum(~listed))
        first = np.searchsorted(owner, np.arange(len(size)))
        room = size[owner] - (alone[:-1] - alone[first][owner])
        listed &= 100 * room >= percent * size[owner]
        owner = owner[listed]
        columns = [pa.array(token[listed].view(np.int64)), batch.column("class").take(pa.array(owner)), pa.array(size[owner]), pa.array(room[listed])]
        return pa.RecordBatch.from_arrays(columns, names=["token", "class", "n", "room"])

    return stored(classes.select("class", "n", "lists").mapInArrow(per_batch(expand), "token long, class long, n long, room long"), "shingle_lists")


def _may_have(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows ``class``, ``text`` whose class is in the column ``value`` of ``ids``, and a few others; nothing is shuffled for it but ids."""
    wanted = texts.sparkSession.sparkContext.broadcast(bit_filter(ids.select(F.xxhash64("value").alias("value")), CLASS_FILTER_BITS))

    def pick(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(passes(wanted.value, batch.column("hash").to_numpy()))).select(["class", "text"])

    return texts.select("class", "text", F.xxhash64("class").alias("hash")).mapInArrow(per_batch(pick), "class long, text binary")


def _candidate_texts(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Texts of all classes that are listed with others, and a few others, by ``class``."""
    texts = rows.where("id is not null").select(F.col("id").alias("class"), "text")
    return stored(_may_have(texts, entries.select(F.col("class").alias("value")).distinct()), "candidate_texts")


def _distinct(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts of a column: fingerprints and the row of each."""
    found, row = [], []
    for texts in texts_of(column):
        values, text = shingles(texts, length)
        found.append(values)
        row.append(text + texts.first)
    found, row = np.concatenate(found), np.concatenate(row)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    fresh = np.append(True, (np.diff(row) != 0) | (found[1:] != found[:-1]))[: len(found)]
    return found[fresh], row[fresh]


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with both texts. Only texts that a pair needs are shuffled to meet it."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    first, second = (_may_have(texts, pairs.select(F.col(side).alias("value"))).toDF(side, f"text_{side}") for side in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")


def _overlaps(pairs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``common``, ``n_a`` and ``n_b`` for pairs ``a``, ``b`` of classes: sizes of the overlap and of both sets."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        sides = [_distinct(batch.column(x), length) for x in ("text_a", "text_b")]
        found, row = (np.concatenate(x) for x in zip(*sides, strict=True))
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        both = (np.diff(row) == 0) & (found[1:] == found[:-1])
        sizes = [np.bincount(x, minlength=batch.num_rows) for x in (row[1:][both], sides[0][1], sides[1][1])]
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *map(pa.array, sizes)], names=["a", "b", "common", "n_a", "n_b"])

    return _with_texts(pairs, texts).mapInArrow(per_batch(compare), "a long, b long, common long, n_a long, n_b long")


def _differences(pairs: DataFrame, texts: DataFrame, levels: Broadcast, length: int, percent: int) -> DataFrame:
    """Like :func:`_overlaps`, with ``tokens``: the first of the shingles that only one of the two sets has.

    Shingles that ``b`` lacks come first, rare ones before common ones, so all sets that are compared
    with the same ``b`` keep one order. ``tokens`` has as many as a similar set may differ by, and one more.
    """

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        (found, row), (other, other_row) = (_distinct(batch.column(x), length) for x in ("text_a", "text_b"))
        sizes = [np.bincount(x, minlength=batch.num_rows) for x in (row, other_row)]
        late = np.repeat([False, True], [len(found), len(other)])
        found, row = np.append(found, other), np.append(row, other_row)
        order = np.lexsort((found, row))
        found, row, late = found[order], row[order], late[order]
        both = np.flatnonzero((np.diff(row) == 0) & (found[1:] == found[:-1]))
        common = np.bincount(row[both], minlength=batch.num_rows)
        single = np.ones(len(found), bool)
        single[both] = single[both + 1] = False
        found, row, late = found[single], row[single], late[single]
        key = (late.astype(np.uint64) << np.uint64(63)) | (levels.value[_counter(found)] << np.uint64(52)) | (found >> np.uint64(12))
        order = np.lexsort((key, row))
        key, row = key[order], row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        listed = place <= sizes[0][row] * (100 - percent) // percent
        ends = np.append(0, np.cumsum(np.bincount(row[listed], minlength=batch.num_rows)))
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[listed].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), *map(pa.array, (common, *sizes)), tokens], names=["a", "b", "common", "n_a", "n_b", "tokens"]
        )

    return _with_texts(pairs, texts).mapInArrow(per_batch(compare), "a long, b long, common long, n_a long, n_b long, tokens array<long>")


def _alike_pairs(compared: DataFrame, parts: DataFrame, similar: Column, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that can be similar by how both differ from their common leader.

    ``compared`` is what :func:`_differences` gives for members and their common leader, ``parts`` has the
    ``component`` of each linked ``node``. The sets of a similar pair differ from each other by few shingles, so
    they share most of their differences from the leader, and one of the first of these. The set with fewer
    differences needs only half as many listed. Pairs that share none are both similar to the leader itself.
    """
    far = F.col("n_a") + F.col("n_b") - 2 * F.col("common")
    listed = (
        compared.join(parts.select("node", "component"), F.col("a") == F.col("node"), "left")
        .select("b", "a", F.coalesce("component", "a").alias("part"), F.col("n_a").alias("size"), far.alias("far"), similar.alias("led"), F.posexplode("tokens").alias("place", "token"))
        .withColumn("left", F.col("far") - F.col("place"))
    )
    names = ("a", "part", "size", "far", "led", "left")
    short = listed.where(2 * percent * F.col("place") <= (100 - percent) * F.col("size"))
    short, long = (x.select("b", "token", *(F.col(c).alias(f"{c}_{side}") for c in names)) for x, side in ((short, "s"), (listed, "l")))
    sizes = F.col("size_s") + F.col("size_l")
    fits = (F.struct("far_s", "a_s") < F.struct("far_l", "a_l")) & (F.col("part_s") != F.col("part_l")) & ~(F.col("led_s") & F.col("led_l"))
    fits &= 100 * F.least("size_s", "size_l") >= percent * F.greatest("size_s", "size_l")
    # From the first shared difference on, enough of them must be left.
    fits &= (100 + percent) * (F.col("far_s") + F.col("far_l") - 2 * F.least("left_s", "left_l")) <= (100 - percent) * sizes
    return short.join(long, ["b", "token"]).where(fits).select(F.col("a_s").alias("a"), F.col("a_l").alias("b")).distinct()


def link_sets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    rounds: int = 2,
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    A-Z read as a-z. Returns, for each input row, the id, ``n_shingles`` (size of its set) and
    ``component_id``: the smallest id reachable by links, the own one included.

    A document with fewer words than a shingle has one shingle, its whole sequence. Texts that
    are null or have no words have none and link with nothing. Rows that share an id are one
    document to their links; a row with a null id has no component.
    """
    # Different sets this similar share at least percent / (100 - percent) shingles.
    shared = max(1, min(3, math.ceil(percent / (100 - percent)))) if percent < 100 else 1
    similar = 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))
    rows = text_rows(documents, id_column, text_column).withColumn("id", F.col("id").cast("long"))
    levels = rows.sparkSession.sparkContext.broadcast(shingle_levels(rows, shingle_words))
    sets = _sets(rows, levels, shingle_words, percent, shared)
    mark = ["mark_1", "mark_2", "n"]
    classes = sets.where("n > 0 and id is not null").groupBy(*mark).agg(F.min("id").alias("class"), F.any_value("lists").alias("lists"))
    entries = _entries(classes, percent)
    texts = _candidate_texts(rows, entries)

    links, followers = None, None
    current = entries.select("token", "class", F.col("n").alias("least"), F.col("n").alias("most"), "room")
    for turn in range(rounds):
        order = F.struct(F.xxhash64("class", F.lit(turn)) if turn else F.lit(0), F.col("class"))
        leads = current.groupBy(F.col("token").alias("at")).agg(F.min(order)["class"].alias("lead"))
        tries = current.join(leads, F.col("token") == F.col("at")).where("class <> lead").groupBy("class", "lead").agg(F.count("*").alias("lists"))
        tries = tries.where(F.col("lists") >= shared).groupBy("class").agg(F.max_by("lead", F.struct("lists", "lead")).alias("b"))
        near = stored(_overlaps(tries.withColumnRenamed("class", "a"), texts, shingle_words).where(similar), "followers")
        links = near.select("a", "b") if links is None else links.unionByName(near.select("a", "b"))
        # A class that others follow stays in the lists for them.
        led = near.select(F.col("b").alias("led")).unionByName(followers.select(F.col("b").alias("led"))) if followers is not None else near.select(F.col("b").alias("led"))
        gone = near.join(led.distinct(), F.col("a") == F.col("led"), "left_anti")
        followers = gone if followers is None else followers.unionByName(gone)
        placed = current.join(gone.select("a", "b"), F.col("class") == F.col("a"), "left")
        current = stored(
            placed.groupBy("token", F.coalesce("b", "class").alias("class")).agg(F.min("least").alias("least"), F.max("most").alias("most"), F.max("room").alias("room")),
            "leader_lists",
        )

    # Sizes within one block differ by less than the similarity allows, so a set needs its own block and those up to its followers' reach.
    block = lambda size: F.floor(F.log(size.cast("double")) / math.log(100 / percent) + 1e-9) if percent < 100 else size
    blocks = current.withColumn("block", F.explode(F.sequence(block(F.col("least")), block(F.col("most")))))
    sizes = ("least", "most", "room")
    near = blocks.select("token", F.col("class").alias("a"), *(F.col(c).alias(f"{c}_a") for c in sizes), F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"))
    far = blocks.select("token", F.col("class").alias("b"), *(F.col(c).alias(f"{c}_b") for c in sizes), "block")
    reach = (F.col("a") < F.col("b")) & (100 * F.col("most_a") >= percent * F.col("least_b")) & (100 * F.col("most_b") >= percent * F.col("least_a"))
    reach &= (100 + percent) * F.least("room_a", "room_b") >= percent * (F.col("least_a") + F.col("least_b"))
    pairs = near.join(far, ["token", "block"]).where(reach).groupBy("a", "b").agg(F.count_distinct("token").alias("lists")).where(F.col("lists") >= shared)
    leaders = stored(_overlaps(pairs.select("a", "b"), texts, shingle_words), "leader_pairs")
    links = links.unionByName(leaders.where(similar).select("a", "b")) if links is not None else leaders.where(similar).select("a", "b")

    joined = components(links)
    if followers is not None:
        members = followers.select(F.col("b").alias("lead"), F.col("a").alias("member"), F.col("n_a").alias("size"), (F.col("n_a") - F.col("common")).alias("own"))
        alone = leaders.select(F.col("a").alias("lead"), F.col("n_a").alias("size")).unionByName(leaders.select(F.col("b").alias("lead"), F.col("n_b").alias("size"))).distinct()
        members = members.unionByName(alone.select("lead", F.col("lead").alias("member"), "size", F.lit(0).cast("long").alias("own")))
        part = joined.select("node", "component")
        apart = (
            leaders.where(~similar)
            .join(part.toDF("a", "part_a"), "a", "left")
            .join(part.toDF("b", "part_b"), "b", "left")
            .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b"))
            .select("a", "b", "common")
        )
        # Followers share what their leaders share, and at most all by which they differ from them. A whole group is ruled out first.
        groups = members.groupBy("lead").agg(F.min("size").alias("size"), F.max("own").alias("own"))
        can_share = (100 + percent) * (F.col("common") + F.col("own_a") + F.col("own_b")) >= percent * (F.col("size_a") + F.col("size_b"))
        open_groups = apart.join(groups.toDF("a", "size_a", "own_a"), "a").join(groups.toDF("b", "size_b", "own_b"), "b").where(can_share)
        crowds = components(open_groups.select("a", "b"))
        pairs = members.join(crowds, F.col("lead") == F.col("node")).select(F.col("member").alias("a"), F.col("component").alias("b")).distinct()
        compared = stored(_differences(pairs, texts, levels, shingle_words, percent), "differences")
        alike = _alike_pairs(compared, joined, similar, percent)
        more = _overlaps(alike, texts, shingle_words).where(similar).select("a", "b")
        more = stored(more.unionByName(compared.where(similar & (F.col("a") != F.col("b"))).select("a", "b")), "follower_links")
        if not more.isEmpty():
            joined = components(links.unionByName(more))

    known = classes.select(*mark, "class").join(joined, F.col("class") == F.col("node"), "left")
    known = known.select(*(F.col(c).alias(f"known_{c}") for c in mark), F.coalesce("component", "class").alias("component"))
    same = [F.col(c) == F.col(f"known_{c}") for c in mark]
    return sets.join(known, same, "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.least("component", "id")).alias("component_id"),
    )
