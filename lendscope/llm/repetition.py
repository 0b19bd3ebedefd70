"""Quality rules on a text's own repetition, from its suffix array.

Documents that say the same thing over and over are poor training data. Sorting
all suffixes of a text's word sequence puts repeated passages side by side; the
longest common prefix of neighbours tells how long each passage is. The spans of
all maximal repeats together give the share of the text that is repetition.

Whole batches of texts are sorted at once by prefix doubling in numpy. A text's
number is part of every sort key, so passages are only compared within a text,
and only suffixes that still tie are sorted again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.stored import per_batch, text_rows
from lendscope.llm.words import Texts, Words, prefix_sums, span_hashes, texts_of, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Words in a window of the base rule on repeated words.
BASE_WINDOW = 8


def longest_repeats(words: Words) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in the same text.

    The longest such run; runs may overlap. 0 where the word itself is unique in its text.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    place = np.arange(n)
    stop = np.repeat(words.offsets[1:], words.counts)
    _, word = np.unique(words.hashes, return_inverse=True)
    key = words.text_of_word() * (int(word.max()) + 1) + word
    order = np.argsort(key, kind="stable")
    fresh = np.append(True, np.diff(key[order]) != 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    ranks, length = [rank], 1
    while True:
        ties = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(ties):
            break
        tied = order[ties]
        after = tied + length
        second = np.where(after < stop[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + second
        again = np.argsort(key, kind="stable")
        tied, key = tied[again], key[again]
        order[ties] = tied
        split = np.append(True, np.diff(key) != 0)
        fresh[ties] = split
        rank = rank.copy()
        rank[tied] = ties[np.maximum.accumulate(np.where(split, np.arange(len(ties)), 0))]
        ranks.append(rank)
        length *= 2

    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        i, j = a + common, b + common
        inside = (i < stop[a]) & (j < stop[b])
        same = inside & (ranks[level][np.minimum(i, n - 1)] == ranks[level][np.minimum(j, n - 1)])
        common += same * (1 << level)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(words: Words, longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    edges = np.zeros(len(longest) + 1, np.int64)
    starts = np.flatnonzero(longest >= least)
    edges[starts] += 1
    np.subtract.at(edges, starts + longest[starts], 1)
    return np.cumsum(edges[:-1]) > 0


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``."""
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated_lines(texts: Texts, words: Words, sums: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    stops = np.append(starts, len(texts.data))[1:]
    # The line feed itself isn't part of the line; a text's last line has none.
    stops = stops - (texts.data[stops - 1] == 0x0A)
    with_word = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[with_word], stops[with_word]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    hashes = span_hashes(sums, starts, stops)
    order = np.lexsort((hashes, text))
    same = (np.diff(text[order]) == 0) & (np.diff(hashes[order].view(np.int64)) == 0)
    return np.bincount(text[order][1:][same], minlength=len(texts))


RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, longest_repeat long, covered_words long, kept boolean"


def repetition_rules(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_repeat: int = 4,
    max_covered_percent: int = 30,
    max_longest_percent: int = 20,
) -> DataFrame:
    """Measure each text's repetition and decide whether to keep the document.

    A document fails the base rules with fewer than ``min_words`` words, or with more
    than ``max_repeated_percent`` of its words in windows of 8 words found twice. It is
    kept if it passes them, if repeats of ``min_repeat`` words or more cover at most
    ``max_covered_percent`` of its words, and if the longest repeat is at most
    ``max_longest_percent`` of them.

    One row per input row, with the id under its own name. A null or blank text has no
    words and fails; a null id stays null; repeated rows are judged alike.
    """

    def rules(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for texts in texts_of(batch.column("text")):
            sums = prefix_sums(texts.data)
            words = words_of(texts, sums=sums)
            longest = longest_repeats(words)
            n_words = words.counts
            letters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64))
            repeated = _per_text(covered(words, longest, BASE_WINDOW), words.offsets)
            spans = _per_text(covered(words, longest, min_repeat), words.offsets)
            most = np.zeros(len(texts), np.int64)
            np.maximum.at(most, words.text_of_word(), longest)
            base_failed = (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words)
            kept = ~base_failed & (100 * spans <= max_covered_percent * n_words)
            kept &= (most < min_repeat) | (100 * most <= max_longest_percent * n_words)
            parts.append(
                [
                    n_words,
                    _per_text(letters[words.ends] - letters[words.starts], words.offsets),
                    _per_text(SYMBOLS[texts.data], texts.offsets),
                    _repeated_lines(texts, words, sums),
                    repeated,
                    base_failed,
                    most,
                    spans,
                    kept,
                ]
            )
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", *(x.split()[0] for x in RULES.split(", "))])

    rows = text_rows(documents, id_column, text_column)
    found = rows.mapInArrow(per_batch(rules), f"id {rows.schema['id'].dataType.simpleString()}, {RULES}")
    return found.withColumnRenamed("id", id_column)
