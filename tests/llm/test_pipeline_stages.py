"""Every stage of the corpus pipeline on rows without ids, repeated rows, shared ids and odd column names, all made up here."""

import os
import random

import pytest

from corpus_pipeline import STAGES
from lendscope.llm.stored import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key long, row string, kept boolean, n_removed int, kept_text string, cut_id int"
STAGE = dict(STAGES)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('abcdefgh')}{pick.randrange(5000)}" for _ in range(words))


def rows_of(texts):
    return [(doc, text, None if k % 4 else "en", "ab"[k % 2], len(text or ""), k, "x", False, 1, "y", 2) for k, (doc, text) in enumerate(texts)]


def run(spark, name, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = STAGE[name](spark, docs, "")
    assert found.columns == docs.columns
    return [tuple(row) for row in found.collect()]


PLAIN = rows_of([(None, prose(1, 80)), (None, prose(2, 90)), (7, prose(3, 100)), (7, prose(4, 120)), (8, "  " + prose(5, 70) + " \n\n end")])


@pytest.mark.parametrize("name", ["quality rules", "n-gram Jaccard join", "substring dedup"])
def test_documents_without_ids_or_with_shared_ids_pass_unchanged(spark, name):
    assert sorted(map(str, run(spark, name, PLAIN))) == sorted(map(str, PLAIN))
    assert run(spark, name, []) == []


def test_short_null_and_repetitive_texts_are_dropped(spark):
    rejected = rows_of([(1, None), (None, ""), (3, "too short"), (4, "the same eight words stand here again and " * 30)])
    assert sorted(map(str, run(spark, "quality rules", PLAIN + rejected))) == sorted(map(str, PLAIN))


def test_one_of_equal_and_near_equal_rows_stays(spark):
    near = list(PLAIN[2])
    near[0], near[1] = 9, near[1] + " more"
    found = run(spark, "n-gram Jaccard join", PLAIN + PLAIN[:1] * 5 + [tuple(near)])
    assert len(found) == len(PLAIN)
    assert {row[1] for row in found} - {near[1]} | {PLAIN[2][1]} == {row[1] for row in PLAIN}


def test_shared_passages_are_cut_from_each_row(spark):
    passage = prose(6, 60)
    shared = rows_of([(None, f"{passage} {prose(7, 30)}"), (5, f"{prose(8, 30)} {passage}"), (5, passage)])
    found = {row[1]: row for row in run(spark, "substring dedup", PLAIN + shared)}
    assert set(found) == {row[1] for row in PLAIN} | {prose(7, 30), prose(8, 30)}
    assert all(row[4] == len(text) for text, row in found.items())


def test_mixing_takes_each_row_by_itself(spark):
    rows = PLAIN + PLAIN[:1]
    found = run(spark, "mixing sources", rows)
    assert len(found) >= len(rows) - 1
    by_rest = {row[2:4] + row[5:]: row[1] for row in rows}
    assert all(row[1] == by_rest[row[2:4] + row[5:]] or row[1] in by_rest[row[2:4] + row[5:]] for row in found)
    assert run(spark, "mixing sources", []) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_stages_follow_each_other(spark):
    docs = spark.createDataFrame(PLAIN + PLAIN[:2] + rows_of([(None, None), (3, "")]), SCHEMA)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
    assert docs.columns == ["doc_id", "ids"]
    assert docs.count() >= 5
