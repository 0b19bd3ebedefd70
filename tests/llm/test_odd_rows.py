"""Rows that the operators must not trip over: no ids, copies among labelled texts, endless words, escaped addresses. All made up here."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm import toxicity
from lendscope.llm.archives import read_archive, write_archive
from lendscope.llm.pieces import PieceModel
from lendscope.llm.stored import KEPT, per_batch
from lendscope.llm.vector_links import link_vectors

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_vectors_without_an_id_link_others(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (4, [1.0, -0.01]), (None, [0.0, 1.0]), (7, [-1.0, 0.0]), (None, [1.0, 0.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    ids = lambda row: (-1 if row.vec_id is None else row.vec_id, row.n_links)
    assert sorted(map(ids, found)) == [(-1, 0), (-1, 3), (-1, 3), (4, 3), (5, 3), (7, 0)]
    assert {r.vec_id: r.component_id for r in found if r.vec_id} == {4: 4, 5: 4, 7: 7}


def test_copies_share_a_fold(monkeypatch):
    pick = np.random.default_rng(3)
    rows = np.repeat(pick.integers(0, 2, (30, 8)), 3, axis=0)
    marks = np.column_stack([pick.integers(0, 2, 90), pick.integers(0, 2, 90)]).astype(float)
    learned, asked = [], []
    fit, distinct = toxicity.fit_linear, lambda own: {r[:8].tobytes() for r in np.ascontiguousarray(own, np.float64)}

    def remember(own, wanted, ridge):
        learned.append(distinct(own))
        return fit(own, wanted, ridge)

    monkeypatch.setattr(toxicity, "fit_linear", remember)
    toxicity.train_chain(["a", "b"], np.arange(8), rows, marks, folds=3, ridge=1.0)
    # The first and last models see all rows; each one between leaves out a fold, whole groups of copies.
    everything = distinct(rows)
    for own in learned[1:4]:
        asked.append(everything - own)
    assert set.union(*asked) == everything
    assert sum(map(len, asked)) == len(everything)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_endless_words_take_time_in_proportion():
    import sentencepiece

    model, library = PieceModel(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    word = "abcdefghij" * 20_000
    began = time.process_time()
    assert model.encode(word)[0] == library.encode(word)
    assert time.process_time() - began < 8


def test_addresses_come_back_as_they_were(spark, scratch_dir):
    urls = ["http://a.test/a%20b", "http://a.test/a b", "http://a.test/ü%C3%BC?q=1&r=%", "", None, "http://a.test/\r\nX: y"]
    pages = spark.createDataFrame([(i, url, "<p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    write_archive(pages, f"{scratch_dir}/pages")
    assert [r.url for r in read_archive(spark, f"{scratch_dir}/pages").orderBy("page_id").collect()] == urls


def test_long_texts_are_worked_on_a_few_at_a_time():
    sizes = [10_000] * 300 + [3_000_000, None, 0, 5] + [200_000] * 20
    texts = pa.array([None if n is None else b"x" * n for n in sizes], pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), texts, texts], names=["id", "text_a", "text_b"])
    pieces = list(per_batch(lambda piece: piece)([batch.slice(1), batch.slice(0, 0)]))
    assert pa.Table.from_batches(pieces).equals(pa.Table.from_batches([batch.slice(1)]))
    assert max(sum(len(x or b"") for x in piece["text_a"].to_pylist()) for piece in pieces if piece.num_rows > 1) <= 500_000
    assert len(pieces) < 30


def test_a_worker_frees_what_only_other_work_needs():
    batch = pa.RecordBatch.from_arrays([pa.array([1])], names=["id"])
    KEPT["model"] = "a large model"
    list(per_batch(lambda piece: piece, keep="model")([batch]))
    assert KEPT == {"model": "a large model"}
    list(per_batch(lambda piece: piece)([batch]))
    assert KEPT == {}
