"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.llm.archives import read_archive, write_archive
from lendscope.llm.class_model import (
    CLASSES, END, OWN_CLASSES, PARTS, SHARED, WIDTH, WORD_ROWS, Classes, Tokens, contexts, log10_words, tokens_of, train,
)
from lendscope.llm.fm_index import Index
from lendscope.llm.language_model import fit_language_model, score_texts
from lendscope.llm.mixing import mix_sources, mixed_documents
from lendscope.llm.neighbour_votes import fit_votes, score_documents
from lendscope.llm.pieces import PieceModel, encode_pieces
from lendscope.llm.repetition import repetition_rules
from lendscope.llm.set_join import _may_have, _with_texts, link_sets
from lendscope.llm.shared_passages import remove_shared_passages
from lendscope.llm.toxicity import fit_linear, fit_toxicity_chain, score_toxicity, train_chain
from lendscope.llm.vector_links import link_vectors
from lendscope.llm.words import texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Null and clashing names, repeated rows, no words, other scripts, control characters, and a long text.
ODD_TEXTS = [None, "", " \n\t", "one", "one", "é漢😀 \x00 ▁ a  b", "the same words here " * 3000]
SCHEMA = "doc_id long, text string, source string, id long, n long, label int, score double"


def made_up(seed, count, words=60, vocabulary=400):
    """Invented texts, some of them copies with a few words changed."""
    pick, texts = random.Random(seed), []
    for _ in range(count):
        if texts and pick.random() < 0.4:
            text = pick.choice(texts).split(" ")
            for _ in range(pick.choice([0, 1, 1, 2, 4])):
                text[pick.randrange(len(text))] = f"new{pick.randrange(10**6)}"
        else:
            text = [f"w{int(vocabulary * pick.random() ** 2)}" for _ in range(pick.randrange(1, words * 2))]
        texts.append(" ".join(text))
    return texts


def table(spark, texts, ids=None):
    rows = [(i, t, "abc"[k % 3] if k % 7 else None, 1, 2, 3, 4.0) for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD_TEXTS, [None, 1, 2, 3, 3, 5, 6])


def test_passages_match_counting_all_windows(spark):
    texts, size = made_up(1, 150), 12
    windows = Counter(tuple(w[i : i + size]) for w in map(words_of, texts) for i in range(len(w) - size + 1))
    for row in remove_shared_passages(table(spark, texts), window_words=size, shard_windows=200).collect():
        words = words_of(texts[row.doc_id])
        gone = {k for i in range(len(words) - size + 1) if windows[tuple(words[i : i + size])] > 1 for k in range(i, i + size)}
        assert row.n_removed == len(gone)
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_index_finds_runs_that_stand_twice():
    pick = np.random.default_rng(5)
    sequences = pick.integers(1, 4, 500)
    offsets = np.array([0, 3, 120, 121, 400, 500])
    found = Index(sequences, offsets, np.ones(5, np.int64)).repeated(sequences, offsets, 7)
    runs = [(i, tuple(sequences[i : i + 7])) for a, b in zip(offsets, offsets[1:]) for i in range(a, b - 6)]
    times = Counter(run for _, run in runs)
    assert set(np.flatnonzero(found)) == {k for i, run in runs if times[run] > 1 for k in range(i, i + 7)}


@pytest.mark.parametrize("percent, length", [(85, 4), (80, 5), (60, 2)])
def test_set_links_match_all_pairs(spark, percent, length):
    texts = made_up(2, 120)
    sets = [{tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} for w in map(words_of, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = link_sets(table(spark, texts), shingle_words=length, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_links_in_a_crowd_of_copies_around_the_threshold(spark):
    """Copies of one made-up text, each changed in places, so that some pairs are just similar and most are not."""
    pick = random.Random(11)
    first, texts = [f"w{i}" for i in range(120)], []
    for _ in range(250):
        words = list(pick.choice(texts).split(" ") if texts and pick.random() < 0.3 else first)
        for _ in range(pick.choice([1, 2, 3, 4])):
            words[pick.randrange(120)] = f"new{pick.randrange(60)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(words_of, texts)]
    lowest = list(range(len(sets)))
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    while lowest != (lower := [min(lowest[j] for j in around) for around in near]):
        lowest = lower
    assert 20 < len(set(lowest)) < 200
    assert {r.doc_id: r.component_id for r in link_sets(table(spark, texts), shingle_words=4, percent=85).collect()} == dict(enumerate(lowest))


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(30, 16))
    vectors = centres[pick.integers(0, 30, 200)] + pick.normal(size=(200, 16)) * 0.25
    vectors[7] = vectors[8]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.0, 2.0]), (305, [])]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    lowest = np.arange(200)
    for _ in range(200):
        lowest = np.array([lowest[x].min() for x in near])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == 206
    assert all(found[i] == (near[i].sum() - 1, lowest[i], lowest[i] == i) for i in range(200))
    assert all(found[i] == (0, i, True) for i in range(300, 306))


def test_repetition_measures(spark):
    texts = [*made_up(4, 40), "again and again " * 20, "a b c\na b c\n\n \nd # <x>\na b c", " ".join(map(str, range(50)))]
    for row in repetition_rules(table(spark, texts)).collect():
        text, words, seen, repeated = texts[row.doc_id], words_of(texts[row.doc_id]), set(), 0
        for line in text.split("\n"):
            repeated += bool(words_of(line)) and line in seen
            seen.add(line)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated, len(again))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.kept <= (not row.base_failed)
    assert row.doc_id is not None


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")
def test_pieces_match_the_public_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(MODEL, "rb") as file:
        own = PieceModel(file.read())
    library, pick = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(6)
    parts = ["a", "the", " ", "  ", "▁", "\n", "é", "漢", "😀", "ing", "er", "0", ".", "\t", "\x00", "ſ", "#", " " * 20, "HE", "ii"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(15)))
        ids, decoded = own.encode(text)
        assert ids == library.encode(text)
        assert decoded == own.decode(ids) == library.decode(ids)


def test_mix_meets_its_targets(spark):
    texts = made_up(7, 300)
    found = mix_sources(table(spark, texts), block_words=4, shard_documents=20).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in found:
        assert row.size == len(words_of(texts[row.doc_id])) and 0 <= row.taken <= 3 * row.size
        key = None if row.doc_id % 7 == 0 else "abc"[row.doc_id % 3]
        sizes[key] += row.size
        taken[key] += row.taken
        targets[key] = row.target
    # Sources a, b, c and null weigh 5, 2, 1 and 5; none reaches three times its size.
    for key, weight in {"a": 5, "b": 2, "c": 1, None: 5}.items():
        assert targets[key] <= 3 * sizes[key] + 1e-6
        assert abs(taken[key] - targets[key]) <= 4 * 10
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    again = mix_sources(table(spark, texts), block_words=4, shard_documents=20).collect()
    assert sorted(found) == sorted(again)
    rows = mixed_documents(table(spark, texts), block_words=4, shard_documents=20).collect()
    words = Counter()
    for row in rows:
        words[row.doc_id] += len(words_of(row.text))
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})


def test_archives_round_trip(spark, scratch_dir):
    pages = [(i, f"http://made.up/é {i}\r\nX: y", "<p>" + "xyz"[i % 3] * (500 if i % 2 else 2000)) for i in range(40)]
    pages += [(50, None, None), (None, "http://made.up/none", "a")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = [write_archive(frame.repartition(n), f"{scratch_dir}/{n}", shard_bytes=10_000, file_bytes=300) for n in (1, 4)]
    assert sorted(manifests[0].collect()) == sorted(manifests[1].collect())
    found = {r.page_id: r for r in read_archive(spark, f"{scratch_dir}/4").collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        keeper = max((i for i, _, h in pages if i is not None and h == html), default=None) if len(payload) >= 1000 else page_id
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if keeper == page_id else ("revisit", keeper))


def test_only_texts_of_a_pair_are_shuffled_to_meet_it(spark):
    texts = table(spark, [f"text {i}" for i in range(2000)]).select(F.col("doc_id").alias("class"), F.col("text").cast("binary").alias("text"))
    found = _may_have(texts, spark.createDataFrame([(5,), (1999,), (5,), (7000,)], "value long"))
    ids = [row["class"] for row in found.collect()]
    assert {5, 1999} <= set(ids) and len(ids) < 20
    pairs = spark.createDataFrame([(5, 1999), (3, 5)], "a long, b long")
    assert {(r.a, r.b, bytes(r.text_a), bytes(r.text_b)) for r in _with_texts(pairs, texts).collect()} == {(5, 1999, b"text 5", b"text 1999"), (3, 5, b"text 3", b"text 5")}


def test_scores_follow_counts_and_beat_them(spark):
    # Invented texts in which each word is followed by one of two.
    pick, texts = random.Random(8), []
    for _ in range(400):
        word, text = pick.randrange(300), []
        for _ in range(80):
            text.append(f"{chr(97 + word % 26)}{word}")
            word = (word * 7 + pick.randrange(2)) % 300
        texts.append(" ".join(text))
    model = fit_language_model(table(spark, texts[:350]))
    rows = score_texts(table(spark, [*texts[350:], "never seen", None]), model).collect()
    counts = Counter(w for t in texts[:350] for w in [*t.split(), None])
    all_words = sum(counts.values())
    for row in rows:
        text = [*texts[350:], "never seen", None][row.doc_id]
        wanted = sum(math.log10((counts[w] + 1) / (all_words + len(counts) + 1)) for w in [*words_of(text), None])
        assert math.isclose(row.base_score, wanted) and row.train_tokens == all_words
        assert row.n_known == sum(counts[w] > 0 for w in [*words_of(text), None])
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_capitals_make_no_other_word(spark):
    texts = ["The END of the end", "tHe eNd OF THE End", "the end Of ÉTÉ"]
    model = fit_language_model(table(spark, texts))
    counts = Counter(w for t in texts for w in [*re.sub("[A-Z]", lambda x: x[0].lower(), t).split(), None])
    assert (model.train_tokens, model.distinct_tokens) == (sum(counts.values()), len(counts)) == (17, 5)
    scored = score_texts(table(spark, ["THE end", "the END", "the end"]), model).collect()
    wanted = sum(math.log10((counts[w] + 1) / (17 + 5 + 1)) for w in ("the", "end", None))
    assert len(scored) == 3 and all(math.isclose(row.base_score, wanted) and row.n_known == 3 for row in scored)
    assert len({row.score for row in scored}) == 1


def test_every_context_keeps_what_followed_it(spark):
    # Invented words, each always followed by the same one of two answers.
    pick = random.Random(12)
    answers = {f"q{i}": pick.choice(["yes", "no"]) for i in range(30_000)}
    asked = [pick.sample(sorted(answers), 300) for _ in range(600)]
    model = fit_language_model(table(spark, [" ".join(f"{w} {answers[w]}" for w in words) for words in asked]))
    words = sorted({w for words in asked for w in words})[:2000]
    scores = {r.doc_id: r.score for r in score_texts(table(spark, [f"{w} {a}" for w in words for a in ("yes", "no")]), model).collect()}
    right = sum((scores[2 * i] > scores[2 * i + 1]) == (answers[w] == "yes") for i, w in enumerate(words))
    assert right >= 0.95 * len(words)


def test_votes_tell_held_out_texts_apart(spark):
    texts = [t.upper().replace(" ", "!! ") if i % 4 == 0 else t for i, t in enumerate(made_up(9, 200))]
    documents = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(documents, fit_votes(documents, labels, "quality")).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 != 0) for i in range(100, 200)]
    assert sum(right) >= 90 and all(0 <= x <= 1 for x in scores.values())


JOBS = {
    "repetition": repetition_rules,
    "passages": remove_shared_passages,
    "sets": link_sets,
    "mix": mix_sources,
    "scores": lambda docs: score_texts(docs, fit_language_model(docs)),
    "votes": lambda docs: score_documents(docs, fit_votes(docs, docs, "label")),
    "pieces": lambda docs: encode_pieces(docs, MODEL),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_and_empty_tables(spark, odd, name):
    if name == "pieces" and not os.path.exists(MODEL):
        pytest.skip("needs TOKENIZER_DIR")
    found = JOBS[name](odd).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(["None", "1", "2", "3", "3", "5", "6"])
    same = [r for r in found if r.doc_id == 3]
    assert name == "mix" or same[0] == same[1]
    assert JOBS[name](odd.where("false")).collect() == []


def test_empty_vectors_and_pages(spark, scratch_dir):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir)
    assert read_archive(spark, scratch_dir).collect() == []


def abusive_texts(seed, count):
    """Invented texts with two invented kinds of abuse; threats only stand in texts that also insult."""
    pick, rows = random.Random(seed), []
    for _ in range(count):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randrange(5, 80))]
        insult = pick.random() < 0.3
        threat = insult and pick.random() < 0.5
        for present, stem in ((insult, "grobnik"), (threat, "zerschlag")):
            if present:
                words[pick.randrange(len(words))] = stem.capitalize() + pick.choice(["", "s!", "en,", "heit"])
        rows.append((" ".join(words), int(insult), int("zerschlag" in " ".join(words).lower())))
    return rows


def test_toxicity_chain_finds_categories_in_new_texts(spark):
    rows = abusive_texts(21, 600)
    documents = table(spark, [x[0] for x in rows])
    labels = spark.createDataFrame([(i, a, b) for i, (_, a, b) in enumerate(rows) if i < 400], "doc_id long, insult int, threat int")
    chain = fit_toxicity_chain(documents, labels, ["insult", "threat"])
    found = {r.doc_id: r for r in score_toxicity(documents, chain).collect()}
    assert len(found) == 600
    for name, place in (("insult_score", 1), ("threat_score", 2)):
        right = sum((found[i][name] > 0.5) == bool(rows[i][place]) for i in range(400, 600))
        assert right >= 190, name


def test_later_models_learn_from_probabilities_of_unseen_rows():
    random_rows = np.random.default_rng(5).normal(size=(90, 4))
    marks = np.column_stack([random_rows[:, 0] > 0, random_rows[:, 0] > 0.5]).astype(float)
    marks[3, 0] = marks[5, 1] = np.nan
    chain = train_chain(["a", "b"], np.arange(4, dtype=np.uint64), random_rows, marks, folds=3, ridge=1.0)
    unseen = np.empty(90)
    for k in range(3):
        rest = (np.arange(90) % 3 != k) & ~np.isnan(marks[:, 0])
        weights = fit_linear(random_rows[rest], marks[rest, 0], 1.0)
        own = np.arange(90) % 3 == k
        unseen[own] = 1 / (1 + np.exp(-(random_rows[own] @ weights[:-1] + weights[-1])))
    known = ~np.isnan(marks[:, 1])
    expected = fit_linear(np.column_stack([random_rows, unseen])[known], marks[known, 1], 1.0)
    assert np.allclose(chain.weights[1], expected)


def test_toxicity_of_odd_rows_and_without_labels(spark, odd):
    labels = spark.createDataFrame([(None, 1, 0), (3, 1, None), (3, 1, None), (5, 0, 1), (6, None, None)], "doc_id long, label int, toxic int")
    for marks in (labels, labels.limit(0)):
        chain = fit_toxicity_chain(odd, marks, ["label", "toxic"])
        scores = score_toxicity(odd, chain).collect()
        assert sorted(str(r.doc_id) for r in scores) == sorted(str(x) for x in [None, 1, 2, 3, 3, 5, 6])
        assert all(0 <= r.label_score <= 1 and 0 <= r.toxic_score <= 1 for r in scores)
    assert {r.toxic_score for r in scores} == {0.5}
    assert score_toxicity(odd.limit(0), chain).count() == 0


def test_chances_of_all_words_add_up_to_one():
    # After any context, the words seen in training and one new word for each part of each class share the whole probability.
    words = [f"{chr(97 + i % 26)}{i}" for i in range(500)]
    pick = random.Random(4)

    text = " ".join(pick.choices(words, range(1, 501), k=3000))
    seen = tokens_of(next(texts_of(pa.array([text.encode()]))))
    values, first, n = np.unique(seen.values, return_index=True, return_counts=True)
    ranked = values[np.argsort(-n, kind="stable")]
    own = np.sort(ranked[ranked != END][:OWN_CLASSES])
    model = Classes(own, np.ones((CLASSES, PARTS)))
    target, part = model.of(Tokens(values, seen.groups[first], np.array([0, len(values)])))
    sizes = np.ones((CLASSES, PARTS))
    np.add.at(sizes, (target, part), n + 1)
    model = Classes(own, sizes)
    weights = np.zeros(((SHARED + len(values)) * WORD_ROWS, WIDTH), np.float32)
    train(weights, np.ones(len(weights), np.float32), contexts(seen, values), seen, model, 1.0)

    # Every known word after the same context, by putting each in the place of the last.
    context = contexts(seen, values)[:, 100]
    asked = Tokens(values, seen.groups[first], np.array([0, len(values)]))
    known = 10 ** log10_words(weights, np.repeat(context[:, None], len(values), axis=1), asked, n, model)
    upper = weights[context].sum(axis=0)
    of_class = np.exp(upper[:CLASSES] + model.class_logs)
    of_part = np.exp(upper[CLASSES:] + model.part_logs)
    new = (of_class / of_class.sum())[:, None] * of_part / of_part.sum(axis=1, keepdims=True) / sizes
    assert math.isclose(known.sum() + new[1 + OWN_CLASSES :].sum(), 1, abs_tol=1e-4)
