"""Benchmark overlap, moved middles and vector codes against plain Python, on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest

from lendscope.llm.benchmark_overlap import benchmark_overlap
from lendscope.llm.middle_spans import RankIndex, move_middles, restored_text
from lendscope.llm.vector_codes import encode_vectors, exact_products, fit_codebooks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LINE = re.compile(r"[^\n]*\n|[^\n]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap_by_hand(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item, own in items:
        own = words_of(own)
        length = min(size, len(own))
        windows = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in windows:
                hit |= set(range(i, i + length))
                found |= set() if item is None else {str(item)}
    return len(words), len(hit), sorted(found)


def test_benchmark_items_match_a_scan_for_every_window(spark):
    pick = random.Random(3)
    some = lambda n: " ".join(f"W{int(30 * pick.random() ** 2)}" for _ in range(n))
    items = [(i, some(pick.randrange(1, 25))) for i in range(25)]
    # Repeated, missing, empty, short and non-Latin items; two items that share most words.
    items += [(3, items[3][1]), (None, "only words without an id here, ten of them in all!"), (40, None), (41, ""), (42, "?!"), (43, "éa漢 w0"), (44, items[5][1] + " more")]
    texts = [None, "", "..", "W0", "éA漢; w0"] + [some(pick.randrange(1, 90)) for _ in range(60)]
    texts += [f"{some(20)}, {pick.choice(items)[1]}; {some(5)}" for _ in range(60)] + [items[-2][1]] * 3 + [f"x {items[26][1]} y"]
    documents = [(None if k in (7, 8) else k // 2 if k < 4 else k, t, 1, 2) for k, t in enumerate(texts)]
    table = spark.createDataFrame(documents, "doc_id long, text string, item_id int, window int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    found = benchmark_overlap(table, benchmark, window_words=6, shingle_words=3).collect()
    expected = [(doc, *overlap_by_hand(text, items, 6)) for doc, text, _, _ in documents]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found)
    assert sum(1 for row in expected if row[2]) > 40
    for documents_, benchmark_ in [(table.limit(0), benchmark), (table, benchmark.limit(0))]:
        assert not [r for r in benchmark_overlap(documents_, benchmark_).collect() if r.n_hit]


def test_rank_index_returns_every_offset():
    pick = np.random.default_rng(1)
    offsets = np.cumsum(pick.integers(0, 2000, 5000) ** 2 // 500)
    index = RankIndex(offsets, np.array([0, 1, 2, 700]))
    assert (index[np.arange(5000)] == offsets).all()
    assert np.abs(index.predict(np.arange(5000)) - offsets).max() <= 127
    assert len(RankIndex(np.arange(5000) * 30, np.array([0])).pieces) == 1


@pytest.mark.parametrize("middle_percent, spm_percent", [(100, 50), (60, 0)])
def test_moved_middles_match_cutting_by_hand(spark, middle_percent, spm_percent):
    pick = random.Random(4)
    texts = [None, "", "\n", "\n\n", "a", "a\nb", "é漢\n😀\n\nlast", "has <P> in it\nx", "<S", "a <M", "line\r\n" * 4000]
    texts += ["".join(pick.choice(["ab", "\n", "é", "<", "P>", ">", "S>"]) for _ in range(pick.randrange(40))) for _ in range(150)]
    rows = [(None if k == 5 else k // 2, t, "x", 3) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    found = move_middles(documents, middle_percent=middle_percent, suffix_first_percent=spm_percent)
    expected = []
    for doc, text, _, _ in rows:
        text = text or ""
        lines = LINE.findall(text)
        digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
        a, b = sorted([h1 % (len(lines) + 1), h2 % (len(lines) + 1)])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= middle_percent:
            expected.append((doc, len(lines), "plain", None, None, text, text))
        elif h4 % 100 < spm_percent:
            expected.append((doc, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            expected.append((doc, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    found = found.withColumn("restored", restored_text(found.form, found.output))
    assert sorted(map(str, expected)) == sorted(str(tuple(row)) for row in found.collect())
    assert move_middles(documents.limit(0)).count() == 0


def test_products_of_large_integers_are_exact():
    pick = np.random.default_rng(2)
    for high in (3, 2**20, 2**29):
        a, b = pick.integers(-high, high, (40, 5)), pick.integers(-high, high, (30, 5))
        assert (exact_products(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def codes_by_hand(rows, parts, entries, rounds):
    kept = sorted((i, [int(np.floor(256 * x)) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        chosen = [[[cut(v, p) for _, v in kept if best(v, p) == e] for e in range(len(books[p]))] for p in range(parts)]
        books = [[[sum(x) // len(own) for x in zip(*own)] if own else old for own, old in zip(chosen[p], books[p])] for p in range(parts)]
    codes = {i: ("".join(f"{best(v, p):02x}" for p in range(parts)), sum(far(cut(v, p), books[p][best(v, p)]) for p in range(parts))) for i, v in kept}
    return codes, books


def test_vector_codes_match_plain_integers(spark):
    pick = np.random.default_rng(6)
    vectors = {i: pick.normal(0, 0.3 if i % 9 else 4000.0, 12).round(1 if i % 2 else 6).tolist() for i in range(160)}
    vectors[7] = vectors[8] = [0.0] * 12
    labels = {i: None if i % 5 == 0 else i % 3 for i in vectors}
    rows = [(i, v, labels[i], "x") for i, v in vectors.items()]
    odd = [(500, None, 1, "x"), (501, [None] + [1.0] * 11, 1, "x"), (502, [float("nan")] * 12, 1, "x"), (503, [float("-inf")] * 12, None, "x")]
    unfit = [(600, [1.0] * 5, 1, "x"), (601, [1e30] * 12, None, "x"), (602, [], 2, "x")]
    table = spark.createDataFrame(rows + odd + unfit, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    books = fit_codebooks(table, parts=4, entries=10, rounds=2)
    codes, expected = codes_by_hand(vectors.items(), 4, 10, 2)
    assert books.entries.tolist() == expected
    assert books.digest() == hashlib.sha256(",".join(str(x) for p in expected for e in p for x in e).encode()).hexdigest()
    by_label = {label: sum(codes[i][1] for i in vectors if labels[i] == label) for label in set(labels.values())}
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in encode_vectors(table, books).collect()}
    assert {i: found.pop(i) for i in vectors} == {i: (*codes[i], by_label[labels[i]]) for i in vectors}
    assert found == {600: (None, None, by_label[1]), 601: (None, None, by_label[None]), 602: (None, None, by_label[2])}
    empty = table.limit(0)
    assert encode_vectors(empty, fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError):
        fit_codebooks(table, parts=5)
