"""Spelling variants, hard negatives and repeated strings against brute force, on rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import negatives, spelling


def edits(word: str, letters: str) -> set[str]:
    """All texts one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b}
        | {a + c + b for a, b in cuts for c in letters}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 16)  # several tiles in a block
    draw = random.Random(5)
    letters = "abnté"
    words = ["".join(draw.choices(letters, k=draw.randint(4, 7))) for _ in range(400)]
    times = {w: draw.choice([1, 2, 3, 3, 4, 7, 9, 20]) for w in words}
    table = spark.createDataFrame([(w, 0) for w, n in times.items() for _ in range(n)] + [(None, 1)], "word string, n int")
    known = {w: n for w, n in times.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in edits(w, letters) if v in known] for w in known}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None
    rows = {r.word: r for r in spelling.spelling_variants(table).collect()}
    assert set(rows) == set(known) and any(form.values())
    for w, r in rows.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root, known[w], len(near[w]), known.get(form[w]))
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "It's À-propos ÀBçD, x9y"), (2, None), (3, "")], "doc_id int, text string")
    found = [r.word for r in spelling.word_runs(docs).collect()]
    assert found == ["it", "s", "À", "propos", "Àbçd", "x", "y"]


def brute_negatives(rows: dict, anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        label, vector = rows[a]
        score = {k: int(np.dot(vector, v)) for k, (_, v) in rows.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if rows[k][0] == label][:5]:
            fit = [k for k in order if rows[k][0] != label and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out |= {(a, p, i, k, score[p], score[k]) for i, k in enumerate(fit[:10], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(0, 0.3, (300, 6)).astype(np.float32)
    base[40:160] = base[40]  # many ties
    base[200] = 0
    rows = [(i, v.tolist(), int(draw.integers(0, 3)), "x") for i, v in enumerate(base)]
    odd = [(900, None, 1, "x"), (901, [1.0, None], 1, "x"), (902, [float("nan")] * 6, 1, "x"), (904, [float("inf")] * 6, 1, "x"),
           (903, [0.5] * 6, None, "x"), (None, [0.5] * 6, 1, "x"), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, score string")
    whole = {i: (label, np.floor(np.array(v, np.float64) * 256).astype(int)) for i, v, label, _ in rows}
    want = brute_negatives(whole, list(range(0, 300, 20)))
    for block_rows in (70, 10_000):
        found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_reading_stops_before_the_lists_end():
    vectors = np.zeros((5000, 3), np.int64)
    vectors[:, 0] = np.arange(5000)
    lists = negatives.SortedLists(np.arange(5000), np.zeros(5000, np.int64), vectors)
    lists.vectors = vectors.copy()
    lists.vectors[:4000] = -1  # rows that must not be scored
    ids, scores = lists.best(np.array([2, 0, 0]), np.ones(5000, bool), [negatives.Wanted(-1e18, 1e18, 3)])[0]
    assert ids.tolist() == [4999, 4998, 4997] and scores.tolist() == [9998, 9996, 9994]


def without_repeats(texts: list[bytes], depth: int) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - depth + 1):
            window = text[i : i + depth]
            if window in seen:
                cut[i : i + depth] = True
            seen.add(window)
        kept = bytes(b for b, gone in zip(text, cut) if not gone)
        out.append((kept, len(text) - len(kept), int((np.diff(np.append(False, cut[:-1]).astype(int)) == 1).sum())))
    return out
