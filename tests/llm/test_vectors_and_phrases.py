"""Linked vectors, hard negatives and collocations against plain loops over small made-up rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rainfold.llm import collocations, embedding_duplicates, hard_negatives

INF, NAN = math.inf, math.nan


def made_vectors(n, size=16, seed=3):
    """Random vectors, groups of near copies, exact copies and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, size))
    rows[n // 2:n // 2 + n // 4] = rows[0] + rng.standard_normal((n // 4, size)) * 0.1
    rows[-5:] = rows[1]
    odd = [None, [], [0.0] * size, [NAN] * size, [INF] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 4.0]]
    return [(i, [float(x) for x in row], "kept aside") for i, row in enumerate(rows)] + [
        (n + i, row, None) for i, row in enumerate(odd)]


def linked_by_loop(rows, cosine):
    good = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    near = {i: {j for j in unit if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine} for i in unit}
    out = {}
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = len(near.get(i, ())), min(seen), min(seen) == i
    return out


@pytest.mark.parametrize("rows_at_once", [2048, 20])
def test_linked_vectors_match_a_loop(spark, rows_at_once):
    rows = made_vectors(200)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = embedding_duplicates.link_vectors(table, rows_at_once=rows_at_once, recall=0.999999)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == linked_by_loop(rows, 0.9)


def test_vectors_sharing_an_id_or_without_one(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 0.0])],
                                  "vec_id long, embedding array<float>")
    found = sorted(map(tuple, embedding_duplicates.link_vectors(table).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 0, None, True)]
    assert embedding_duplicates.link_vectors(table.limit(0)).count() == 0


def test_estimates_are_unbiased():
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, factor, _ = embedding_duplicates.encode(vectors, 0.9, 0.9, 1)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    asked = vectors[0] @ embedding_duplicates.rotation(64, 0, 64)
    off = (signs @ asked / 8 / factor - vectors @ vectors[0])[1:]
    assert abs(off.mean()) < 0.01 and off.std() < 0.12


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (7, 5, 9), (33, 17, 40), (0, 4, 3)]:
        a = rng.integers(-2 ** 28, 2 ** 28, shape[:2])
        b = rng.integers(-2 ** 28, 2 ** 28, shape[1:])
        assert (hard_negatives.strassen(a, b, leaf=2) == a @ b).all()


def negatives_by_loop(rows, is_anchor):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and None not in v
                   and sum(x * x for x in v) < 2 ** 62})
    out = []
    for i, label, v in filter(is_anchor, rows):
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if len(w) == len(v))
        for score, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            hard = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            out += [(i, j, rank, r[1], -score, -r[0]) for rank, r in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_match_a_loop(spark):
    rng = np.random.default_rng(9)
    rows = [(i, int(rng.integers(3)), [int(x) for x in rng.integers(-3, 9, 5)]) for i in range(150)]
    rows += rows[:20] + [(200, None, [1] * 5), (201, 1, None), (202, 1, [None] * 5), (203, 1, [2 ** 40] * 5),
                         (204, 1, [3, 4]), (210, 1, [5, 5]), (206, 2, [2, 2]), (None, 1, [1] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, rank string")
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 10 = 0"), rows_at_once=40)
    assert sorted(map(tuple, found.collect())) == negatives_by_loop(rows, lambda r: r[0] % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def collocations_by_loop(rows, least, most):
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                counts["und" if lang is None else lang].update(zip(*(words[i:] for i in range(k))))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * a >= 80 * often[q[i:i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        n = sum(a for p, a in found.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("runs_at_once", [1 << 19, 1])
def test_collocations_match_a_loop(spark, words, monkeypatch, runs_at_once):
    monkeypatch.setattr(collocations, "RUNS_AT_ONCE", runs_at_once)
    passage = "This license text. " + words(30, 1)
    rows = [("en", f"{words(20, i % 7)} {passage}, A b\ta b a b; ab é É") for i in range(40)]
    rows += [(None, "x y z. x y, x y z w v"), (None, "x y z"), ("de", None), ("de", ""), ("de", " .,\n "), ("en", "a " * 5000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = collocations.collocations(table, least=3, most=60)
    assert sorted(map(tuple, found.collect())) == collocations_by_loop(rows, 3, 60)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_long_texts_are_counted_in_parts():
    text = [b"a", b"b", b"c", b"."] * 3 + [b"d"] * 9
    whole, counts = collocations.longest_runs([*text, b"."], len(text))
    parts = Counter()
    for start in range(0, len(text), 5):
        runs, n = collocations.longest_runs([*text[start:start + 9], b"."], min(5, len(text) - start))
        parts.update(dict(zip(runs.to_pylist(), n.tolist())))
    assert parts == dict(zip(whole.to_pylist(), counts.tolist()))
