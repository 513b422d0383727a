import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from listory.llm import lexical_search
from listory.llm.lexical_search import Treap, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k=10):
    """(item, rank, document, score) by the scoring formula, over all pairs."""
    held = {i: Counter(terms(t)) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in held.values()) + 1)))
    out = []
    for item, text in items:
        weights, scores = {t: weight(t) for t in set(terms(text))}, []
        for i, c in held.items():
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in weights.items() if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("items_at_once", [1000, 4])
def test_ranks_equal_brute_force(spark, table, items_at_once):
    rng = random.Random(4)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 4000}"
    texts = [None, "", "?! --", "Été été ÉTÉ", "one", "one", "ONE", "x_y{z}é7"] + [" ".join(word() for _ in range(rng.randrange(1, 200))) for _ in range(500)]
    texts += [texts[20]] * 30 + [" ".join(word() for _ in range(20000))]
    items = [("a", "One"), ("b", "été z"), ("c", None), ("d", "no such term"), ("e", "")] + [
        (f"p{i}", " ".join(rng.sample((texts[i] + " w1 w2 w3").split(), 3)) + " " + texts[i][:80]) for i in range(10, 40)]
    got = rank_documents(table(texts), spark.createDataFrame(items, "item_id string, text string"), items_at_once=items_at_once)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(list(enumerate(texts)), items))


def test_odd_rows(spark, table):
    items = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "c")], "item_id long, text string")
    rows = table(["a", "a", "c", "d e", None], ids=[5, 5, None, 3, 1])
    got = sorted(((r.item_id, r["rank"], r.doc_id) for r in rank_documents(rows, items).collect()), key=repr)
    assert got == [(1, 1, None), (1, 2, 5), (1, 3, 5), (None, 1, None)]
    assert rank_documents(rows.limit(0), items).collect() == rank_documents(rows, items.limit(0)).collect() == []


def test_treap_equals_sorted_sums(monkeypatch):
    monkeypatch.setattr(lexical_search, "WIDTH", 8)
    rng = np.random.default_rng(7)
    grid = rng.integers(0, 50, (37, 300)) * (rng.random((37, 300)) < 0.2)
    row, column = np.nonzero(grid)
    treap = Treap(row, column, grid[row, column], 300, 37)
    for _ in range(20):
        rows = rng.choice(37, 5, replace=False)
        sums = grid[rows].sum(axis=0)
        order = np.lexsort((np.arange(300), -sums))[:10]
        columns, best = treap.best(rows, 10, 1)
        assert columns.tolist() == order.tolist() and best.tolist() == sums[order].tolist()
