import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listory.llm.ngram_join import linked_classes
from listory.llm.prefix_tree import similar_sets


def shingles(text, length=5):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()


def brute_force(sets, percent=80):
    """Smallest index of each set's class, over all pairs."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def test_components_equal_brute_force(table):
    rng = random.Random(5)
    texts = [None, "", " \t", "one two", "One  TWO", "one", "É b", "é b", "again " * 40, "again " * 45]
    licence = [f"boiler{i}" for i in range(40)]                    # a passage that many texts share
    for _ in range(15):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(6, 300))]
        texts.append(" ".join(base + licence))
        for _ in range(6):                                        # chains: later copies are far from the first
            base = edited(rng, base, rng.randrange(1, 4))
            texts.append(" ".join(base + licence * rng.randrange(2)))
    centre = [f"c{i}" for i in range(120)]
    texts += [" ".join(edited(rng, centre, rng.randrange(9))) for _ in range(120)]
    texts.append(" ".join(f"v{i}" for i in range(30000)))
    got = {r.doc_id: r for r in linked_classes(table(texts)).collect()}
    sets = [shingles(t) for t in texts]
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [got[i].component_id for i in range(len(texts))] == brute_force(sets)


def test_odd_rows(table):
    rows = table(["a b c d e f", "a b c d e f", None, None, "A b c d e f", "q"], ids=[7, 7, 7, None, None, None])
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in linked_classes(rows).collect()), key=repr)
    assert got == [(7, 0, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (None, 1, None), (None, 2, 7)]
    assert linked_classes(rows.limit(0)).collect() == []


@pytest.mark.parametrize("tile", [10**6, 1500])
def test_groups_larger_than_a_tile(spark, tile):
    """Small tiles cut one group into blocks; links between blocks must not get lost."""
    rng = np.random.default_rng(2)
    sets = [set(rng.choice(60, rng.integers(20, 50), replace=False).tolist()) for _ in range(150)]
    for _ in range(100):
        base = set(sets[rng.integers(len(sets))])
        base ^= set(rng.choice(60, 3).tolist())
        sets.append(base)
    rows = [(i, sorted(s), len(s)) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "node long, elements array<long>, size int")
    found = similar_sets(table, table.select(F.lit(1).cast("long").alias("group"), "node"), tile=tile)
    got = {r.node: r.component for r in found.collect()}
    assert [got.get(i, i) for i in range(len(sets))] == brute_force(sets)
