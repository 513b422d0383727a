import random
from collections import Counter

import numpy as np
import pytest

from listory.llm.components import components
from listory.llm.near_dedup import near_duplicate_classes, signatures
from listory.llm.prefix_tree import PrefixTree


def shingles(text, size=5):
    w = (text or "").split()
    return Counter(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute_force(texts):
    """Smallest index of each text's class, over all pairs."""
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and jaccard(sets[i], sets[j]) >= 0.8 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_registers_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(1)
    a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)      # multiplicities of the same 60 shingles
    names = rng.integers(0, 2**63, 60).astype(np.uint64)
    found = np.concatenate([np.repeat(names, a), np.repeat(names, b)])
    row = np.repeat([0, 1], [a.sum(), b.sum()])
    signed = signatures(found, row, 3, 8192)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.025
    assert not signed[2].any()


def test_classes_equal_brute_force(table):
    rng = random.Random(3)
    texts = [None, "", " ", "one two", "one two", "one  two\n", "x y z", "again " * 40, "again " * 45]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 300))]
        texts += [" ".join(base), " ".join(base)]
        for _ in range(8):                       # chains of edits: links between copies, not only to the first
            base = list(base)
            base[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(base))
    centre = [f"c{i}" for i in range(150)]
    for _ in range(60):                          # a crowd, partly too far from its centre but linked in itself
        copy = list(centre)
        for at in rng.sample(range(0, 150, 10), rng.randrange(8)):
            copy[at] = f"swap{at}"
        texts.append(" ".join(copy))
    texts.append(" ".join(f"v{i}" for i in range(30000)))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_odd_rows(table):
    rows = table(["a b c d e f", "a b c d e f", None, None, "q r"], ids=[7, 7, 7, None, 3])
    got = sorted(((r.doc_id, r.class_id) for r in near_duplicate_classes(rows).collect()), key=repr)
    assert got == [(3, 3), (7, 7), (7, 7), (7, 7), (None, None)]
    assert near_duplicate_classes(rows.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(2))
def test_components_equal_union_find(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    links += [(500, x) for x in range(501, 700)] + [(5, 5), (None, 3)]
    label = {x: x for pair in links for x in pair}
    for _ in range(100):
        for a, b in links[:-1]:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links[:-1] if a != b for x in (a, b)}
    assert {x: got.get(x, x) for x in linked} == {x: label[x] for x in linked}


def test_sets_of_one_class_are_not_compared_again():
    values, offsets = np.array([1, 2, 3, 4, 5] * 3 + [1, 2, 3, 4, 6]), np.arange(0, 21, 5)
    tree = PrefixTree(np.zeros(4, np.int64), values, offsets, np.full(4, 5))
    similar = lambda i, after, label: sorted(tree.similar(i, np.zeros(7, np.int8), 60, after, np.array(label)).tolist())
    assert similar(0, True, [0, 1, 2, 3]) == [1, 2, 3]
    assert similar(0, True, [0, 0, 0, 3]) == [3]
    assert similar(1, True, [0, 1, 1, 1]) == []
    assert similar(1, False, [0, 1, 1, 1]) == [0]
