import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listory.llm.substring_dedup import COVERS, _repeated, remove_repeated_passages
from listory.session import checkpoint_freeing_shuffles


def brute_force(texts, window):
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("period", COVERS)
def test_any_two_positions_share_an_anchor(period):
    anchors = COVERS[period]
    assert {(a - b) % period for a in anchors for b in anchors} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 35])
def test_equals_brute_force(table, window):
    rng = random.Random(window)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = fresh(60)
    texts = [None, "", " \n", " ".join(fresh(34)), " ".join(shared), " ".join(shared)]
    for n in range(60):
        at, length = rng.randrange(25), rng.randrange(20, 45)
        texts.append(" ".join(fresh(rng.randrange(50)) + shared[at:at + length] + fresh(rng.randrange(30))))
    texts.append(" ".join(["again"] * 50))                       # repeats within one text
    texts.append("\t".join(fresh(30000)) + "\n" + " ".join(shared))
    got = remove_repeated_passages(table(texts), window).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == brute_force(texts, window)


def test_repeated_rows_and_ids(table):
    long_text = " ".join(map(str, range(40)))
    rows = table([long_text, long_text, "a b", None, long_text + " z"], ids=[1, 1, 1, None, None])
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(rows).collect())
    assert got == [(0, 0, 0), (0, 41, 40), (1, 2, 0), (1, 40, 40), (1, 40, 40)]
    assert remove_repeated_passages(rows.limit(0)).collect() == []


def test_windows_of_one_hash_differ_by_the_second(spark):
    places = spark.createDataFrame([(7, 1, 10, 1, 0), (7, 2, 10, 1, 5), (7, 2, 10, 2, 6), (7, 3, 11, 1, 7)],
                                   "hash long, hash2 long, row_key long, row_key2 long, place int")
    assert sorted(map(tuple, _repeated(places).collect())) == [(10, 1, [5]), (10, 2, [6])]


def test_places_are_shuffled_by_hash_once(spark):
    places = spark.createDataFrame([(7, 1, 0), (7, 2, 5), (8, 2, 6)], "hash long, row_key long, place int").repartition(3)
    repeated = _repeated(places)
    assert repeated._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(hash#") == 1
    assert sorted(map(tuple, repeated.collect())) == [(1, [0]), (2, [5])]


def test_a_step_leaves_no_shuffle_files(spark):
    def files():
        held = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in held.split("\n") if "/shuffle_" in name}
    before = files()
    counts = checkpoint_freeing_shuffles(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert counts.count() == 7
