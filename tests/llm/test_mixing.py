import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listory.llm.mixing import mix_sources


def filled(sizes, shares=(3, 1, 2), growth=1.5, most=2.0):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = {s: shares[i % len(shares)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), growth * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(share[s] for s in open_)
        for s in open_:
            target[s] += left * share[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed, monkeypatch):
    monkeypatch.setattr("listory.llm.mixing.RANGE_ROWS", 7)
    rng = random.Random(seed)
    names = ["b", "a", "é", "Z", None, "", "c"]
    rows = [(i, "w " * rng.choice([0, 1, 5, 50, 400]), names[min(6, int(rng.expovariate(0.6)))]) for i in range(200)]
    rows += [(None, None, "only empty"), (3, "again again", "a"), (3, "again again", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    quality = spark.createDataFrame([(i, w) for i in range(0, 200, 3) for w in (0.5, None, 3.0)], "id long, weight double")
    got = mix_sources(docs, quality).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target = filled(sizes)
    by_size = {(sizes[s], round(target[s], 3)) for s in sizes}
    assert {(r.source_size, round(r.target, 3)) for r in got} == by_size
    for r in got:
        taken[r.source_size, r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(words - goal) <= 0.5 for (_, goal), words in taken.items())
    assert sorted(map(repr, mix_sources(docs.repartition(5), quality).collect())) == sorted(map(repr, got))
    assert mix_sources(docs.limit(0)).collect() == []


def test_heavier_documents_come_sooner(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"))
    quality = docs.select(F.col("doc_id").alias("id"), F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0).alias("weight"))
    got = mix_sources(docs, quality, growth=0.3).groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()
    heavy, light = (n for _, n in sorted(map(tuple, got)))
    assert heavy + light == 2400 and heavy > 2.5 * light
