import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, known_language, no_exact_copies, no_near_copies, run, source_mix, tokenised


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_without_named_language_stay(spark, lang):
    rows = [(1, "the house", lang), (2, None, lang), (3, "", lang), (4, "12 !", lang), (None, "das Haus", lang), (1, "the house", lang)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = known_language(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == ["das Haus", "the house", "the house"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents in two sources with exact and near copies, repeated rows and odd texts, and their labels."""
    rng = random.Random(1)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    texts = [prose(rng.randrange(50, 120)) for _ in range(60)]
    near = texts[0].split()
    near[10] = "changed"
    texts += [texts[0], " " + texts[1], " ".join(near), None, "", "12 34", prose(20000)]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)] + [(5, texts[5], "en", "b", len(texts[5])), (None, prose(60), "en", "a", 1)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, spark.read.parquet(f"{root}/documents.parquet")


def ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=repr)


def test_copies_go_and_all_else_stays(spark, corpus):
    root, docs = corpus
    kept = no_exact_copies(spark, docs, root)
    assert kept.columns == docs.columns
    # 61 is 1 with a space in front, so longer; null, empty and white texts are one text
    assert ids(kept) == ids(docs.filter("doc_id is null or doc_id not in (60, 1, 64)").dropDuplicates(["doc_id", "text"]))
    once = no_near_copies(spark, kept, root)
    assert once.columns == docs.columns and set(ids(kept)) - set(ids(once)) == {62} and once.count() == kept.count() - 1
    assert no_near_copies(spark, no_exact_copies(spark, docs.limit(0), root), root).count() == 0


def test_mix_repeats_and_drops_whole_documents(spark, corpus):
    root, docs = corpus
    mixed = source_mix(spark, docs.filter("doc_id < 60").dropDuplicates(["doc_id"]), root)
    assert mixed.columns == docs.columns
    times, known = Counter(map(tuple, mixed.collect())), set(map(tuple, docs.collect()))
    assert set(times) <= known and max(times.values()) == 2


def test_all_stages_in_a_row(spark, corpus):
    root, docs = corpus
    out = run(spark, root)
    by_hand = docs
    for _, stage in STAGES[:-1]:
        by_hand = stage(spark, by_hand, root).checkpoint()
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, tokenised(spark, by_hand, root).collect()), key=repr)
    assert out.filter("n_tokens = 0").isEmpty() and not out.isEmpty()
