import random

from pyspark.sql import functions as F

from listory.llm.bpe import Vocabulary, share_vocabulary
from listory.llm.queries import vocabulary_path
from listory.llm.token_counts import count_text, count_tokens_through_edits, edit_text


def test_counts_after_edits_equal_encoding_anew():
    vocabulary, rng = Vocabulary(vocabulary_path()), random.Random(4)
    make = lambda n: "".join(rng.choice(["the", " ", "  ", "'r", "e", "'", "\n", "12", "é", "!", " word"]) for _ in range(n))
    for size in (0, 1, 5, 400, 3000):
        text = make(size)
        tree = count_text(text, vocabulary)
        for _ in range(60):
            at, removed, inserted = rng.randrange(len(text) + 3), rng.choice([0, 1, 3, 200]), make(rng.choice([0, 1, 4, 300]))
            text, tree, _ = edit_text(text, tree, at, removed, inserted, vocabulary)
            assert tree.sums[1].tolist() == [len(text), len(vocabulary.encode([text])[0])]


def test_later_edits_start_from_stored_leaves(spark):
    vocabulary = share_vocabulary(spark, vocabulary_path())
    rows = [(1, "some words é " * 300, [(5, 2, "new")], [(900, 40, " more"), (0, 0, "x")]), (2, None, None, [(0, 0, "a b")]), (3, "", [], None)]
    edit = "array<struct<at:int,removed:int,inserted:string>>"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {edit}, later {edit}")
    first = count_tokens_through_edits(docs, vocabulary).join(docs.select("doc_id", "later"), "doc_id")
    again = lambda df: {r.doc_id: r for r in count_tokens_through_edits(df, vocabulary, edits_col="later", leaves_col="leaves").collect()}
    once = docs.withColumn("edits", F.concat(F.coalesce("edits", F.array()), F.coalesce("later", F.array())))
    whole = {r.doc_id: r for r in count_tokens_through_edits(once, vocabulary).collect()}
    got, anew = again(first), again(first.withColumn("leaves", F.array(F.lit(1), F.lit(1))))
    for i in (1, 2, 3):
        assert (got[i].text, got[i].n_tokens) == (whole[i].text, whole[i].n_tokens) == (anew[i].text, anew[i].n_tokens)
    # One token too many in the first leaf shows that the stored sums are what counting starts from.
    more = again(first.withColumn("leaves", F.transform("leaves", lambda x, i: x + F.when(i == 1, 1).otherwise(0))))
    assert more[1].n_tokens_before == got[1].n_tokens_before + 1
