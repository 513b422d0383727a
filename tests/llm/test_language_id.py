import random

from listory.llm.language_id import predict_languages, train_on_sample


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(6)
    words = {"en": ["the", "and", "with", "house"], "de": ["der", "und", "mit", "haus"], "fr": ["le", "et", "avec", "maison"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randrange(20, 200))), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "", "en"), (902, "12 !", "de"), (None, "und der mit", None)],
                                 "doc_id long, text string, lang string")
    network = train_on_sample(docs.filter("doc_id < 120"))
    got = {r.doc_id: r for r in predict_languages(docs, network).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[120:])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[None].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert predict_languages(docs.limit(0), train_on_sample(docs.limit(0))).collect() == []
