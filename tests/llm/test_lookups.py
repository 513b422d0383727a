import datetime as dt
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from listory.llm.license_scans import scan_licenses
from listory.llm.url_filters import filter_captures
from listory.llm.vector_search import nearest_neighbours, neighbour_graph


def test_captures_follow_the_list_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    pages = [(1, "https://a.bad.example/x", day(2)), (2, "https://a.bad.example/x", day(5)), (3, "http://BAD.example:80", day(9)),
             (4, "https://notbad.example/", day(2)), (5, None, day(2)), (6, "no url", day(2)), (7, "http://bad.example", None)]
    changes = [("bad.example", day(1), True), ("bad.example", day(4), False), ("bad.example", day(8), True), (None, day(1), True)]
    got = filter_captures(spark.createDataFrame(pages + pages[:1], "page_id long, url string, fetched_at timestamp"),
                          spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean"))
    assert sorted((r.page_id, r.blocked) for r in got.collect()) == [
        (1, True), (1, True), (2, False), (3, True), (4, False), (5, False), (6, False), (7, False)]


def test_captures_equal_brute_force(spark):
    """Made-up hosts, lists and times; every capture against every change, entry by entry."""
    rng = random.Random(3)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    hosts = ["a.example", "b.a.example", "example", "c.example", "d.c.example"]
    changes = [(rng.choice([str.upper, str.lower, str.title])(rng.choice(hosts)) + rng.choice(["", "", "/Page"]), day(rng.randrange(20)), rng.random() < 0.6)
               for _ in range(60)]
    pages = [(i, f"https://{rng.choice(hosts)}{rng.choice(['', '/Page', '/page?q', '/Page/x'])}", day(rng.randrange(22))) for i in range(300)]

    def blocked(url, time):
        host, slash, path = url.removeprefix("https://").partition("/")
        for entry in {e.partition("/")[0].lower() + "".join(e.partition("/")[1:]) for e, _, _ in changes}:
            past = [(at, listed) for e, at, listed in changes if at <= time and e.partition("/")[0].lower() + "".join(e.partition("/")[1:]) == entry]
            covers = ("." + host).endswith("." + entry) if "/" not in entry else entry == host + slash + path.partition("?")[0]
            if covers and past and max(past)[1]:
                return True
        return False
    got = filter_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                          spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean"))
    assert {r.page_id: r.blocked for r in got.collect()} == {i: blocked(url, time) for i, url, time in pages}
    assert filter_captures(spark.createDataFrame([], "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")).collect() == []


def test_notices_on_the_line_of_their_terms(spark, table):
    """Licence and holders are made up for the test; lines are short, long and very long."""
    for more in (1, 12, 400):
        terms = "Permission is granted to anyone. " + "Keep this sentence in all copies. " * more
        texts = [notice + terms for notice in ("Copyright (c) 2020 Jo M. Doe, Inc. All rights reserved. ", "Copyright 2019 Jo Doe ", "\u00a9 Jo Doe. ", "",
                                               "Copyright (c) 2020 Jo Doe\n")]
        texts.append(texts[0].replace("anyone", "no one"))
        known = spark.createDataFrame([("L", "Copyright <year> <owner>. " + terms)], "license string, text string")
        got = {r.doc_id: r.license for r in scan_licenses(table(texts), known).collect()}
        assert [got[i] for i in range(len(texts))] == ["L"] * 5 + [None]


def test_licences_match_in_other_spelling(spark, table):
    known = spark.createDataFrame([("L", "This Licence is granted.\nUse it."), ("none", None)], "license string, text string")
    texts = ["Copyright (c) 2020 Someone\nthis license is GRANTED; use it", "this license is granted", None, "", "!!"]
    assert {r.doc_id: r.license for r in scan_licenses(table(texts), known).collect()} == {0: "L", 1: None, 2: None, 3: None, 4: None}


def test_licences_match_under_any_notice(spark, table):
    """The licence and its holders are made up for the test."""
    terms = ("Persons {0} by the\ncopyright holders may use it; the {1} notice\n(a) stays, (b) is kept whole,\n"
             "(c) names all {2}.\nCopyright notices count as {3}.")
    template = terms.format("authorized", "license", "organizations", "fulfillment")
    known = [("T", f"Copyright (c) <year> <copyright holders>\n\n{template}")]
    dated = terms.format("authorised", "licence", "organisations", "fulfilment")
    notices = ["Copyright (c) 2019-2021 Jo Doe. All rights reserved.", "Copyright Jo Doe", "(C) Jo Doe", "# \u00a9 The Doe Group\nAll rights reserved.",
               "Copyright [yyyy] [name of copyright owner]", "(c) 2020 Jo Doe", ""]
    texts = [f"{notice}\n{dated}" for notice in notices]
    other = [dated.replace("names all", "names no"), dated.replace("Copyright notices count as fulfilment.", "")]
    got = {r.doc_id: r.license for r in scan_licenses(table(texts + other), spark.createDataFrame(known, "license string, text string")).collect()}
    assert [got[i] for i in range(len(texts + other))] == ["T"] * len(texts) + [None, None]


def test_neighbours_reach_their_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    exact = vectors.astype("float64") @ vectors.astype("float64").T
    np.fill_diagonal(exact, -np.inf)
    best = {(q, int(i)) for q in range(0, 1500, 20) for i in np.argsort(-exact[q])[:20]}
    assert len(got) == len(best) and len(best & {(r.query_id, r.id) for r in got}) >= 0.9 * len(best)
    assert all(abs(r.score - exact[r.query_id, r.id]) < 1e-9 for r in got)


def test_vectors_of_another_length_do_not_displace_the_others(spark):
    vectors = np.random.default_rng(4).normal(size=(60, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(-1, [1.0, 2.0]), (7, [-9.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 10, k=3).collect()
    assert {r.query_id for r in got} == set(range(10)) and len(got) == 30


def test_recall_holds_beyond_the_sample(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, sample_rows=600).collect()
    exact = vectors[::20] @ vectors.T
    exact[np.arange(300), np.arange(300) * 20] = -np.inf
    best = {(q * 20, int(i)) for q, scores in enumerate(exact) for i in np.argsort(-scores)[:20]}
    assert len(best & {(r.query_id, r.id) for r in got}) >= 0.9 * len(best)


def test_small_partitions_still_give_all_neighbours(spark):
    """A large cluster and a few far vectors, whose own partitions hold fewer than k."""
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(2000, 8)) * 0.05 + c for c in (np.eye(8)[0] * 9, )] + [rng.normal(size=(6, 8)) * 0.01 - np.eye(8)[i] * 90 for i in range(8)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0, sample_rows=500)
    counts = {r.query_id: r["count"] for r in got.groupBy("query_id").count().collect()}
    assert set(counts.values()) == {20} and len(counts) == -(-len(rows) // 5)


def test_neighbour_graph_keeps_no_scores():
    vectors = np.random.default_rng(5).normal(size=(4096, 8))
    tracemalloc.start()
    graph = neighbour_graph(vectors, 5)
    held, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert graph.shape == (4096, 5)
    assert held < 1e6 and most < 80e6               # all scores take 134 MB
