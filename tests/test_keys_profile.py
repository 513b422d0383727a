"""Key assignment, profiling reports against brute force, CSV round trips and plan shape."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from listory.operators import keys as K
from listory.operators import profile as P
from listory.operators import search as S
from listory.operators.snapshot import current_snapshot
from listory.sources import csv as CSV
from listory.sources.warehouse import read_feed, read_warehouse


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_distributed_keys_rank_by_natural_key(spark, parts):
    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "ext string").repartition(parts)
    out = K.assign_keys(df, "id", ["ext"], 500, num_partitions=parts)
    got = sorted((r.ext, r.id) for r in out.collect())
    assert [i for _, i in got] == list(range(501, 1501))


def test_max_ids_in_one_job(spark):
    a = spark.createDataFrame([(3,), (9,)], "id long")
    b = spark.createDataFrame([], "id long")
    assert K.max_ids({"a": (a, "id"), "b": (b, "id")}) == {"a": 9, "b": 0}


@pytest.fixture(scope="module")
def view_and_frame(spark, odd):
    view = P.profile_view(read_feed(spark, odd))
    return view, view.toPandas()


@pytest.fixture(scope="module")
def measures(view_and_frame):
    """The parsed measures beside their text."""
    return P.measure_view(view_and_frame[0]).toPandas()


def test_reports_describe_the_feed_as_received(spark, odd):
    feed = read_feed(spark, odd).toPandas()
    view = P.profile_view(read_feed(spark, odd))
    tokens = {"", "na", "n/a", "nan", "null", "none"}
    price = feed["price"].map(lambda v: None if v is None or v.strip().lower() in tokens else v)
    row = next(r for r in P.profile_schema(view).collect() if r.column == "price")
    assert (row.nunique_non_null, row.null_count) == (price.nunique(), int(price.isna().sum()))


def test_missingness_matches_pandas(view_and_frame):
    view, pdf = view_and_frame
    got = {r.column: r.missing_count for r in P.profile_missingness(view).collect()}
    assert got == {c: int(pdf[c].isna().sum()) for c in pdf.columns}


def test_schema_report_matches_pandas(view_and_frame):
    view, pdf = view_and_frame
    got = {r.column: (r.nunique_non_null, r.null_count) for r in P.profile_schema(view).collect()}
    want = {c: (int(pdf[c].nunique(dropna=True)), int(pdf[c].isna().sum())) for c in pdf.columns}
    assert got == want


def test_schema_report_names_types_by_values(spark, sf0001, view_and_frame):
    got = {r.column: r.dtype for r in P.profile_schema(P.profile_view(read_feed(spark, sf0001))).collect()}
    numbers = ("floor", "room_count", "balcony_count", "terrace_count", "build_year")
    assert {got[c] for c in numbers} <= {"bigint", "double"} and got["description_fr"] == got["price"] == "string"
    df = spark.createDataFrame([("1", "1.5e3", "TRUE", None, "1"), ("-2", "7", "false", None, "x"), (None,) * 5],
                               "whole string, number string, flag string, empty string, `a.b` string")
    assert [r.dtype for r in P.profile_schema(df).orderBy("column").collect()] == ["string", "string", "boolean", "double", "bigint"]


def test_duplicates_match_pandas(view_and_frame):
    view, pdf = view_and_frame
    r = P.profile_duplicates(view).collect()[0]
    assert r.full_row_duplicates == int(pdf.duplicated().sum())
    assert r.listing_id_duplicates == int(pdf["listing_id"].duplicated().sum())
    rows = P.profile_duplicate_rows(view).count()
    assert rows == int(pdf["listing_id"].duplicated(keep=False).sum())


def test_numeric_summary_matches_pandas(view_and_frame, measures):
    view, pdf = view_and_frame[0], measures
    for r in P.profile_numeric(view).collect():
        s = pdf[r.column].astype("float64")
        assert r.nulls == int(pdf[f"received_{r.column}"].isna().sum())
        assert r.nulls + r.unreadable == int(s.isna().sum())
        assert r.negatives == int((s < 0).sum())
        if s.notna().any():
            assert r.median == pytest.approx(s.median())
            assert r.q1 == pytest.approx(s.quantile(0.25))
            assert r.q3 == pytest.approx(s.quantile(0.75))


def test_iqr_outliers_match_pandas(view_and_frame, measures):
    view, pdf = view_and_frame[0], measures
    for r in P.profile_iqr_outliers(view).collect():
        s = pdf[r.column].astype("float64").dropna()
        if s.empty:
            assert r.outlier_count == 0
            continue
        q1, q3 = s.quantile(0.25), s.quantile(0.75)
        iqr = q3 - q1
        want = 0 if iqr == 0 else int(((s < q1 - 1.5 * iqr) | (s > q3 + 1.5 * iqr)).sum())
        assert r.outlier_count == want


def test_constant_column_has_no_outliers(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (5.0,), (100.0,)], "area double")
    assert P.profile_iqr_outliers(df).collect()[0].outlier_count == 0


def test_categorical_top_values(spark):
    df = spark.createDataFrame([("a",), (" a ",), ("b",), (None,), ("c",), ("c",)], "kind string")
    r = P.profile_categoricals(df).collect()[0]
    assert r.nunique == 4 and r.top10_values == "a:2; c:2; b:1; nan:1"


def test_city_zip_cardinality_matches_pandas(view_and_frame):
    view, pdf = view_and_frame
    got = {r.city: r.zipcode_cardinality_by_city for r in P.profile_city_zip_cardinality(view).collect()}
    want = pdf.groupby("city", dropna=False)["zipcode"].nunique(dropna=True)
    want = {(None if pd.isna(k) else k): int(v) for k, v in want.items()}
    assert got == want


def test_fractional_counts_ignore_nulls(spark):
    df = spark.createDataFrame([(2.5,), (None,), (3.0,)], "room_count double")
    assert [r.rule for r in P.rule_fractional_counts(df).collect()] == ["not a whole number"]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # made-up descriptions with newlines, quotes, commas and edge whitespace
    rows = [("1", "Line one,\nline \"two\"  "), ("2", ""), ("3", None), ("4", "  padded ")]
    df = spark.createDataFrame(rows, "id string, body string")
    path = str(tmp_path / "csv")
    CSV.write_csv(df, path)
    back = CSV.scan_csv_text(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_search_plan_pushes_filters_and_has_no_python(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    base = S.search_base(current_snapshot(wh.listing, wh.listing_version, wh.item_subtype),
                         wh.transaction_type, wh.item_type, wh.item_subtype, wh.location, wh.city,
                         wh.zipcode)
    q = S.SearchQuery(min_price=1000, city="Champcé", page_size=5)
    plan = S.page_of(S.apply_filters(base, q), q)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price" in plan or \
        "GreaterThanOrEqual(price" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_exact_quantiles_match_numpy(spark, parts):
    import numpy as np
    from listory.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(7)
    a = rng.integers(0, 40, 500).astype(float)          # many repeated values
    b = rng.normal(100, 15, 500)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows + [(None, None)], "a double, b double").repartition(parts)
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, num_partitions=parts)
    bs = np.array([y for _, y in rows if y is not None])
    assert got["a"] == pytest.approx(list(np.quantile(a, probs)))
    assert got["b"] == pytest.approx(list(np.quantile(bs, probs)))


def test_exact_quantiles_of_empty_and_single_columns(spark):
    from listory.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(None, 3.0), (None, None)], "a double, b double")
    assert exact_quantiles(df, ["a", "b"], [0.5, 0.95]) == {"a": [None, None], "b": [3.0, 3.0]}


def _pandas_top(series, lower=False, limit=10):
    vals = series.astype(object).where(series.notna(), "nan").astype(str).str.strip()
    if lower:
        vals = vals.str.lower()
    counts = vals.value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:limit]
    return "; ".join(f"{k}:{v}" for k, v in ordered), len(counts)


def test_categoricals_match_pandas(view_and_frame):
    view, pdf = view_and_frame
    got = {r.column: (r.nunique, r.top10_values) for r in P.profile_categoricals(view).collect()}
    strings = ["transaction_type", "item_type", "item_subtype", "start_date", "change_date", "price", "area", "site_area", "city", "zipcode",
               "has_passenger_lift", "is_new_construction", "terrace_area", "has_cellar", "is_furnished", "description_fr"]
    want = {}
    for c in strings:
        n = int(pdf[c].nunique(dropna=True))
        if n <= 1000:
            want[c] = (n, _pandas_top(pdf[c])[0])
    assert got == want


def test_flag_spellings_match_pandas(view_and_frame):
    view, pdf = view_and_frame
    got = {r.column: (r.distinct_count, r.top_values) for r in P.profile_boolean_encodings(view).collect()}
    flags = [c for c in pdf.columns if c.startswith(("is_", "has_"))]
    want = {}
    for c in flags:
        top, distinct = _pandas_top(pdf[c], lower=True)
        want[c] = (distinct, top)
    assert got == want


def test_issue_report_matches_pandas(view_and_frame, measures):
    view, pdf = view_and_frame[0], measures
    got = {tuple(r) for r in P.profile_issue_report(view).collect()}
    areas, counts = ["area", "site_area", "terrace_area"], ["room_count", "balcony_count", "terrace_count"]
    want = {(c, "negative", int((pdf[c] < 0).sum())) for c in ["price", "floor", "build_year", *areas, *counts]}
    want |= {(c, "not a whole number", int((pdf[c].dropna() % 1 != 0).sum())) for c in counts}
    want |= {(c, "zero or negative", int((pdf[c] <= 0).sum())) for c in areas}
    want.add(("build_year", "year out of range", int(((pdf.build_year < 1800) | (pdf.build_year > 2100)).sum())))
    want.add(("price", "missing, zero or negative", int((pdf.received_price.isna() | (pdf.price <= 0)).sum())))
    fanout = int((pdf.groupby("city", dropna=False)["zipcode"].nunique(dropna=True) > 50).sum())
    want.add(("city", "more than 50 zip codes", fanout))
    assert got == {row for row in want if row[2]}


def test_dates_report_matches_pandas(view_and_frame):
    view, pdf = view_and_frame
    formats = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M", "%Y-%m-%d"]
    got = {r.column: (r.nulls_after_parse, r.min, r.max) for r in P.profile_dates(view).collect()}
    for c in ("start_date", "change_date"):
        s = pdf[c].astype("string").str.strip()
        parsed = pd.Series(pd.NaT, index=s.index, dtype="datetime64[ns]")
        for fmt in formats:
            parsed = parsed.fillna(pd.to_datetime(s, format=fmt, errors="coerce"))
        assert got[c] == (int(parsed.isna().sum()), parsed.min().to_pydatetime(), parsed.max().to_pydatetime())
