"""Cleaning steps and the cleaning pipeline."""

import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from listory.plans.cleaning import clean_feed
from listory.sources.warehouse import read_feed


def _feed(spark, rows, cols="listing_id string, change_date string, start_date string, price string"):
    return spark.createDataFrame(rows, cols)


_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M", "%Y-%m-%d"]


def _parse(series: pd.Series) -> pd.Series:
    s = series.astype("string").str.strip()
    out = pd.Series(pd.NaT, index=s.index, dtype="datetime64[ns]")
    for fmt in _FORMATS:
        out = out.fillna(pd.to_datetime(s, format=fmt, errors="coerce"))
    return out


def _pandas_latest(pdf: pd.DataFrame) -> dict:
    """Brute force: sort by key and parsed dates (missing last), keep the last row."""
    tmp = pdf.copy()
    tmp["_c"], tmp["_s"] = _parse(tmp["change_date"]), _parse(tmp["start_date"])
    tmp["_k"] = tmp["listing_id"].fillna("\u0000null")
    tmp = tmp.sort_values(["_k", "_c", "_s"], na_position="last", kind="mergesort")
    last = tmp.drop_duplicates(subset=["_k"], keep="last")
    return {k: (c, s) for k, c, s in zip(last["_k"], last["_c"], last["_s"])}


def test_pipeline_on_odd_rows(spark, odd):
    res = clean_feed(read_feed(spark, odd))
    out = res.cleaned
    n_keys = read_feed(spark, odd).select("listing_id").distinct().count()
    assert out.count() == n_keys
    assert out.groupBy("listing_id").count().where(F.col("count") > 1).count() == 0
    types = dict(out.dtypes)
    assert types["floor"] == "bigint" and types["price"] == "double"
    assert types["has_cellar"] == "boolean" and types["change_date"] == "timestamp"
    assert "has_garden" not in out.columns
    # integer columns are fully imputed; free text is never imputed
    assert out.where(F.col("room_count").isNull()).count() == 0
    assert out.where(F.col("zipcode").rlike(r"^\d{5}$") | F.col("zipcode").isNull()).count() == out.count()
    log = res.changelog(spark).collect()
    steps = {r.step for r in log}
    assert {"load", "clean_exact_duplicates", "clean_latest_per_key", "impute_integer_median"} <= steps
    removed = {(r.step, r.metric): r.value for r in log}
    n_in = int(removed[("load", "rows")])
    assert n_in == read_feed(spark, odd).count()
    assert int(removed[("clean_exact_duplicates", "rows_after")]) == read_feed(spark, odd).distinct().count()


def test_pipeline_does_not_depend_on_partitioning(spark, sf0001):
    a = clean_feed(read_feed(spark, sf0001)).cleaned
    b = clean_feed(read_feed(spark, sf0001).repartition(7)).cleaned
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_step_list_matches_the_fused_pipeline(spark, sf0001):
    from listory.plans.cleaning import default_steps, run_steps
    raw = read_feed(spark, sf0001)
    stepwise = run_steps(raw, default_steps())
    fused = clean_feed(raw).cleaned
    assert stepwise.columns == fused.columns
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, fused.collect()), key=repr)
