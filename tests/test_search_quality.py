"""Search semantics and data-quality checks on small tables built here."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listory.operators import quality as Q
from listory.operators import search as S
from listory.plans import jobs
from listory.schemas import SEARCH_COLUMNS, WAREHOUSE_SCHEMAS
from listory.sources.warehouse import read_warehouse


def _base(spark, rows):
    """Search rows: (external id, area, price, city, has_passenger_lift)."""
    full = []
    for i, (ext, area, price, city, lift) in enumerate(rows):
        full.append((i, ext, "SELL", "HOUSE", "VILLA", city, "75001", 1990, False, lift, None, None,
                     None if price is None else Decimal(price), None if area is None else Decimal(area),
                     None, None, None, None, None, None, datetime(2026, 3, 1 + i)))
    schema = ("id long, external_listing_id string, transaction_type string, item_type string, "
              "item_subtype string, city string, zipcode string, build_year short, "
              "is_new_construction boolean, has_passenger_lift boolean, has_cellar boolean, "
              "is_furnished boolean, price decimal(12,2), area decimal(9,2), site_area decimal(9,2), "
              "floor short, room_count short, balcony_count short, terrace_count short, "
              "terrace_area decimal(9,2), valid_from timestamp")
    return spark.createDataFrame(full, schema).select(*SEARCH_COLUMNS)


def _ids(df):
    return [r.external_listing_id for r in df.collect()]


def test_nulls_first_descending_last_ascending(spark):
    base = _base(spark, [("a", "50", "1", "X", None), ("b", None, "2", "X", None), ("c", "80", "3", "X", None)])
    assert _ids(S.sorted_results(base, S.SearchQuery(sort_by="area", sort_dir="desc"))) == ["b", "c", "a"]
    assert _ids(S.sorted_results(base, S.SearchQuery(sort_by="area", sort_dir="asc"))) == ["a", "c", "b"]


def test_unknown_sort_key_falls_back_to_valid_from(spark):
    base = _base(spark, [("a", "50", "1", "X", None), ("b", "60", "2", "X", None)])
    assert _ids(S.sorted_results(base, S.SearchQuery(sort_by="floor"))) == ["b", "a"]


def test_zero_bound_excludes_null_prices(spark):
    base = _base(spark, [("a", "50", None, "X", None), ("b", "60", "0", "X", None)])
    assert _ids(S.apply_ranges(base, S.SearchQuery(min_price=0))) == ["b"]


def test_empty_city_means_no_filter_and_flags_do_not_match_null(spark):
    base = _base(spark, [("a", "50", "1", "X", False), ("b", "60", "2", "Y", None)])
    assert sorted(_ids(S.apply_categories(base, S.SearchQuery(city="")))) == ["a", "b"]
    assert _ids(S.apply_categories(base, S.SearchQuery(city="Y"))) == ["b"]
    assert _ids(S.apply_flags(base, S.SearchQuery(has_passenger_lift=False))) == ["a"]


def test_pages_partition_the_result(spark):
    rows = [(f"k{i:02d}", str(40 + i % 7), str(1000 + i), "X", None) for i in range(23)]
    base = _base(spark, rows)
    q = dict(sort_by="area", sort_dir="desc", page_size=5)
    pages = [_ids(S.page_of(base, S.SearchQuery(page=p, **q))) for p in range(1, 7)]
    flat = [x for p in pages for x in p]
    assert flat == _ids(S.sorted_results(base, S.SearchQuery(**q)))
    assert pages[-1] == []
    page, total = S.search(base, S.SearchQuery(page=9, **q))
    assert page.count() == 0 and total.collect()[0].total == 23


@pytest.mark.parametrize("bad", [dict(page=0), dict(page_size=201), dict(page_size=0),
                                 dict(min_price=-1), dict(build_year_min=1700), dict(sort_dir="up")])
def test_out_of_range_arguments_are_rejected(bad):
    with pytest.raises(ValueError):
        S.SearchQuery(**bad).validate()


def test_page_is_a_top_k_plan(spark):
    base = _base(spark, [("a", "50", "1", "X", None)])
    plan = S.page_of(base, S.SearchQuery(page=2, page_size=10))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


# ---------------------------------------------------------------------------------------


def _metrics(spark, rows):
    full = [(date.fromisoformat(d), n, None, None, None, None, None, None, 0) for d, n in rows]
    return spark.createDataFrame(full, WAREHOUSE_SCHEMAS["dq_daily_metrics"])


def test_volume_drift_examples(spark):
    m = _metrics(spark, [("2026-01-01", 100), ("2026-01-02", 150), ("2026-01-03", 100),
                         ("2026-01-04", 151), ("2026-01-06", 0), ("2026-01-07", 1)])
    got = {r.metric_date.isoformat(): (r.yesterday, r.drift, r.status)
           for r in Q.volume_drift(m).collect()}
    assert got["2026-01-01"] == (None, None, "skip")
    assert got["2026-01-02"] == (100, 0.5, "pass")
    assert got["2026-01-04"] == (100, 0.51, "fail")
    assert got["2026-01-06"] == (None, None, "skip")  # a gap is not bridged
    assert got["2026-01-07"] == (0, 1.0, "fail")


def test_drift_check_skips_without_yesterday(spark):
    m = _metrics(spark, [("2026-01-01", 100), ("2026-01-03", 500)])
    assert Q.check_volume_drift(m, "2026-01-03").collect()[0].status == "skip"
    assert Q.check_volume_drift(m, None).collect()[0].status == "skip"
    assert Q.check_volume_drift(m, "2026-02-01").collect()[0].status == "skip"


def test_metrics_upsert_keeps_one_row_per_day(spark):
    m = _metrics(spark, [("2026-01-01", 100), ("2026-01-02", 150)])
    later = _metrics(spark, [("2026-01-02", 175)])
    out = {r.metric_date.isoformat(): r.total_current for r in Q.upsert_metrics(m, later).collect()}
    assert out == {"2026-01-01": 100, "2026-01-02": 175}


def _snapshot_tables(spark, zips, terrace=None, bodies=None):
    n = len(zips)
    location = spark.createDataFrame([(i, 1, i) for i in range(n)], WAREHOUSE_SCHEMAS["location"])
    zipcode = spark.createDataFrame([(i, z) for i, z in enumerate(zips)], WAREHOUSE_SCHEMAS["zipcode"])
    snap = spark.createDataFrame(
        [(i, i, None if terrace is None else terrace[i], Decimal(100 + i), Decimal(50), datetime(2026, 3, 1))
         for i in range(n)],
        "id long, location_id long, terrace_area decimal(9,2), price decimal(12,2), area decimal(9,2), "
        "valid_from timestamp")
    desc = spark.createDataFrame([(i, "fr", b) for i, b in enumerate(bodies or [])],
                                 WAREHOUSE_SCHEMAS["listing_description"])
    return snap, location, zipcode, desc


def test_zip_coverage_threshold_is_inclusive(spark):
    zips = ["75001"] * 19 + ["7500"]
    snap, loc, zc, _ = _snapshot_tables(spark, zips)
    assert Q.check_zip_coverage(snap, loc, zc).collect()[0].status == "pass"
    snap, loc, zc, _ = _snapshot_tables(spark, ["75001"] * 18 + ["x", "y"])
    assert Q.check_zip_coverage(snap, loc, zc).collect()[0].status == "fail"
    snap, loc, zc, _ = _snapshot_tables(spark, ["75001\n"])
    assert Q.check_zip_coverage(snap, loc, zc).collect()[0].observed == 0.0


def test_empty_snapshot_metrics_and_checks(spark):
    snap, loc, zc, desc = _snapshot_tables(spark, [], bodies=["text", ""])
    row = Q.daily_metrics(snap, loc, zc, desc, "2026-03-01").collect()[0]
    assert row.total_current == 0 and row.price_p50 is None and row.zip5_coverage is None
    assert row.terrace_area_nonnull is None and row.desc_nonnull == 1
    m = _metrics(spark, [])
    report = {r.check: r.status for r in Q.quality_report(snap, loc, zc, desc, m, "2026-03-01").collect()}
    assert report == {"not_empty": "fail", "zip_coverage": "skip", "terrace_area_present": "fail",
                      "description_present": "fail", "volume_drift": "skip", "overall": "fail"}


def test_metrics_values(spark):
    snap, loc, zc, desc = _snapshot_tables(spark, ["75001", "7500", "13001", "69001"],
                                           terrace=[None, Decimal(5), None, None],
                                           bodies=["a", None, "", "b", "c"])
    row = Q.daily_metrics(snap, loc, zc, desc, None).collect()[0]
    assert row.metric_date == date(2026, 3, 1)
    assert row.total_current == 4 and row.price_p50 == 101.5
    assert row.price_p95 == pytest.approx(102.85)
    assert row.zip5_coverage == 0.75 and row.terrace_area_nonnull == 1 and row.desc_nonnull == 3


def test_constraint_violations(spark):
    t = {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}
    t["zipcode"] = spark.createDataFrame([(1, "75001"), (2, "7500"), (2, "75002")], WAREHOUSE_SCHEMAS["zipcode"])
    t["listing_version"] = spark.createDataFrame(
        [(1, 9, datetime(2026, 1, 1), None, Decimal(-1), None, None, 400, None, None, None, None, None),
         (2, 9, datetime(2026, 1, 2), None, Decimal(5), None, None, -5, None, None, None, None, None)],
        WAREHOUSE_SCHEMAS["listing_version"])
    checks = {(r.table_name, r.constraint_name): r.violations for r in Q.check_constraints(t).collect()}
    assert checks[("zipcode", "zipcode_code_check")] == 1
    assert checks[("listing_version", "listing_version_price_check")] == 1
    assert checks[("listing_version", "listing_version_floor_check")] == 1
    keys = {r.constraint_name: r.violations for r in Q.key_constraints(t).collect()}
    assert keys["zipcode_pkey"] == 1 and keys["zipcode_code_key"] == 0
    fks = {(r.child_table, r.child_column): r.orphans for r in Q.foreign_keys(t).collect()}
    assert fks[("listing_version", "listing_id")] == 2
    multi = Q.multiple_open_versions(t["listing_version"]).collect()
    assert [(r.listing_id, r.open_versions) for r in multi] == [(9, 2)]


def test_offending_rows_list_each_broken_row_once(spark):
    rows = [(1, 9, datetime(2026, 1, 1), None, Decimal(-1), None, None, 400, None, None, None, None, None),
            (2, 9, datetime(2026, 1, 2), None, Decimal(5), None, None, 3, None, None, None, None, None),
            (3, 9, datetime(2026, 1, 3), None, None, None, None, None, -1, None, None, None, None)]
    lv = spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["listing_version"])
    assert sorted(r.listing_version_id for r in Q.offending_rows(lv, "listing_version").collect()) == [1, 3]


def test_page_past_the_end_still_tells_the_total(spark):
    base = _base(spark, [("a", "50", "1", "X", None), ("b", "60", "2", "X", None)])
    rows = S.search_with_total(base, S.SearchQuery(page=9)).collect()
    assert [(r.id, r.total) for r in rows] == [(None, 2)]


def test_fractional_bounds_reach_the_scan(spark, tmp_path):
    path = str(tmp_path / "adverts")
    spark.sql("select cast(id as decimal(12,2)) as price from range(10)").write.parquet(path)
    found = S.apply_ranges(spark.read.parquet(path), S.SearchQuery(min_price=2.001, max_price=5.999))
    assert sorted(int(r.price) for r in found.collect()) == [3, 4, 5]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(price,2.01)" in plan and "LessThanOrEqual(price,5.99)" in plan
    assert S.apply_ranges(spark.read.parquet(path), S.SearchQuery(max_price=1e30)).count() == 10


def test_adverts_stand_once_in_the_snapshot(spark, sf0001):
    tables = read_warehouse(spark, sf0001).tables()
    snapshot = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    found = {r.constraint_name: r.violations for r in Q.key_constraints(tables, snapshot).collect()}
    assert found["current_snapshot_id_key"] == 1


@pytest.mark.parametrize("direction", ["asc", "desc"])
@pytest.mark.parametrize("size", [1, 4])
def test_pages_behind_the_last_row_equal_pages_by_number(spark, direction, size):
    """Equal prices, NULL prices, and adverts that stand twice with the same price."""
    rows = [(f"a{i}", str(i), price, "X", None) for i, price in enumerate(["5", "5", None, "7", None, "1", "5", "9"])]
    base = _base(spark, rows + [("a1", "90", "5", "X", None)] * 2 + [("a2", "91", None, "X", None)])
    q = S.SearchQuery(sort_by="price", sort_dir=direction, page_size=size)
    key = lambda page: [(r.external_listing_id, r.price) for r in page]
    seen, place = [], None
    while page := S.page_after(base, q, place).collect():
        seen.append(key(page))
        place = S.Place.after(page, q, place)
    assert seen == [key(S.page_of(base, S.SearchQuery(page=n, sort_by="price", sort_dir=direction, page_size=size)).collect())
                    for n in range(1, len(seen) + 1)]
    assert sum(map(len, seen)) == base.count()


def test_the_next_page_job_returns_the_numbered_page(spark, sf0001):
    key = lambda df: [(r.price, r.external_listing_id) for r in df.collect()]
    assert key(jobs.search_next_page(spark, sf0001)) == key(jobs.search_page(spark, sf0001))


def test_one_scan_of_a_table_checks_all_its_keys(spark, sf0001):
    tables = read_warehouse(spark, sf0001).tables()
    plan = Q.key_constraints(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(tables)


def test_null_is_a_value_of_a_primary_key_only(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, 5), (1, 5), (2, 5)], "id int, code int")
    found = {r.constraint_name: r.violations for r in Q._key_violations(rows, "t", ["id"], [["code"], ["code", "id"]], ["id", "code"]).collect()}
    assert found == {"t_pkey": 2, "t_code_key": 2, "t_code_id_key": 1, "t_id_not_null": 2, "t_code_not_null": 2}
