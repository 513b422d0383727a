"""Schema contract, warehouse views and cascading deletes."""

from datetime import datetime

import pytest

from listory.operators.snapshot import cascade_delete, advert_with_type
from listory.plans import jobs
from listory.schemas import LOAD_COLUMNS, WAREHOUSE_SCHEMAS
from listory.sources.contract import SchemaContractError, apply_contract, header_map


def test_header_map_trims_ignores_case_and_allows_extras():
    cols = [f" {c.upper()} " for c in reversed(LOAD_COLUMNS)] + ["extra"]
    mapping = header_map(cols)
    assert list(mapping) == LOAD_COLUMNS
    assert mapping["price"] == " PRICE "


def test_header_map_lists_every_missing_column():
    with pytest.raises(SchemaContractError) as err:
        header_map([c for c in LOAD_COLUMNS if c not in ("price", "city")])
    assert "price" in str(err.value) and "city" in str(err.value)


def test_contract_projects_canonical_names(spark):
    df = spark.createDataFrame([tuple("x" for _ in LOAD_COLUMNS)],
                               ", ".join(f"`{c.upper()}` string" for c in LOAD_COLUMNS))
    assert apply_contract(df).columns == LOAD_COLUMNS


def _tables(spark):
    t = datetime(2026, 1, 1)
    listing = spark.createDataFrame(
        [(i, f"e{i}", 1, s, 1, None, None, None, None, None, t) for i, s in ((1, 1), (2, 2), (3, 1))],
        WAREHOUSE_SCHEMAS["listing"])
    versions = spark.createDataFrame(
        [(10 + i, lid, t, None, None, None, None, None, None, None, None, None, None)
         for i, lid in enumerate([1, 1, 2, 9])], WAREHOUSE_SCHEMAS["listing_version"])
    desc = spark.createDataFrame([(1, "fr", "a"), (2, "fr", "b"), (8, "fr", "orphan")],
                                 WAREHOUSE_SCHEMAS["listing_description"])
    subtype = spark.createDataFrame([(1, 5, "VILLA", None), (2, 6, "FLAT", None)],
                                    WAREHOUSE_SCHEMAS["item_subtype"])
    return listing, versions, desc, subtype


def test_cascade_delete_removes_children_and_keeps_orphans(spark):
    listing, versions, desc, _ = _tables(spark)
    ids = spark.createDataFrame([(1,), (1,)], "id long")
    new_l, new_v, new_d = cascade_delete(listing, versions, desc, ids)
    assert sorted(r.id for r in new_l.collect()) == [2, 3]
    assert sorted(r.listing_id for r in new_v.collect()) == [2, 9]
    assert sorted(r.listing_id for r in new_d.collect()) == [2, 8]


def test_listing_with_type(spark):
    listing, _, _, subtype = _tables(spark)
    got = {r.id: r.item_type_id for r in advert_with_type(listing, subtype).collect()}
    assert got == {1: 5, 2: 6, 3: 5}


def test_reports_that_grow_with_the_feed_are_written_by_all_tasks(spark, sf0001, monkeypatch):
    write, by_one_task = jobs.CSV.write_csv, {}

    def watched(df, path, single_file=False, mode="errorifexists"):
        by_one_task[path.rsplit("/", 1)[1]] = single_file
        write(df, path, single_file, mode)

    monkeypatch.setattr(jobs.CSV, "write_csv", watched)
    rows = {r.report: r.rows for r in jobs.report_sink(spark, sf0001).collect()}
    assert rows["city_zip_cardinality"] == jobs.profile_city_zip_cardinality(spark, sf0001).count()
    assert {name for name, one in by_one_task.items() if not one} == {"date_order_violations", "listing_id_duplicates", "city_zip_cardinality"}
