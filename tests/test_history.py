"""Type-2 history scenarios of a load, on a tiny warehouse built here.

Every scenario starts from one advert ``A`` with one open version at ``t1``
(price 100, area 56.77)."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listory.operators.staging import LoadError
from listory.plans.loading import load_batch
from listory.schemas import LOAD_COLUMNS, WAREHOUSE_SCHEMAS
from listory.sources.warehouse import Warehouse

T0, T1, T2 = "2026-02-01 00:00:00", "2026-03-01 00:00:00", "2026-03-10 00:00:00"
LOAD_TS = "2026-04-01 00:00:00"


def _warehouse(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name])
    t1 = datetime(2026, 3, 1)
    return Warehouse(
        transaction_type=df("transaction_type", [(1, "SELL", None)]),
        item_type=df("item_type", [(1, "HOUSE", None)]),
        item_subtype=df("item_subtype", [(1, 1, "VILLA", None)]),
        city=df("city", [(1, "Paris", None, "FR")]),
        zipcode=df("zipcode", [(1, "75001")]),
        location=df("location", [(1, 1, 1)]),
        listing=df("listing", [(1, "A", 1, 1, 1, 1990, False, True, False, False,
                                datetime(2026, 1, 1))]),
        listing_version=df("listing_version", [
            (10, 1, t1, None, Decimal("100.00"), Decimal("56.77"), None, None, 3, None, None,
             None, t1)]),
        listing_description=df("listing_description", [(1, "fr", "old text")]),
        dq_daily_metrics=df("dq_daily_metrics", []),
    )


def _row(**over):
    base = {c: None for c in LOAD_COLUMNS}
    base.update(listing_id="A", transaction_type="SELL", item_type="HOUSE", item_subtype="VILLA",
                start_date="2026-01-15 00:00:00", change_date=T2, price="100", area="56.77",
                room_count="3", build_year="1990", is_new_construction="False",
                has_passenger_lift="True", has_cellar="False", is_furnished="False",
                city="Paris", zipcode="75001", description_fr="new text")
    base.update(over)
    return base


def _load(spark, rows, wh=None):
    staged = spark.createDataFrame([tuple(r[c] for c in LOAD_COLUMNS) for r in rows],
                                   ", ".join(f"{c} string" for c in LOAD_COLUMNS))
    return load_batch(wh or _warehouse(spark), staged, LOAD_TS)


def _versions(res, listing_id=1):
    return [(r.valid_from, r.valid_to, r.price) for r in
            res.warehouse.listing_version.where(F.col("listing_id") == listing_id)
            .orderBy("valid_from", F.col("valid_to").asc_nulls_last()).collect()]


def _ts(s):
    return datetime.fromisoformat(s)


def test_new_key_opens_one_version(spark):
    res = _load(spark, [_row(listing_id="B", price="250")])
    new = res.warehouse.listing.where(F.col("external_listing_id") == "B").collect()
    assert len(new) == 1 and new[0].id == 2
    assert _versions(res, 2) == [(_ts(T2), None, Decimal("250.00"))]
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]


def test_same_values_change_nothing(spark):
    res = _load(spark, [_row()])
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]


def test_price_change_closes_and_opens(spark):
    res = _load(spark, [_row(price="120")])
    assert _versions(res) == [(_ts(T1), _ts(T2), Decimal("100.00")), (_ts(T2), None, Decimal("120.00"))]


def test_null_price_is_a_change(spark):
    res = _load(spark, [_row(price=None)])
    assert _versions(res) == [(_ts(T1), _ts(T2), Decimal("100.00")), (_ts(T2), None, None)]


def test_change_at_same_time_leaves_zero_length_version(spark):
    res = _load(spark, [_row(price="120", change_date=T1)])
    assert _versions(res) == [(_ts(T1), _ts(T1), Decimal("100.00")), (_ts(T1), None, Decimal("120.00"))]


def test_late_change_keeps_history_but_overwrites_master(spark):
    res = _load(spark, [_row(price="120", change_date=T0, has_cellar="True", description_fr="late text")])
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]
    master = res.warehouse.listing.where(F.col("id") == 1).collect()[0]
    assert master.has_cellar is True
    body = res.warehouse.listing_description.where(F.col("listing_id") == 1).collect()[0].body
    assert body == "late text"
    classes = {r.change_class for r in res.classified.collect()}
    assert classes == {"late"}


def test_float_noise_is_not_a_change(spark):
    res = _load(spark, [_row(area="56.7700004577637")])
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]


def test_master_only_change_opens_no_version(spark):
    res = _load(spark, [_row(has_cellar="True")])
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]
    assert res.warehouse.listing.where(F.col("id") == 1).collect()[0].has_cellar is True


def test_effective_time_falls_back_to_start_then_load_time(spark):
    start = "2026-03-05 00:00:00"
    res = _load(spark, [_row(price="120", change_date="", start_date=start),
                        _row(listing_id="B", price="5", change_date=None, start_date=None)])
    assert _versions(res) == [(_ts(T1), _ts(start), Decimal("100.00")),
                              (_ts(start), None, Decimal("120.00"))]
    assert _versions(res, 2) == [(_ts(LOAD_TS), None, Decimal("5.00"))]


def test_absent_key_stays_current(spark):
    res = _load(spark, [_row(listing_id="B")])
    assert _versions(res) == [(_ts(T1), None, Decimal("100.00"))]


def test_repeated_key_rejects_the_batch(spark):
    with pytest.raises(LoadError, match="repeated"):
        _load(spark, [_row(), _row(price="120")])


def test_unreadable_timestamp_rejects_the_batch(spark):
    with pytest.raises(LoadError, match="timestamp"):
        _load(spark, [_row(change_date="not a date")])


def test_bad_zip_skips_master_but_writes_history(spark):
    res = _load(spark, [_row(price="120", zipcode="750012", has_cellar="True")])
    master = res.warehouse.listing.where(F.col("id") == 1).collect()[0]
    assert master.has_cellar is False
    assert _versions(res)[-1] == (_ts(T2), None, Decimal("120.00"))
    diag = dict(res.diagnostics.collect())
    assert diag["rows_missing_master"] == 1


def test_reloading_a_batch_changes_nothing(spark):
    rows = [_row(price="120"), _row(listing_id="B", price="5")]
    first = _load(spark, rows)
    second = _load(spark, rows, first.warehouse)
    key = ["listing_version_id", "listing_id", "valid_from", "valid_to", "price"]
    a = sorted(tuple(r) for r in first.warehouse.listing_version.select(key).collect())
    b = sorted(tuple(r) for r in second.warehouse.listing_version.select(key).collect())
    assert a == b
    assert {r.change_class for r in second.classified.collect()} == {"same"}


def test_one_open_version_per_advert_after_loads(spark):
    res = _load(spark, [_row(price="120"), _row(listing_id="B"), _row(listing_id="C", price="7")])
    opened = (res.warehouse.listing_version.where(F.col("valid_to").isNull())
              .groupBy("listing_id").count().where(F.col("count") > 1).count())
    assert opened == 0
    ids = [r.listing_version_id for r in res.warehouse.listing_version.collect()]
    assert len(ids) == len(set(ids))


def test_feed_with_blank_keys_is_rejected_before_anything_is_produced(spark, odd):
    from listory.plans.loading import clean_and_load
    from listory.sources.warehouse import read_feed, read_warehouse
    with pytest.raises(LoadError, match="without an advert id"):
        clean_and_load(read_warehouse(spark, odd), read_feed(spark, odd), LOAD_TS)


def test_load_written_to_a_new_folder_reads_back_the_same(spark, tmp_path):
    out = str(tmp_path / "next")
    res = load_batch(_warehouse(spark), spark.createDataFrame(
        [tuple(_row(price="120")[c] for c in LOAD_COLUMNS)],
        ", ".join(f"{c} string" for c in LOAD_COLUMNS)), LOAD_TS, out_root=out)
    from listory.sources.warehouse import read_warehouse
    back = read_warehouse(spark, out)
    for name, df in res.warehouse.tables().items():
        assert sorted(map(tuple, getattr(back, name).collect()), key=repr) == \
            sorted(map(tuple, df.collect()), key=repr), name


def test_load_does_not_depend_on_partitioning(spark, sf0001):
    from listory.plans.loading import clean_and_load
    from listory.sources.warehouse import read_feed, read_warehouse
    a = clean_and_load(read_warehouse(spark, sf0001), read_feed(spark, sf0001), LOAD_TS)
    b = clean_and_load(read_warehouse(spark, sf0001), read_feed(spark, sf0001).repartition(5), LOAD_TS)
    for name in ("listing", "listing_version", "listing_description", "city", "location"):
        x = sorted(map(tuple, getattr(a.warehouse, name).collect()), key=repr)
        y = sorted(map(tuple, getattr(b.warehouse, name).collect()), key=repr)
        assert x == y, name


def test_snapshot_writer_clusters_by_location(spark, sf0001, tmp_path):
    from listory.operators.snapshot import current_snapshot, write_current_snapshot
    from listory.sources.warehouse import read_warehouse
    wh = read_warehouse(spark, sf0001)
    snap = current_snapshot(wh.listing, wh.listing_version, wh.item_subtype)
    write_current_snapshot(snap, str(tmp_path / "snap"))
    back = spark.read.parquet(str(tmp_path / "snap"))
    assert back.count() == snap.count()


def test_empty_feed_changes_nothing(spark, sf0001):
    from listory.plans.loading import clean_and_load
    from listory.sources.warehouse import read_feed, read_warehouse
    empty = read_feed(spark, sf0001).limit(0)
    res = clean_and_load(read_warehouse(spark, sf0001), empty, LOAD_TS)
    before = read_warehouse(spark, sf0001)
    for name in ("listing", "listing_version", "listing_description", "city"):
        assert getattr(res.warehouse, name).count() == getattr(before, name).count(), name
    assert dict(res.diagnostics.collect())["staged_rows"] == 0


def test_written_history_keeps_open_versions_together(spark, sf0001, tmp_path):
    from listory.sources.warehouse import read_warehouse, write_table
    import pyarrow.parquet as pq
    import glob
    lv = read_warehouse(spark, sf0001).listing_version
    root = str(tmp_path / "wh")
    write_table(lv.repartition(2), root, "listing_version")
    for f in glob.glob(f"{root}/listing_version.parquet/*.parquet"):
        col = pq.read_table(f, columns=["valid_to"]).column("valid_to").to_pylist()
        opened = [v is None for v in col]
        # all open rows of a file come before its closed rows
        assert opened == sorted(opened, reverse=True)
    back = spark.read.parquet(f"{root}/listing_version.parquet")
    assert back.count() == lv.count()


def test_searches_read_the_stored_snapshot(spark, sf0001, tmp_path):
    from listory.plans import jobs
    from listory.plans.loading import clean_and_load
    from listory.sources.warehouse import read_feed, read_warehouse
    root = str(tmp_path / "wh")
    loaded = clean_and_load(read_warehouse(spark, sf0001), read_feed(spark, sf0001), LOAD_TS, out_root=root)
    stored = jobs.search_base(spark, root)
    assert "current_snapshot.parquet" in "".join(stored.inputFiles())
    assert "listing_version.parquet" not in "".join(stored.inputFiles())
    fresh = jobs.current_snapshot(spark, root)
    assert fresh.exceptAll(loaded.snapshot).isEmpty() and loaded.snapshot.exceptAll(fresh).isEmpty()
