"""A store that loads change by change must hold what loads of the whole warehouse hold."""

import os

import pytest
from pyspark.sql import functions as F

from listory.operators.adverts import longest_descriptions, upsert_descriptions
from listory.operators.snapshot import current_snapshot
from listory.operators.staging import type_batch
from listory.plans import jobs
from listory.plans.loading import clean_and_load
from listory.plans.store import CLOSED, OPEN, Manifest, StoreConflict, WarehouseStore
from listory.schemas import LOAD_COLUMNS, TRACKED, WAREHOUSE_SCHEMAS
from listory.sources.warehouse import read_feed, read_warehouse

LOAD_TS = ["2026-04-01 00:00:00", "2026-04-02 00:00:00"]


def _same(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count() and a.exceptAll(b).isEmpty()


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    """The feed in two batches, loaded into a store and into a plain warehouse."""
    feed = read_feed(spark, sf0001).filter("trim(listing_id) <> ''")
    first = F.pmod(F.xxhash64("listing_id"), F.lit(2)) == 0
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("store")))
    plain = read_warehouse(spark, sf0001)
    manifests = [store.create(plain, buckets=8)]
    out = str(tmp_path_factory.mktemp("plain"))
    for n, batch in enumerate((feed.filter(first), feed.filter("listing_id <> '100000000'").limit(40))):
        store.clean_and_load(batch, LOAD_TS[n]).release()
        clean_and_load(plain, batch, LOAD_TS[n], out_root=f"{out}/{n}").release()
        plain = read_warehouse(spark, f"{out}/{n}")
        manifests.append(store.manifest())
    return store, plain, manifests


def test_tables_equal_plain_loads(loaded):
    store, plain, _ = loaded
    stored = store.warehouse()
    for name in WAREHOUSE_SCHEMAS:
        columns = [c for c in getattr(plain, name).columns if c != "listing_version_id"]
        _same(getattr(stored, name).select(columns), getattr(plain, name).select(columns))
    ids = stored.listing_version.select("listing_version_id")
    assert ids.distinct().count() == ids.count()


def test_kept_snapshot_equals_a_full_rebuild(loaded):
    store, plain, _ = loaded
    _same(store.snapshot(), current_snapshot(plain.listing, plain.listing_version, plain.item_subtype))


def test_loads_leave_closed_history_and_other_buckets_alone(spark, loaded):
    store, _, (before, after, last) = loaded
    for old, new in ((before, after), (after, last)):
        assert new.parts[CLOSED][:len(old.parts[CLOSED])] == old.parts[CLOSED]
        assert new.parts["dq_daily_metrics"] == old.parts["dq_daily_metrics"]
    appended = spark.read.parquet(*(os.path.join(store.root, p) for p in after.parts[CLOSED][len(before.parts[CLOSED]):]))
    assert appended.filter("valid_to is null").isEmpty()
    result = store.clean_and_load(read_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).filter("listing_id = '100000000'"), LOAD_TS[1])
    result.release()
    now = store.manifest()
    for name in ("listing", OPEN):
        changed = [b for b in now.bucket_parts[name] if now.bucket_parts[name][b] != last.bucket_parts[name].get(b)]
        assert len(changed) == 1


def test_readers_keep_their_version_and_only_one_load_wins(loaded):
    store, _, manifests = loaded
    assert store.manifest(1) == manifests[1]
    assert store.snapshot(0).count() > 0
    with pytest.raises(StoreConflict):
        store._publish(manifests[1])
    assert store.manifest(1) == manifests[1]


def test_a_new_store_starts_empty(spark, sf0001, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "new"))
    assert store.versions() == [] and store.warehouse().listing.count() == 0
    feed = read_feed(spark, sf0001).limit(50).filter("trim(listing_id) <> ''")
    store.clean_and_load(feed, LOAD_TS[0]).release()
    assert store.versions() == [0] and store.warehouse().city.count() > 0
    _same(store.snapshot(), current_snapshot(*(getattr(store.warehouse(), t) for t in ("listing", "listing_version", "item_subtype"))))
    store.clean_and_load(feed.limit(0), LOAD_TS[0])
    assert store.versions() == [0]


def test_the_job_lists_what_a_load_has_written(spark, sf0001):
    got = {r.table_name: r for r in jobs.store_load(spark, sf0001).collect()}
    assert got["dq_daily_metrics"].new_parts == 0 and got["current_snapshot"].new_parts > 0
    assert got[CLOSED].parts == 2 and got[CLOSED].new_parts == 1


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_descriptions_are_merged_in_one_pass(spark):
    adverts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, external_listing_id string")
    old = spark.createDataFrame([(1, "fr", "old a"), (2, "en", "old b"), (9, "fr", "no advert")], "listing_id long, lang string, body string")
    batch = spark.createDataFrame([("b", "b"), ("b", "new b"), ("c", "new c"), ("a", None), ("x", "unknown")], "ext_id string, body string")
    merged = upsert_descriptions(old, adverts, longest_descriptions(batch))
    assert sorted(map(tuple, merged.collect())) == [(1, "fr", "old a"), (2, "fr", "new b"), (3, "fr", "new c"), (9, "fr", "no advert")]
    assert _plan(merged).count("Aggregate") == 1


def test_each_number_of_a_batch_is_read_once(spark):
    staged = spark.createDataFrame([("9" * 30, ""), ("12.5", "7")], "price string, area string")
    staged = staged.select(*[F.col(c) if c in staged.columns else F.lit(None).cast("string").alias(c) for c in LOAD_COLUMNS])
    typed = type_batch(staged, F.lit(LOAD_TS[0]).cast("timestamp"))
    assert [(r.price, r._overflow) for r in typed.collect()] == [(None, True), (12.5, False)]
    assert all(_plan(typed).count(f"regexp_replace({c}#") <= 1 for c in TRACKED)


def test_rows_with_an_external_id_are_placed_without_a_join(spark, tmp_path):
    store, manifest = WarehouseStore(spark, str(tmp_path)), Manifest(0, 4)
    adverts = spark.createDataFrame([(n, f"advert {n}") for n in range(20)], "id long, external_listing_id string")
    store._replace(adverts, "listing", None, manifest, list(range(4)))
    stored = spark.read.parquet(*(f"{store.root}/{part}" for part in manifest.bucket_parts["listing"].values()))
    _same(stored, adverts)
