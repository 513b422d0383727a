"""The streaming loader applies the batch pipeline once per arriving feed file."""

import os

from pyspark.sql import functions as F

from listory.operators.snapshot import current_snapshot
from listory.sources.warehouse import read_feed, read_warehouse, stored_snapshot
from listory.streaming.feed_loader import latest_version, start_feed_loader


def test_two_feed_files_make_two_versions(spark, sf0001, tmp_path):
    feed = read_feed(spark, sf0001)
    landing = str(tmp_path / "landing")
    # split the feed into two arriving files by key parity
    even = F.substring("listing_id", -1, 1).isin("0", "2", "4", "6", "8")
    feed.where(even).coalesce(1).write.parquet(f"{landing}/part=a")
    feed.where(~even | F.col("listing_id").isNull()).coalesce(1).write.parquet(f"{landing}/part=b")
    base = str(tmp_path / "warehouse")
    q = start_feed_loader(spark, f"{landing}/*", base, str(tmp_path / "ckpt"), initial_root=sf0001,
                          max_files_per_trigger=1, load_ts="2026-04-01 00:00:00")
    q.awaitTermination(600)
    assert q.exception() is None
    last = latest_version(spark, base)
    assert last is not None and os.path.basename(last) == "v1"
    wh = read_warehouse(spark, last)
    start = read_warehouse(spark, sf0001)
    keys = feed.select(F.trim("listing_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    known = start.listing.select(F.col("external_listing_id").alias("k"))
    assert wh.listing.count() >= start.listing.count()
    assert wh.listing.select("external_listing_id").distinct().count() == wh.listing.count()
    new_keys = keys.join(known, "k", "left_anti").count()
    assert wh.listing.count() - start.listing.count() <= new_keys
    ids = wh.listing_version.select("listing_version_id")
    assert ids.distinct().count() == ids.count()
    snapshot = stored_snapshot(spark, last)
    fresh = current_snapshot(wh.listing, wh.listing_version, wh.item_subtype)
    assert snapshot.count() == fresh.count() and snapshot.exceptAll(fresh).isEmpty()
