"""The warehouse load: stage -> dimensions -> master -> descriptions -> history -> snapshot.

``load_batch`` takes the current warehouse (a :class:`Warehouse` of lazy
DataFrames) and a staged batch, and returns the new warehouse.  Nothing is
written in place: with ``out_root`` every new table is written under that
fresh folder and read back.  Otherwise the typed batch, the new master and
the classified history rows are checkpointed into the shared checkpoint
folder and the small dimension tables are cached.  Either way later stages
read materialised inputs, so plans stay small and a lost executor only
recomputes the current stage.

The batch is validated in one aggregate before any table is produced:
blank or repeated keys, unreadable timestamps and numbers too large for
their column reject the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.operators import dimensions as D
from listory.operators import history as H
from listory.operators.keys import max_ids
from listory.operators import adverts as M
from listory.operators import snapshot as S
from listory.operators.staging import stage_cleaned, type_batch, validate_batch
from listory.plans.cleaning import clean_feed
from listory.policy import DEFAULT_RULES, FeedRules
from listory.session import checkpoint_dir
from listory.sources.warehouse import SNAPSHOT_TABLE, Warehouse, stored_snapshot, table_path, write_table


#: The id column of each table that numbers its rows.
ID_COLUMNS = {"transaction_type": "transaction_type_id", "item_type": "item_type_id", "item_subtype": "item_subtype_id",
              "city": "city_id", "zipcode": "zipcode_id", "location": "location_id", "listing": "id",
              "listing_version": "listing_version_id"}


@dataclass
class LoadResult:
    warehouse: Warehouse
    snapshot: DataFrame
    batch: DataFrame
    resolved: DataFrame
    incoming: DataFrame
    classified: DataFrame
    diagnostics: DataFrame
    checks: dict
    last_ids: dict
    cached: tuple = ()

    def release(self) -> None:
        """Drop the cached intermediates once the new tables have been written."""
        for df in self.cached:
            df.unpersist()


def _ts(load_ts) -> Column:
    return load_ts if isinstance(load_ts, Column) else F.lit(str(load_ts)).cast("timestamp")


def _materialize(df: DataFrame, name: str, out_root: str | None, reuse: str = "checkpoint") -> DataFrame:
    """Make a new table readable by the next stages.

    With ``out_root`` the table is written there and read back.  Otherwise
    ``reuse`` decides: ``checkpoint`` (reliable, cuts lineage), ``cache`` (for
    small dimension tables) or ``lazy`` (used once more at most)."""
    if out_root:
        write_table(df, out_root, name)
        return df.sparkSession.read.parquet(table_path(out_root, name))
    if reuse == "checkpoint":
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    if reuse == "cache":
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df


def load_batch(wh: Warehouse, staged: DataFrame, load_ts, out_root: str | None = None,
               checkpoint_batch: bool = True, last_ids: dict[str, int] | None = None) -> LoadResult:
    """Load one staged batch (one row per advert) into the warehouse.

    ``checkpoint_batch=False`` keeps the typed batch in the cache instead of
    writing it, for callers whose staged input is a projection of a
    checkpoint (a lost cache block is recomputed from that checkpoint).
    ``last_ids`` gives the largest id used so far in each table of
    ``ID_COLUMNS``; without it the tables are asked."""
    ts = _ts(load_ts)
    checkpoint_dir(staged.sparkSession)
    batch = type_batch(staged, ts)
    batch = (batch.checkpoint(eager=True) if checkpoint_batch
             else batch.persist(StorageLevel.MEMORY_AND_DISK))
    checks = validate_batch(batch)
    starts = last_ids or max_ids({name: (getattr(wh, name), column) for name, column in ID_COLUMNS.items()})

    # The dimension columns of the batch, de-duplicated once (map-side
    # combined) and shared by the six dimension upserts.
    codes = (batch.select("tx_code", "type_code", "subtype_code", "city_name", "zip").distinct()
             .persist(StorageLevel.MEMORY_AND_DISK))
    tx, kind = D.upsert_lookup_codes(wh.transaction_type, wh.item_type, codes, starts)
    tx = _materialize(tx, "transaction_type", out_root, "cache")
    kind = _materialize(kind, "item_type", out_root, "cache")
    subtype = _materialize(D.upsert_subtypes(wh.item_subtype, kind, codes, starts["item_subtype"]),
                           "item_subtype", out_root, "cache")
    city = _materialize(D.upsert_cities(wh.city, codes, starts["city"]), "city", out_root,
                        "cache")
    zipcode = _materialize(D.upsert_zipcodes(wh.zipcode, codes, starts["zipcode"]), "zipcode",
                           out_root, "cache")
    location = _materialize(D.upsert_locations(wh.location, city, zipcode, codes, starts["location"]), "location", out_root, "cache")

    resolved = M.resolve_keys(batch, tx, kind, subtype, city, zipcode, location)
    listing = _materialize(M.upsert_adverts(wh.listing, resolved, ts, starts["listing"]),
                           "listing", out_root)
    descriptions = _materialize(
        M.upsert_descriptions(wh.listing_description, listing, M.longest_descriptions(batch)),
        "listing_description", out_root, "lazy")

    incoming = H.incoming_facts(batch, listing)
    classified = H.classify_incoming(incoming, wh.listing_version).checkpoint(eager=True)
    deltas = H.delta(classified)
    closed = H.close_versions(wh.listing_version, deltas)
    versions = _materialize(H.insert_versions(closed, deltas, wh.listing_version,
                                              starts["listing_version"]),
                            "listing_version", out_root, "lazy")
    metrics = wh.dq_daily_metrics
    if out_root:
        metrics = _materialize(metrics, "dq_daily_metrics", out_root)

    snapshot = S.current_snapshot(listing, versions, subtype)
    if out_root:
        S.write_current_snapshot(snapshot, table_path(out_root, SNAPSHOT_TABLE))
        snapshot = stored_snapshot(staged.sparkSession, out_root)
    new_wh = Warehouse(transaction_type=tx, item_type=kind, item_subtype=subtype, city=city,
                       zipcode=zipcode, location=location, listing=listing,
                       listing_version=versions, listing_description=descriptions,
                       dq_daily_metrics=metrics)
    diagnostics = S.load_diagnostics(staged, batch, incoming, classified, resolved, versions,
                                     snapshot, descriptions)
    cached = tuple(df for df in (codes, tx, kind, subtype, city, zipcode, location, batch)
                   if df.storageLevel.useMemory or df.storageLevel.useDisk)
    return LoadResult(warehouse=new_wh, snapshot=snapshot, batch=batch, resolved=resolved,
                      incoming=incoming, classified=classified, diagnostics=diagnostics,
                      checks=checks, last_ids=starts, cached=cached)


def clean_and_load(wh: Warehouse, raw_feed: DataFrame, load_ts,
                   policy: FeedRules = DEFAULT_RULES, out_root: str | None = None) -> LoadResult:
    """Clean a raw feed (one row per advert) and load it.

    The cleaning policy keeps every column the loader needs, however sparse."""
    cleaned = clean_feed(raw_feed, policy.for_loading()).cleaned
    return load_batch(wh, stage_cleaned(cleaned), load_ts, out_root)
