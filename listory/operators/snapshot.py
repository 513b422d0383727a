"""Views over the warehouse: the current snapshot, adverts with their type,
load diagnostics and cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.schemas import FLAGS, SNAPSHOT_COLUMNS, TRACKED


def current_snapshot(listing: DataFrame, listing_version: DataFrame,
                     item_subtype: DataFrame) -> DataFrame:
    """One row per advert and open version, with the subtype's item type.

    Writing this frame (ordered by location and price) gives the precomputed
    join that searches read."""
    opened = listing_version.where(F.col("valid_to").isNull()).select(
        F.col("listing_id").alias("id"), *TRACKED, "valid_from")
    return (listing.join(opened, "id")
            .join(item_subtype.select("item_subtype_id", "item_type_id"), "item_subtype_id")
            .select(*SNAPSHOT_COLUMNS))


def advert_with_type(listing: DataFrame, item_subtype: DataFrame) -> DataFrame:
    """Master rows plus the ``item_type_id`` of their subtype."""
    return listing.join(item_subtype.select("item_subtype_id", "item_type_id"),
                        "item_subtype_id").select(*listing.columns, "item_type_id")


def cascade_delete(listing: DataFrame, listing_version: DataFrame,
                   listing_description: DataFrame, remove_ids: DataFrame):
    """Remove adverts (by ``id``) together with their versions and description.

    Returns the three new tables.  Children of other adverts -- including
    rows that already had no parent -- are kept."""
    ids = remove_ids.select(F.col("id")).distinct()
    return (listing.join(ids, "id", "left_anti"),
            listing_version.join(ids.withColumnRenamed("id", "listing_id"), "listing_id", "left_anti"),
            listing_description.join(ids.withColumnRenamed("id", "listing_id"), "listing_id",
                                     "left_anti"))


def _counts(df: DataFrame, metrics: list[tuple[str, object]]) -> DataFrame:
    """Several conditional counts of one table in one aggregate, as ``(metric, value)`` rows."""
    row = df.agg(*[F.count(F.lit(1) if cond is None else F.when(cond, 1)).alias(f"m{i}")
                   for i, (_, cond) in enumerate(metrics)])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"m{i}").alias("value"))
                                  for i, (name, _) in enumerate(metrics)])).alias("s")
    return row.select(stacked).select("s.metric", "s.value")


def load_diagnostics(staged_rows: DataFrame, batch: DataFrame, incoming: DataFrame,
                     classified: DataFrame, master_rows: DataFrame, listing_version: DataFrame,
                     snapshot: DataFrame, listing_description: DataFrame) -> DataFrame:
    """Counts that tell what a load did, as ``(metric, value)`` rows.

    ``master_rows`` are the batch rows whose codes resolved to dimension ids;
    the rest missed the master.  One aggregate per table."""
    cls = F.col("change_class")
    terrace = F.col("terrace_area")
    parts = [
        _counts(staged_rows, [("staged_rows", None)]),
        batch.select(F.lit(1).alias("v"))
        .unionByName(master_rows.select(F.lit(-1).alias("v")))
        .agg(F.coalesce(F.sum("v"), F.lit(0)).alias("value"))
        .select(F.lit("rows_missing_master").alias("metric"), "value"),
        _counts(incoming, [("incoming_rows", None), ("incoming_terrace_area_nonnull", terrace.isNotNull())]),
        _counts(classified, [("delta_rows", cls != "same"), ("new_adverts", cls == "new"),
                             ("changed_adverts", cls == "changed"), ("late_changes", cls == "late"),
                             ("unchanged_adverts", cls == "same")]),
        _counts(listing_version, [("version_rows", None),
                                  ("version_terrace_area_nonnull", terrace.isNotNull()),
                                  ("version_terrace_area_null", terrace.isNull())]),
        _counts(snapshot, [("current_rows", None), ("current_terrace_area_nonnull", terrace.isNotNull()),
                           ("current_terrace_area_null", terrace.isNull())]),
        _counts(listing_description, [("description_rows", None)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("long").alias("value"))


def write_current_snapshot(snapshot: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Materialise the snapshot for searches.

    Rows are range-clustered by location and price (a busy location takes
    several files) and sorted by both, so Parquet row-group statistics skip most of the data for the usual
    location and price filters."""
    (snapshot.repartitionByRange("location_id", "price").sortWithinPartitions("location_id", "price")
     .write.mode(mode).parquet(path))
