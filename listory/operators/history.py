"""Type-2 history of the tracked attributes.

Each incoming row (one per advert) is compared with the advert's *open*
version(s) -- those with no end -- and classified once:

* ``new``      the advert has no open version: a version is inserted;
* ``same``     every tracked attribute equals an open version (NULL-safe): nothing;
* ``changed``  an attribute differs and the change is not older than the open
               version: the open version is closed at the change time and a new
               one opened;
* ``late``     an attribute differs but an open version starts after the change:
               history is left as it is (open versions that start at or before
               the change are still closed).

Values are compared after conversion to the stored types, so re-loading the
same batch changes nothing.  Only open versions take part in the joins; the
closed part of the history passes through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.operators.keys import assign_keys, max_id
from listory.schemas import TRACKED

INCOMING_COLUMNS = ["listing_id", "valid_from", "source_change_ts"] + TRACKED


def incoming_facts(batch: DataFrame, listing: DataFrame) -> DataFrame:
    """Typed facts of the batch joined to the master by external id."""
    return (batch.join(listing.select(F.col("id").alias("listing_id"),
                                      F.col("external_listing_id").alias("ext_id")), "ext_id")
            .select(*INCOMING_COLUMNS))


def open_versions(listing_version: DataFrame) -> DataFrame:
    return listing_version.where(F.col("valid_to").isNull())


def classify_incoming(incoming: DataFrame, listing_version: DataFrame) -> DataFrame:
    """Incoming rows with their class (``new``, ``same``, ``changed``, ``late``)."""
    cur = open_versions(listing_version).select(
        "listing_id", F.col("valid_from").alias("_cur_from"),
        *[F.col(c).alias(f"_cur_{c}") for c in TRACKED])
    pairs = incoming.join(cur, "listing_id", "left")
    present = F.col("_cur_from").isNotNull()
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    per_listing = pairs.groupBy("listing_id").agg(
        *[F.any_value(c).alias(c) for c in INCOMING_COLUMNS if c != "listing_id"],
        F.sum(F.when(present, 1).otherwise(0)).alias("open_versions"),
        F.sum(F.when(present & ~differs, 1).otherwise(0)).alias("open_equal"),
        F.sum(F.when(present & (F.col("_cur_from") > F.col("valid_from")), 1).otherwise(0))
        .alias("open_after"),
    )
    cls = (F.when(F.col("open_versions") == 0, "new")
           .when(F.col("open_equal") == F.col("open_versions"), "same")
           .when(F.col("open_after") > 0, "late")
           .otherwise("changed"))
    return per_listing.withColumn("change_class", cls)


def delta(classified: DataFrame) -> DataFrame:
    """Incoming rows that differ from history (or have none)."""
    return classified.where(F.col("change_class") != "same")


def close_versions(listing_version: DataFrame, deltas: DataFrame) -> DataFrame:
    """End each open version at its advert's change time, if it started no later."""
    closed = listing_version.where(F.col("valid_to").isNotNull())
    opened = open_versions(listing_version)
    d = deltas.select("listing_id", F.col("valid_from").alias("_d_from"))
    ended = (opened.join(d, "listing_id", "left")
             .withColumn("valid_to", F.when(F.col("_d_from").isNotNull()
                                           & (F.col("valid_from") <= F.col("_d_from")),
                                           F.col("_d_from")))
             .select(listing_version.columns))
    return closed.unionByName(ended)


def insert_versions(closed_history: DataFrame, deltas: DataFrame, listing_version: DataFrame,
                    start: int | None = None) -> DataFrame:
    """Append a new open version for every delta whose advert has no open version left."""
    to_insert = deltas.where(F.col("change_class").isin("new", "changed"))
    start = max_id(listing_version, "listing_version_id") if start is None else start
    new = assign_keys(to_insert.select(*INCOMING_COLUMNS), "listing_version_id",
                      ["listing_id", "valid_from"], start)
    new = new.select("listing_version_id", "listing_id", "valid_from",
                     F.lit(None).cast("timestamp").alias("valid_to"), *TRACKED, "source_change_ts")
    return closed_history.unionByName(new)
