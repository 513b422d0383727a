"""Advert master and description upserts.

The master keeps one row per advert (external id).  A load overwrites its
eight slowly-changing attributes (three dimension keys, build year, four
flags) with the batch values -- NULLs included -- while ``id`` and
``created_at`` survive.  Rows whose codes cannot be resolved to dimension ids
miss the master silently; they are counted in the load diagnostics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.operators.keys import assign_keys, max_id
from listory.schemas import FLAGS

MASTER_ATTRIBUTES = ["transaction_type_id", "item_subtype_id", "location_id", "build_year"] + FLAGS


def resolve_keys(batch: DataFrame, transaction_type: DataFrame, item_type: DataFrame,
                 item_subtype: DataFrame, city: DataFrame, zipcode: DataFrame,
                 location: DataFrame) -> DataFrame:
    """Map codes and names to dimension ids with inner equi-joins.

    A city name shared by several city rows resolves to the smallest city id,
    so one input row never turns into two master rows."""
    city_by_name = city.groupBy(F.col("name").alias("city_name")).agg(F.min("city_id").alias("city_id"))
    return (batch
            .join(transaction_type.select(F.col("code").alias("tx_code"), "transaction_type_id"),
                  "tx_code")
            .join(item_type.select(F.col("code").alias("type_code"), "item_type_id"), "type_code")
            .join(item_subtype.select(F.col("code").alias("subtype_code"), "item_type_id",
                                      "item_subtype_id"), ["subtype_code", "item_type_id"])
            .join(city_by_name, "city_name")
            .join(zipcode.select(F.col("code").alias("zip"), "zipcode_id"), "zip")
            .join(location.select("city_id", "zipcode_id", "location_id"), ["city_id", "zipcode_id"])
            .select(F.col("ext_id").alias("external_listing_id"), *MASTER_ATTRIBUTES))


def upsert_adverts(listing: DataFrame, resolved: DataFrame, load_ts: Column,
                    start: int | None = None) -> DataFrame:
    """Insert new adverts, overwrite the attributes of known ones.

    Known adverts: one left join of the master with the batch.  New adverts:
    a left-anti join against the master's key column only (a narrow scan),
    then key assignment."""
    batch = resolved.withColumn("_in_batch", F.lit(True))
    joined = listing.alias("l").join(batch.alias("b"), "external_listing_id", "left")
    hit = F.col("b._in_batch").isNotNull()
    existing = joined.select(
        F.col("l.id").alias("id"), F.col("external_listing_id"),
        *[F.when(hit, F.col(f"b.{c}")).otherwise(F.col(f"l.{c}")).alias(c)
          for c in MASTER_ATTRIBUTES],
        F.col("l.created_at").alias("created_at"))
    new = resolved.join(listing.select("external_listing_id"), "external_listing_id", "left_anti")
    start = max_id(listing, "id") if start is None else start
    new = assign_keys(new, "id", ["external_listing_id"], start)
    new = new.select("id", "external_listing_id", *MASTER_ATTRIBUTES,
                     load_ts.cast("timestamp").alias("created_at"))
    return existing.unionByName(new).select(listing.columns)


def longest_descriptions(batch: DataFrame) -> DataFrame:
    """Per advert in the batch, its longest non-blank description.

    Ties go to the smallest text.  The choice is an aggregate (``min`` over
    ``(-length, body)``), so rows are reduced per key on the map side."""
    best = (batch.where(F.col("body").isNotNull() & (F.length("body") > 0))
            .groupBy(F.col("ext_id").alias("external_listing_id"))
            .agg(F.min(F.struct((-F.length("body")).alias("neg_len"), F.col("body"))).alias("_b")))
    return best.select("external_listing_id", F.col("_b.body").alias("body"))


def upsert_descriptions(listing_description: DataFrame, listing: DataFrame,
                        longest: DataFrame, lang: str = "fr") -> DataFrame:
    """Known adverts get the batch text (even a shorter one); new ones are added.

    A blank text in the batch never reaches ``longest``, so it keeps the old one."""
    picks = (longest.join(listing.select(F.col("id").alias("listing_id"), "external_listing_id"),
                          "external_listing_id")
             .select("listing_id", F.lit(lang).alias("lang"), "body")
             .withColumn("_in_batch", F.lit(True)))
    joined = listing_description.alias("d").join(picks.alias("p"), F.col("d.listing_id") == F.col("p.listing_id"), "full")
    hit = F.col("p._in_batch").isNotNull()
    return joined.select(F.coalesce("d.listing_id", "p.listing_id").alias("listing_id"),
                         *[F.when(hit, F.col(f"p.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in ("lang", "body")])
