"""Lookup-dimension upserts: add codes, cities, zip codes and locations not seen before.

Each function takes the existing dimension table(s) and the typed batch and
returns the new table: old rows unchanged, new ones appended with fresh ids.
The "not seen before" test is a left-anti join (``INSERT ... WHERE NOT
EXISTS``); batches are reduced to distinct values before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.operators.keys import assign_keys, max_id

DEFAULT_COUNTRY = "FR"


def _new_codes(existing: DataFrame, codes: DataFrame) -> DataFrame:
    return (codes.where(F.col("code").isNotNull()).distinct()
            .join(existing.select("code"), "code", "left_anti"))


def _start(existing: DataFrame, id_col: str, start: int | None) -> int:
    return max_id(existing, id_col) if start is None else start


def upsert_codes(existing: DataFrame, batch: DataFrame, code_col: str, id_col: str,
                 start: int | None = None) -> DataFrame:
    """Add unseen non-blank codes of ``batch[code_col]`` to a code/description table.

    ``start`` is the table's largest id when already known."""
    new = _new_codes(existing, batch.select(F.col(code_col).alias("code")))
    new = assign_keys(new, id_col, ["code"], _start(existing, id_col, start), T.ShortType())
    return existing.unionByName(
        new.select(id_col, "code", F.lit(None).cast("string").alias("description")))


def upsert_lookup_codes(transaction_type: DataFrame, item_type: DataFrame, batch: DataFrame,
                        starts: dict | None = None):
    """Transaction types and item types (returns both new tables)."""
    starts = starts or {}
    return (upsert_codes(transaction_type, batch, "tx_code", "transaction_type_id",
                         starts.get("transaction_type")),
            upsert_codes(item_type, batch, "type_code", "item_type_id", starts.get("item_type")))


def upsert_subtypes(item_subtype: DataFrame, item_type: DataFrame, batch: DataFrame,
                    start: int | None = None) -> DataFrame:
    """Add unseen (item type, subtype code) pairs; a code may sit under several types."""
    pairs = (batch.where(F.col("subtype_code").isNotNull())
             .select(F.col("type_code"), F.col("subtype_code").alias("code")).distinct()
             .join(item_type.select(F.col("code").alias("type_code"), "item_type_id"), "type_code")
             .select("item_type_id", "code").distinct())
    new = pairs.join(item_subtype.select("item_type_id", "code"), ["item_type_id", "code"],
                     "left_anti")
    new = assign_keys(new, "item_subtype_id", ["item_type_id", "code"],
                      _start(item_subtype, "item_subtype_id", start), T.ShortType())
    return item_subtype.unionByName(
        new.select("item_subtype_id", "item_type_id", "code",
                   F.lit(None).cast("string").alias("description")))


def upsert_cities(city: DataFrame, batch: DataFrame, start: int | None = None) -> DataFrame:
    """Add city names not present yet (exact, case-sensitive match)."""
    names = batch.where(F.col("city_name").isNotNull()).select(F.col("city_name").alias("name"))
    new = names.distinct().join(city.select("name"), "name", "left_anti")
    new = assign_keys(new, "city_id", ["name"], _start(city, "city_id", start))
    return city.unionByName(new.select(
        "city_id", "name", F.lit(None).cast("string").alias("region"),
        F.lit(DEFAULT_COUNTRY).alias("country_code")))


def upsert_zipcodes(zipcode: DataFrame, batch: DataFrame, start: int | None = None) -> DataFrame:
    """Add normalised 5-digit zip codes not present yet."""
    new = _new_codes(zipcode, batch.select(F.col("zip").alias("code")))
    new = assign_keys(new, "zipcode_id", ["code"], _start(zipcode, "zipcode_id", start))
    return zipcode.unionByName(new.select("zipcode_id", "code"))


def upsert_locations(location: DataFrame, city: DataFrame, zipcode: DataFrame,
                     batch: DataFrame, start: int | None = None) -> DataFrame:
    """Add the city x zip pairs that occur in the batch and are not present yet."""
    pairs = (batch.select("city_name", "zip").distinct()
             .join(city.select(F.col("name").alias("city_name"), "city_id"), "city_name")
             .join(zipcode.select(F.col("code").alias("zip"), "zipcode_id"), "zip")
             .select("city_id", "zipcode_id").distinct())
    new = pairs.join(location.select("city_id", "zipcode_id"), ["city_id", "zipcode_id"],
                     "left_anti")
    new = assign_keys(new, "location_id", ["city_id", "zipcode_id"],
                      _start(location, "location_id", start))
    return location.unionByName(new.select("location_id", "city_id", "zipcode_id"))
