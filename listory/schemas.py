"""Schemas and column roles of the advert warehouse.

Column names and types follow the warehouse DDL: small integer ids for the
lookup dimensions, 64-bit ids elsewhere, money and surfaces stored as decimals
with two places, and timestamps in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 columns of the raw change feed, in header order.
FEED_COLUMNS = [
    "listing_id", "transaction_type", "item_type", "item_subtype", "start_date", "change_date",
    "price", "area", "site_area", "floor", "room_count", "balcony_count", "terrace_count",
    "has_garden", "city", "zipcode", "has_passenger_lift", "is_new_construction", "build_year",
    "terrace_area", "has_cellar", "is_furnished", "description_fr",
]

# The 22 columns the loader requires (the feed without has_garden), in its order.
LOAD_COLUMNS = [
    "listing_id", "transaction_type", "item_type", "item_subtype",
    "start_date", "change_date",
    "price", "area", "site_area", "floor", "room_count", "balcony_count", "terrace_count",
    "terrace_area",
    "build_year", "is_new_construction", "has_passenger_lift", "has_cellar", "is_furnished",
    "city", "zipcode", "description_fr",
]

# Attributes kept as type-2 history; a change in any of them opens a new version.
TRACKED = ["price", "area", "site_area", "floor", "room_count", "balcony_count",
           "terrace_count", "terrace_area"]

# Flags stored on the master row and overwritten on every load.
FLAGS = ["is_new_construction", "has_passenger_lift", "has_cellar", "is_furnished"]

# Integer-valued measures of the cleaned feed.
INTEGER_COLUMNS = ["floor", "room_count", "balcony_count", "terrace_count", "build_year"]

DECIMAL_12_2 = T.DecimalType(12, 2)
DECIMAL_9_2 = T.DecimalType(9, 2)

TRACKED_TYPES = {
    "price": DECIMAL_12_2,
    "area": DECIMAL_9_2,
    "site_area": DECIMAL_9_2,
    "floor": T.ShortType(),
    "room_count": T.ShortType(),
    "balcony_count": T.ShortType(),
    "terrace_count": T.ShortType(),
    "terrace_area": DECIMAL_9_2,
}


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


TRANSACTION_TYPE = T.StructType([
    _f("transaction_type_id", T.ShortType(), False), _f("code", T.StringType(), False),
    _f("description", T.StringType())])
ITEM_TYPE = T.StructType([
    _f("item_type_id", T.ShortType(), False), _f("code", T.StringType(), False),
    _f("description", T.StringType())])
ITEM_SUBTYPE = T.StructType([
    _f("item_subtype_id", T.ShortType(), False), _f("item_type_id", T.ShortType(), False),
    _f("code", T.StringType(), False), _f("description", T.StringType())])
CITY = T.StructType([
    _f("city_id", T.LongType(), False), _f("name", T.StringType(), False),
    _f("region", T.StringType()), _f("country_code", T.StringType())])
ZIPCODE = T.StructType([_f("zipcode_id", T.LongType(), False), _f("code", T.StringType(), False)])
LOCATION = T.StructType([
    _f("location_id", T.LongType(), False), _f("city_id", T.LongType(), False),
    _f("zipcode_id", T.LongType(), False)])
LISTING = T.StructType(
    [_f("id", T.LongType(), False), _f("external_listing_id", T.StringType(), False),
     _f("transaction_type_id", T.ShortType(), False), _f("item_subtype_id", T.ShortType(), False),
     _f("location_id", T.LongType(), False), _f("build_year", T.ShortType())]
    + [_f(c, T.BooleanType()) for c in FLAGS]
    + [_f("created_at", T.TimestampType(), False)])
LISTING_VERSION = T.StructType(
    [_f("listing_version_id", T.LongType(), False), _f("listing_id", T.LongType(), False),
     _f("valid_from", T.TimestampType(), False), _f("valid_to", T.TimestampType())]
    + [_f(c, TRACKED_TYPES[c]) for c in TRACKED]
    + [_f("source_change_ts", T.TimestampType())])
LISTING_DESCRIPTION = T.StructType([
    _f("listing_id", T.LongType(), False), _f("lang", T.StringType(), False),
    _f("body", T.StringType())])
DQ_DAILY_METRICS = T.StructType([
    _f("metric_date", T.DateType(), False), _f("total_current", T.LongType(), False),
    _f("price_p50", T.DoubleType()), _f("price_p95", T.DoubleType()),
    _f("area_p50", T.DoubleType()), _f("area_p95", T.DoubleType()),
    _f("zip5_coverage", T.DoubleType()), _f("terrace_area_nonnull", T.LongType()),
    _f("desc_nonnull", T.LongType())])

WAREHOUSE_SCHEMAS = {
    "transaction_type": TRANSACTION_TYPE,
    "item_type": ITEM_TYPE,
    "item_subtype": ITEM_SUBTYPE,
    "city": CITY,
    "zipcode": ZIPCODE,
    "location": LOCATION,
    "listing": LISTING,
    "listing_version": LISTING_VERSION,
    "listing_description": LISTING_DESCRIPTION,
    "dq_daily_metrics": DQ_DAILY_METRICS,
}

# Primary keys and unique keys of the warehouse tables.
PRIMARY_KEYS = {
    "transaction_type": ["transaction_type_id"],
    "item_type": ["item_type_id"],
    "item_subtype": ["item_subtype_id"],
    "city": ["city_id"],
    "zipcode": ["zipcode_id"],
    "location": ["location_id"],
    "listing": ["id"],
    "listing_version": ["listing_version_id"],
    "listing_description": ["listing_id"],
    "dq_daily_metrics": ["metric_date"],
}
UNIQUE_KEYS = {
    "transaction_type": [["code"]],
    "item_type": [["code"]],
    "item_subtype": [["item_type_id", "code"]],
    "zipcode": [["code"]],
    "location": [["city_id", "zipcode_id"]],
    "listing": [["external_listing_id"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("item_subtype", "item_type_id", "item_type", "item_type_id"),
    ("location", "city_id", "city", "city_id"),
    ("location", "zipcode_id", "zipcode", "zipcode_id"),
    ("listing", "transaction_type_id", "transaction_type", "transaction_type_id"),
    ("listing", "item_subtype_id", "item_subtype", "item_subtype_id"),
    ("listing", "location_id", "location", "location_id"),
    ("listing_version", "listing_id", "listing", "id"),
    ("listing_description", "listing_id", "listing", "id"),
]

# Columns of the current snapshot (one row per advert and open version).
SNAPSHOT_COLUMNS = (
    ["id", "external_listing_id", "transaction_type_id", "item_type_id", "item_subtype_id",
     "location_id", "build_year"] + FLAGS + TRACKED + ["valid_from"])

# Columns of a search result row.
SEARCH_COLUMNS = (
    ["id", "external_listing_id", "transaction_type", "item_type", "item_subtype", "city",
     "zipcode", "build_year"] + FLAGS + TRACKED + ["valid_from"])
