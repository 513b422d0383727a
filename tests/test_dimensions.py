"""Dimension upserts: only unseen values are added, with max + rank ids."""

from pyspark.sql import functions as F

from listory.operators import dimensions as D
from listory.schemas import WAREHOUSE_SCHEMAS


def _batch(spark, rows):
    return spark.createDataFrame(rows, "tx_code string, type_code string, subtype_code string, "
                                       "city_name string, zip string")


def _dim(spark, name, rows):
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name])


def test_codes_add_only_unseen_non_blank_values(spark):
    tt = _dim(spark, "transaction_type", [(1, "SELL", "Sale"), (2, "RENT", None)])
    kinds = _dim(spark, "item_type", [(3, "HOUSE", None)])
    batch = _batch(spark, [("SELL", "HOUSE", None, "A", "75001"), ("sell", "LOFT", None, "A", "75001"),
                           (None, "FLAT", None, "A", None), ("LEASE", "FLAT", None, "A", None)])
    new_tt, new_kinds = D.upsert_lookup_codes(tt, kinds, batch)
    assert sorted(map(tuple, new_tt.collect())) == [(1, "SELL", "Sale"), (2, "RENT", None),
                                                    (3, "LEASE", None), (4, "sell", None)]
    assert sorted((r.item_type_id, r.code) for r in new_kinds.collect()) == [(3, "HOUSE"), (4, "FLAT"),
                                                                             (5, "LOFT")]


def test_subtype_code_may_sit_under_several_types(spark):
    kinds = _dim(spark, "item_type", [(1, "HOUSE", None), (2, "FLAT", None)])
    sub = _dim(spark, "item_subtype", [(7, 1, "OTHER", None)])
    batch = _batch(spark, [(None, "HOUSE", "OTHER", None, None), (None, "FLAT", "OTHER", None, None),
                           (None, "SHIP", "OTHER", None, None), (None, "FLAT", "nan", None, None)])
    got = sorted((r.item_subtype_id, r.item_type_id, r.code) for r in
                 D.upsert_subtypes(sub, kinds, batch).collect())
    assert got == [(7, 1, "OTHER"), (8, 2, "OTHER"), (9, 2, "nan")]


def test_cities_zips_and_locations(spark):
    city = _dim(spark, "city", [(1, "Paris", "IdF", "FR")])
    zipcode = _dim(spark, "zipcode", [(1, "75001")])
    location = _dim(spark, "location", [(1, 1, 1)])
    batch = _batch(spark, [(None, None, None, "Paris", "75001"), (None, None, None, "PARIS", "75002"),
                           (None, None, None, "Lyon", None), (None, None, None, None, "69001")])
    new_city = D.upsert_cities(city, batch)
    assert sorted((r.city_id, r.name, r.country_code) for r in new_city.collect()) == \
        [(1, "Paris", "FR"), (2, "Lyon", "FR"), (3, "PARIS", "FR")]
    new_zip = D.upsert_zipcodes(zipcode, batch)
    assert sorted(map(tuple, new_zip.collect())) == [(1, "75001"), (2, "69001"), (3, "75002")]
    new_loc = D.upsert_locations(location, new_city, new_zip, batch)
    # only pairs that occur in the batch: (PARIS, 75002) is new; Lyon has no zip
    assert sorted(map(tuple, new_loc.collect())) == [(1, 1, 1), (2, 3, 3)]
    assert new_loc.where(F.col("location_id").isNull()).count() == 0
