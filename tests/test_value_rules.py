"""Value cases of the cleaning rules and the loading rules, side by side."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from listory.functions import cleaning_rules as R
from listory.functions import loading_rules as L
from listory.functions.text import null_na_tokens
from listory.schemas import DECIMAL_9_2, DECIMAL_12_2


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("raw, cleaned, loaded", [
    ("75001", "75001", "75001"),
    ("75 001", "75001", "75001"),
    ("F-75001", "75001", "75001"),
    ("7501", "07501", "07501"),
    ("75", None, "00075"),
    ("750012", "75001", None),
    ("75001.0", "75001", None),
    ("7501.0", "07501", "75010"),
    (None, None, None),
    ("", None, None),
])
def test_zipcodes(spark, raw, cleaned, loaded):
    assert _apply(spark, [raw], R.clean_zipcode) == [cleaned]
    assert _apply(spark, [raw], L.type_zipcode) == [loaded]


@pytest.mark.parametrize("raw, cleaned, loaded", [
    ("OUI", True, True), ("t", True, True), ("1", True, True),
    ("vrai", True, None), ("  yes ", True, None),
    ("faux", False, None), ("non", False, False), ("N", False, False),
    ("1.0", None, None), ("?", None, None), ("", None, None), (None, None, None),
])
def test_flags(spark, raw, cleaned, loaded):
    assert _apply(spark, [raw], R.clean_boolean) == [cleaned]
    assert _apply(spark, [raw], L.type_boolean) == [loaded]


@pytest.mark.parametrize("raw, cleaned, loaded", [
    ("1,250.5", 1250.5, Decimal("1250.50")),
    ("12,5", 12.5, Decimal("125.00")),
    ("1.234,56", 1.23456, Decimal("1.23")),
    ("1 200", None, Decimal("1200.00")),
    ("1200 EUR", None, Decimal("1200.00")),
    ("1e3", 1000.0, Decimal("13.00")),
    (".5", 0.5, None),
    ("-3", -3.0, None),
    ("nan", None, None),
    ("inf", None, None),
    ("12d", None, Decimal("12.00")),
])
def test_decimals(spark, raw, cleaned, loaded):
    assert _apply(spark, [raw], R.clean_decimal) == [cleaned]
    assert _apply(spark, [raw], lambda c: L.type_nonnegative_decimal(c, DECIMAL_12_2)) == [loaded]


@pytest.mark.parametrize("raw, cleaned, loaded", [
    ("2.5", 2, 3), ("3.5", 4, 4), ("3.0", 3, 3), ("-1", -1, None),
])
def test_counts(spark, raw, cleaned, loaded):
    assert _apply(spark, [raw], R.clean_integer) == [cleaned]
    assert _apply(spark, [raw], L.type_nonnegative_count) == [loaded]


def test_count_overflow_is_flagged(spark):
    assert _apply(spark, ["40000", "300"], L.nonnegative_count_overflow) == [True, False]
    assert _apply(spark, ["40000"], R.clean_integer) == [40000]


def test_decimal_overflow_is_flagged(spark):
    flags = _apply(spark, ["12345678901.5", "1234567.5", "-99999999999"],
                   lambda c: L.nonnegative_decimal_overflow(c, DECIMAL_9_2))
    assert flags == [True, False, False]


@pytest.mark.parametrize("raw, loaded", [("-2", -2), ("11111", None), ("300", 300), ("-6", None)])
def test_floor(spark, raw, loaded):
    assert _apply(spark, [raw], L.type_bounded_floor) == [loaded]


@pytest.mark.parametrize("raw, loaded", [
    ("1800", 1800), ("2100", 2100), ("1799", None), ("2101", None), ("19601970", None),
    ("2004.0", None), ("", None)])
def test_years(spark, raw, loaded):
    assert _apply(spark, [raw], L.type_year) == [loaded]


def test_enums(spark):
    got = _apply(spark, ["KIND.HOUSE.VILLA", " tx.sell ", "HOUSE", None, "A. B "],
                 lambda c: R.clean_enum(c, "nan"))
    assert got == ["VILLA", "sell", "HOUSE", "nan", "B"]


@pytest.mark.parametrize("raw, expected", [
    ("24 m²", 24.0), ("24 m2", 24.0), ("20 m2", 20.0),
    ("100 sqft", 9.2903), ("100 SQ FT", 9.2903), ("100 sq.ft", 9.2903), ("100 ft2", 9.2903),
    ("12,5", 12.5), ("-43", -43.0), ("", None), (None, None)])
def test_area_units(spark, raw, expected):
    got = _apply(spark, [raw], R.clean_area)[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_lenient_dates(spark):
    got = _apply(spark, ["2026-03-01 10:00:00", "2026-03-01T10:00:00", "2026-03-01",
                         "01/03/2026", "not a date", "", None], R.clean_timestamp)
    assert got[:3] == [datetime(2026, 3, 1, 10), datetime(2026, 3, 1, 10), datetime(2026, 3, 1)]
    assert got[3:] == [None, None, None, None]
    extra = _apply(spark, ["01/03/2026"], lambda c: R.clean_timestamp(c, ["dd/MM/yyyy"]))
    assert extra == [datetime(2026, 3, 1)]


def test_strict_timestamps(spark):
    assert _apply(spark, ["not a date", "", None, "2026-03-01 10:00:00"],
                  L.timestamp_malformed) == [True, False, False, False]
    df = spark.createDataFrame([("", "2026-01-02 00:00:00"), (None, None),
                                ("2026-03-01 10:00:00", None)], "c string, s string")
    got = [r[0] for r in df.select(
        L.effective_time(F.col("c"), F.col("s"), F.lit("2026-04-01").cast("timestamp"))).collect()]
    assert got == [datetime(2026, 1, 2), datetime(2026, 4, 1), datetime(2026, 3, 1, 10)]


def test_missing_value_tokens(spark):
    got = _apply(spark, ["NA", "nan", "null", "N/A", "NaN", "None", "", " NA", "0"], null_na_tokens)
    assert got == [None] * 7 + [" NA", "0"]


def test_missing_value_tokens_by_name_match_the_column_form(spark):
    from listory.functions.text import NA_TOKENS, null_na_tokens_of
    values = NA_TOKENS + [" NA", "0", "x", None, "it's"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, `odd name` string")
    a = [r[0] for r in df.orderBy("i").select(null_na_tokens(F.col("`odd name`"))).collect()]
    b = [r[0] for r in df.orderBy("i").select(null_na_tokens_of("odd name")).collect()]
    assert a == b


def test_times_with_offsets_and_areas_in_feet(spark):
    import datetime as dt
    from listory.functions import cleaning_rules as R
    from pyspark.sql import functions as F
    row = spark.range(1).select(
        R.clean_timestamp(F.lit("2026-03-01T10:00:00Z")).alias("utc"), R.clean_timestamp(F.lit("2026-03-01 10:00:00+01:00")).alias("east"),
        R.clean_area(F.lit("100 ft²")).alias("feet"), R.clean_area(F.lit("1,200 sq.ft")).alias("thousand"),
        R.clean_area(F.lit("56,5 sqft")).alias("comma")).first()
    assert (row.utc, row.east) == (dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 9))
    assert (row.feet, row.thousand, row.comma) == (9.2903, 111.4836, pytest.approx(5.24902, abs=1e-5))


def test_staging_keeps_microseconds_and_huge_numbers(spark):
    from listory.operators.staging import stage_cleaned
    row = stage_cleaned(spark.sql("select timestamp '2026-03-01 10:00:00.123456' t, 1e30d big, 12.5d price, cast(null as double) none")).first()
    assert row.t == "2026-03-01 10:00:00.123456" and float(row.big) > 1e28 and float(row.price) == 12.5 and row.none is None


@pytest.mark.parametrize("text, hour", [
    ("2026-03-01 10:00:00+00", 10), ("2026-03-01 10:00:00.000000+02", 8), ("2026-03-01T10:00Z", 10), ("2026-03-01 10:00-03", 13),
    ("2026-03-01T10:00:00+0100", 9), ("2026-03-01 10:00", 10), ("2026-03-0110:00", None)])
def test_short_offsets(spark, text, hour):
    import datetime as dt
    from listory.functions import cleaning_rules as R
    from pyspark.sql import functions as F
    got = spark.range(1).select(R.clean_timestamp(F.lit(text)).alias("t")).first().t
    assert got == (None if hour is None else dt.datetime(2026, 3, 1, hour))
