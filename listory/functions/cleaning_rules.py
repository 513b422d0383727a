"""Lenient value rules applied when a raw feed is cleaned.

Each function maps a text column to a typed column; anything that cannot be
read becomes NULL rather than failing the job.

A rule is a row of steps, each of which may use the result of the one before it
several times.  ``apply_rules`` gives every step a projection of its own, so
that these results are worked out once for each value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.functions.text import strip_all_ws

# Spellings read as true / false in flag columns (compared trimmed and lower-cased).
TRUTHY = ["true", "t", "yes", "y", "1", "vrai", "oui"]
FALSY = ["false", "f", "no", "n", "0", "faux", "non"]

# Square feet to square metres.
SQFT_TO_SQM = 0.092903
# Markers of a surface given in square feet (checked lower-cased, spaces removed).
SQFT_MARKERS = r"sqft|sq\.ft|ft2|ft\^2|ft²"
# Unit tokens removed before a surface is read as a number.
AREA_UNIT_TOKENS = r"sq\.?ft|ft\^?2|ft²|m²|m2"

# ISO timestamp patterns always accepted by the date rule: seconds, their fraction
# and an offset (+02:00, +0230, +02 or Z) may be missing.
ISO_TIMESTAMP_FORMATS = [
    "yyyy-MM-dd HH:mm[:ss[.SSSSSS]][XXX][X]",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]][XXX][X]",
    "yyyy-MM-dd",
]

# A plain decimal literal, optionally signed, with an optional exponent.
DECIMAL_LITERAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


Steps = tuple[Callable[[Column], Column], ...]


def _in_one(steps: Steps, c: Column) -> Column:
    return reduce(lambda value, step: step(value), steps, c)


def apply_rules(df: DataFrame, rules: dict[str, Steps]) -> DataFrame:
    """Apply to each column its rule, step by step."""
    for layer in zip_longest(*rules.values()):
        df = df.withColumns({c: step(F.col(f"`{c}`")) for c, step in zip(rules, layer) if step})
    return df


def timestamp_rule(extra_formats=()) -> Steps:
    def read(s: Column) -> Column:
        return F.coalesce(*[F.try_to_timestamp(s, F.lit(fmt))
                            for fmt in list(ISO_TIMESTAMP_FORMATS) + list(extra_formats)])
    return strip_all_ws, read


def clean_timestamp(c: Column, extra_formats=()) -> Column:
    """Parse a timestamp leniently: ISO forms plus caller-given patterns, else NULL."""
    return _in_one(timestamp_rule(extra_formats), c)


def _without_fraction(s: Column) -> Column:
    return F.when(s.endswith(".0"), F.left(s, F.length(s) - 2)).otherwise(s)


def _five_digits(s: Column) -> Column:
    five = F.regexp_extract(s, r"\d{5}", 0)
    digits = F.regexp_replace(s, r"\D", "")
    return (F.when(s.rlike(r"^\d{5}\z"), s)
            .when(five != "", five)
            .when(F.length(digits) == 5, digits)
            .when(F.length(digits) == 4, F.lpad(digits, 5, "0")))


ZIPCODE_RULE: Steps = (strip_all_ws, _without_fraction, _five_digits)


def clean_zipcode(c: Column) -> Column:
    """Five-digit zip code: first 5-digit run, else all digits if there are 5, else
    4 digits padded with a leading zero, else NULL.  A trailing ``.0`` is ignored."""
    return _in_one(ZIPCODE_RULE, c)


def _flag(v: Column) -> Column:
    return (F.when(v.isin(TRUTHY), F.lit(True))
            .when(v.isin(FALSY), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


BOOLEAN_RULE: Steps = (lambda c: F.lower(strip_all_ws(c)), _flag)


def clean_boolean(c: Column) -> Column:
    """Flag spellings in French and English, any case, surrounding whitespace ignored."""
    return _in_one(BOOLEAN_RULE, c)


def enum_rule(null_sentinel: str = "nan") -> Steps:
    def last_name(s: Column) -> Column:
        return (F.when(s.isNull(), F.lit(null_sentinel))
                .when(s.contains("."), strip_all_ws(F.substring_index(s, ".", -1)))
                .otherwise(s))
    return strip_all_ws, last_name


def clean_enum(c: Column, null_sentinel: str = "nan") -> Column:
    """Keep the trimmed text after the last dot of a namespaced code.

    A missing value becomes ``null_sentinel`` so that it is carried as its own
    code instead of being imputed with another type's value."""
    return _in_one(enum_rule(null_sentinel), c)


def _decimal_text(s: Column) -> Column:
    """Normalise separators: with both ``,`` and ``.`` commas group thousands,
    otherwise a comma is the decimal point."""
    return (F.when(s.contains(",") & s.contains("."), F.replace(s, F.lit(","), F.lit("")))
            .otherwise(F.replace(s, F.lit(","), F.lit("."))))


def _double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def _finite(v: Column) -> Column:
    return F.when(F.abs(v) < F.lit(float("inf")), v).otherwise(F.lit(None).cast("double"))


DECIMAL_RULE: Steps = (strip_all_ws, _decimal_text, _double, _finite)
INTEGER_RULE: Steps = (*DECIMAL_RULE, lambda v: F.bround(v, 0).try_cast("long"))


def clean_decimal(c: Column) -> Column:
    """Read a number written with either decimal separator; junk becomes NULL."""
    return _in_one(DECIMAL_RULE, c)


def clean_integer(c: Column) -> Column:
    """A number as above, rounded half to even to a 64-bit integer."""
    return _in_one(INTEGER_RULE, c)


def _compact(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)\s", ""))


def _square_metres(compact: Column) -> Column:
    is_sqft = compact.rlike(SQFT_MARKERS)
    number = F.regexp_replace(F.regexp_replace(compact, AREA_UNIT_TOKENS, ""), r"[^0-9.,+-]", "")
    # English notation groups thousands: 1,200 sq ft is 1200.
    number = F.when(is_sqft, F.regexp_replace(number, r",(?=\d{3}(?:\D|$))", "")).otherwise(number)
    v = _finite(_double(_decimal_text(number)))
    return F.when(is_sqft, F.bround(v * F.lit(SQFT_TO_SQM), 6)).otherwise(v)


AREA_RULE: Steps = (_compact, _square_metres)


def clean_area(c: Column) -> Column:
    """A surface in square metres; values marked in square feet are converted.

    The unit token is removed before the digits are read, so ``20 m2`` is 20
    (not 202) and the sign survives for the non-negative rule to catch."""
    return _in_one(AREA_RULE, c)
