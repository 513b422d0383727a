"""Strict value rules applied to text when it is loaded into the warehouse.

Unlike the cleaning rules, these keep only digits, dots and minus signs before
reading a number ("numeric text"), round half away from zero, and treat some
malformed input as fatal: the ``*_overflow`` and ``*_malformed`` helpers flag
values that would make a load abort, so the loader can check them all in one
aggregate before writing anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.functions.text import blank_to_null, is_blank

# Flag spellings accepted by the loader (lower-cased, not trimmed).
LOAD_TRUTHY = ["true", "t", "1", "yes", "y", "oui"]
LOAD_FALSY = ["false", "f", "0", "no", "n", "non"]

# Plausible build years and floors.
YEAR_RANGE = (1800, 2100)
FLOOR_RANGE = (-5, 300)

_NUMERIC_TEXT = r"^-?\d+(\.\d+)?$"
_WIDE = T.DecimalType(38, 10)


def numeric_text(c: Column) -> Column:
    """Delete everything but digits, dots and minus signs."""
    return F.regexp_replace(c, r"[^0-9.\-]", "")


def read_number(text: Column) -> Column:
    """The number that a :func:`numeric_text` holds; NULL for none, or one too wide to read."""
    return F.when(text.rlike(_NUMERIC_TEXT), text.try_cast(_WIDE))


def read_amount(text: Column) -> Column:
    """As :func:`read_number`, but a positive number too wide to read gives the largest one,
    which no stored column holds."""
    return F.when(text.rlike(_NUMERIC_TEXT), F.coalesce(
        text.try_cast(_WIDE), F.when(~text.startswith("-"), F.lit("9" * 28 + "." + "9" * 10).cast(_WIDE))))


def read_whole_number(text: Column) -> Column:
    """The number of a :func:`numeric_text`, rounded half away from zero."""
    return F.round(read_number(text), 0)


def fits(n: Column, dtype: T.DataType) -> Column:
    """A number that is not negative in its stored type; NULL where it is too large."""
    return F.when(n >= 0, n.try_cast(dtype))


def in_floor_range(n: Column, lo: int = FLOOR_RANGE[0], hi: int = FLOOR_RANGE[1]) -> Column:
    return F.when(n.between(lo, hi), n.cast("short"))


def type_zipcode(c: Column) -> Column:
    """Keep digits; 1 to 5 digits are zero-padded to 5; anything else is NULL."""
    digits = F.regexp_replace(c, r"\D", "")
    return (F.when(is_blank(c), F.lit(None).cast("string"))
            .when(digits.rlike(r"^\d{1,5}$"), F.lpad(digits, 5, "0")))


def type_boolean(c: Column) -> Column:
    low = F.lower(c)
    return (F.when(is_blank(c), F.lit(None).cast("boolean"))
            .when(low.isin(LOAD_TRUTHY), F.lit(True))
            .when(low.isin(LOAD_FALSY), F.lit(False)))


def type_year(c: Column) -> Column:
    """Digits only, accepted inside the plausible range (so ``2004.0`` is NULL)."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    n = F.when(digits.rlike(r"^\d+$"), digits.try_cast(T.DecimalType(38, 0)))
    return (F.when(is_blank(c), F.lit(None).cast("short"))
            .when(n.between(*YEAR_RANGE), n.cast("short")))


def type_nonnegative_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Numeric text that is not negative, stored with the column's precision."""
    return fits(read_number(numeric_text(c)), dtype)


def nonnegative_decimal_overflow(c: Column, dtype: T.DecimalType) -> Column:
    """True where a valid non-negative number does not fit the stored type."""
    n = read_amount(numeric_text(c))
    return F.coalesce((n >= 0) & fits(n, dtype).isNull(), F.lit(False))


def type_nonnegative_count(c: Column) -> Column:
    """Numeric text rounded half away from zero, kept when not negative."""
    return fits(read_whole_number(numeric_text(c)), T.ShortType())


def nonnegative_count_overflow(c: Column) -> Column:
    n = read_whole_number(numeric_text(c))
    return F.coalesce((n >= 0) & fits(n, T.ShortType()).isNull(), F.lit(False))


def type_bounded_floor(c: Column, lo: int = FLOOR_RANGE[0], hi: int = FLOOR_RANGE[1]) -> Column:
    return in_floor_range(read_whole_number(numeric_text(c)), lo, hi)


def type_timestamp(c: Column) -> Column:
    """Empty text is NULL; anything else must be a valid timestamp."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("timestamp")).otherwise(
        c.try_cast("timestamp"))


def timestamp_malformed(c: Column) -> Column:
    return c.isNotNull() & (c != "") & c.try_cast("timestamp").isNull()


def effective_time(change: Column, start: Column, load_ts: Column) -> Column:
    """When a change takes effect: its change time, else its start time, else the load time."""
    return F.coalesce(type_timestamp(change), type_timestamp(start), load_ts)


def type_text_key(c: Column) -> Column:
    """Keys, codes and bodies: spaces trimmed, blank is NULL."""
    return blank_to_null(c)
