"""Text helpers shared by the rule sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader treats as a missing value by default (the usual
# pandas/R conventions for "not available").
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def null_na_tokens(c: Column) -> Column:
    """Map the missing-value tokens to SQL NULL (exact match, no trimming)."""
    return F.when(c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


_NA_SQL_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def null_na_tokens_of(name: str) -> Column:
    """:func:`null_na_tokens` for a named column, built as one SQL expression
    (one call into the JVM instead of one per token)."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {quoted} IN ({_NA_SQL_LIST}) THEN CAST(NULL AS STRING) ELSE {quoted} END")


# Every Unicode whitespace character (tabs, newlines, no-break and other spaces),
# derived from the character database rather than listed by hand.
UNICODE_WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def strip_all_ws(c: Column) -> Column:
    """Trim every kind of Unicode whitespace from both ends (no regex involved)."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")
