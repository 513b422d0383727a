"""Staging: hand a batch to the loader as text, then type it once.

The loader reads text (as from a bulk CSV copy) and applies its own strict
rules (:mod:`listory.functions.loading_rules`).  ``stage_cleaned`` renders a
cleaned, typed feed back to that text form; numbers go through a decimal so
large values are written in plain digits rather than scientific notation.

``type_batch`` evaluates every loading rule in one projection, together with
the flags that make a load abort; ``validate_batch`` checks all of them in a
single aggregate before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.functions import loading_rules as L
from listory.schemas import FLAGS, LOAD_COLUMNS, TRACKED_TYPES
from listory.sources.contract import apply_contract


class LoadError(RuntimeError):
    """The batch cannot be loaded; nothing was written."""


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, T.StringType):
        return c
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(field.name)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        # Numbers too large for a decimal stay too large for every column, so the load rejects them.
        return F.when(c.isNotNull(), F.coalesce(c.try_cast(T.DecimalType(38, 9)).cast("string"),
                                                F.when(c > 0, "9" * 30).otherwise("-" + "9" * 30))).alias(field.name)
    return c.cast("string").alias(field.name)


def stage_cleaned(cleaned: DataFrame) -> DataFrame:
    """The cleaned feed as the all-text staging table the loader reads."""
    return cleaned.select([_as_text(f) for f in cleaned.schema.fields])


def type_batch(staged: DataFrame, load_ts: Column) -> DataFrame:
    """Apply the loading rules to a staged batch (one row per input row)."""
    s = apply_contract(staged, LOAD_COLUMNS)
    col = F.col
    typed = {
        "ext_id": L.type_text_key(col("listing_id")),
        "tx_code": L.type_text_key(col("transaction_type")),
        "type_code": L.type_text_key(col("item_type")),
        "subtype_code": L.type_text_key(col("item_subtype")),
        "city_name": L.type_text_key(col("city")),
        "zip": L.type_zipcode(col("zipcode")),
        "build_year": L.type_year(col("build_year")),
    }
    for flag in FLAGS:
        typed[flag] = L.type_boolean(col(flag))
    typed["source_change_ts"] = L.type_timestamp(col("change_date"))
    typed["valid_from"] = L.effective_time(col("change_date"), col("start_date"), load_ts)
    # Numbers are read in projections of their own, so each is read once for its value and its check.
    amounts = [name for name, dtype in TRACKED_TYPES.items() if isinstance(dtype, T.DecimalType)]
    numbers = s.withColumns({name: L.numeric_text(col(name)) for name in TRACKED_TYPES}).withColumns({
        name: (L.read_amount if name in amounts else L.read_whole_number)(col(name)) for name in TRACKED_TYPES})
    overflow = F.lit(False)
    for name, dtype in TRACKED_TYPES.items():
        typed[name] = L.in_floor_range(col(name)) if name == "floor" else L.fits(col(name), dtype)
        if name != "floor":
            overflow = overflow | ((col(name) >= 0) & typed[name].isNull())
    typed["body"] = L.type_text_key(col("description_fr"))
    typed["_bad_ts"] = L.timestamp_malformed(col("change_date")) | L.timestamp_malformed(col("start_date"))
    typed["_overflow"] = F.coalesce(overflow, F.lit(False))
    return numbers.select([v.alias(k) for k, v in typed.items()])


def validate_batch(typed: DataFrame) -> dict:
    """Raise :class:`LoadError` if the batch would break the load; else return counts.

    Checks, in one aggregate: blank keys, keys repeated in the batch,
    timestamps that cannot be read, and numbers too large for their column."""
    row = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("ext_id").isNull(), 1).otherwise(0)).alias("blank_keys"),
        F.count_distinct("ext_id").alias("distinct_keys"),
        F.sum(F.when(F.col("_bad_ts"), 1).otherwise(0)).alias("bad_timestamps"),
        F.sum(F.when(F.col("_overflow"), 1).otherwise(0)).alias("overflows"),
    ).collect()[0].asDict()
    rows = row["rows"]
    nonblank = rows - (row["blank_keys"] or 0)
    problems = []
    if row["blank_keys"]:
        problems.append(f"{row['blank_keys']} rows without an advert id")
    if nonblank != row["distinct_keys"]:
        problems.append(f"{nonblank - row['distinct_keys']} repeated advert ids")
    if row["bad_timestamps"]:
        problems.append(f"{row['bad_timestamps']} rows with an unreadable timestamp")
    if row["overflows"]:
        problems.append(f"{row['overflows']} rows with a number too large for its column")
    if problems:
        raise LoadError("batch rejected: " + "; ".join(problems))
    return row
