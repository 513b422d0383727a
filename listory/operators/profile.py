"""Profiling reports of a raw change feed.

Reports describe the feed as received: header names trimmed and missing-value
tokens read as NULL, all values as text.  Numeric reports parse the measures
(without rounding, so fractional counts stay visible) and tell values that
cannot be read from missing ones.

Wide per-column statistics are fused into single aggregates, and
value-frequency reports share one ``(column, value, count)`` table built by
exploding every row into one record per column and aggregating them with
map-side combining.  Distinct-value counts compare digests, so no huge string
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.functions import cleaning_rules as R
from listory.functions.text import strip_all_ws
from listory.operators.clean import clean_column_names, null_missing_tokens
from listory.operators.quantiles import histogram_quantiles, value_histogram
from listory.operators.types import value_types
from listory.policy import DEFAULT_RULES, FeedRules

PREVIEW_ROWS = 25
CATEGORICAL_MAX_DISTINCT = 1000
TOP_VALUES = 10
CITY_ZIP_FANOUT = 50
YEAR_BOUNDS = (1800, 2100)

# Rules by column; each names what it counts.
NEGATIVE, FRACTIONAL, YEAR = "negative", "not a whole number", "year out of range"
NO_PRICE, NO_AREA = "missing, zero or negative", "zero or negative"
COLUMN_RULES = {
    "price": (NEGATIVE, NO_PRICE),
    "area": (NEGATIVE, NO_AREA),
    "site_area": (NEGATIVE, NO_AREA),
    "terrace_area": (NEGATIVE, NO_AREA),
    "floor": (NEGATIVE,),
    "room_count": (NEGATIVE, FRACTIONAL),
    "balcony_count": (NEGATIVE, FRACTIONAL),
    "terrace_count": (NEGATIVE, FRACTIONAL),
    "build_year": (NEGATIVE, YEAR),
}
ISSUE_SCHEMA = "field string, rule string, count long"


def profile_view(raw: DataFrame) -> DataFrame:
    """The feed as profiled: values as received, NULL for missing tokens, trimmed names."""
    return clean_column_names(null_missing_tokens(raw))


def measure_view(view: DataFrame, policy: FeedRules = DEFAULT_RULES) -> DataFrame:
    """The profile view with its measures parsed; ``received_<name>`` keeps their text."""
    texts = set(_strings(view))
    rules = dict.fromkeys(policy.of_kind(view, "decimal") + policy.of_kind(view, "integer"), R.clean_decimal)
    rules |= dict.fromkeys(policy.of_kind(view, "area"), R.clean_area)
    parsed = {c: rule(F.col(c)) for c, rule in rules.items() if c in texts}
    return view.withColumns({f"received_{c}": F.col(c) for c in parsed} | parsed) if parsed else view


def _received(view: DataFrame, c: str) -> Column:
    return F.col(f"received_{c}" if f"received_{c}" in view.columns else c)


def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _strings(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _as_string(c: Column) -> Column:
    return c.cast("string")


# ---------------------------------------------------------------------------------------
# shape, schema, missingness, duplicates
# ---------------------------------------------------------------------------------------


def profile_preview(view: DataFrame, key: str = "listing_id") -> DataFrame:
    """The first 25 rows by key and change date, with the table's row and column count.

    The row count is a scalar subquery of the same plan (no separate action)."""
    n_rows = view.agg(F.count(F.lit(1))).scalar()
    lead = [c for c in (key, "change_date", "start_date") if c in view.columns]
    order = [F.col(f"`{c}`").asc_nulls_first() for c in
             lead + [c for c in view.columns if c not in lead]]
    head = view.orderBy(*order).limit(PREVIEW_ROWS)
    return head.select(n_rows.cast("long").alias("total_rows"),
                       F.lit(len(view.columns)).alias("total_columns"), "*")


def value_counts(df: DataFrame, columns: list[str], value_fn=None) -> DataFrame:
    """``(pos, value, n)``: how often each value occurs in each column.

    ``pos`` is the column's position in ``columns``.  Rows are exploded into one
    record per column and aggregated with map-side combining."""
    if value_fn is None:
        value_fn = _as_string
    records = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), value_fn(F.col(f"`{c}`")).alias("value"))
        for i, c in enumerate(columns)])).alias("kv")
    return (df.select(records).select("kv.pos", "kv.value")
            .groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n")))


def _digest(c: Column) -> Column:
    return F.md5(c.cast("string"))


def _column_names(columns: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("pos") + 1)


def profile_schema(view: DataFrame) -> DataFrame:
    """Per column: type, distinct non-NULL values, NULLs and NULL % (2 places).

    The type is the narrowest one that all values fit, see ``value_types``.
    Most-missing first; ties keep column order."""
    cols = view.columns
    counts = value_counts(view, cols, _digest)
    per_col = counts.groupBy("pos").agg(
        F.count("value").alias("nunique_non_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.sum("n").alias("rows"))
    found = value_types(view)
    types = F.element_at(F.array(*[F.lit(found[c]) for c in cols]), F.col("pos") + 1)
    return (per_col.select(
        F.col("pos"), _column_names(cols).alias("column"), types.alias("dtype"),
        F.col("nunique_non_null").cast("long").alias("nunique_non_null"),
        F.col("null_count").cast("long").alias("null_count"),
        F.bround(F.col("null_count") * 100.0 / F.col("rows"), 2).alias("null_pct"))
        .orderBy(F.col("null_pct").desc(), "pos").drop("pos"))


def profile_missingness(view: DataFrame) -> DataFrame:
    """NULL count and % per column (one aggregate), most-missing first."""
    cols = view.columns
    row = view.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.sum(F.when(F.col(f"`{c}`").isNull(), 1).otherwise(0)).alias(f"m{i}")
                     for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"),
                                           F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("missing_count"))
                                  for i, c in enumerate(cols)])).alias("s")
    return (row.select("_rows", stacked)
            .select("s.pos", "s.column", F.col("s.missing_count").cast("long").alias("missing_count"),
                    F.bround(F.col("s.missing_count") * 100.0 / F.col("_rows"), 2).alias("missing_pct"))
            .orderBy(F.col("missing_count").desc(), "pos").drop("pos"))


def profile_duplicates(view: DataFrame, key: str = "listing_id") -> DataFrame:
    """Surplus rows (rows minus distinct) by whole row and by key; NULL is a group."""
    full = (view.groupBy(*[F.col(f"`{c}`") for c in view.columns]).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("full_row_duplicates")))
    if key in view.columns:
        by_key = (view.groupBy(key).count()
                  .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long")
                       .alias("listing_id_duplicates")))
    else:
        by_key = view.sparkSession.range(1).select(F.lit(None).cast("long").alias("listing_id_duplicates"))
    # Both sides are single-row aggregates; a tagged union keeps it one aggregate.
    u = (full.select("full_row_duplicates", F.lit(None).cast("long").alias("listing_id_duplicates"))
         .unionByName(by_key.select(F.lit(None).cast("long").alias("full_row_duplicates"),
                                    "listing_id_duplicates")))
    return u.agg(F.max("full_row_duplicates").alias("full_row_duplicates"),
                 F.max("listing_id_duplicates").alias("listing_id_duplicates"))


def profile_duplicate_rows(view: DataFrame, key: str = "listing_id") -> DataFrame:
    """Every row whose key occurs more than once, sorted by key.

    Repeated keys are found with an aggregate and matched back with a
    semi-join (split by adaptive skew handling); the sort includes every
    column so a hot key is range-partitioned across tasks."""
    repeated = view.groupBy(key).count().where(F.col("count") > 1).select(key)
    rows = view.join(repeated, view[key].eqNullSafe(repeated[key]), "left_semi")
    order = [F.col(f"`{c}`").asc_nulls_first() for c in [key] + [c for c in view.columns if c != key]]
    return rows.orderBy(*order)


# ---------------------------------------------------------------------------------------
# categorical values
# ---------------------------------------------------------------------------------------


def _top_values(counts: DataFrame, columns: list[str]) -> DataFrame:
    """``pos, top`` with the 10 most frequent values as ``v:n; v:n`` (ties by value)."""
    rank = F.row_number().over(Window.partitionBy("pos").orderBy(F.col("n").desc(), F.col("value")))
    top = counts.withColumn("r", rank).where(F.col("r") <= TOP_VALUES)
    return top.groupBy("pos").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "value", "n"))),
                                 lambda x: F.concat(x["value"], F.lit(":"), x["n"].cast("string"))),
                     "; ").alias("top"))


def _trimmed_text(c: Column) -> Column:
    return F.coalesce(strip_all_ws(c.cast("string")), F.lit("nan"))


def profile_categoricals(view: DataFrame, max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> DataFrame:
    """Text columns with at most ``max_distinct`` distinct values: their 10 most frequent
    trimmed values (NULL shown as ``nan``); fewest-distinct columns first.

    Columns that hold only numbers, or only true and false, are no text columns."""
    strings = [c for c, kind in value_types(view).items() if kind == "string"]
    distinct = (value_counts(view, strings, _digest).where(F.col("value").isNotNull())
                .groupBy("pos").count().collect())
    nunique = {strings[r["pos"]]: r["count"] for r in distinct}
    chosen = [c for c in strings if nunique.get(c, 0) <= max_distinct]
    if not chosen:
        return view.sparkSession.createDataFrame(
            [], "column string, nunique long, top10_values string")
    counts = value_counts(view, chosen, _trimmed_text)
    top = _top_values(counts, chosen)
    nu = F.element_at(F.array(*[F.lit(nunique.get(c, 0)) for c in chosen]), F.col("pos") + 1)
    return (top.select("pos", _column_names(chosen).alias("column"),
                       nu.cast("long").alias("nunique"), F.col("top").alias("top10_values"))
            .orderBy("nunique", "pos").drop("pos"))


def profile_boolean_encodings(view: DataFrame, policy: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Flag columns: how many spellings (trimmed, lower-cased, NULL as ``nan``)
    and the 10 most frequent."""
    flags = policy.of_kind(view, "flag")
    if not flags:
        return view.sparkSession.createDataFrame(
            [], "column string, distinct_count long, top_values string")
    counts = value_counts(view, flags, lambda c: F.lower(_trimmed_text(c)))
    per = counts.groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_count"))
    top = _top_values(counts, flags)
    return (per.join(top, "pos")
            .select("pos", _column_names(flags).alias("column"),
                    F.col("distinct_count").cast("long").alias("distinct_count"),
                    F.col("top").alias("top_values"))
            .orderBy("pos").drop("pos"))


# ---------------------------------------------------------------------------------------
# dates
# ---------------------------------------------------------------------------------------


def profile_dates(view: DataFrame, policy: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Date columns: NULLs after a lenient parse, earliest and latest value."""
    cols = policy.of_kind(view, "date")
    if not cols:
        return view.sparkSession.createDataFrame(
            [], "column string, nulls_after_parse long, min timestamp, max timestamp")
    parsed = {c: R.clean_timestamp(F.col(c), policy.date_formats) for c in cols}
    row = view.agg(*[a for i, c in enumerate(cols) for a in (
        F.sum(F.when(parsed[c].isNull(), 1).otherwise(0)).alias(f"n{i}"),
        F.min(parsed[c]).alias(f"lo{i}"), F.max(parsed[c]).alias(f"hi{i}"))])
    stacked = F.explode(F.array(*[F.struct(
        F.lit(i).alias("pos"), F.lit(c).alias("column"),
        F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("nulls_after_parse"),
        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)]))
    return row.select(stacked.alias("s")).select("s.*").orderBy("pos").drop("pos")


def profile_date_order(view: DataFrame, policy: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose parsed start date is after their parsed change date."""
    s = R.clean_timestamp(F.col("start_date"), policy.date_formats)
    c = R.clean_timestamp(F.col("change_date"), policy.date_formats)
    return view.select(s.alias("start_date"), c.alias("change_date")).where(
        F.col("start_date") > F.col("change_date"))


# ---------------------------------------------------------------------------------------
# numeric summaries
# ---------------------------------------------------------------------------------------


QUARTILES = [0.25, 0.5, 0.75]


def _dlit(v) -> Column:
    return F.lit(v).cast("double")


def _measure_histogram(view: DataFrame) -> tuple[list[str], DataFrame]:
    """The numeric columns of the feed and the histogram of their values."""
    view = measure_view(view)
    cols = _numeric(view)
    return cols, value_histogram(view, cols, lambda c: _received(view, c).isNotNull())


def _rows_of(pos: int, rule: Column) -> Column:
    """Rows of a histogram's column that meet a rule."""
    return F.sum(F.when((F.col("pos") == pos) & rule, F.col("n")))


def profile_numeric(view: DataFrame) -> DataFrame:
    """Per numeric column: NULLs, unreadable values, zeros, negatives, min, quartiles (interpolated), max.

    All figures come from one histogram of the values, so the feed is parsed
    once and no column is gathered in one task."""
    cols, counts = _measure_histogram(view)
    quart = histogram_quantiles(counts, cols, QUARTILES)
    v, received = F.col("v"), F.col("received")
    row = counts.agg(*[a for i in range(len(cols)) for a in (
        _rows_of(i, ~received).alias(f"nul{i}"), _rows_of(i, received & v.isNull()).alias(f"bad{i}"),
        _rows_of(i, v == 0).alias(f"z{i}"), _rows_of(i, v < 0).alias(f"neg{i}"),
        F.min(F.when(F.col("pos") == i, v)).alias(f"lo{i}"), F.max(F.when(F.col("pos") == i, v)).alias(f"hi{i}"))])
    stacked = F.explode(F.array(*[F.struct(
        F.lit(i).alias("pos"), F.lit(c).alias("column"),
        F.coalesce(F.col(f"nul{i}"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col(f"bad{i}"), F.lit(0)).cast("long").alias("unreadable"),
        F.coalesce(F.col(f"z{i}"), F.lit(0)).cast("long").alias("zeros"),
        F.coalesce(F.col(f"neg{i}"), F.lit(0)).cast("long").alias("negatives"),
        F.col(f"lo{i}").alias("min"), _dlit(quart[c][0]).alias("q1"), _dlit(quart[c][1]).alias("median"),
        _dlit(quart[c][2]).alias("q3"), F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)]))
    return row.select(stacked.alias("s")).select("s.*").orderBy("pos").drop("pos")


def profile_iqr_outliers(view: DataFrame) -> DataFrame:
    """Values strictly outside ``[q1 - 1.5 IQR, q3 + 1.5 IQR]`` per numeric column.

    0 when the IQR is 0 or the column is empty; most outliers first.  The
    fences come from exact quartiles and are applied to the same histogram."""
    cols, counts = _measure_histogram(view)
    quart = histogram_quantiles(counts, cols, QUARTILES)
    aggs = []
    for i, c in enumerate(cols):
        q = quart[c]
        if q is None or q[0] is None or (q[2] - q[0]) == 0:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
            continue
        iqr = q[2] - q[0]
        lo, hi = q[0] - 1.5 * iqr, q[2] + 1.5 * iqr
        outside = (F.col("v") < lo) | (F.col("v") > hi)
        aggs.append(F.coalesce(_rows_of(i, outside), F.lit(0)).cast("long").alias(f"o{i}"))
    row = counts.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"),
                                           F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("outlier_count"))
                                  for i, c in enumerate(cols)]))
    return (row.select(stacked.alias("s")).select("s.*")
            .orderBy(F.col("outlier_count").desc(), "pos").drop("pos"))


# ---------------------------------------------------------------------------------------
# rule issues
# ---------------------------------------------------------------------------------------


def _breaks(view: DataFrame, c: str, rule: str) -> Column:
    value = F.col(c)
    return {NEGATIVE: value < 0, FRACTIONAL: value % 1 != 0, YEAR: ~value.between(*YEAR_BOUNDS),
            NO_AREA: value <= 0, NO_PRICE: _received(view, c).isNull() | (value <= 0)}[rule]


def rule_issues(view: DataFrame, *rules: str) -> DataFrame:
    """How many values break the given rules (all, if none is given); only counts above 0."""
    view = measure_view(view)
    checks = [(c, rule) for c, own in COLUMN_RULES.items() if c in view.columns for rule in own if not rules or rule in rules]
    if not checks:
        return view.sparkSession.createDataFrame([], ISSUE_SCHEMA)
    counted = view.agg(F.array(*[F.struct(F.lit(c).alias("field"), F.lit(rule).alias("rule"),
                                          F.count_if(_breaks(view, c, rule)).alias("count")) for c, rule in checks]).alias("checks"))
    return counted.select(F.inline("checks")).filter("count > 0")


def rule_negative_values(view: DataFrame) -> DataFrame:
    return rule_issues(view, NEGATIVE)


def rule_fractional_counts(view: DataFrame) -> DataFrame:
    """Counts that are not whole numbers (NULLs are not counted)."""
    return rule_issues(view, FRACTIONAL)


def rule_suspicious_years(view: DataFrame) -> DataFrame:
    return rule_issues(view, YEAR)


def rule_missing_price(view: DataFrame) -> DataFrame:
    """Prices missing from the feed, zero or negative; unreadable ones are not missing."""
    return rule_issues(view, NO_PRICE)


def rule_nonpositive_area(view: DataFrame) -> DataFrame:
    return rule_issues(view, NO_AREA)


def profile_city_zip_cardinality(view: DataFrame) -> DataFrame:
    """Distinct non-NULL zip codes per city (NULL city included), most first.

    The distinct count is planned as a two-level aggregate on (city, zip), so
    a city holding a large share of the rows is reduced on the map side."""
    return (view.groupBy("city").agg(F.count_distinct("zipcode").alias("zipcode_cardinality_by_city"))
            .orderBy(F.col("zipcode_cardinality_by_city").desc(), F.col("city").asc_nulls_first()))


def rule_city_zip_fanout(view: DataFrame, threshold: int = CITY_ZIP_FANOUT) -> DataFrame:
    """One issue row when some cities have more than ``threshold`` zip codes."""
    card = profile_city_zip_cardinality(view)
    n = card.agg(F.sum(F.when(F.col("zipcode_cardinality_by_city") > threshold, 1).otherwise(0)).alias("n"))
    return n.where(F.col("n") > 0).select(F.lit("city").alias("field"), F.lit(f"more than {threshold} zip codes").alias("rule"),
                                          F.col("n").alias("count"))


def profile_issue_report(view: DataFrame) -> DataFrame:
    """All rule issues with a count above 0."""
    return rule_issues(view).unionByName(rule_city_zip_fanout(view))
