"""Data-quality metrics, checks and constraint validation.

* daily metrics of the current snapshot and their upsert by date;
* run-time checks (not empty, zip coverage, terrace areas present,
  descriptions present, day-over-day volume drift) as rows
  ``(check, observed, threshold, status)`` plus one verdict;
* table constraints (row rules, keys, foreign keys, one open version per
  advert) as violation counts, so they can be checked on files that no
  database enforces.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.operators.quantiles import exact_quantiles
from listory.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TRACKED, UNIQUE_KEYS, WAREHOUSE_SCHEMAS

ZIP5 = r"^[0-9]{5}\z"
ZIP_COVERAGE_MIN = 0.95
VOLUME_DRIFT_MAX = 0.5

def _double(v) -> Column:
    return F.lit(v).cast("double") if not isinstance(v, Column) else v.cast("double")


# ---------------------------------------------------------------------------------------
# daily metrics
# ---------------------------------------------------------------------------------------


def daily_metrics(snapshot: DataFrame, location: DataFrame, zipcode: DataFrame,
                  listing_description: DataFrame, metric_date) -> DataFrame:
    """One row of metrics for ``metric_date`` (default: the day of the latest change).

    Counts and percentiles cover the current snapshot joined to its zip
    codes; ``desc_nonnull`` counts non-empty bodies over the whole
    description table.  Both sources feed one aggregate (a tagged union), so
    no cross join is needed; the percentiles are exact and computed without
    gathering the column in one task.  On an empty snapshot the count is 0 and the
    percentiles, coverage and terrace count are NULL."""
    snap = (snapshot.select("location_id", "price", "area", "terrace_area", "valid_from")
            .join(location.select("location_id", "zipcode_id"), "location_id")
            .join(zipcode.select("zipcode_id", "code"), "zipcode_id")
            .select(F.col("price").cast("double").alias("price"),
                    F.col("area").cast("double").alias("area"),
                    F.when(F.col("code").rlike(ZIP5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("zip5"),
                    F.col("terrace_area").isNotNull().alias("terrace"), "valid_from",
                    F.lit(True).alias("_snap"), F.lit(False).alias("_desc")))
    desc = listing_description.select(
        *[F.lit(None).cast(t).alias(n) for n, t in (("price", "double"), ("area", "double"),
                                                      ("zip5", "double"), ("terrace", "boolean"),
                                                      ("valid_from", "timestamp"))],
        F.lit(False).alias("_snap"),
        (F.col("body").isNotNull() & (F.col("body") != "")).alias("_desc"))
    pct = exact_quantiles(snap, ["price", "area"], [0.5, 0.95])
    u = snap.unionByName(desc)
    in_snap = F.col("_snap")
    if metric_date is None:
        date_col = F.to_date(F.col("_latest"))
    elif isinstance(metric_date, Column):
        date_col = metric_date
    else:
        date_col = F.lit(str(metric_date)).cast("date")
    return u.agg(
        F.max("valid_from").alias("_latest"),
        F.sum(F.when(in_snap, 1).otherwise(0)).cast("long").alias("total_current"),
        F.lit(pct["price"][0]).cast("double").alias("price_p50"),
        F.lit(pct["price"][1]).cast("double").alias("price_p95"),
        F.lit(pct["area"][0]).cast("double").alias("area_p50"),
        F.lit(pct["area"][1]).cast("double").alias("area_p95"),
        F.avg(F.when(in_snap, F.col("zip5"))).alias("zip5_coverage"),
        F.sum(F.when(in_snap, F.when(F.col("terrace"), 1).otherwise(0))).cast("long")
        .alias("terrace_area_nonnull"),
        F.sum(F.when(F.col("_desc"), 1).otherwise(0)).cast("long").alias("desc_nonnull"),
    ).select(date_col.alias("metric_date"), "total_current", "price_p50", "price_p95", "area_p50",
             "area_p95", "zip5_coverage", "terrace_area_nonnull", "desc_nonnull")


def upsert_metrics(dq_daily_metrics: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Insert the day's row or replace the stored one (the later run wins)."""
    kept = dq_daily_metrics.join(new_rows.select("metric_date"), "metric_date", "left_anti")
    return kept.unionByName(new_rows.select(dq_daily_metrics.columns))


# ---------------------------------------------------------------------------------------
# run-time checks
# ---------------------------------------------------------------------------------------


def _check(name: str, observed: Column, threshold, fail: Column, skip: Column | None = None) -> list[Column]:
    """The columns of one check's row."""
    status = F.when(fail, "fail").otherwise("pass")
    if skip is not None:
        status = F.when(skip, "skip").otherwise(status)
    return [F.lit(name).alias("check"), observed.cast("double").alias("observed"),
            _double(threshold).alias("threshold"), status.alias("status")]


def _check_row(df: DataFrame, *check) -> DataFrame:
    return df.select(*_check(*check))


def check_not_empty(snapshot: DataFrame) -> DataFrame:
    counted = snapshot.agg(F.count(F.lit(1)).alias("n"))
    return _check_row(counted, "not_empty", F.col("n"), 1, F.col("n") < 1)


def zip_coverage(snapshot: DataFrame, location: DataFrame, zipcode: DataFrame) -> DataFrame:
    return (snapshot.select("location_id").join(location.select("location_id", "zipcode_id"),
                                                "location_id")
            .join(zipcode.select("zipcode_id", "code"), "zipcode_id")
            .agg(F.avg(F.when(F.col("code").rlike(ZIP5), F.lit(1.0)).otherwise(F.lit(0.0)))
                 .alias("coverage")))


def check_zip_coverage(snapshot: DataFrame, location: DataFrame, zipcode: DataFrame) -> DataFrame:
    """Share of current adverts with a 5-digit zip code; skipped when there are none."""
    cov = zip_coverage(snapshot, location, zipcode)
    return _check_row(cov, "zip_coverage", F.col("coverage"), ZIP_COVERAGE_MIN,
                      F.col("coverage") < ZIP_COVERAGE_MIN, F.col("coverage").isNull())


def check_column_present(snapshot: DataFrame, column: str = "terrace_area") -> DataFrame:
    counted = snapshot.agg(F.count(F.col(column)).alias("n"))
    return _check_row(counted, f"{column}_present", F.col("n"), 1, F.col("n") == 0)


def check_description_present(snapshot: DataFrame, listing_description: DataFrame) -> DataFrame:
    """Current adverts having a non-empty description."""
    counted = (snapshot.select("id")
               .join(listing_description.where(F.col("body").isNotNull() & (F.col("body") != ""))
                     .select(F.col("listing_id").alias("id")), "id")
               .agg(F.count(F.lit(1)).alias("n")))
    return _check_row(counted, "description_present", F.col("n"), 1, F.col("n") == 0)


def volume_drift(dq_daily_metrics: DataFrame) -> DataFrame:
    """Day-over-day change of the current volume, one row per recorded day.

    ``yesterday`` is the row dated exactly one calendar day earlier (a gap is
    not bridged).  ``drift = |today - yesterday| / max(1, yesterday)``;
    ``skip`` when there is no yesterday, ``fail`` above 50%, else ``pass``."""
    today = dq_daily_metrics.select("metric_date", F.col("total_current").alias("today"))
    prev = dq_daily_metrics.select(F.date_add(F.col("metric_date"), 1).alias("metric_date"),
                                   F.col("total_current").alias("yesterday"))
    j = today.join(prev, "metric_date", "left")
    drift = (F.abs(F.col("today") - F.col("yesterday")).cast("double")
             / F.greatest(F.lit(1), F.col("yesterday")).cast("double"))
    drift = F.when(F.col("yesterday").isNotNull(), drift)
    status = (F.when(F.col("yesterday").isNull(), "skip")
              .when(F.col("drift") > VOLUME_DRIFT_MAX, "fail").otherwise("pass"))
    return (j.select("metric_date", F.col("today").cast("long").alias("today"),
                     F.col("yesterday").cast("long").alias("yesterday"), drift.alias("drift"))
            .withColumn("status", status))


def check_volume_drift(dq_daily_metrics: DataFrame, report_date) -> DataFrame:
    """The drift check for one day (default: the latest recorded day); skipped if
    that day or the day before is absent."""
    drift = volume_drift(dq_daily_metrics)
    if report_date is None:
        latest = dq_daily_metrics.agg(F.max("metric_date").alias("metric_date"))
        one = drift.join(latest, "metric_date", "left_semi")
    else:
        d = report_date if isinstance(report_date, Column) else F.lit(str(report_date)).cast("date")
        one = drift.where(F.col("metric_date") == d)
    # A global aggregate always yields one row, so an absent day reads as "skip".
    filled = one.agg(F.max("drift").alias("drift"),
                     F.coalesce(F.max("status"), F.lit("skip")).alias("status"))
    return filled.select(F.lit("volume_drift").alias("check"), F.col("drift").alias("observed"),
                         _double(VOLUME_DRIFT_MAX).alias("threshold"), "status")


def quality_report(snapshot: DataFrame, location: DataFrame, zipcode: DataFrame,
                   listing_description: DataFrame, dq_daily_metrics: DataFrame,
                   report_date) -> DataFrame:
    """All run-time checks plus an ``overall`` verdict row (fail if any check fails).

    The snapshot is joined to its zip codes and descriptions once, and one
    aggregate gives the figures of all its checks."""
    codes = location.join(zipcode, "zipcode_id").select("location_id", "code", F.lit(1.0).alias("placed"))
    described = (listing_description.where(F.col("body") != "").groupBy(F.col("listing_id").alias("id"))
                 .agg(F.count("*").alias("descriptions")))
    five_digits = F.when(F.col("code").rlike(ZIP5), 1.0).otherwise(0.0)
    figures = (snapshot.select("id", "location_id", "terrace_area").join(codes, "location_id", "left").join(described, "id", "left")
               .agg(F.count("*").alias("adverts"), F.avg(F.when(F.col("placed").isNotNull(), five_digits)).alias("coverage"),
                    F.count("terrace_area").alias("terraces"), F.coalesce(F.sum("descriptions"), F.lit(0)).alias("described")))
    checks = [_check("not_empty", F.col("adverts"), 1, F.col("adverts") < 1),
              _check("zip_coverage", F.col("coverage"), ZIP_COVERAGE_MIN, F.col("coverage") < ZIP_COVERAGE_MIN, F.col("coverage").isNull()),
              _check("terrace_area_present", F.col("terraces"), 1, F.col("terraces") == 0),
              _check("description_present", F.col("described"), 1, F.col("described") == 0)]
    rows = (figures.select(F.inline(F.array(*[F.struct(*check) for check in checks])))
            .unionByName(check_volume_drift(dq_daily_metrics, report_date)))
    fails = F.count_if(F.col("status") == "fail")
    overall = F.struct(*_check("overall", fails, 0, fails > 0))
    return (rows.agg(F.collect_list(F.struct("check", "observed", "threshold", "status")).alias("checks"), overall.alias("overall"))
            .select(F.inline(F.concat("checks", F.array("overall")))))


# ---------------------------------------------------------------------------------------
# constraints
# ---------------------------------------------------------------------------------------

#: Lowest and highest value of a column; None is no limit.
LIMITS = {"listing": {"build_year": (1800, 2100)},
          "listing_version": {"floor": (-5, 300)} | dict.fromkeys(
              [c for c in TRACKED if c != "floor"], (0, None))}


def row_rules() -> list[tuple[str, str, Column]]:
    """Row rules of the warehouse: ``(table, constraint name, condition that must hold)``.

    NULL passes every rule, as a CHECK constraint does."""
    rules = [("zipcode", "code", F.col("code").rlike(ZIP5))]
    for table, columns in LIMITS.items():
        for column, (low, high) in columns.items():
            above = F.col(column) >= low
            rules.append((table, column, above if high is None else above & (F.col(column) <= high)))
    return [(table, f"{table}_{column}_check", rule) for table, column, rule in rules]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each row rule; one aggregate per table."""
    parts = []
    by_table: dict[str, list] = {}
    for table, name, cond in row_rules():
        by_table.setdefault(table, []).append((name, cond))
    for table, rules in by_table.items():
        df = tables[table]
        row = df.agg(*[F.sum(F.when(~F.coalesce(cond, F.lit(True)), 1).otherwise(0)).alias(f"r{i}")
                       for i, (_, cond) in enumerate(rules)])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("constraint_name"),
                                               F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long")
                                               .alias("violations"))
                                      for i, (name, _) in enumerate(rules)])).alias("v")
        parts.append(row.select(stacked).select(F.lit(table).alias("table_name"),
                                                "v.constraint_name", F.lit("check").alias("kind"),
                                                "v.violations"))
    return _union(parts)


def offending_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` that break any of its row rules."""
    cond = F.lit(False)
    for t, _, rule in row_rules():
        if t == table:
            cond = cond | ~F.coalesce(rule, F.lit(True))
    return df.where(cond)


def _key_violations(df: DataFrame, table: str, primary: list[str], unique: list[list[str]], required: list[str]) -> DataFrame:
    """Surplus rows of each key and NULLs of each required column, from one scan of the table.

    NULLs are values of a primary key; unique keys ignore rows that hold one."""
    keys = ([primary] if primary else []) + unique
    columns = list(dict.fromkeys(c for key in keys for c in key))
    # grouping_id has a bit for each column, the first one highest, which is set where the column is not grouped by
    sets = [sum(1 << i for i, c in enumerate(reversed(columns)) if c not in key) for key in keys]
    groups = df.groupingSets([[F.col(c) for c in key] for key in keys], *columns).agg(
        F.grouping_id().alias("_set"), F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_no_{c}") for c in required])
    found = []
    for key, own in zip(keys, sets, strict=True):
        counts = F.col("_set") == own
        if key is not primary:
            counts = reduce(and_, [F.col(c).isNotNull() for c in key], counts)
        name, kind = ("pkey", "primary_key") if key is primary else (f"{'_'.join(key)}_key", "unique")
        found.append((name, kind, F.sum(F.when(counts, F.col("_rows") - 1))))
    found += [(f"{c}_not_null", "not_null", F.sum(F.when(F.col("_set") == sets[0], F.col(f"_no_{c}")))) for c in required]
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(f"{table}_{name}").alias("constraint_name"), F.lit(kind).alias("kind"),
                              F.coalesce(count, F.lit(0)).cast("long").alias("violations")) for name, kind, count in found])
    return groups.agg(rows.alias("found")).select(F.inline("found"))


def key_constraints(tables: dict[str, DataFrame], snapshot: DataFrame | None = None) -> DataFrame:
    """Primary keys unique and present, unique keys unique, required columns present.

    In the current ``snapshot``, if given, each advert may stand once.  Each
    table is scanned once, whatever the number of its keys."""
    parts = [_key_violations(tables[table], table, primary, UNIQUE_KEYS.get(table, []),
                             [f.name for f in WAREHOUSE_SCHEMAS[table].fields if not f.nullable])
             for table, primary in PRIMARY_KEYS.items()]
    if snapshot is not None:
        parts.append(_key_violations(snapshot, "current_snapshot", [], [["id"]], []))
    return _union(parts)


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose (non-NULL) reference has no parent row."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        refs = tables[child].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
        orphans = refs.join(tables[parent].select(F.col(pcol).alias("_k")), "_k", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("orphans"))
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphans"))
    return _union(parts)


def multiple_open_versions(listing_version: DataFrame) -> DataFrame:
    """Adverts with more than one open version (at most one is allowed)."""
    return (listing_version.where(F.col("valid_to").isNull())
            .groupBy("listing_id").agg(F.count(F.lit(1)).alias("open_versions"))
            .where(F.col("open_versions") > 1))
