"""Runnable jobs: one function ``(spark, root) -> DataFrame`` per operation.

``root`` is a folder holding the landing table ``listing_feed`` and the
warehouse tables, one Parquet directory each.  Every job reads the whole
tables under ``root``; jobs that change the warehouse return the new state of
the table they change without touching ``root``.

The jobs pin the two clock-dependent inputs so results are reproducible: the
load time (``LOAD_TS``) and, for metrics, the day of the latest change.
Search jobs use fixed example requests (documented on each job).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.functions import loading_rules as L
from listory.operators import clean as C
from listory.operators import dimensions as D
from listory.operators import history as H
from listory.operators import adverts as M
from listory.operators import profile as P
from listory.operators import quality as Q
from listory.operators import search as S
from listory.operators import snapshot as W
from listory.operators.staging import stage_cleaned, type_batch, validate_batch
from listory.plans.cleaning import clean_feed, typed_feed
from listory.plans.loading import clean_and_load
from listory.plans.store import WarehouseStore
from listory.policy import DEFAULT_RULES
from listory.schemas import LOAD_COLUMNS, TRACKED_TYPES
from listory.session import apply_session_conf, checkpoint_dir, scratch_path
from listory.sources import csv as CSV
from listory.sources.contract import apply_contract
from listory.sources.warehouse import read_feed, read_warehouse, stored_snapshot, write_warehouse

# When the simulated load runs (rows without change or start date take effect then).
LOAD_TS = "2026-04-01 00:00:00"

# The example request of the search jobs: houses for sale between 200,000 and
# 500,000, largest first, first page of ten.
EXAMPLE_SEARCH = S.SearchQuery(transaction_type="SELL", item_type="HOUSE", min_price=200000,
                               max_price=500000, page=1, page_size=10, sort_by="area",
                               sort_dir="desc")

# An advert looked up by the detail job (the feed's busiest advert).
DETAIL_ID = "100000000"


# ---------------------------------------------------------------------------------------
# shared inputs
# ---------------------------------------------------------------------------------------


def _feed(spark: SparkSession, root: str) -> DataFrame:
    """The landing table, read with the session pinned to the warehouse settings."""
    apply_session_conf(spark)
    return read_feed(spark, root)


def _wh(spark: SparkSession, root: str):
    """The warehouse tables, read with the session pinned to the warehouse settings."""
    apply_session_conf(spark)
    return read_warehouse(spark, root)


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed as a CSV reader would see it: missing tokens are NULL."""
    return C.clean_column_names(C.null_missing_tokens(_feed(spark, root)))


def _view(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_view(_feed(spark, root))


def _snapshot(wh) -> DataFrame:
    return W.current_snapshot(wh.listing, wh.listing_version, wh.item_subtype)


def _base(spark: SparkSession, root: str) -> DataFrame:
    """What searches read: the stored snapshot, or a fresh one where no load has stored it."""
    wh = _wh(spark, root)
    snapshot = stored_snapshot(spark, root)
    return S.search_base(_snapshot(wh) if snapshot is None else snapshot, wh.transaction_type, wh.item_type, wh.item_subtype,
                         wh.location, wh.city, wh.zipcode)


def _batch(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned feed, staged as text and typed by the loading rules (validated)."""
    cleaned = clean_feed(_feed(spark, root), DEFAULT_RULES.for_loading()).cleaned
    checkpoint_dir(spark)
    batch = type_batch(stage_cleaned(cleaned), F.lit(LOAD_TS).cast("timestamp")).checkpoint(eager=True)
    rows = int(validate_batch(batch)["rows"])
    return batch, rows


def _dimensions(spark: SparkSession, root: str):
    wh = _wh(spark, root)
    batch, rows = _batch(spark, root)
    tx, kind = D.upsert_lookup_codes(wh.transaction_type, wh.item_type, batch)
    subtype = D.upsert_subtypes(wh.item_subtype, kind, batch)
    city = D.upsert_cities(wh.city, batch)
    zipcode = D.upsert_zipcodes(wh.zipcode, batch)
    location = D.upsert_locations(wh.location, city, zipcode, batch)
    return wh, batch, rows, tx, kind, subtype, city, zipcode, location


def _resolved(spark: SparkSession, root: str):
    wh, batch, rows, tx, kind, subtype, city, zipcode, location = _dimensions(spark, root)
    return wh, batch, rows, M.resolve_keys(batch, tx, kind, subtype, city, zipcode, location)


def _master(spark: SparkSession, root: str):
    wh, batch, rows, resolved = _resolved(spark, root)
    listing = M.upsert_adverts(wh.listing, resolved, F.lit(LOAD_TS).cast("timestamp"))
    return wh, batch, listing.checkpoint(eager=True)


def _classified(spark: SparkSession, root: str):
    wh, batch, listing = _master(spark, root)
    incoming = H.incoming_facts(batch, listing)
    return wh, incoming, H.classify_incoming(incoming, wh.listing_version).checkpoint(eager=True)


# ---------------------------------------------------------------------------------------
# scans and sinks
# ---------------------------------------------------------------------------------------


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """The feed projected onto the 22 columns the loader requires, by canonical name."""
    return apply_contract(_feed(spark, root), LOAD_COLUMNS)


def csv_sink_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed, write it as headed CSV, and scan the written files back."""
    cleaned = clean_feed(_feed(spark, root)).cleaned
    path = scratch_path(spark, "cleaned-csv")
    CSV.write_csv(cleaned, path)
    return CSV.scan_csv_text(spark, path)


def report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write every profile report under its own name; list them with their row counts."""
    view = _view(spark, root)
    reports = {
        "schema_report": P.profile_schema(view),
        "missingness_report": P.profile_missingness(view),
        "duplicate_report": P.profile_duplicates(view),
        "categorical_summary": P.profile_categoricals(view),
        "boolean_like_check": P.profile_boolean_encodings(view),
        "date_validation": P.profile_dates(view),
        "date_order_violations": P.profile_date_order(view),
        "numeric_qc": P.profile_numeric(view),
        "iqr_outliers": P.profile_iqr_outliers(view),
        "city_zip_cardinality": P.profile_city_zip_cardinality(view),
        "cross_field_issues": P.profile_issue_report(view),
        "sample_head": P.profile_preview(view),
        "listing_id_duplicates": P.profile_duplicate_rows(view),
    }
    paths = CSV.write_reports(reports, scratch_path(spark, "reports"),
                              row_level={"date_order_violations", "listing_id_duplicates", "city_zip_cardinality"})
    parts = [CSV.scan_csv_text(spark, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("report"), "rows") for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Scan every warehouse table with its declared types, persist them under a new
    folder and scan them back: ``(table_name, rows, columns)``."""
    wh = _wh(spark, root)
    out = scratch_path(spark, "warehouse")
    write_warehouse(wh, out)
    back = read_warehouse(spark, out)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in back.tables().items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------------------------------
# profiling
# ---------------------------------------------------------------------------------------


def profile_preview(spark, root):
    return P.profile_preview(_view(spark, root))


def profile_schema(spark, root):
    return P.profile_schema(_view(spark, root))


def profile_missingness(spark, root):
    return P.profile_missingness(_view(spark, root))


def profile_duplicates(spark, root):
    return P.profile_duplicates(_view(spark, root))


def profile_duplicate_rows(spark, root):
    return P.profile_duplicate_rows(_view(spark, root))


def profile_categoricals(spark, root):
    return P.profile_categoricals(_view(spark, root))


def profile_boolean_encodings(spark, root):
    return P.profile_boolean_encodings(_view(spark, root))


def profile_dates(spark, root):
    return P.profile_dates(_view(spark, root))


def profile_date_order(spark, root):
    return P.profile_date_order(_view(spark, root))


def profile_numeric(spark, root):
    return P.profile_numeric(_view(spark, root))


def profile_iqr_outliers(spark, root):
    return P.profile_iqr_outliers(_view(spark, root))


def rule_negative_values(spark, root):
    return P.rule_negative_values(_view(spark, root))


def rule_fractional_counts(spark, root):
    return P.rule_fractional_counts(_view(spark, root))


def rule_suspicious_years(spark, root):
    return P.rule_suspicious_years(_view(spark, root))


def rule_missing_price(spark, root):
    return P.rule_missing_price(_view(spark, root))


def rule_nonpositive_area(spark, root):
    return P.rule_nonpositive_area(_view(spark, root))


def profile_city_zip_cardinality(spark, root):
    return P.profile_city_zip_cardinality(_view(spark, root))


def rule_city_zip_fanout(spark, root):
    return P.rule_city_zip_fanout(_view(spark, root))


def profile_issue_report(spark, root):
    return P.profile_issue_report(_view(spark, root))


# ---------------------------------------------------------------------------------------
# cleaning
# ---------------------------------------------------------------------------------------


def clean_column_names(spark, root):
    return C.clean_column_names(_feed(spark, root))


def clean_exact_duplicates(spark, root):
    return C.clean_exact_duplicates(_scanned(spark, root))


def clean_latest_per_key(spark, root):
    return C.clean_latest_per_key(C.clean_exact_duplicates(_scanned(spark, root)))


def clean_dates(spark, root):
    return C.clean_dates(_scanned(spark, root))


def clean_zipcodes(spark, root):
    return C.clean_zipcodes(_scanned(spark, root))


def clean_booleans(spark, root):
    return C.clean_booleans(_scanned(spark, root))


def clean_enums(spark, root):
    return C.clean_enums(_scanned(spark, root))


def clean_decimals(spark, root):
    return C.clean_decimals(_scanned(spark, root))


def clean_integers(spark, root):
    return C.clean_integers(_scanned(spark, root))


def clean_area_units(spark, root):
    return C.clean_area_units(_scanned(spark, root))


def clean_negatives(spark, root):
    return C.clean_negatives(C.parse_values(_scanned(spark, root)))


def clean_year_range(spark, root):
    return C.clean_year_range(C.parse_values(_scanned(spark, root)))


def _sane(spark, root):
    """The typed feed without impossible values; checkpointed, since statistics steps read it several times."""
    typed, _, _ = typed_feed(_feed(spark, root))
    checkpoint_dir(spark)
    return typed.withColumns(C.sanity_exprs(typed)).checkpoint()


def clean_sparse_columns(spark, root):
    return C.clean_sparse_columns(_sane(spark, root))


def _imputed(spark, root, step):
    sane = _sane(spark, root)
    stats = C.gather_statistics(sane)
    kept = C.clean_sparse_columns(sane, DEFAULT_RULES, stats)
    return step(kept, DEFAULT_RULES, stats)


def impute_integer_median(spark, root):
    return _imputed(spark, root, C.impute_integer_median)


def impute_median(spark, root):
    return _imputed(spark, root, C.impute_median)


def impute_boolean_mode(spark, root):
    return _imputed(spark, root, C.impute_boolean_mode)


def impute_string_mode(spark, root):
    return _imputed(spark, root, C.impute_string_mode)


def clean_final_types(spark, root):
    """The last cleaning step alone: the typed feed, nothing dropped or filled, with final types."""
    return C.clean_final_types(_sane(spark, root))


def clean_pipeline(spark, root):
    return clean_feed(_feed(spark, root)).cleaned


def clean_changelog(spark, root):
    return clean_feed(_feed(spark, root)).changelog(spark)


# ---------------------------------------------------------------------------------------
# load-time typing (applied to the feed text as received)
# ---------------------------------------------------------------------------------------

def _staged_raw(spark, root):
    return apply_contract(_feed(spark, root), LOAD_COLUMNS)


def type_zipcode(spark, root):
    return _staged_raw(spark, root).withColumn("zipcode", L.type_zipcode(F.col("zipcode")))


def type_boolean(spark, root):
    s = _staged_raw(spark, root)
    return s.withColumns({c: L.type_boolean(F.col(c)) for c in
                          ("is_new_construction", "has_passenger_lift", "has_cellar", "is_furnished")})


def type_year(spark, root):
    return _staged_raw(spark, root).withColumn("build_year", L.type_year(F.col("build_year")))


def type_nonnegative_decimal(spark, root):
    s = _staged_raw(spark, root)
    return s.withColumns({c: L.type_nonnegative_decimal(F.col(c), TRACKED_TYPES[c])
                          for c in ("price", "area", "site_area", "terrace_area")})


def type_nonnegative_count(spark, root):
    s = _staged_raw(spark, root)
    return s.withColumns({c: L.type_nonnegative_count(F.col(c))
                          for c in ("room_count", "balcony_count", "terrace_count")})


def type_bounded_floor(spark, root):
    return _staged_raw(spark, root).withColumn("floor", L.type_bounded_floor(F.col("floor")))


def type_effective_time(spark, root):
    """Change and start times read strictly, the effective time, and a flag on
    rows whose text is not a timestamp (such rows make a load abort)."""
    s = _staged_raw(spark, root)
    ts = F.lit(LOAD_TS).cast("timestamp")
    return s.select(
        "listing_id", "start_date", "change_date",
        L.type_timestamp(F.col("change_date")).alias("source_change_ts"),
        L.effective_time(F.col("change_date"), F.col("start_date"), ts).alias("valid_from"),
        (L.timestamp_malformed(F.col("change_date")) | L.timestamp_malformed(F.col("start_date")))
        .alias("timestamp_malformed"))


def type_text_keys(spark, root):
    s = _staged_raw(spark, root)
    return s.withColumns({c: L.type_text_key(F.col(c)) for c in
                          ("listing_id", "transaction_type", "item_type", "item_subtype", "city",
                           "description_fr")})


# ---------------------------------------------------------------------------------------
# warehouse load
# ---------------------------------------------------------------------------------------


def dim_lookup_upsert(spark, root):
    """New transaction-type and item-type tables, as ``(dimension, id, code, description)``."""
    wh, batch, rows, tx, kind, *_ = _dimensions(spark, root)
    return (tx.select(F.lit("transaction_type").alias("dimension"),
                      F.col("transaction_type_id").cast("long").alias("id"), "code", "description")
            .unionByName(kind.select(F.lit("item_type").alias("dimension"),
                                     F.col("item_type_id").cast("long").alias("id"), "code",
                                     "description")))


def dim_subtype_upsert(spark, root):
    return _dimensions(spark, root)[5]


def dim_city_upsert(spark, root):
    return _dimensions(spark, root)[6]


def dim_zipcode_upsert(spark, root):
    return _dimensions(spark, root)[7]


def dim_location_upsert(spark, root):
    return _dimensions(spark, root)[8]


def surrogate_keys(spark, root):
    """Adverts the load adds, with their new ids: ``(id, external_listing_id, created_at)``."""
    wh, batch, listing = _master(spark, root)
    return (listing.join(wh.listing.select("id"), "id", "left_anti")
            .select("id", "external_listing_id", "created_at"))


def advert_resolve_keys(spark, root):
    return _resolved(spark, root)[3]


def advert_upsert(spark, root):
    return _master(spark, root)[2]


def description_longest(spark, root):
    return M.longest_descriptions(_batch(spark, root)[0])


def description_upsert(spark, root):
    wh, batch, listing = _master(spark, root)
    return M.upsert_descriptions(wh.listing_description, listing, M.longest_descriptions(batch))


def scd2_incoming(spark, root):
    wh, batch, listing = _master(spark, root)
    return H.incoming_facts(batch, listing)


def scd2_delta(spark, root):
    return H.delta(_classified(spark, root)[2])


def scd2_close(spark, root):
    wh, incoming, classified = _classified(spark, root)
    return H.close_versions(wh.listing_version, H.delta(classified))


def scd2_insert(spark, root):
    wh, incoming, classified = _classified(spark, root)
    deltas = H.delta(classified)
    return H.insert_versions(H.close_versions(wh.listing_version, deltas), deltas, wh.listing_version)


def current_snapshot(spark, root):
    return _snapshot(_wh(spark, root))


def advert_with_type(spark, root):
    wh = _wh(spark, root)
    return W.advert_with_type(wh.listing, wh.item_subtype)


def load_diagnostics(spark, root):
    return _load(spark, root).diagnostics


def _load(spark, root):
    return clean_and_load(_wh(spark, root), _feed(spark, root), LOAD_TS)


def load_pipeline(spark, root):
    """Clean and load the feed; the new current snapshot."""
    return _load(spark, root).snapshot


def store_load(spark, root):
    """Put the warehouse into a store of versions, load the feed into it, and give
    the rows that each table of the new version holds and how many of its parts
    the load has written: ``(table_name, rows, parts, new_parts)``."""
    store = WarehouseStore(spark, scratch_path(spark, "store"))
    before = store.create(_wh(spark, root))
    store.clean_and_load(_feed(spark, root), LOAD_TS).release()
    after = store.manifest()
    old, new = before.all_parts(), after.all_parts()
    counts = [store.read(name, after).agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(parts)).alias("parts"),
        F.lit(len(parts - old.get(name, set()))).alias("new_parts")) for name, parts in new.items()]
    return reduce(DataFrame.unionByName, counts)


def cascade_delete(spark, root):
    """Remove withdrawn adverts (no open version) with their versions and
    descriptions: ``(table_name, rows_removed, rows_kept)``."""
    wh = _wh(spark, root)
    opened = wh.listing_version.where(F.col("valid_to").isNull()).select(F.col("listing_id").alias("id"))
    withdrawn = wh.listing.select("id").join(opened, "id", "left_anti")
    new = W.cascade_delete(wh.listing, wh.listing_version, wh.listing_description, withdrawn)
    parts = []
    for name, old, kept in (("listing", wh.listing, new[0]), ("listing_version", wh.listing_version, new[1]),
                            ("listing_description", wh.listing_description, new[2])):
        # one aggregate over both row sets: +1 per row before, +1 per row kept
        tagged = (old.select(F.lit(1).alias("before"), F.lit(0).alias("kept"))
                  .unionByName(kept.select(F.lit(0).alias("before"), F.lit(1).alias("kept"))))
        parts.append(tagged.agg(F.sum("before").alias("before"), F.sum("kept").alias("kept"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce(F.col("before") - F.col("kept"), F.lit(0)).cast("long")
                             .alias("rows_removed"),
                             F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("rows_kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# search (over the current snapshot of the warehouse under ``root``)
# ---------------------------------------------------------------------------------------


def search_base(spark, root):
    return _base(spark, root)


def search_ranges(spark, root):
    """Price 200,000-500,000, area at least 50, built 1950 or later."""
    q = S.SearchQuery(min_price=200000, max_price=500000, min_area=50, build_year_min=1950)
    return S.apply_ranges(_base(spark, root), q.validate())


def search_flags(spark, root):
    """With a lift, not furnished."""
    q = S.SearchQuery(has_passenger_lift=True, is_furnished=False)
    return S.apply_flags(_base(spark, root), q.validate())


def search_categories(spark, root):
    """Houses for sale (an empty city means no city filter)."""
    q = S.SearchQuery(transaction_type="SELL", item_type="HOUSE", city="")
    return S.apply_categories(_base(spark, root), q.validate())


def search_sorted(spark, root):
    """All current adverts, largest area first (unknown areas first)."""
    return S.sorted_results(_base(spark, root),
                            S.SearchQuery(sort_by="area", sort_dir="desc"))


def search_page(spark, root):
    """Third page of 25, cheapest first."""
    q = S.SearchQuery(page=3, page_size=25, sort_by="price", sort_dir="asc").validate()
    return S.page_of(_base(spark, root), q)


def search_next_page(spark, root):
    """The same page, reached from the last row of the page before it."""
    q = S.SearchQuery(page_size=25, sort_by="price", sort_dir="asc").validate()
    base, place = _base(spark, root), None
    for _ in range(2):
        place = S.Place.after(S.page_after(base, q, place).collect(), q, place)
    return S.page_after(base, q, place)


def search_total(spark, root):
    """Number of adverts matching the example request."""
    return S.total_count(S.apply_filters(_base(spark, root), EXAMPLE_SEARCH))


def advert_detail(spark, root):
    wh = _wh(spark, root)
    return S.advert_detail(_base(spark, root), wh.listing_description, DETAIL_ID)


def search_adverts(spark, root):
    """The example request: one page of rows, each carrying the total match count."""
    return S.search_with_total(_base(spark, root), EXAMPLE_SEARCH)


# ---------------------------------------------------------------------------------------
# data quality
# ---------------------------------------------------------------------------------------


def _metrics_row(wh):
    return Q.daily_metrics(_snapshot(wh), wh.location, wh.zipcode, wh.listing_description, None)


def dq_daily_metrics(spark, root):
    return _metrics_row(_wh(spark, root))


def dq_metrics_upsert(spark, root):
    wh = _wh(spark, root)
    today = F.coalesce("metric_date", F.to_date(F.lit(LOAD_TS)))      # an empty snapshot has no date of its own
    return Q.upsert_metrics(wh.dq_daily_metrics, _metrics_row(wh).withColumn("metric_date", today))


def dq_not_empty(spark, root):
    return Q.check_not_empty(_snapshot(_wh(spark, root)))


def dq_zip_coverage(spark, root):
    wh = _wh(spark, root)
    return Q.check_zip_coverage(_snapshot(wh), wh.location, wh.zipcode)


def dq_column_present(spark, root):
    return Q.check_column_present(_snapshot(_wh(spark, root)), "terrace_area")


def dq_description_present(spark, root):
    wh = _wh(spark, root)
    return Q.check_description_present(_snapshot(wh), wh.listing_description)


def dq_volume_drift(spark, root):
    return Q.volume_drift(_wh(spark, root).dq_daily_metrics)


def dq_report(spark, root):
    wh = _wh(spark, root)
    return Q.quality_report(_snapshot(wh), wh.location, wh.zipcode, wh.listing_description,
                            wh.dq_daily_metrics, None)


def dq_check_constraints(spark, root):
    return Q.check_constraints(_wh(spark, root).tables())


def dq_key_constraints(spark, root):
    wh = _wh(spark, root)
    return Q.key_constraints(wh.tables(), _snapshot(wh))


def dq_foreign_keys(spark, root):
    return Q.foreign_keys(_wh(spark, root).tables())


def dq_single_current(spark, root):
    return Q.multiple_open_versions(_wh(spark, root).listing_version)
