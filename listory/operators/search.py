"""Search over the current snapshot: filters, sort, paging and totals.

A search joins the snapshot to its six dimensions (all inner joins; the
dimensions are small, so the planner broadcasts them after checking their
size), applies the caller's filters, sorts, and returns one page plus the
total number of matches.  Filters on dimension codes are pushed below the
joins by the optimizer; the page is a ``TakeOrderedAndProject`` (top-k with
offset), so no full sort of the matches is materialised.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from listory.schemas import SEARCH_COLUMNS

SORTABLE = ("price", "area", "build_year", "valid_from")
DEFAULT_SORT = "valid_from"
PAGE_SIZE_DEFAULT = 20
PAGE_SIZE_MAX = 200
YEAR_BOUNDS = (1800, 2100)


@dataclass(frozen=True)
class SearchQuery:
    """Arguments of a search; ``None`` (or an empty code) means no filter."""
    transaction_type: str | None = None
    item_type: str | None = None
    item_subtype: str | None = None
    city: str | None = None
    zipcode: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    min_area: float | None = None
    max_area: float | None = None
    build_year_min: int | None = None
    build_year_max: int | None = None
    has_passenger_lift: bool | None = None
    is_furnished: bool | None = None
    is_new_construction: bool | None = None
    page: int = 1
    page_size: int = PAGE_SIZE_DEFAULT
    sort_by: str = DEFAULT_SORT
    sort_dir: str = "desc"

    def validate(self) -> "SearchQuery":
        """Reject out-of-range arguments, as a request validator would."""
        for name in ("min_price", "max_price", "min_area", "max_area"):
            v = getattr(self, name)
            if v is not None and v < 0:
                raise ValueError(f"{name} must be >= 0")
        for name in ("build_year_min", "build_year_max"):
            v = getattr(self, name)
            if v is not None and not YEAR_BOUNDS[0] <= v <= YEAR_BOUNDS[1]:
                raise ValueError(f"{name} must be within {YEAR_BOUNDS}")
        if self.page < 1:
            raise ValueError("page must be >= 1")
        if not 1 <= self.page_size <= PAGE_SIZE_MAX:
            raise ValueError(f"page_size must be within 1..{PAGE_SIZE_MAX}")
        if self.sort_dir.lower() not in ("asc", "desc"):
            raise ValueError("sort_dir must be asc or desc")
        return self


def search_base(snapshot: DataFrame, transaction_type: DataFrame, item_type: DataFrame,
                item_subtype: DataFrame, location: DataFrame, city: DataFrame,
                zipcode: DataFrame) -> DataFrame:
    """Current adverts with readable codes: 21 columns, no free text."""
    joined = (snapshot.drop("item_type_id")
              .join(item_subtype.select("item_subtype_id", "item_type_id",
                                        F.col("code").alias("item_subtype")), "item_subtype_id")
              .join(item_type.select("item_type_id", F.col("code").alias("item_type")), "item_type_id")
              .join(transaction_type.select("transaction_type_id",
                                            F.col("code").alias("transaction_type")),
                    "transaction_type_id")
              .join(location.select("location_id", "city_id", "zipcode_id"), "location_id")
              .join(city.select("city_id", F.col("name").alias("city")), "city_id")
              .join(zipcode.select("zipcode_id", F.col("code").alias("zipcode")), "zipcode_id"))
    return joined.select(*SEARCH_COLUMNS)


def _bound(df: DataFrame, column: str, value: float, lower: bool) -> Column:
    """A bound in the column's own decimal type, rounded inwards, so the filter reaches the Parquet scan."""
    kind = df.schema[column].dataType
    if not isinstance(kind, DecimalType) or not abs(value) < 10 ** (kind.precision - kind.scale) - 1:
        return F.lit(value)
    step = Decimal(1).scaleb(-kind.scale)
    return F.lit(Decimal(str(value)).quantize(step, ROUND_CEILING if lower else ROUND_FLOOR)).cast(kind)


def apply_ranges(df: DataFrame, q: SearchQuery) -> DataFrame:
    """Inclusive bounds; a NULL value never satisfies a bound (0 is a real bound)."""
    conds = []
    for bound, column, op in (("min_price", "price", "ge"), ("max_price", "price", "le"),
                              ("min_area", "area", "ge"), ("max_area", "area", "le"),
                              ("build_year_min", "build_year", "ge"),
                              ("build_year_max", "build_year", "le")):
        v = getattr(q, bound)
        if v is not None:
            c, limit = F.col(column), _bound(df, column, v, op == "ge")
            conds.append(c >= limit if op == "ge" else c <= limit)
    return _where_all(df, conds)


def apply_flags(df: DataFrame, q: SearchQuery) -> DataFrame:
    """Equality on flags; ``false`` does not match a NULL flag."""
    conds = [F.col(f) == F.lit(getattr(q, f))
             for f in ("has_passenger_lift", "is_furnished", "is_new_construction")
             if getattr(q, f) is not None]
    return _where_all(df, conds)


def apply_categories(df: DataFrame, q: SearchQuery) -> DataFrame:
    """Exact match on codes and names; an empty string means no filter."""
    conds = [F.col(c) == F.lit(getattr(q, c))
             for c in ("transaction_type", "item_type", "item_subtype", "city", "zipcode")
             if getattr(q, c)]
    return _where_all(df, conds)


def _where_all(df: DataFrame, conds: list[Column]) -> DataFrame:
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return df.where(cond)


def apply_filters(df: DataFrame, q: SearchQuery) -> DataFrame:
    return apply_categories(apply_flags(apply_ranges(df, q), q), q)


def _sort_column(q: SearchQuery) -> str:
    return q.sort_by if q.sort_by in SORTABLE else DEFAULT_SORT


def sort_order(q: SearchQuery) -> list[Column]:
    """Requested column (unknown names fall back to ``valid_from``); NULLs come
    first when descending and last when ascending; ties by external id."""
    c = F.col(_sort_column(q))
    primary = c.asc_nulls_last() if q.sort_dir.lower() == "asc" else c.desc_nulls_first()
    return [primary, F.col("external_listing_id").asc()]


def sorted_results(df: DataFrame, q: SearchQuery) -> DataFrame:
    return df.orderBy(*sort_order(q))


def page_of(df: DataFrame, q: SearchQuery) -> DataFrame:
    """Rows ``(page - 1) * size`` to ``page * size`` of the sorted matches."""
    offset = (q.page - 1) * q.page_size
    out = df.orderBy(*sort_order(q))
    if offset:
        out = out.offset(offset)
    return out.limit(q.page_size)


@dataclass(frozen=True)
class Place:
    """Where a page ended: the sort value and external id of its last row, and
    how many rows with both have been shown (an advert can have two open versions)."""
    value: object
    external_listing_id: str
    shown: int

    @classmethod
    def after(cls, rows: list, q: SearchQuery, before: Place | None = None) -> Place | None:
        """The place behind the collected ``rows`` of a page that began at ``before``."""
        if not rows:
            return before
        key = lambda row: (row[_sort_column(q)], row["external_listing_id"])
        last = key(rows[-1])
        shown = sum(key(row) == last for row in rows)
        return cls(*last, shown + (before.shown if before and (before.value, before.external_listing_id) == last else 0))


def page_after(df: DataFrame, q: SearchQuery, place: Place | None) -> DataFrame:
    """The next ``page_size`` sorted matches behind a place; the first ones for None.

    ``q.page`` is ignored.  Rows before the place are filtered out by value, in
    the scan where possible, so the ten-thousandth page costs what the first
    one costs."""
    if place is not None:
        c, ascending = F.col(_sort_column(q)), q.sort_dir.lower() == "asc"
        rest = F.col("external_listing_id") >= F.lit(place.external_listing_id)
        if place.value is None:
            df = df.where(c.isNull() & rest if ascending else c.isNotNull() | rest)
        else:
            value = F.lit(place.value).cast(df.schema[_sort_column(q)].dataType)
            df = df.where((c > value) | c.isNull() | ((c == value) & rest) if ascending else (c < value) | ((c == value) & rest))
    out = df.orderBy(*sort_order(q))
    return (out.offset(place.shown) if place else out).limit(q.page_size)


def total_count(df: DataFrame) -> DataFrame:
    """Number of matches before paging (no sort needed)."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def search(base: DataFrame, q: SearchQuery) -> tuple[DataFrame, DataFrame]:
    """Validated search: ``(page rows, one-row total)``."""
    q.validate()
    matches = apply_filters(base, q)
    return page_of(matches, q), total_count(matches)


def search_with_total(base: DataFrame, q: SearchQuery) -> DataFrame:
    """One page of matches, each row carrying the total match count.

    A page without matches is one row that holds only the total.  The join
    has one row on one side and at most a page on the other."""
    page, total = search(base, q)
    return (total.join(page, F.lit(True), "left")
            .select(*page.columns, F.col("total").cast("long").alias("total")).orderBy(*sort_order(q)))


def advert_detail(base: DataFrame, listing_description: DataFrame, external_listing_id: str) -> DataFrame:
    """One current advert by external id, with its description (empty if unknown)."""
    one = base.where(F.col("external_listing_id") == F.lit(external_listing_id))
    return (one.join(listing_description.select(F.col("listing_id").alias("id"),
                                                F.col("body").alias("description_fr")), "id", "left")
            .select(*SEARCH_COLUMNS, "description_fr"))


__all__ = ["SearchQuery", "search_base", "apply_ranges", "apply_flags", "apply_categories",
           "apply_filters", "sorted_results", "page_of", "Place", "page_after", "total_count", "search", "search_with_total",
           "advert_detail"]
