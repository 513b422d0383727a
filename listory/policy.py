"""What is known of each feed column, and what cleaning may do with it."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from listory.schemas import LOAD_COLUMNS

BUILD_YEAR = "build_year"


@dataclass(frozen=True)
class ColumnRule:
    """One column: its kind, plausible values, and whether it may be dropped or filled."""

    kind: str                                  # key, code, date, decimal, integer, area, flag or text
    span: tuple[int, int | None] | None = None
    droppable: bool = True                     # when nearly all values are missing
    fillable: bool = True                      # with the column's median or most frequent value


_MEASURE = {"span": (0, None)}
_COLUMNS = {
    "listing_id": ColumnRule("key", droppable=False, fillable=False),
    "transaction_type": ColumnRule("code"),
    "item_type": ColumnRule("code"),
    "item_subtype": ColumnRule("code"),
    "start_date": ColumnRule("date"),
    "change_date": ColumnRule("date"),
    "price": ColumnRule("decimal", **_MEASURE),
    "area": ColumnRule("decimal", **_MEASURE),
    "site_area": ColumnRule("decimal", **_MEASURE),
    "terrace_area": ColumnRule("area", droppable=False, **_MEASURE),
    "floor": ColumnRule("integer", **_MEASURE),
    "room_count": ColumnRule("integer", **_MEASURE),
    "balcony_count": ColumnRule("integer", **_MEASURE),
    "terrace_count": ColumnRule("integer", **_MEASURE),
    BUILD_YEAR: ColumnRule("integer", span=(1800, 2100)),
    "has_garden": ColumnRule("flag"),
    "has_passenger_lift": ColumnRule("flag"),
    "has_cellar": ColumnRule("flag"),
    "is_new_construction": ColumnRule("flag"),
    "is_furnished": ColumnRule("flag"),
    "city": ColumnRule("text"),
    "zipcode": ColumnRule("text"),
    "description_fr": ColumnRule("text", droppable=False, fillable=False),
}


@dataclass(frozen=True)
class FeedRules:
    """Rules for all columns; columns of a feed that have none are text."""

    columns: dict[str, ColumnRule] = field(default_factory=lambda: dict(_COLUMNS))
    most_missing: float = 0.95                 # share of missing values above which a column is dropped
    missing_code: str = "nan"                  # stands for a missing code, so that it is not filled
    date_formats: tuple[str, ...] = ()         # tried after the ISO forms, for example "dd/MM/yyyy"

    @property
    def key(self) -> str:
        """The column that names an advert."""
        return next(c for c, rule in self.columns.items() if rule.kind == "key")

    def of_kind(self, df: DataFrame, kind: str) -> list[str]:
        """Columns of ``df`` of one kind, in its order."""
        return [c for c in df.columns if c in self.columns and self.columns[c].kind == kind]

    def measures(self, df: DataFrame) -> list[str]:
        """Parsed columns of ``df`` that must not be negative."""
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)
                and f.name in self.columns and self.columns[f.name].span]

    def names(self, **wanted: bool) -> set[str]:
        """Columns whose rule has these values, for example ``names(droppable=False)``."""
        return {c for c, rule in self.columns.items() if all(getattr(rule, k) == v for k, v in wanted.items())}

    def for_loading(self) -> FeedRules:
        """The same rules, but no column that the loader reads is dropped."""
        return replace(self, columns={c: replace(rule, droppable=rule.droppable and c not in LOAD_COLUMNS)
                                      for c, rule in self.columns.items()})


DEFAULT_RULES = FeedRules()
