"""The cleaning pipeline: raw change feed -> one clean, typed row per advert.

Order of the steps::

    column names -> exact duplicates + latest change per key
      -> dates, zip codes, flags, enums, decimals, integers, surfaces (one projection)
      -> negatives, year range
      -> sparse columns -> integer medians, medians, flag modes, text modes
      -> final types

Keeping the latest change per key is the only shuffle (it also removes exact
duplicates).  The typed frame is checkpointed once: the single statistics
aggregate (null rates, medians, modes, values nulled) and the output both
read it, and the lineage is cut so a lost executor recomputes from the
checkpoint rather than from the raw feed.  The audit trail of every step (the
changelog) comes from that same aggregate, a row counter observed while the
checkpoint is written, and -- only when the trail is requested -- one count of
distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.operators import clean as C
from listory.policy import BUILD_YEAR, DEFAULT_RULES, FeedRules
from listory.session import checkpoint_dir

CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("column", T.StringType(), True),
    T.StructField("metric", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])


@dataclass
class CleaningResult:
    cleaned: DataFrame
    stats: C.CleaningStats
    log: list = field(default_factory=list)
    scanned: DataFrame | None = None

    def changelog(self, spark: SparkSession) -> DataFrame:
        """The audit trail as a small DataFrame ``(seq, step, column, metric, value)``.

        The exact-duplicate figures need one more aggregate over the scanned
        feed; it runs here, only when the audit trail is asked for."""
        log = list(self.log)
        if self.scanned is not None:
            n_in = next(v for s, c, m, v in log if s == "load" and m == "rows")
            n_distinct = self.scanned.dropDuplicates().count()
            at = next(i for i, (s, c, m, v) in enumerate(log) if s == "clean_latest_per_key")
            log[at:at] = [("clean_exact_duplicates", None, "rows_after", n_distinct),
                          ("clean_exact_duplicates", None, "rows_removed", n_in - n_distinct)]
            at = next(i for i, (s, c, m, v) in enumerate(log)
                      if s == "clean_latest_per_key" and m == "rows_after") + 1
            log[at:at] = [("clean_latest_per_key", None, "rows_removed", n_distinct - self.stats.rows)]
        rows = [(i, s, c, m, None if v is None else str(v)) for i, (s, c, m, v) in enumerate(log)]
        return spark.createDataFrame(rows, CHANGELOG_SCHEMA)


Step = Callable[[DataFrame], DataFrame]


class StepError(RuntimeError):
    """A cleaning step failed; the message names the step."""


def run_steps(df: DataFrame, steps: list[tuple[str, Step]]) -> DataFrame:
    """Apply named ``DataFrame -> DataFrame`` steps in order.

    The first failing step stops the run (plans are lazy, so analysis errors
    such as a missing column surface here, the rest when an action runs)."""
    for name, step in steps:
        try:
            out = step(df)
        except Exception as exc:
            raise StepError(f"cleaning step {name!r} failed: {exc}") from exc
        if out is None:
            raise StepError(f"cleaning step {name!r} returned no DataFrame")
        df = out
    return df


def default_steps(policy: FeedRules = DEFAULT_RULES) -> list[tuple[str, Step]]:
    """The standard steps as a list that callers can reorder, extend or trim.

    Table-wide statistics are gathered by each statistics step on its own
    input here; :func:`clean_feed` runs the same steps sharing one pass."""
    def stats_step(fn):
        return lambda df: fn(df, policy)
    return [
        ("null_missing_tokens", C.null_missing_tokens),
        ("clean_column_names", C.clean_column_names),
        ("clean_exact_duplicates", C.clean_exact_duplicates),
        ("clean_latest_per_key", lambda df: C.clean_latest_per_key(df, policy.key,
                                                                   extra_formats=policy.date_formats)),
        ("parse_values", lambda df: C.parse_values(df, policy)),
        ("clean_negatives", lambda df: C.clean_negatives(df, policy)),
        ("clean_year_range", lambda df: C.clean_year_range(df, policy)),
        ("clean_sparse_columns", stats_step(C.clean_sparse_columns)),
        ("impute_integer_median", stats_step(C.impute_integer_median)),
        ("impute_median", stats_step(C.impute_median)),
        ("impute_boolean_mode", stats_step(C.impute_boolean_mode)),
        ("impute_string_mode", stats_step(C.impute_string_mode)),
        ("clean_final_types", lambda df: C.clean_final_types(df, policy)),
    ]


def typed_feed(raw: DataFrame, policy: FeedRules = DEFAULT_RULES,
               observe: bool = False):
    """The first steps: names, duplicates, latest change per key and value parsing.

    Keeping the latest row per key already removes exact duplicates (they
    share their key and are equal in every column), so the separate
    de-duplication shuffle only runs when the feed has no key column.
    Returns the typed frame, the scanned feed and, with ``observe``, the
    input row counter."""
    scanned = C.clean_column_names(C.null_missing_tokens(raw))
    df = scanned
    obs_in = None
    if observe:
        obs_in = Observation("rows_in")
        df = df.observe(obs_in, F.count(F.lit(1)).alias("rows"))
    if policy.key in df.columns:
        df = C.clean_latest_per_key(df, policy.key, extra_formats=policy.date_formats)
    else:
        df = C.clean_exact_duplicates(df)
    df = C.parse_values(df, policy)
    return df, scanned, obs_in


def clean_feed(raw: DataFrame, policy: FeedRules = DEFAULT_RULES,
               checkpoint: bool = True) -> CleaningResult:
    """Run the whole pipeline; returns the cleaned frame, the statistics and the log."""
    n_cols_in = len(raw.columns)
    typed, scanned, obs_in = typed_feed(raw, policy, observe=checkpoint)
    if checkpoint:
        checkpoint_dir(typed.sparkSession)
        typed = typed.checkpoint(eager=True)
    stats = C.gather_statistics(typed, policy, sanitize=True)

    sane = typed.withColumns(C.sanity_exprs(typed, policy))
    drop = C.sparse_columns(stats, sane.columns, policy)
    kept = sane.drop(*drop) if drop else sane
    filled = C.impute_integer_median(kept, policy, stats)
    filled = C.impute_median(filled, policy, stats)
    filled = C.impute_boolean_mode(filled, policy, stats)
    filled = C.impute_string_mode(filled, policy, stats)
    cleaned = C.clean_final_types(filled, policy)

    log = []
    n_in = obs_in.get["rows"] if obs_in is not None else None
    n_out = stats.rows
    log.append(("load", None, "rows", n_in))
    log.append(("load", None, "columns", n_cols_in))
    log.append(("clean_column_names", None, "rows_after", n_in))
    log.append(("clean_column_names", None, "columns_after", n_cols_in))
    for step in ("clean_latest_per_key", "parse_values", "clean_negatives", "clean_year_range"):
        log.append((step, None, "rows_after", n_out))
        log.append((step, None, "columns_after", n_cols_in))
    for c, n in stats.negatives.items():
        if n:
            log.append(("clean_negatives", c, "values_nulled", n))
    if stats.years_out_of_range:
        log.append(("clean_year_range", BUILD_YEAR, "values_nulled", stats.years_out_of_range))
    for c in drop:
        log.append(("clean_sparse_columns", c, "dropped", stats.null_counts.get(c, 0)))
    log.append(("clean_sparse_columns", None, "columns_after", len(kept.columns)))
    for step, values in (("impute_integer_median", stats.int_medians),
                         ("impute_median", stats.medians),
                         ("impute_boolean_mode", stats.flag_modes),
                         ("impute_string_mode", stats.string_modes)):
        for c, v in values.items():
            n = stats.null_counts.get(c, 0)
            if c in kept.columns and n and v is not None:
                log.append((step, c, "fill_value", v))
                log.append((step, c, "filled", n))
    log.append(("clean_final_types", None, "rows_after", n_out))
    log.append(("clean_final_types", None, "columns_after", len(cleaned.columns)))
    has_key = policy.key in scanned.columns and n_in is not None
    return CleaningResult(cleaned=cleaned, stats=stats, log=log,
                          scanned=scanned if has_key else None)
