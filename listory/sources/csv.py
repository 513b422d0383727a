"""CSV scans and sinks for change feeds, cleaned feeds and reports.

Descriptions hold newlines, commas and quotes, so every scan reads quoted
fields across lines and every write keeps leading and trailing whitespace.
A multi-line CSV cannot be split, so each file is scanned by one task: land
big feeds as many files, or convert them to Parquet once and read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.functions.text import null_na_tokens_of
from listory.operators.types import value_types

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": '""',
}


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with inferred column types; missing-value tokens become NULL.

    Text is read first so that the missing-value tokens can be mapped to NULL
    before type inference, the way a data-frame reader does it."""
    text = scan_csv_text(spark, path)
    cleaned = text.select([null_na_tokens_of(c).alias(c) for c in text.columns])
    return _infer_types(cleaned)


def _infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to long, double or boolean when every value fits."""
    types = value_types(df)
    return df.select([(F.lower(c) if types[c] == "boolean" else F.col(c)).cast(types[c]).alias(c) for c in df.columns])


# Stands for a quoted empty field while reading, so it stays apart from NULL.
_EMPTY_MARK = "\u0000"


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV as all-text columns in header order (no type inference).

    An unquoted empty field is NULL and a quoted empty field is the empty
    string, as in a bulk ``COPY``."""
    df = (spark.read.options(**_READ_OPTIONS)
          .option("inferSchema", "false")
          .option("nullValue", "")
          .option("emptyValue", _EMPTY_MARK)
          .csv(path))
    return df.select([F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
                      for c in df.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a table as headed CSV, text written back unchanged.

    ``single_file`` is meant for small summaries only: it funnels every row
    through one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_reports(reports: dict[str, DataFrame], root: str, row_level: set | frozenset = frozenset(),
                  mode: str = "errorifexists") -> dict[str, str]:
    """Write each report under its own name below ``root``; returns name -> path.

    Summary reports are small and written as one file each; reports named in
    ``row_level`` grow with the feed, so they are written by all tasks in
    parallel."""
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path, single_file=name not in row_level, mode=mode)
        paths[name] = path
    return paths
