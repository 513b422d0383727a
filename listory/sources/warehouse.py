"""The warehouse as a set of typed Parquet tables.

Each table lives in its own Parquet directory ``<root>/<name>.parquet``.  A load
never rewrites the directory it reads: it writes the new state to a fresh root
and the caller switches to it only after every table was written, which gives
the all-or-nothing effect of a database transaction on plain files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.schemas import FEED_COLUMNS, WAREHOUSE_SCHEMAS

FEED_TABLE = "listing_feed"
SNAPSHOT_TABLE = "current_snapshot"

# The landing table: every feed column is text, as received.
_LANDING_SCHEMAS = {
    FEED_TABLE: T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Declaring the schema spares a footer-reading job per scan; a column
    missing from older files reads as NULL.  Tables without a declared schema
    are read with the schema found in their files."""
    schema = WAREHOUSE_SCHEMAS.get(name) or _LANDING_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return conform(spark.read.schema(schema).parquet(table_path(root, name)), schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Columns missing from the input come back as typed NULLs, so an older
    layout still reads."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            src = df[field.name]
            cols.append(src if df.schema[field.name].dataType == field.dataType
                        else src.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table with the declared schema, for a first load."""
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])


class Warehouse:
    """The warehouse tables by name.

    Tables are given as DataFrames, or read on first use through ``loader``
    (so a job that needs two tables never opens the other eight)."""

    NAMES = tuple(WAREHOUSE_SCHEMAS)

    def __init__(self, loader=None, **tables: DataFrame):
        unknown = set(tables) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        if loader is None and set(tables) != set(self.NAMES):
            raise TypeError(f"missing tables: {sorted(set(self.NAMES) - set(tables))}")
        self.__dict__["_tables"] = dict(tables)
        self.__dict__["_loader"] = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name not in Warehouse.NAMES:
            raise AttributeError(name)
        tables = self.__dict__["_tables"]
        if name not in tables:
            tables[name] = self.__dict__["_loader"](name)
        return tables[name]

    def __setattr__(self, name, value):
        raise AttributeError("Warehouse is immutable; use with_tables")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        return Warehouse(self.__dict__["_loader"], **{**self.__dict__["_tables"], **tables})


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse tables under ``root``, each scanned when first used."""
    return Warehouse(lambda name: read_table(spark, root, name))


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(**{name: empty_table(spark, name) for name in WAREHOUSE_SCHEMAS})


def _read_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    try:
        return read_table(spark, root, name)
    except Exception as exc:  # missing directory: start from an empty table
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return empty_table(spark, name)


def read_or_create(spark: SparkSession, root: str) -> Warehouse:
    """The tables that exist under ``root``; missing ones start empty."""
    return Warehouse(lambda name: _read_or_empty(spark, root, name))


def clustering(name: str) -> list:
    """Sort order inside each written file (a local sort, no shuffle).

    Open versions come first in every history file, so row groups holding only
    closed versions have no NULL ``valid_to`` and are skipped by the pushed-down
    ``IsNull(valid_to)`` filter; keyed tables are sorted by their lookup key so
    row-group min/max statistics serve point lookups."""
    if name == "listing_version":
        return [F.col("valid_to").isNotNull(), F.col("listing_id"), F.col("valid_from")]
    if name == "listing":
        return [F.col("external_listing_id")]
    if name == "listing_description":
        return [F.col("listing_id")]
    if name == SNAPSHOT_TABLE:
        return [F.col("location_id"), F.col("price")]
    return []


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> None:
    """Write one warehouse table under ``root`` with its file-level clustering."""
    order = clustering(name)
    out = df.sortWithinPartitions(*order) if order else df
    out.write.mode(mode).parquet(table_path(root, name))


def write_warehouse(wh: Warehouse, root: str, mode: str = "errorifexists") -> None:
    """Write every table under a new ``root``; readers switch to it afterwards."""
    for name, df in wh.tables().items():
        write_table(df, root, name, mode)


def stored_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The current snapshot that a load stored under ``root``; None where there is none."""
    path = table_path(root, SNAPSHOT_TABLE)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.parquet(path) if stored else None


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Scan the raw change feed (all text) from the Parquet landing table."""
    return read_table(spark, root, FEED_TABLE)
