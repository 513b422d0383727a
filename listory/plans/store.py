"""A warehouse that keeps every state, and in which a load writes only what changes.

A store is a folder of immutable Parquet parts and one small manifest for each
version.  The manifest names the parts that make up every table.  A load writes
new parts first and publishes the next manifest in one step, so a reader sees
the state before a load or the one after it, never half of it.

* Dimensions only gain rows: a load appends them as a part, if there are any.
* Adverts, their open versions, descriptions and the current snapshot lie in
  buckets by external id.  A load reads and replaces the buckets of the adverts
  in its batch; others keep their parts.
* Closed versions never change again.  A load appends those that it closes and
  neither reads nor writes older ones.

The manifest also holds the largest id of each table, so new ids need no scan.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.operators import snapshot as S
from listory.operators.keys import max_ids
from listory.operators.staging import stage_cleaned
from listory.plans.cleaning import clean_feed
from listory.plans.loading import ID_COLUMNS, LoadResult, load_batch
from listory.policy import DEFAULT_RULES, FeedRules
from listory.schemas import SNAPSHOT_COLUMNS, WAREHOUSE_SCHEMAS
from listory.session import checkpoint_dir
from listory.sources.warehouse import SNAPSHOT_TABLE, Warehouse, clustering, conform, empty_table

OPEN, CLOSED = "listing_version", "closed_version"
#: Tables in buckets, and the column that leads to their advert.
BUCKETED = {"listing": "id", OPEN: "listing_id", "listing_description": "listing_id", SNAPSHOT_TABLE: "id"}


class StoreConflict(RuntimeError):
    """Another load has published a version since this one began."""


@dataclass
class Manifest:
    """What one version of a store consists of; paths are relative to the store."""

    version: int = -1
    buckets: int = 64
    parts: dict[str, list[str]] = field(default_factory=dict)                  # appended tables
    bucket_parts: dict[str, dict[str, str]] = field(default_factory=dict)      # bucketed tables: bucket -> folder
    last_ids: dict[str, int] = field(default_factory=dict)

    def all_parts(self) -> dict[str, set[str]]:
        """The parts of every table."""
        return {name: set(parts) for name, parts in self.parts.items()} | {
            name: set(parts.values()) for name, parts in self.bucket_parts.items()}


def _bucket(external_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(external_id), F.lit(buckets)).cast("int")


class WarehouseStore:
    """Versions of a warehouse below ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        checkpoint_dir(spark)

    # -- manifests ----------------------------------------------------------------------

    def _files(self):
        files = self.spark._jvm.org.apache.hadoop.fs
        path = files.Path(f"{self.root}/versions")
        return files, path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """All published versions, oldest first."""
        _, path, system = self._files()
        names = [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []
        return sorted(int(name) for name in names if name.isdigit())

    def manifest(self, version: int | None = None) -> Manifest:
        """The manifest of a version, by default the latest; an empty one if there is none."""
        known = self.versions()
        if version is None and not known:
            return Manifest()
        version = known[-1] if version is None else version
        return Manifest(**json.loads(self.spark.read.text(f"{self.root}/versions/{version:08d}", wholetext=True).first()[0]))

    def _publish(self, manifest: Manifest) -> None:
        """Write the manifest beside the others and give it its number in one step.

        Of two loads that began on the same version only the first succeeds."""
        files, path, system = self._files()
        draft, final = (files.Path(path, name) for name in (f"draft-{uuid.uuid4().hex}", f"{manifest.version:08d}"))
        self.spark.createDataFrame([(json.dumps(manifest.__dict__),)], "manifest string").coalesce(1).write.text(draft.toString())
        context = files.FileContext.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(system.makeQualified(draft), system.makeQualified(final),
                           self.spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 0))
        except Exception as error:
            if system.exists(final):
                raise StoreConflict(f"version {manifest.version} exists already") from error
            raise

    # -- tables -------------------------------------------------------------------------

    def _schema(self, name: str):
        if name == SNAPSHOT_TABLE:
            master, version = (WAREHOUSE_SCHEMAS[t] for t in ("listing", "listing_version"))
            types = {f.name: f.dataType for f in [*version.fields, *master.fields, *WAREHOUSE_SCHEMAS["item_subtype"].fields]}
            return T.StructType([T.StructField(c, types[c]) for c in SNAPSHOT_COLUMNS])
        return WAREHOUSE_SCHEMAS["listing_version" if name == CLOSED else name]

    def read(self, name: str, manifest: Manifest | None = None, buckets: list[int] | None = None) -> DataFrame:
        """One table of a version; of a bucketed table optionally only some buckets."""
        manifest = manifest or self.manifest()
        parts = manifest.parts.get(name, [])
        if name in BUCKETED:
            held = manifest.bucket_parts.get(name, {})
            parts = [held[b] for b in (held if buckets is None else map(str, buckets)) if b in held]
        schema = self._schema(name)
        if not parts:
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).parquet(*(f"{self.root}/{part}" for part in parts)), schema)

    def warehouse(self, version: int | None = None) -> Warehouse:
        """All tables of a version, each read when first used; open and closed versions are one table."""
        manifest = self.manifest(version)

        def load(name: str) -> DataFrame:
            table = self.read(name, manifest)
            return table.unionByName(self.read(CLOSED, manifest)) if name == OPEN else table
        return Warehouse(load)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """The current snapshot as the loads up to a version have kept it."""
        return self.read(SNAPSHOT_TABLE, self.manifest(version))

    def _append(self, table: DataFrame, name: str, manifest: Manifest) -> None:
        if not table.isEmpty():
            part = f"data/{name}/{uuid.uuid4().hex}"
            table.write.parquet(f"{self.root}/{part}")
            manifest.parts[name] = [*manifest.parts.get(name, []), part]

    def _replace(self, table: DataFrame, name: str, buckets_of: DataFrame, manifest: Manifest, buckets: list[int]) -> None:
        """Write whole buckets anew.

        Rows that do not hold their advert's external id are placed with
        ``buckets_of``, which maps advert ids to buckets; those without an advert go by their own id."""
        column, part = BUCKETED[name], f"data/{name}/{uuid.uuid4().hex}"
        if "external_listing_id" in table.columns:
            placed = table.withColumn("bucket", _bucket(F.col("external_listing_id"), manifest.buckets))
        else:
            placed = (table.join(buckets_of.withColumnRenamed("id", column), column, "left").select(*table.columns, "bucket")
                      .withColumn("bucket", F.coalesce("bucket", _bucket(F.col(column).cast("string"), manifest.buckets))))
        (placed.repartition("bucket").sortWithinPartitions("bucket", *clustering(name))
         .write.partitionBy("bucket").parquet(f"{self.root}/{part}"))
        files, _, system = self._files()
        written = {status.getPath().getName() for status in system.listStatus(files.Path(f"{self.root}/{part}"))}
        held = dict(manifest.bucket_parts.get(name, {}))
        for bucket in buckets:
            held.pop(str(bucket), None)
            if f"bucket={bucket}" in written:
                held[str(bucket)] = f"{part}/bucket={bucket}"
        manifest.bucket_parts[name] = held

    # -- changes ------------------------------------------------------------------------

    def create(self, wh: Warehouse, buckets: int = 64) -> Manifest:
        """Store the tables of an existing warehouse as version 0.

        Choose ``buckets`` so that one bucket of the largest table suits one task."""
        manifest = Manifest(0, buckets)
        for name in WAREHOUSE_SCHEMAS:
            if name not in BUCKETED:
                self._append(getattr(wh, name), name, manifest)
        self._append(wh.listing_version.filter("valid_to is not null"), CLOSED, manifest)
        opened = wh.listing_version.filter("valid_to is null")
        places = wh.listing.select("id", _bucket(F.col("external_listing_id"), buckets).alias("bucket"))
        tables = {"listing": wh.listing, OPEN: opened, "listing_description": wh.listing_description,
                  SNAPSHOT_TABLE: S.current_snapshot(wh.listing, opened, wh.item_subtype)}
        for name, table in tables.items():
            self._replace(table, name, places, manifest, list(range(buckets)))
        manifest.last_ids = max_ids({name: (getattr(wh, name), column) for name, column in ID_COLUMNS.items()})
        self._publish(manifest)
        return manifest

    def load(self, staged: DataFrame, load_ts) -> LoadResult:
        """Load a staged batch (one row per advert) and publish the next version.

        Returns the load's result; its warehouse holds only what the load
        read and wrote.  An empty batch publishes nothing."""
        old = self.manifest()
        new = Manifest(old.version + 1, old.buckets, dict(old.parts), dict(old.bucket_parts), dict(old.last_ids))
        key = F.trim("listing_id")
        touched = sorted(r[0] for r in staged.select(_bucket(key, old.buckets)).distinct().collect())
        tables = {name: self.read(name, old, touched) for name in WAREHOUSE_SCHEMAS if old.version >= 0}
        before = Warehouse(**(tables or {name: empty_table(self.spark, name) for name in WAREHOUSE_SCHEMAS}))
        result = load_batch(before, staged, load_ts, last_ids=old.last_ids or None)
        after = result.warehouse
        if not touched:
            return result
        for name in ("transaction_type", "item_type", "item_subtype", "city", "zipcode", "location"):
            self._append(getattr(after, name).filter(F.col(ID_COLUMNS[name]) > result.last_ids[name]), name, new)
        versions = after.listing_version.checkpoint()
        self._append(versions.filter("valid_to is not null"), CLOSED, new)
        opened = versions.filter("valid_to is null")
        places = after.listing.select("id", _bucket(F.col("external_listing_id"), old.buckets).alias("bucket"))
        for name, table in {"listing": after.listing, OPEN: opened, "listing_description": after.listing_description,
                            SNAPSHOT_TABLE: S.current_snapshot(after.listing, opened, after.item_subtype)}.items():
            self._replace(table, name, places, new, touched)
        largest = max_ids({name: (getattr(after, name) if name != OPEN else versions, column) for name, column in ID_COLUMNS.items()})
        new.last_ids = {name: max(largest[name], result.last_ids[name]) for name in ID_COLUMNS}
        self._publish(new)
        return result

    def clean_and_load(self, raw_feed: DataFrame, load_ts, policy: FeedRules = DEFAULT_RULES) -> LoadResult:
        """Clean a raw feed and load it."""
        return self.load(stage_cleaned(clean_feed(raw_feed, policy.for_loading()).cleaned), load_ts)
