"""Spark session settings and the shared scratch folder.

The warehouse semantics depend on a few session settings: timestamps are read
and written in UTC, ANSI mode is on (bad casts fail loudly unless a ``try_*``
function is used on purpose), and adaptive query execution re-plans joins and
shuffle partition counts at run time.  One more is for speed: the JVM never
compiles a method of more than 8,000 bytes, which the rules for a whole feed row
exceed as one; with the limit set, Spark generates many small methods instead.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Spark's setting for the removal of a query's shuffle files at its end.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "listory",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (safe on a running session)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.adaptive.enabled", "spark.sql.codegen.hugeMethodLimit"):
        spark.conf.set(key, SESSION_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  In
    local mode only, when nothing is configured, a fresh folder is created and
    registered so that ``DataFrame.checkpoint`` works in tests and notebooks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="listory-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def checkpoint_freeing_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete the shuffle files behind it as soon as it is written.

    Otherwise those files stay until the driver happens to collect the plans
    that refer to them, and the next step's files come on top."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()        # a plan takes the setting up when it is made
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files of finished steps, for example behind a checkpoint.

    Spark removes them once the driver has collected the plans that refer to
    them, which can take long while the driver has memory to spare.  Spark's
    own listeners let go of a plan shortly after its job, hence the second look.
    """
    for _ in range(2):
        time.sleep(0.5)
        gc.collect()
        spark._jvm.System.gc()


_scratch: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named in this run; others are left alone."""
    if path in _scratch:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _scratch.remove(path)
