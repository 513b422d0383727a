"""Exact quantiles and modes without funnelling a column through one task.

Spark's exact ``percentile`` merges a value -> count map of the whole column
in a single task.  Here the work stays distributed:

1. a histogram ``(column, value, n)`` is built with map-side combining;
2. it is range-partitioned by ``(column, value)``, sorted inside partitions and
   checkpointed, so partition ``i`` holds a contiguous run of sorted values; the
   count per ``(partition, column)`` reaches the driver (at most partitions x
   columns small rows) and gives each partition's starting rank, and each wanted
   rank is resolved inside its own partition;
3. only the few rows at the wanted ranks are collected.

Quantiles interpolate linearly between the two closest ranks, like
``percentile``/``median`` (and pandas).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listory.session import checkpoint_dir


def _rank_plan(totals: dict[int, int], probs: list[float]):
    plan: dict[tuple[int, int], tuple[int, int, float]] = {}
    wanted = set()
    for pos, total in totals.items():
        for k, p in enumerate(probs):
            h = (total - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            plan[(pos, k)] = (lo, hi, h - lo)
            wanted.update({(pos, lo), (pos, hi)})
    return plan, wanted


def _interpolate(columns, probs, totals, plan, value_at):
    out: dict[str, list[float | None]] = {}
    for pos, c in enumerate(columns):
        if pos not in totals:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for k in range(len(probs)):
            lo, hi, frac = plan[(pos, k)]
            a, b = value_at[(pos, lo)], value_at[(pos, hi)]
            vals.append(a + (b - a) * frac)
        out[c] = vals
    return out


def value_histogram(df: DataFrame, columns: list[str], received: Callable[[str], Column] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """``(pos, v, received, n, part)``: how often each value occurs in each column, in order.

    ``pos`` is the column's position in ``columns`` and ``part`` the partition
    of sorted values.  NULLs are left out, unless ``received`` says of a column
    whether the source held a value; then they are counted, too.  The input is
    read once, and the histogram is checkpointed."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    records = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"`{c}`").cast("double").alias("v"),
                                 (received(c) if received else F.lit(True)).alias("received")) for i, c in enumerate(columns)])
    values = df.select(F.inline(records))
    counts = ((values if received else values.where(F.col("v").isNotNull())).groupBy("pos", "v", "received")
              .agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK))       # range partitioning looks twice
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        ordered = counts.repartitionByRange(parts, "pos", "v").sortWithinPartitions("pos", "v").checkpoint(eager=True)
    finally:
        counts.unpersist()
    return ordered.withColumn("part", F.spark_partition_id())


def histogram_quantiles(histogram: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """``{column: [quantile for each prob]}`` from the columns' :func:`value_histogram`."""
    values = histogram.where(F.col("v").isNotNull())
    blocks = {(r.part, r.pos): r.n for r in values.groupBy("part", "pos").agg(F.sum("n").alias("n")).collect()}
    totals: dict[int, int] = {}
    for (_, pos), n in blocks.items():
        totals[pos] = totals.get(pos, 0) + n
    plan, wanted = _rank_plan(totals, probs)
    if not wanted:
        return {c: [None] * len(probs) for c in columns}
    return _interpolate(columns, probs, totals, plan, _values_at(values, blocks, wanted))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    num_partitions: int | None = None) -> dict[str, list[float | None]]:
    """``{column: [quantile for each prob]}``; NULLs are ignored, an empty column gives None."""
    if not columns:
        return {}
    return histogram_quantiles(value_histogram(df, columns, num_partitions=num_partitions), columns, probs)


def _values_at(values: DataFrame, blocks: dict[tuple[int, int], int], wanted) -> dict:
    """Values at the wanted ranks, each found inside its own partition."""
    located = []
    for pos in {p for p, _ in wanted}:
        start = 0
        for part in sorted(part for part, p in blocks if p == pos):
            size = blocks[(part, pos)]
            located += [(part, pos, rank - start, rank) for p, rank in wanted if p == pos and start <= rank < start + size]
            start += size
    targets = values.sparkSession.createDataFrame(located, "part int, pos int, local long, rank long")
    within = Window.partitionBy("part", "pos").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    hits = (values.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(targets), ["part", "pos"])
            .where((F.col("local") < F.col("upto")) & (F.col("local") >= F.col("upto") - F.col("n")))
            .select("pos", "rank", "v").collect())
    return {(r["pos"], r["rank"]): r["v"] for r in hits}


def exact_modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-NULL value per column (the smallest on a tie), or None.

    Value counts are combined on the map side, then each column keeps its best
    ``(count, value)`` pair through a second aggregate that also combines on
    the map side; no column's values meet in one task."""
    if not columns:
        return {}
    records = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(f"`{c}`").cast("string").alias("v"))
                                  for i, c in enumerate(columns)])).alias("kv")
    counts = (df.select(records).select("kv.pos", "kv.v").where(F.col("v").isNotNull())
              .groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("pos").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("b"))
    found = {r["pos"]: r["b"]["v"] for r in best.collect()}
    types = dict(df.dtypes)
    out: dict[str, object] = {}
    for i, c in enumerate(columns):
        v = found.get(i)
        if v is not None and types[c] == "boolean":
            v = v == "true"
        out[c] = v
    return out
