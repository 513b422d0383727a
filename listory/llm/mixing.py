"""Mixing sources to target weights.

Each source gets a word budget.  Budgets above one whole pass over the source
are met with complete passes first; the rest is a weighted sample without
replacement: every document draws an exponential key divided by its quality
weight (Efraimidis-Spirakis), and documents are taken in key order until the
prefix sum of their sizes reaches the budget.

Prefix sums are built in two levels, over key ranges of bounded size and inside
each range, so a source with a third of all documents is never sorted in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listory.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 50_000


def source_targets(sources: DataFrame, shares: Sequence[float], growth: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take the ``shares`` in turn and
    split ``growth`` times all sizes by them.  No target exceeds ``most`` times
    its source; the excess is shared again among the others.  With r = limit /
    share ascending, the limited sources are a prefix, so one running sum finds
    the common level of the rest.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "number")
    upto = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("number", F.row_number().over(turn))
            .withColumn("share", F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (F.col("number") - 1) % len(shares) + 1))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("room", F.col("limit") / F.col("share"))
            .withColumn("level", (F.sum("source_size").over(everything) * float(growth)
                                  - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))) / F.sum("share").over(onward))
            .withColumn("level", F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("share")), "limit"))
            .select("source", "source_size", "n_rows", "number", "target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, shares: Sequence[float] = (3, 1, 2),
                growth: float = 1.5, most: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many words the mix takes of each document.

    ``quality`` may hold ``id`` and ``weight`` (above 0; larger is taken
    sooner); missing, null and non-positive weights count as 1, repeated ids
    are averaged.  Returns one row per row of ``docs``: the id, ``size`` in
    words (null text: 0), ``source_size``, ``target`` of its source and
    ``taken``, repeats counted.  The document at the edge of a budget is taken
    in part, so a source takes its target to the word.  ``most`` also limits
    the repeats of a document.  Null sources form one source.  The draw depends
    only on ``seed``, id and size, so reruns agree.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")),
                             shares, growth, most).withColumnRenamed("source", "name")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        weights = (quality.filter("weight > 0 and not isnan(weight)").groupBy("id").agg(F.avg("weight").alias("weight"))
                   .withColumnRenamed("id", "weighed"))
        rows = (rows.join(weights, F.col("id") == F.col("weighed"), "left").drop("weighed")
                .withColumn("weight", F.coalesce("weight", F.lit(1.0))))

    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 11) + 0.5) / float(2**53)
    rows = (rows.withColumn("key", -F.log(chance) / F.col("weight"))
            .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n_rows") / RANGE_ROWS))))
    ranges = (rows.groupBy("number", "range").agg(F.sum("size").alias("words"))
              .select("number", "range", (F.sum("words").over(Window.partitionBy("number").orderBy("range")) - F.col("words")).alias("below")))
    inside = Window.partitionBy("number", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(ranges, ["number", "range"])
            .withColumn("goal", F.round("target").cast("long"))
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("goal") - F.col("passes") * F.col("source_size") - F.col("below") - F.col("inside")))
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", "rest"))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))
