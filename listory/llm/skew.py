"""Joins whose left side may hold a large share of its rows under one key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot from this share of all rows on, so at most as many keys are.
HOT_KEYS = 1000
#: Rows of one or two numbers that every executor can hold.
SMALL = 1_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Mark a narrow, materialised table for broadcast if it has at most ``SMALL`` rows."""
    return F.broadcast(keys) if keys.limit(SMALL + 1).count() <= SMALL else keys


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner", rows: str | None = None) -> DataFrame:
    """Join on ``key``, unique in ``right``, without sending a hot key's rows to one task.

    Keys that hold at least one in ``HOT_KEYS`` rows are at most ``HOT_KEYS``.
    Their rows of ``left`` are dealt over as many tasks as their share asks
    for, and their rows of ``right`` are copied there.  ``rows`` names a
    column of ``right`` with the number of ``left`` rows of each key, which is
    then dropped; without it they are counted.  ``how`` is ``inner`` or ``left``.
    """
    held = (right.select(key, F.col(rows).alias("held")) if rows else left.groupBy(key).agg(F.count("*").alias("held")))
    total = held.agg((F.sum("held") / HOT_KEYS).alias("share"))
    hot = (held.filter("held > 1").join(F.broadcast(total), F.col("held") >= F.col("share"))
           .select(key, F.ceil(F.col("held") / F.col("share")).alias("parts")))
    left = (left.join(F.broadcast(hot), key, "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64(*left.columns), F.col("parts")), F.lit(0).cast("long"))).drop("parts"))
    right = (right.join(F.broadcast(hot), key, "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    return left.join(right.drop(rows) if rows else right, [key, "part"], how).drop("part")
