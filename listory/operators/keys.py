"""Surrogate keys for new warehouse rows.

New rows get ``max(existing id) + rank by natural key``; existing ids never
change, so the result does not depend on how the batch was partitioned.

Ranking never funnels rows through one task: the new rows are range-partitioned
and sorted by the natural key, checkpointed so the partitioning is fixed, and
counted per partition (one small row per partition reaches the driver); a row's
id is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listory.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits



def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df`` (0 when empty); one scalar reaches the driver."""
    value = df.agg(F.max(id_col)).collect()[0][0]
    return int(value) if value is not None else 0


def max_ids(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Largest id of several tables in one job: ``{name: (df, id column)}`` -> ``{name: max}``."""
    parts = [df.agg(F.max(F.col(col).cast("long")).alias("m")).select(F.lit(name).alias("t"), "m")
             for name, (df, col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: int(r["m"]) if r["m"] is not None else 0 for r in out.collect()}


def assign_keys(new_rows: DataFrame, id_col: str, order_cols: list[str], start: int,
                id_type=T.LongType(), num_partitions: int | None = None) -> DataFrame:
    """Number new rows ``start + 1 ...`` in natural-key order."""
    spark = new_rows.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ordered = (new_rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .checkpoint(eager=True))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = dict(tagged.groupBy("_pid").count().collect())
    if not counts:
        return ordered.withColumn(id_col, F.lit(None).cast(id_type)).limit(0)
    offsets, running = [], 0
    for pid in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset: Column = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (tagged.withColumn(id_col, (F.lit(start) + offset + position + 1).cast(id_type))
            .drop("_pid", "_mid"))
