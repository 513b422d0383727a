"""Near-duplicate classes by weighted MinHash over word shingles.

A text is the multiset of its five-word shingles.  Each shingle runs Poisson
processes over the weight axis, one for every dyadic weight interval that its
multiplicity reaches; points above the multiplicity are thinned out.  The
first point to hit each signature register wins, so two registers agree with a
probability equal to the weighted Jaccard similarity (BagMinHash).  Registers
are banded into buckets, and the overlap of whole multisets is verified inside
them.

Buckets are never expanded into all pairs of rows.  Each is named after its
first text, so that the many buckets of a crowd become few groups, and a prefix
tree over a group's multisets finds the links that connect its classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.llm.prefix_tree import similar_sets
from listory.llm.skew import broadcast_if_small, join_spread
from listory.llm.words import mix, runs, slices, words
from listory.session import checkpoint_dir, free_shuffles

BANDS, ROWS = 24, 4
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle; a shorter text is one shingle of all its words."""
    hashes, offsets = words(texts)
    found, row, _ = runs(hashes, offsets, size)
    for n in range(1, size):
        short = np.flatnonzero(np.diff(offsets) == n)
        if len(short):
            whole = hashes[offsets[short][:, None] + np.arange(n)]
            mark = np.full(len(short), n, np.uint64)
            for k in range(n):
                mark = mix(mark * _GOLDEN + whole[:, k])
            found, row = np.append(found, mark), np.append(row, short)
    return found, row


def _counted(found: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, shingle) pairs with their multiplicities."""
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return found[first], row[first], np.diff(np.append(first, len(found)))


def signatures(found: np.ndarray, row: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures (``n_rows`` x ``size`` 32-bit values) of shingle multisets.

    Rows without shingles get zeros.
    """
    shingle, owner, weight = _counted(found, row)
    total = np.bincount(owner, weight, n_rows)
    seeds, owners, weights, lows = [shingle], [owner], [weight], [np.zeros(len(shingle))]
    low = 1
    while (more := weight > low).any():         # weight intervals [1, 2), [2, 4), [4, 8) ...
        seeds.append(mix(~mix(shingle[more] + np.uint64(low))))
        owners.append(owner[more])
        weights.append(weight[more])
        lows.append(np.full(more.sum(), float(low)))
        low *= 2
    seed, owner, weight, low = map(np.concatenate, (seeds, owners, weights, lows))
    width = np.maximum(low, 1.0)

    empty = np.uint64(2**64 - 1)
    best = np.full(n_rows * size, empty)
    horizon = size * (np.log(size) + 6) / np.maximum(total, 1)
    todo = np.arange(len(seed))
    while len(todo):                            # again with a later horizon while registers are unfilled
        live, time, state = todo, np.zeros(len(todo)), seed[todo]
        while len(live):
            state = mix(state + _GOLDEN)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width[live]
            on = time <= horizon[owner[live]]
            live, time, state = live[on], time[on], state[on]
            point = mix(state ^ _GOLDEN)
            height = (point >> np.uint64(40)).astype(np.float64) / 2.0**24
            hit = low[live] + height * width[live] < weight[live]
            register = (point & np.uint64(0xFFFFF)) % np.uint64(size)
            packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (state >> np.uint64(32))
            np.minimum.at(best, (owner[live] * size + register.astype(np.int64))[hit], packed[hit])
        open_rows = (best.reshape(n_rows, size) == empty).any(axis=1)
        todo = np.flatnonzero(open_rows[owner])
        horizon = horizon * 2
    best[best == empty] = 0
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_rows, size)


def _sign(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, row = _shingles(batch.column("text"), shingle)
            size = np.bincount(row, minlength=batch.num_rows)
            values = signatures(found, row, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                bucket = mix(bucket * _GOLDEN + values[:, :, k])
            filled = size > 0
            ends = np.append(0, np.cumsum(filled * BANDS))
            buckets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket[filled].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), batch.column("name"), pa.array(size), buckets],
                ["id", "row_key", "name", "size", "buckets"])
    return sign


def _multisets(shingle: int):
    def multisets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingle multisets as sets: the second occurrence of a shingle is another element than the first."""
        for batch in slices(batches, "text"):
            found, row = _shingles(batch.column("text"), shingle)
            order = np.lexsort((found, row))
            found, row = found[order], row[order]
            new = np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[:len(found)]
            place = np.arange(len(found))
            elements = mix(found + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * _GOLDEN).view(np.int64)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(elements[np.lexsort((elements, row))]))],
                ["node", "size", "elements"])
    return multisets


def near_duplicate_classes(docs: DataFrame, shingle: int = 5, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each row the class of texts it is linked with by near-duplicate pairs.

    Two texts are linked when the multisets of their ``shingle``-word shingles
    overlap in at least ``percent`` of their union; classes are the connected
    components.  Returns one row per row of ``docs``: the id and
    ``class_id``, the smallest id in the class.  A text of fewer words is one
    shingle; texts that are null or have no word are alone in their class (rows
    with equal such texts and ids share it).  Equal texts are always together.
    Null ids stay, and sort last.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                       F.unhex(F.md5(text_col)).alias("name"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = rows.mapInArrow(_sign(shingle), f"id {id_type}, row_key long, name binary, size long, buckets array<long>").checkpoint()
    texts = (signed.filter("size > 0").groupBy("name").agg(F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("group"), F.count("*").alias("n")).filter("n > 1").checkpoint()
    groups = join_spread(members, leaders, "bucket", rows="n").select("group", "node").distinct().checkpoint()
    wanted = texts.join(groups.select("node").distinct(), "node", "left_semi").select("node", "name", "row_key").checkpoint()
    free_shuffles(docs.sparkSession)

    sets = (rows.select("row_key", "name", "text").join(broadcast_if_small(wanted), ["row_key", "name"])
            .dropDuplicates(["node"]).mapInArrow(_multisets(shingle), "node long, size long, elements array<long>").checkpoint())
    names = wanted.select("node", "name")
    found = join_spread(similar_sets(sets, groups, percent).join(names, "node"), names.toDF("component", "class"), "component")
    free_shuffles(docs.sparkSession)
    alone = F.when(F.col("size") == 0, F.unhex(F.hex("row_key"))).otherwise(F.col("name"))
    classed = (join_spread(signed.select("id", "row_key", "size", "name"), found.select("name", "class"), "name", "left")
               .select("id", F.coalesce("class", alone).alias("class")).checkpoint())
    smallest = classed.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("n"))
    return join_spread(classed, smallest, "class", rows="n").select(F.col("id").alias(id_col), "class_id")
