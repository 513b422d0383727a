"""Similarity join of documents on their sets of word n-grams.

A text is the set of its five-word shingles.  Two texts link when their sets
overlap in 80% of the union.  The join is exact:

* Equal sets are one from the start.
* Of any two similar sets, each shares some of its first elements with the
  other, in whatever order all sets are sorted.  Texts whose first elements
  recur too rarely are dropped before anything else is known of them.
* The sets left are sorted by how many sets hold an element, rarest first.
  The sets that share one of their first elements form a group, named after
  its smallest member, so that near copies share few groups.
* Groups are searched with prefix trees, see ``prefix_tree``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listory.llm.prefix_tree import similar_sets
from listory.llm.skew import broadcast_if_small, join_spread
from listory.llm.words import mix, runs, slices, words
from listory.session import checkpoint_dir, free_shuffles

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Of two similar texts with n shingles, one in so many must recur among the first ones of both.
RECUR = 16


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and offsets into them.

    A text of fewer words is one shingle of all its words.
    """
    hashes, offsets = words(texts, lower=True)
    found, row, _ = runs(hashes, offsets, length)
    for n in range(1, length):
        short = np.flatnonzero(np.diff(offsets) == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole * _GOLDEN + hashes[offsets[short] + k])
        found, row = np.append(found, whole), np.append(row, short)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[:len(found)]
    return found[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _names(found: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A 128-bit digest of each set; none for an empty one."""
    return [hashlib.blake2b(found[a:b].tobytes(), digest_size=16).digest() if b > a else None
            for a, b in zip(offsets.tolist(), offsets[1:].tolist())]


def _lists(found: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The first ``keep`` elements of each set."""
    place = np.arange(len(found)) - np.repeat(offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(keep)), pa.int32()),
                                    pa.array(found[place < np.repeat(keep, np.diff(offsets))].view(np.int64)))


def _begin(length: int, percent: int):
    """Name, size and first elements of each text's set."""
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, offsets = shingle_sets(batch.column("text"), length)
            size = np.diff(offsets)
            first = np.minimum(size, size - (size * percent + 99) // 100 + 1 + size // RECUR)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"), pa.array(_names(found, offsets), pa.binary()),
                                              pa.array(size), _lists(found, offsets, first)], ["id", "row_key", "name", "size", "first"])
    return begin


def _whole(length: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, offsets = shingle_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays([pa.array(_names(found, offsets), pa.binary()), pa.array(np.diff(offsets)),
                                              _lists(found, offsets, np.diff(offsets))], ["name", "size", "elements"])
    return whole


def _needed(size: Column, percent: int) -> Column:
    """Least overlap of a set of this size with a similar one."""
    return F.floor((size * percent + 99) / 100).cast("long")


def _candidates(texts: DataFrame, percent: int) -> DataFrame:
    """Texts whose first elements recur often enough for a similar set to exist."""
    first = texts.select(F.xxhash64("name").alias("key"), F.explode("first").alias("element"))
    often = first.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    recurring = join_spread(first, often, "element", rows="n").groupBy("key").agg(F.count("*").alias("recur"))
    least = 1 + F.floor(_needed(F.col("size"), percent) / RECUR)
    return (texts.select(F.xxhash64("name").alias("key"), "row_key", "size").join(recurring, "key")
            .filter(F.col("recur") >= least).select("row_key").distinct())


def _by_rarity(sets: DataFrame, percent: int) -> DataFrame:
    """Leave out elements that only one set has, and sort the others by the number of their sets.

    The order is part of the element: the count's number of bits, then the
    hash.  Sets that share too little with all others go.
    """
    told = sets.select("node", F.explode("elements").alias("element"))
    held = (told.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1")
            .select("element", "n", (F.shiftleft(F.length(F.bin("n")).cast("long"), 56) + F.shiftrightunsigned("element", 8)).alias("ranked")).checkpoint())
    ordered = join_spread(told, held, "element", rows="n").groupBy("node").agg(F.sort_array(F.collect_set("ranked")).alias("elements"))
    return ordered.join(sets.select("node", "size"), "node").filter(F.size("elements") >= _needed(F.col("size"), percent))


def linked_classes(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Classes of documents that are connected by links between similar texts.

    Texts are compared as sets of ``length``-word shingles, the case of A-Z
    ignored; they link when the overlap is at least ``percent`` of the union.
    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the
    set) and ``component_id``, the smallest id that links lead to.  A text of
    fewer words is one shingle.  Null texts and texts without words have no
    shingles and link with nothing.  Repeated rows link with each other.  Null
    ids stay; a component has a null id only if all its ids are null.  Other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    begun = rows.mapInArrow(_begin(length, percent), f"id {id_type}, row_key long, name binary, size long, first array<long>").checkpoint()
    texts = begun.filter("size > 0").groupBy("name").agg(
        F.min("row_key").alias("row_key"), F.first("size").alias("size"), F.first("first").alias("first"))
    wanted = _candidates(texts, percent).checkpoint()
    free_shuffles(docs.sparkSession)
    whole = (rows.select("row_key", "text").join(broadcast_if_small(wanted), "row_key", "left_semi").select("text")
             .mapInArrow(_whole(length), "name binary, size long, elements array<long>").dropDuplicates(["name"])
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    sets = _by_rarity(whole, percent).checkpoint()
    free_shuffles(docs.sparkSession)

    # elements that only one set has come first of all and count as the first elements, too
    first = F.col("size") - _needed(F.col("size"), percent) + 1 - (F.col("size") - F.size("elements"))
    heads = sets.select("node", F.explode(F.slice("elements", F.lit(1), first.cast("int"))).alias("element"))
    leaders = heads.groupBy("element").agg(F.min("node").alias("group"), F.count("*").alias("n")).filter("n > 1")
    groups = join_spread(heads, leaders, "element", rows="n").select("group", "node").distinct().checkpoint()
    names = whole.select("node", "name")
    found = join_spread(similar_sets(sets, groups, percent).join(names, "node"), names.toDF("component", "class"), "component")

    classed = join_spread(begun.select("id", "size", "name"), found.select("name", "class"), "name", "left").select(
        "id", "size", F.coalesce("class", "name").alias("class")).checkpoint()
    smallest = classed.groupBy("class").agg(F.min("id").alias("smallest"), F.count("*").alias("n"))
    return join_spread(classed, smallest, "class", "left", rows="n").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))
