"""Ranked lexical search: the best documents for each of many short texts.

Each task holds its documents as a grid of terms and documents, in which a cell
is what the term adds to the document's score.  A K2-treap stores the grid: a
quadtree without its empty parts, whose nodes know the largest value below
them.  A search follows the rows of all its terms down the tree at once.  The
largest values on these paths add up to a bound for a whole range of
documents, so ranges are split best first, and most are never split.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listory.llm.words import NOT_IN_TERMS, slices, words
from listory.session import checkpoint_dir

#: Items searched in one pass over the documents; more take more passes.
ITEMS = 10_000
#: Documents and term occurrences in one grid, unless one document has more.
GRID_DOCS, GRID_CELLS = 8192, 2_000_000
#: Ranges split at once.
WIDTH = 256


def _spread(x: np.ndarray) -> np.ndarray:
    """Move the lower 32 bits of each value to its even places."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


class Treap:
    """K2-treap over distinct cells of a grid; node 0 stands for empty cells, ``root`` for the whole grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int, height: int):
        self.levels = max(1, int(max(width, height) - 1).bit_length())
        codes = _spread(rows.astype(np.int64)) << 1 | _spread(columns.astype(np.int64))
        order = np.argsort(codes, kind="stable")
        codes, best, first = codes[order], values[order], 1
        tops, children = [np.zeros(1, np.int64), best], [np.zeros((1 + len(codes), 4), np.int32)]
        for _ in range(self.levels):
            parent = codes >> 2
            starts = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])) if len(codes) else np.zeros(0, np.int64)
            below = np.zeros((len(starts), 4), np.int32)
            below[np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes)))), codes & 3] = np.arange(first, first + len(codes))
            first += len(codes)
            best = np.maximum.reduceat(best, starts) if len(starts) else best
            codes = parent[starts]
            tops.append(best)
            children.append(below)
        self.top, self.children = np.concatenate(tops), np.concatenate(children).ravel()
        self.root = len(self.top) - 1

    def best(self, rows: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` largest sums over ``rows``, and the sums; equal sums by column.

        Sums below ``least`` don't count.
        """
        columns, sums, serial = np.zeros(0, np.int64), np.zeros(0, np.int64), count()
        heap = [(0, next(serial), 0, np.zeros(1, np.int64), np.full((1, len(rows)), self.root), np.array([self.top[self.root] * len(rows)]))]
        while heap:
            _, _, level, ranges, nodes, bounds = heapq.heappop(heap)
            if not (use := bounds >= least).all():
                ranges, nodes = ranges[use], nodes[use]
            if not len(ranges):
                continue
            level += 1
            corner = nodes * 4 + (rows >> (self.levels - level) & 1) * 2
            nodes = np.concatenate([self.children[corner], self.children[corner + 1]])
            ranges = np.concatenate([ranges * 2, ranges * 2 + 1])
            bounds = self.top[nodes].sum(axis=1)
            use = np.flatnonzero(bounds >= least)
            use = use[np.argsort(-bounds[use], kind="stable")]
            if level == self.levels:
                columns, sums = np.append(columns, ranges[use]), np.append(sums, bounds[use])
                order = np.lexsort((columns, -sums))[:k]
                columns, sums = columns[order], sums[order]
                if len(sums) == k:
                    least = max(least, int(sums[-1]))
                continue
            for at in range(0, len(use), WIDTH):
                part = use[at:at + WIDTH]
                heapq.heappush(heap, (-int(bounds[part[0]]), next(serial), level, ranges[part], nodes[part], bounds[part]))
        return columns, sums


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return words(texts, lower=True, separators=NOT_IN_TERMS)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = _terms(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(row)), pa.array(hashes.view(np.int64))], ["item", "term"])


def _count(known):
    """Number of terms of each document, and how often it holds those of ``known``."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in slices(batches, "text"):
            hashes, offsets = _terms(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            there = vocabulary[place] == hashes
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            cells, times = np.unique(row[there] * len(vocabulary) + place[there], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(ends, pa.array((cells % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["id", "n", "terms", "times"])
    return tell


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into documents for one grid each, sorted by id; null ids come last."""
    for batch in batches:
        cells = np.cumsum(pa.compute.list_value_length(batch.column("terms")).to_numpy())
        cuts = np.flatnonzero(np.diff(np.maximum(cells // GRID_CELLS, np.arange(len(cells)) // GRID_DOCS), prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            part = batch.slice(a, b - a)
            yield part.take(pa.compute.array_sort_indices(part.column("id")))


def _search(known, k: int):
    """The best documents of a task's grids for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, n_docs, n_terms = known.value
        best = np.zeros((len(items), k), np.int64)                 # largest sums so far, ascending
        for batch in _grids(batches):
            n = batch.column("n").to_numpy()
            length = 10 + 90 * n * n_docs // n_terms
            column = np.repeat(np.arange(len(n)), pa.compute.list_value_length(batch.column("terms")).to_numpy())
            row, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
            value = weights[row] * (1_000_000_000 * times // (1000 * times + 8 * length[column]))
            row, column, value = (x[value > 0] for x in (row, column, value))
            treap, found = Treap(row, column, value, len(n), len(weights)), []
            for i, terms in enumerate(items):
                columns, sums = treap.best(terms, k, max(1, int(best[i, 0])))
                if len(sums):
                    best[i] = np.sort(np.append(best[i], sums))[-k:]
                    found.append((np.full(len(sums), i), columns, sums))
            if found:
                item, columns, sums = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(item), batch.column("id").take(pa.array(columns)), pa.array(sums)], ["number", "id", "score"])
    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", items_at_once: int = ITEMS) -> DataFrame:
    """The ``k`` highest-scoring documents for the text of each item.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, the case of A-Z ignored.  A rare term counts more than a
    common one, its repeats count ever less, and long documents are marked
    down.  All documents are ranked; their statistics are those of the whole
    table.  Returns ``item_id, rank, doc_id, score``.  Documents without a
    common term are left out, and so are items without terms.  Equal scores go
    by ascending id, null ids last.  Rows that repeat an item's id add their
    terms to it; repeated documents are ranked each.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    asked = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()
    asked = asked.mapInArrow(_item_terms, f"item {item_type}, term long").distinct().checkpoint()
    passes = -(-asked.select("item").distinct().count() // items_at_once)
    out = spark.createDataFrame([], f"item {item_type}, rank int, id {id_type}, score long")
    for part in range(passes):
        chosen = (asked.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == part)
                  .groupBy("item").agg(F.collect_list("term").alias("terms")).collect())
        if chosen:
            out = out.union(_rank(rows, chosen, k, id_type, item_type))
    return out.toDF(item_id_col, "rank", id_col, "score")


def _rank(rows: DataFrame, chosen: list, k: int, id_type: str, item_type: str) -> DataFrame:
    spark = rows.sparkSession
    terms = [np.array(item.terms, np.int64).view(np.uint64) for item in chosen]
    vocabulary = np.unique(np.concatenate(terms))
    counted = rows.mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)),
                              f"id {id_type}, n long, terms array<int>, times array<int>").filter("n > 0").checkpoint()
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    known = spark.sparkContext.broadcast(([np.searchsorted(vocabulary, t) for t in terms], weights, n_docs, n_terms))
    found = counted.mapInArrow(_search(known, k), f"number long, id {id_type}, score long")
    names = spark.createDataFrame([(i, item.item) for i, item in enumerate(chosen)], f"number long, item {item_type}")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(F.broadcast(names), "number").select("item", "rank", "id", "score"))
