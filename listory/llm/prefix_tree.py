"""Similar sets, found by descending a prefix tree.

Sets are sequences in one global order of their elements.  A tree stores equal
beginnings once, so the overlap of a set with all sets below a node is counted
once.  A subtree is left as soon as what remains of the two sets cannot lift
their overlap to the wanted similarity any more.

Sets only meet inside groups.  Spark deals groups into tiles of bounded size,
one tree each.  A group too large for a tile is cut into blocks that share a
common core, which joins the classes of different blocks; then only sets
outside the group's largest class are compared with the other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.llm.components import components
from listory.llm.skew import join_spread
from listory.session import checkpoint_dir

#: Elements that one tile holds, unless a single set has more.
TILE = 400_000


class PrefixTree:
    """Tree over ascending integer sequences, with runs of single children merged into one node.

    ``roots`` keeps sequences apart that don't belong together.  Sequences are
    renumbered in the order of the tree, in which each node covers a range.
    """

    def __init__(self, roots: np.ndarray, values: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        plain = values.astype(">u4")
        keys = [plain[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        self.order = np.array(sorted(range(len(keys)), key=lambda i: (roots[i], keys[i])), np.int64)
        self.values, self.starts, self.lengths = values, offsets[self.order], np.diff(offsets)[self.order]
        self.sizes, self.roots = sizes[self.order], roots[self.order]
        # number of leading elements shared with the sequence before; -1 between roots
        self.common = np.full(len(keys) + 1, -1, np.int64)
        for i in range(1, len(keys)):
            if self.roots[i] == self.roots[i - 1]:
                n = min(self.lengths[i], self.lengths[i - 1])
                differ = values[self.starts[i]:self.starts[i] + n] != values[self.starts[i - 1]:self.starts[i - 1] + n]
                self.common[i] = differ.argmax() if differ.any() else n
        self._build()

    def _build(self) -> None:
        edges = np.flatnonzero(self.common == -1)
        self.root_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        nodes, children = [], []                # first and last sequence, depth at the node's begin and end
        todo = [(a, b, 0) for a, b in zip(edges.tolist(), edges[1:].tolist())]
        at = 0
        while at < len(todo):
            low, high, depth = todo[at]
            inner = self.common[low + 1:high]
            end = int(inner.min()) if len(inner) else int(self.lengths[low])
            nodes.append((low, high, depth, end))
            first = len(todo)
            if len(inner):
                cuts = [low, *(np.flatnonzero(inner == end) + low + 1).tolist(), high]
                todo += [(a, b, end) for a, b in zip(cuts, cuts[1:])]
            children.append((first, len(todo)))
            at += 1
        self.low, self.high, self.depth, self.end = np.array(nodes, np.int64).T
        self.first_child, self.last_child = np.array(children, np.int64).T
        self.longest = np.maximum.reduceat(np.append(self.lengths, 0), np.stack([self.low, self.high], 1).ravel())[::2]
        self.smallest = np.minimum.reduceat(np.append(self.sizes, 0), np.stack([self.low, self.high], 1).ravel())[::2]

    def similar(self, i: int, marks: np.ndarray, percent: int, after: bool, label: np.ndarray) -> np.ndarray:
        """Sequences of another label that are similar to sequence ``i``, or of these only the ones after it.

        ``marks`` is an all-zero work array with one place for each element.
        Subtrees in which all sequences have the label of ``i`` are left out.
        """
        first, stop = self.low[self.root_of[i]], self.high[self.root_of[i]]
        others = np.append(0, np.cumsum(label[first:stop] != label[i]))
        if others[-1] == (others[i + 1 - first] if after else 0):
            return np.zeros(0, np.int64)
        own = self.values[self.starts[i]:self.starts[i] + self.lengths[i]]
        marks[own] = 1
        nodes, shared, found = np.array([self.root_of[i]]), np.zeros(1, np.int64), []
        while len(nodes):
            length = self.end[nodes] - self.depth[nodes]
            ends = np.cumsum(length)
            begin = self.starts[self.low[nodes]] + self.depth[nodes]
            place = np.arange(ends[-1]) + np.repeat(begin - (ends - length), length)
            hits = np.append(0, np.cumsum(marks[self.values[place]], dtype=np.int64))
            shared = shared + hits[ends] - hits[ends - length]
            last = np.where(length > 0, self.values[np.maximum(begin + length - 1, 0)], -1)
            remains = np.minimum(self.longest[nodes] - self.end[nodes], len(own) - np.searchsorted(own, last, side="right"))
            near = (100 + percent) * (shared + remains) >= percent * (self.sizes[i] + self.smallest[nodes])
            near &= others[self.high[nodes] - first] > others[self.low[nodes] - first]
            nodes, shared = nodes[near], shared[near]
            leaf = self.first_child[nodes] == self.last_child[nodes]
            found.append(self.low[nodes[leaf]])
            nodes, shared = nodes[~leaf], shared[~leaf]
            count = self.last_child[nodes] - self.first_child[nodes]
            nodes = np.arange(count.sum()) + np.repeat(self.first_child[nodes] - (np.cumsum(count) - count), count)
            shared = np.repeat(shared, count)
            if after:
                nodes, shared = nodes[ahead := self.high[nodes] > i + 1], shared[ahead]
        marks[own] = 0
        found = np.concatenate(found)
        return found[found > i] if after else found[found != i]


def _join(percent: int, everyone: bool):
    def join(tile: pa.Table) -> pa.Table:
        """Links that connect all similar sets of a tile: at most one for each set."""
        lists = tile.column("elements").combine_chunks()
        _, values = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        _, roots = np.unique(tile.column("group").to_numpy(), return_inverse=True)
        tree = PrefixTree(roots, values.astype(np.int64), offsets, tile.column("size").to_numpy())
        marks, label, links = np.zeros(len(values), np.int8), np.arange(len(roots)), []
        asks = tile.column("asks").to_numpy()[tree.order]
        for i in np.flatnonzero(asks & ((tree.high - tree.low)[tree.root_of] > 1)).tolist():
            found = tree.similar(i, marks, percent, everyone, label)
            classes, one_each = np.unique(label[found], return_index=True)
            if len(classes):
                links += [(i, j) for j in found[one_each].tolist()]
                label[np.isin(label, classes)] = label[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        nodes = tile.column("node").to_numpy()[tree.order]
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return join


def similar_sets(sets: DataFrame, groups: DataFrame, percent: int = 80, tile: int = TILE) -> DataFrame:
    """Connect sets of one group whose overlap is at least ``percent`` of their union.

    ``sets`` has ``node`` (long, unique), ``elements`` (ascending longs, no
    repeats) and ``size``, which also counts elements that no other set has and
    that may be left out.  ``groups`` has distinct pairs of ``group`` (long)
    and ``node``; a set may be in several groups.  Returns the connected
    classes as ``node, component`` for each set that is linked with another.
    """
    spark = sets.sparkSession
    checkpoint_dir(spark)
    members = groups.join(sets.select("node", (F.size("elements") + 1).cast("long").alias("weight")), "node")
    totals = members.groupBy("group").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).filter("n > 1")
    members = join_spread(members, totals, "group", rows="n").select(
        "group", "node", "weight", "total", F.ceil(F.col("total") / tile).alias("blocks")).checkpoint()
    small = members.agg(F.sum(F.when(F.col("blocks") == 1, F.col("weight")))).first()[0] or 0
    tiles = -(-small // tile) or 1

    # a core of about half a tile stands in every block of a large group
    draw = F.pmod(F.xxhash64("node"), F.col("total"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = members.select("group", "node", F.lit(True).alias("asks"), "blocks", F.explode(
        F.when(draw < tile // 2, every("blocks")).otherwise(F.array(block))).alias("block"))
    place = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tiles))).otherwise(F.xxhash64("group", "block"))
    links = _linked(dealt.withColumn("tile", place), sets, percent, True)
    large = members.filter("blocks > 1")
    found = components(links)
    if large.isEmpty():
        return found

    classed = (large.join(found, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component").checkpoint())
    main = (classed.groupBy("group", "class").agg(F.sum("weight").alias("held")).groupBy("group")
            .agg(F.max(F.struct("held", "class")).alias("main"), (F.sum("held") - F.max("held")).alias("rest"))
            .select("group", F.col("main.class").alias("main"), F.ceil(F.col("rest") / tile).alias("ask_blocks")).filter("ask_blocks > 0"))
    classed = join_spread(classed, main, "group")
    asked = F.pmod(F.xxhash64("node", F.lit(2)), F.col("ask_blocks"))
    stored = classed.select("group", "node", F.lit(False).alias("asks"), block.alias("block"), F.explode(every("ask_blocks")).alias("ask_block"))
    asking = classed.filter("class <> main").select("group", "node", F.lit(True).alias("asks"), F.explode(every("blocks")).alias("block"),
                                                    asked.alias("ask_block"))
    dealt = stored.union(asking).groupBy("group", "node", "block", "ask_block").agg(F.max("asks").alias("asks"))
    more = _linked(dealt.withColumn("tile", F.xxhash64("group", "block", "ask_block")), sets, percent, False)
    return components(found.toDF("a", "b").union(more))


def _linked(dealt: DataFrame, sets: DataFrame, percent: int, everyone: bool) -> DataFrame:
    """Join the sets of each tile; ``everyone`` if all of its sets ask."""
    return (dealt.select("tile", "group", "node", "asks").join(sets, "node")
            .select("tile", "group", "node", "asks", F.col("size").cast("long").alias("size"), "elements")
            .groupBy("tile").applyInArrow(_join(percent, everyone), "a long, b long").checkpoint())
