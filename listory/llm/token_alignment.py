"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text.  Places where both have a boundary
divide it into groups, and every token of one side links with every token of
the other side in its group.  How many documents hold a linked pair tells which
tokens of the two vocabularies correspond.

Most groups are one token on each side with the same bytes.  A map from each id
to the id of the same bytes, made once, recognises such pairs, and they are
counted in vectors as long as the vocabulary.  Only pairs of other groups are
shuffled.

No token of either side goes on from a word into the space behind it.  So texts
are cut there into stretches that are aligned on their own, and a task aligns
each frequent stretch once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.llm.bpe import SPLIT
from listory.llm.skew import join_spread
from listory.llm.words import slices
from listory.session import checkpoint_dir

#: Links of one group that are listed one by one; larger groups are listed by distinct ids.
LISTED = 4096
#: Bytes, roughly, that a task spends on remembered stretches before it starts afresh.
REMEMBERED = 100_000_000
#: Stretches that are encoded in one go.
TOGETHER = 500


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (``left``) and a SentencePiece model (``right``), from the contents of their files."""

    def __init__(self, left: bytes, right: bytes):
        self.files = left, right

    def __reduce__(self):
        return TokenizerPair, self.files

    @cached_property
    def _left(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("left", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={token: i for i, token in enumerate(self.left_bytes) if token})

    @cached_property
    def _right(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def left_bytes(self) -> list[bytes]:
        """Bytes of each id; special tokens have none."""
        read, letters = json.loads(self.files[0]), _byte_letters()
        special = {token["id"] for token in read["added_tokens"]}
        out = [b""] * (1 + max(special.union(read["model"]["vocab"].values())))
        for token, i in read["model"]["vocab"].items():
            if i not in special:
                out[i] = bytes(map(letters.__getitem__, token))
        return out

    @cached_property
    def right_bytes(self) -> list[bytes]:
        model = self._right
        return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                for i in range(model.get_piece_size())]

    @cached_property
    def same(self) -> np.ndarray:
        """For each left id the right id of the same bytes, or -1; pieces go before single bytes."""
        model = self._right
        ids = {token: i for i, token in enumerate(self.right_bytes) if model.is_byte(i)}
        ids |= {token: i for i, token in enumerate(self.right_bytes) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        return np.array([ids.get(token, -1) if token else -1 for token in self.left_bytes], np.int64)

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (self.left_bytes, self.right_bytes))

    @cached_property
    def written(self) -> list[bytes]:
        """Each id in decimal with what follows it: left ids before ``,`` and before ``|``, right ids before ``,`` and before ``;``."""
        return [b"%d%s" % (i, mark) for n, marks in ((len(self.left_bytes), (b",", b"|")), (len(self.right_bytes), (b",", b";")))
                for mark in marks for i in range(n)]

    @cached_property
    def stretches(self) -> re.Pattern:
        """Matches one after the other the stretches of a text with a space in front; each begins with a space.

        The split pattern ends a token where a space follows a word.  If a
        piece of the other side goes on there, a text is one stretch.
        """
        crossed = any(re.search("[^▁]▁", self._right.id_to_piece(i)) for i in range(self._right.get_piece_size()))
        return re.compile(r"(?s).+" if crossed else r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")

    def encode(self, stretches: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The stretches in a new order, the ids of both sides for all of them in a row, and the bytes of each.

        Stretches that either side does not give back byte for byte have no ids
        and no bytes.
        """
        # white space at the end is cut differently when a word follows, and a lone space needs a word before it
        inner = [x for x in stretches if not x[-1].isspace()]
        alone = [[" .", x] for x in stretches if x[-1].isspace()]
        names, left, right, size = [], [], [], []
        for todo in ([inner[i:i + TOGETHER] for i in range(0, len(inner), TOGETHER)], alone):
            texts = ["".join(row) for row in todo]
            for row, whole, b in zip(todo, texts, self._right.encode([text[1:] for text in texts], num_threads=1), strict=True):
                a, plain = self._left.encode_ordinary(whole), whole.encode()
                if b"".join(map(self.left_bytes.__getitem__, a)) == plain == b"".join(map(self.right_bytes.__getitem__, b)):
                    names += row
                    left.append(np.array(a, np.int64))
                    right.append(np.array(b, np.int64))
                    size += [len(x.encode()) for x in row]
                elif todo is alone:
                    names.append(row[1])
                    size.append(0)
                else:
                    alone += [[" .", x] for x in row]
        join = lambda ids: np.concatenate(ids) if ids else np.zeros(0, np.int64)
        return names, join(left), join(right), np.array(size, np.int64)


def _cross(a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of ``a`` and ``b`` within groups of ``p`` and ``q`` members; also each pair's group."""
    links = p * q
    group = np.repeat(np.arange(len(p)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    return a[(np.cumsum(p) - p)[group] + place // q[group]], b[(np.cumsum(q) - q)[group] + place % q[group]], group


class Stretches:
    """The alignment of every stretch seen so far, found by its place."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.written: list[bytes] = []
        self.figures = np.zeros((4, 0), np.int64)           # tokens of both sides, groups and links; none if a side changes the text
        self.ends = np.zeros(1, np.int64)                   # of each stretch's distinct pairs
        self.codes = self.times = np.zeros(0, np.int64)
        self.held = 0

    def look_up(self, texts: list[list[str]]) -> None:
        """Make the stretches of these texts known."""
        if self.held > REMEMBERED:
            self.clear()
        if new := set(chain.from_iterable(texts)).difference(self.place):
            self.learn(list(new))

    def learn(self, stretches: list[str]) -> None:
        pair = self.pair
        left_size, right_size = map(len, (pair.left_bytes, pair.right_bytes))
        names, a, b, size = pair.encode(stretches)
        n = len(names)
        borders = np.append(0, np.cumsum(size))
        ends = [np.cumsum(length[ids]) for length, ids in zip(pair.lengths, (a, b), strict=True)]
        here = np.zeros((2, borders[-1] + 1), bool)
        here[0, ends[0]] = here[1, ends[1]] = True
        both = here[0] & here[1]
        last_a, last_b = both[ends[0]], both[ends[1]]                       # tokens that end a group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        n_groups = int(last_a.sum())
        p, q = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        cuts = [np.searchsorted(x, borders, side="right") for x in (*ends, np.flatnonzero(both))]

        # the groups written out: all left ids of a group, then its right ones
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(q) - q)[group_a]] = a + last_a * left_size
        order[np.arange(len(b)) + np.cumsum(p)[group_b]] = 2 * left_size + b + last_b * right_size
        tokens, marks = list(map(pair.written.__getitem__, order.tolist())), (cuts[0] + cuts[1]).tolist()
        written = [b"".join(tokens[x:y]) for x, y in zip(marks, marks[1:])]

        owner = np.repeat(np.arange(n), np.diff(cuts[2]))                   # stretch of each group
        single = (p == 1) & (q == 1)
        of, code, times = [owner[single]], [a[single[group_a]] * right_size + b[single[group_b]]], [np.ones(single.sum(), np.int64)]
        listed = ~single & (p * q <= LISTED)
        x, y, group = _cross(a[listed[group_a]], b[listed[group_b]], p[listed], q[listed])
        of.append(owner[listed][group])
        code.append(x * right_size + y)
        times.append(np.ones(len(x), np.int64))
        for g in np.flatnonzero(~single & ~listed):
            (x, n_x), (y, n_y) = (np.unique(ids[slice(*np.searchsorted(groups, [g, g + 1]))], return_counts=True)
                                  for ids, groups in ((a, group_a), (b, group_b)))
            code.append((x[:, None] * right_size + y).ravel())
            times.append((n_x[:, None] * n_y).ravel())
            of.append(np.full(len(code[-1]), owner[g]))
        of, code, times = _summed(*map(np.concatenate, (of, code, times)), left_size * right_size)

        self.place.update(zip(names, range(len(self.written), len(self.written) + n), strict=True))
        self.written += written
        links = np.bincount(owner, p * q, n).astype(np.int64)
        self.figures = np.concatenate([self.figures, np.stack([*map(np.diff, cuts), links])], axis=1)
        self.ends = np.append(self.ends, self.ends[-1] + np.searchsorted(of, np.arange(1, n + 1)))
        self.codes, self.times = np.append(self.codes, code), np.append(self.times, times)
        self.held += 300 * n + 16 * len(code) + int(size.sum()) + sum(map(len, written))


def _summed(owner: np.ndarray, code: np.ndarray, times: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each owner in ascending order, with their number of links."""
    keys, place = np.unique(owner * span + code, return_inverse=True)
    return keys // span, keys % span, np.bincount(place, times, len(keys)).astype(np.int64)


def align(pair: TokenizerPair, texts: list[str | None], known: Stretches | None = None) -> dict[str, np.ndarray | list]:
    """Figures of each text, and its distinct linked pairs with their number of links.

    ``doc``, ``code`` and ``times`` list the pairs; a code is the left id times
    the size of the right vocabulary, plus the right id.  Texts that are null or
    empty, or that either side does not give back byte for byte, have none.
    ``known`` remembers stretches from one call to the next.
    """
    known, n = known or Stretches(pair), len(texts)
    cut = [pair.stretches.findall(" " + text) if text else [] for text in texts]
    known.look_up(cut)
    counts = np.fromiter(map(len, cut), np.int64, n)
    place, doc = np.fromiter(map(known.place.__getitem__, chain.from_iterable(cut)), np.int64, counts.sum()), np.repeat(np.arange(n), counts)
    whole = np.bincount(doc, known.figures[0, place] == 0, n) == 0
    place, doc = place[whole[doc]], doc[whole[doc]]
    ends = np.searchsorted(doc, np.arange(n + 1))
    n_a, n_b, n_groups, n_links = (np.diff(np.append(0, np.cumsum(x[place]))[ends]) for x in known.figures)
    written, marks = list(map(known.written.__getitem__, place.tolist())), ends.tolist()
    digests = [hashlib.sha256(b"".join(written[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(marks, marks[1:])]

    pairs = np.diff(known.ends)[place]
    listed = np.arange(pairs.sum()) + np.repeat(known.ends[place] - (np.cumsum(pairs) - pairs), pairs)
    doc, code, times = _summed(np.repeat(doc, pairs), known.codes[listed], known.times[listed], len(pair.left_bytes) * len(pair.right_bytes))
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests, "doc": doc, "code": code, "times": times}


_FIGURES = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def _aligned(shared):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value
        known = Stretches(pair)
        right_size = len(pair.right_bytes)
        for batch in slices(batches, "text"):
            out = align(pair, batch.column("text").to_pylist(), known)
            left = out["code"] // right_size
            same = pair.same[left] == out["code"] % right_size

            def lists(use, values, kind):
                ends = np.searchsorted(out["doc"][use], np.arange(batch.num_rows + 1))
                return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[use], kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(out[name]) for name in _FIGURES), lists(same, left, pa.int32()), lists(same, out["times"], pa.int32()),
                 lists(~same, out["code"], pa.int64()), lists(~same, out["times"], pa.int32())],
                ["id", *_FIGURES, "same", "same_times", "codes", "code_times"])
    return aligned


def _count_same(size: int):
    """Number of documents for each left id that they hold linked with the id of the same bytes."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["a", "n"])
    return counted


def _sum_same(shared):
    """Links with the id of the same bytes: the sum of their counts, and how many are their left id's best."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            lists = batch.column("same")
            ids, times = lists.flatten().to_numpy(), batch.column("same_times").flatten().to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(x))[ends])) for x in (times * counts[ids], times * (counts[ids] == best[ids]))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("row", "id", *_FIGURES)), *sums],
                                             ["row", "id", *_FIGURES, "count_sum", "n_best"])
    return summed


def share_tokenizers(spark: SparkSession, folder: str | None = None):
    """Send the files of both tokenizers to every executor (two MB); the folder is $TOKENIZER_DIR by default."""
    read = lambda name: open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb").read()
    return spark.sparkContext.broadcast(TokenizerPair(read("byte_bpe_50k.json"), read("piece_bpe_32k.model")))


def align_tokenizers(docs: DataFrame, tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizations of every whole text, and rate its links by the whole corpus.

    ``tokenizers`` comes from :func:`share_tokenizers`.  Returns one row per
    row of ``docs``: the id; ``n_a`` and ``n_b`` tokens; ``n_groups``;
    ``n_links``; ``n_best``, the links whose pair is in as many documents as any
    pair of its left id; ``count_sum``, the number of documents of each link's
    pair, summed; and ``groups_sha256`` of the groups, written like
    ``1,2|3;4|5``.  Null and empty texts, and texts that a tokenizer changes,
    have zeros and an empty digest.  Repeated rows count as documents of their
    own.  Ids may be null.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    left_size, right_size = map(len, (tokenizers.value.left_bytes, tokenizers.value.right_bytes))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    figures = f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = rows.mapInArrow(_aligned(tokenizers), f"{figures}, same array<int>, same_times array<int>, codes array<long>, code_times array<int>"
                              ).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # at most one row for each id of the left vocabulary reaches the driver
    same = aligned.select("same").mapInArrow(_count_same(left_size), "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pairs = aligned.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n")).checkpoint()
    counts, best = np.zeros((2, left_size), np.int64)
    for a, n in same.collect():
        counts[a] = n
    for a, n in pairs.groupBy(F.expr(f"code div {right_size}").alias("a")).agg(F.max("n")).collect():
        best[a] = n
    best = np.maximum(best, counts)
    tops = spark.createDataFrame([(i, n) for i, n in enumerate(best.tolist()) if n], "a long, top long")
    rated = (pairs.withColumn("a", F.expr(f"code div {right_size}")).join(F.broadcast(tops), "a")
             .select("code", "n", F.col("n").alias("held"), (F.col("n") == F.col("top")).cast("long").alias("is_best")))

    others = aligned.select("row", F.explode(F.arrays_zip("codes", "code_times")).alias("pair")).select(
        "row", F.col("pair.codes").alias("code"), F.col("pair.code_times").alias("times"))
    others = join_spread(others, rated, "code", rows="held").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.col("times") * F.col("is_best")).alias("more_best"))
    known = spark.sparkContext.broadcast((counts, best))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return (aligned.select("row", "id", *_FIGURES, "same", "same_times")
            .mapInArrow(_sum_same(known), f"row long, {figures}, count_sum long, n_best long").join(others, "row", "left")
            .select(F.col("id").alias(id_col), *_FIGURES[:4], plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256"))
