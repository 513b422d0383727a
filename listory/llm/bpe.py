"""Byte-level BPE encoding and decoding with a public vocabulary.

Encoding looks up whole pre-tokens first: a minimal perfect hash over the
vocabulary resolves all that are tokens themselves.  The others are merged
with a heap of neighbouring pairs over a linked list of their bytes, so a
pre-token of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listory.llm.words import byte_hashes, mix, slices

#: The split pattern that belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 800_000


class PerfectHash:
    """Minimal perfect hash from byte strings to 0..n-1, built by displacement.

    Keys fall into as many buckets.  From the fullest bucket on, each gets the
    first displacement that sends its keys to free slots; buckets of one key
    name their slot directly.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self._hash(keys)
        n = len(keys)
        bucket = hashes % np.uint64(max(1, n))
        self.displacement = np.zeros(max(1, n), np.int64)
        self.key_of = np.full(n, -1, np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        groups.sort(key=len, reverse=True)
        singles = [g[0] for g in groups if len(g) == 1]
        for group in groups[:len(groups) - len(singles)]:
            step = 0
            while True:
                step += 1
                slots = self._slot(hashes[group], np.uint64(step), n)
                if (self.key_of[slots] < 0).all() and len(set(slots.tolist())) == len(group):
                    break
            self.key_of[slots] = group
            self.displacement[bucket[group[0]]] = step
        free = np.flatnonzero(self.key_of < 0)
        self.key_of[free] = singles
        self.displacement[bucket[singles]] = -free - 1

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(k) for k in keys], dtype=np.int64)
        return byte_hashes(np.frombuffer(b"".join(keys), np.uint8), np.append(0, ends[:-1])[:len(keys)], ends)

    @staticmethod
    def _slot(hashes: np.ndarray, step, n: int) -> np.ndarray:
        return (mix(hashes + step) % np.uint64(n)).astype(np.int64)

    def candidates(self, keys: list[bytes]) -> np.ndarray:
        """Index of the only stored key that can equal each key."""
        hashes = self._hash(keys)
        step = self.displacement[hashes % np.uint64(len(self.displacement))]
        slot = np.where(step < 0, -step - 1, self._slot(hashes, step.astype(np.uint64), len(self.key_of)))
        return self.key_of[slot]


class Vocabulary:
    """Tokens by rank, read from a rank file (base64 token and rank on each line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {token: pack("<i", rank) for token, rank in self.ranks.items()}
        self.whole = list(self.ranks)
        self.hash = PerfectHash(self.whole)
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> bytes:
        """Merge neighbours, lowest rank first and leftmost among equals, until no pair is a token.

        Returns the ids as 32-bit integers.
        """
        ranks, end = self.ranks, len(word)
        following = list(range(1, end + 1))
        previous = list(range(-1, end))
        heap = [(rank, i, i + 2) for i in range(end - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = following[i]
            if middle < 0 or middle >= end or following[middle] != stop:
                continue                                   # one of the two has changed since
            following[i], following[middle], previous[stop] = stop, -1, i
            if (before := previous[i]) >= 0 and (rank := ranks.get(word[before:stop])) is not None:
                heapq.heappush(heap, (rank, before, stop))
            if stop < end and (rank := ranks.get(word[i:following[stop]])) is not None:
                heapq.heappush(heap, (rank, i, following[stop]))
        out, i = [], 0
        while i < end:
            out.append(self.packed[word[i:following[i]]])
            i = following[i]
        return b"".join(out)

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pre-tokens."""
        pieces = list(pieces)
        keys = [p.encode() for p in pieces]
        for piece, key, at in zip(pieces, keys, self.hash.candidates(keys).tolist(), strict=True):
            whole = self.whole[at]
            self.known[piece] = self.packed[whole] if whole == key else self.merge(key)

    def look_up(self, split: list[list[str]]) -> None:
        """Make the ids of all these pre-tokens known."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := set(chain.from_iterable(split)).difference(self.known):
            self.learn(new)

    def count(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token; quicker if they were looked up before."""
        sizes = lambda: np.fromiter(map(len, map(self.known.__getitem__, pieces)), np.int64, len(pieces)) // 4
        try:
            return sizes()
        except KeyError:
            self.look_up([pieces])
            return sizes()

    def encode_packed(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers; null is empty."""
        split = [self.split.findall(t) if t else [] for t in texts]
        self.look_up(split)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; null is empty."""
        return [np.frombuffer(ids, "<i4").tolist() for ids in self.encode_packed(texts)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def share_vocabulary(spark: SparkSession, path: str):
    """Read a rank file once and send it to every executor (about 50,000 tokens, fixed size)."""
    return spark.sparkContext.broadcast(Vocabulary(path))


def encode_texts(docs: DataFrame, vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    ``vocabulary`` comes from :func:`share_vocabulary`.  Returns one row per
    row of ``docs``: the id and ``token_ids``.  Null and empty texts have no
    tokens.  Ids may repeat or be null.  Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = vocabulary.value.encode_packed(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                                             ["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")
            .withColumnRenamed("id", id_col))


def decode_tokens(encoded: DataFrame, vocabulary, id_col: str = "doc_id") -> DataFrame:
    """The bytes that each row's ``token_ids`` stand for, as ``decoded`` beside them.

    Null is no tokens; an id outside the vocabulary is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                lists = part.column("token_ids")
                ids, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
                out = [vocabulary.value.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], ["id", "token_ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), "token_ids")
    return (rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, decoded binary")
            .withColumnRenamed("id", id_col))
