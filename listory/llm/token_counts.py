"""Token counts that follow edits without encoding texts anew.

Each document keeps a segment tree over its pre-tokens: leaves cover up to 64
pre-tokens and hold their characters and tokens, inner nodes hold sums.  An
edit is located by characters; splitting restarts a leaf boundary before it and
stops at the first old leaf boundary behind it, since the split of a text from
a boundary on depends only on what follows.  Only that stretch is encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listory.llm.bpe import Vocabulary
from listory.llm.words import slices

LEAF = 64
#: Characters behind a boundary that can still decide where the pre-token before it ends.
LOOKAHEAD = 3


class CountTree:
    """Sums of (characters, tokens) over leaves in level order: node i has children 2i and 2i+1."""

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(leaves)] = leaves
        self.n = len(leaves)
        level = self.width
        while level > 1:
            level //= 2
            self._add_up(level, 2 * level - 1)

    def leaves(self) -> np.ndarray:
        return self.sums[self.width:self.width + self.n]

    def _add_up(self, low: int, high: int) -> None:
        """Set nodes low..high of one level to the sums of their children."""
        self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2:2] + self.sums[2 * low + 1:2 * high + 2:2]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and its first character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, leaves: np.ndarray) -> CountTree:
        """Put new leaves in place of first..last; sums change only above them if their number stays."""
        if len(leaves) != last - first + 1:
            old = self.leaves()
            return CountTree(np.concatenate([old[:first], leaves, old[last + 1:]]))
        self.sums[self.width + first:self.width + last + 1] = leaves
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            self._add_up(low, high)
        return self


def _leaves(pieces: list[str], vocabulary: Vocabulary) -> np.ndarray:
    if not pieces:
        return np.zeros((1, 2), np.int64)
    starts = np.arange(0, len(pieces), LEAF)
    chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.stack([np.add.reduceat(chars, starts), np.add.reduceat(vocabulary.count(pieces), starts)], axis=1)


def count_text(text: str, vocabulary: Vocabulary) -> CountTree:
    return CountTree(_leaves(vocabulary.split.findall(text), vocabulary))


def edit_text(text: str, tree: CountTree, at: int, removed: int, inserted: str, vocabulary: Vocabulary) -> tuple[str, CountTree, int]:
    """Apply one edit; returns the new text, its tree and the number of characters encoded again."""
    at = min(max(at, 0), len(text))
    end = min(at + max(removed, 0), len(text))
    changed = text[:at] + inserted + text[end:]
    first, start = tree.leaf_at(max(0, at - LOOKAHEAD))
    last, bound = tree.leaf_at(end)
    shift = len(changed) - len(text)
    bound += int(tree.sums[tree.width + last, 0])
    pieces, here = [], start
    for match in vocabulary.split.finditer(changed, start):
        while here > bound + shift and last + 1 < tree.n:      # that old boundary is none any more
            last += 1
            bound += int(tree.sums[tree.width + last, 0])
        if here == bound + shift and here >= at + len(inserted):
            break
        pieces.append(match.group())
        here = match.end()
    else:
        last = tree.n - 1
    return changed, tree.replace(first, last, _leaves(pieces, vocabulary)), here - start


def stored_tree(text: str, leaves: np.ndarray | None) -> CountTree | None:
    """The tree over stored leaves, or none if they do not cover the text."""
    if leaves is None or not len(leaves) or len(leaves) % 2 or leaves[::2].sum() != len(text):
        return None
    return CountTree(leaves.reshape(-1, 2))


def count_tokens_through_edits(docs: DataFrame, vocabulary, id_col: str = "doc_id", text_col: str = "text",
                               edits_col: str = "edits", leaves_col: str | None = None) -> DataFrame:
    """Token count of every text before and after its edits, which apply in order.

    ``edits_col`` is an array of structs ``at`` (characters from 0), ``removed``
    (characters) and ``inserted`` (text); each refers to the text left by the
    one before.  Places outside the text are moved to its ends; null edits and
    null fields change nothing.  Returns one row per row of ``docs``: the id,
    ``n_tokens_before``, ``n_tokens``, ``n_chars`` of the edited text,
    ``n_chars_encoded`` for the edits, the edited ``text`` and its ``leaves``
    (characters and tokens of each in turn).  Null text is empty.  Other columns
    are ignored.  ``vocabulary`` comes from ``share_vocabulary``.

    To go on with later edits, store ``text`` and ``leaves`` and name the latter
    in ``leaves_col``: only what the new edits touch is encoded then.  Texts
    whose leaves are null or cover another number of characters are counted anew.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        for batch in slices(batches, "text"):
            out, edited, stored = [], [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            trees = [stored_tree(text, leaves.values.to_numpy(zero_copy_only=False) if leaves.is_valid else None)
                     for text, leaves in zip(texts, batch.column("leaves"), strict=True)]
            split = [[] if tree else words.split.findall(text) for text, tree in zip(texts, trees, strict=True)]
            words.look_up(split)
            for text, tree, pieces, edits in zip(texts, trees, split, batch.column("edits").to_pylist(), strict=True):
                tree = tree or CountTree(_leaves(pieces, words))
                before, encoded = int(tree.sums[1, 1]), 0
                for edit in edits or []:
                    if edit is not None:
                        text, tree, more = edit_text(text, tree, edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "", words)
                        encoded += more
                out.append((before, int(tree.sums[1, 1]), len(text), encoded))
                edited.append(text)
                stored.append(tree.leaves().ravel())
            ends = pa.array(np.cumsum([0, *map(len, stored)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*out, strict=True)),
                                              pa.array(edited, pa.string()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(stored)))],
                                             ["id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded", "text", "leaves"])

    leaves = F.col(leaves_col) if leaves_col else F.lit(None)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(edits_col).alias("edits"),
                       leaves.cast("array<long>").alias("leaves"))
    return (rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens_before long, n_tokens long, "
                                   "n_chars long, n_chars_encoded long, text string, leaves array<long>").withColumnRenamed("id", id_col))
