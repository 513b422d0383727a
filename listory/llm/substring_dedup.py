"""Removal of word passages that also stand elsewhere in the corpus.

Hashing every window of every text would move several times the corpus.  A
difference cover avoids that: of each ``period`` word positions only a few are
anchors, chosen so that any two positions have a common shift at which both are
anchors.  Two equal windows therefore share an equal, shorter anchor run at
the same shift.  Only anchors that occur twice are extended to whole windows,
and those windows are compared across the corpus.  No pairs are formed.

Equal anchors only propose windows, so 64 bits do for them.  What is removed
rests on 96 bits, for windows and for the rows that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listory.llm.words import runs, second_hashes, slices, words
from listory.session import checkpoint_freeing_shuffles

#: Perfect difference sets: period and anchor positions.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

_ANCHORS = "hash long, row_key long, place int"
_WINDOWS = "hash long, hash2 int, row_key long, row_key2 int, place int"


def cover_for(window: int) -> tuple[int, np.ndarray, int]:
    """Period, mask of anchor positions and anchor length for a window of that many words."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= (window + 2) // 3)
    return period, np.isin(np.arange(period), COVERS[period]), window - period + 1


def _places(hashes: dict[str, np.ndarray], batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Hashes found at a place of a row of ``batch``, under as many row keys as there are hashes."""
    keys = {name: batch.column(name).to_numpy()[row] for name in ("row_key", "row_key2")[:len(hashes)]}
    return pa.RecordBatch.from_pydict(hashes | keys | {"place": place.astype(np.int32)})


def _anchors(window: int):
    period, mask, length = cover_for(window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = words(batch.column("text"))
            found, row, place = runs(hashes, offsets, length)
            use = mask[place % period] & (np.diff(offsets)[row] >= window)
            yield _places({"hash": found[use].view(np.int64)}, batch, row[use], place[use])
    return find


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and values of a column of integer lists; null is empty."""
    column = column.cast(pa.large_list(pa.int64()))
    return pa.compute.list_parent_indices(column).to_numpy(), pa.compute.list_flatten(column).to_numpy()


def _windows(window: int):
    period = cover_for(window)[0]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = words(batch.column("text"))
            row, place = _lists(batch.column("places"))
            own = place < np.diff(offsets)[row]               # another row's places, should their keys be equal
            row, place = row[own], place[own]
            anchored = np.zeros(len(hashes) + 1, np.int64)
            anchored[offsets[row] + place + 1] = 1
            anchored = np.cumsum(anchored)
            found, row, place = runs(hashes, offsets, window)
            start = offsets[row] + place
            use = anchored[start + period] > anchored[start]
            yield _places({"hash": found[use].view(np.int64), "hash2": second_hashes(hashes, start[use], window)}, batch, row[use], place[use])
    return extend


def _repeated(places: DataFrame) -> DataFrame:
    """Per text, the places whose hash, or pair of hashes, occurs more than once in ``places``.

    Places are counted where they meet, so they are found and shuffled once."""
    hashes, keys = ([c for c in places.columns if c.startswith(kind)] for kind in ("hash", "row_key"))
    return (places.withColumn("times", F.count("*").over(Window.partitionBy(*hashes))).filter("times > 1")
            .groupBy(*keys).agg(F.collect_list("place").alias("places")))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
                kept = (text.as_py() or "").encode().split()
                total = len(kept)
                if places.is_valid:
                    edges = np.zeros(total + 1, np.int64)
                    at = np.unique(places.values.to_numpy())
                    edges[at] += 1
                    edges[at + window] -= 1
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out.append((total, total - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, texts = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that starts more than once in the corpus.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (kept words joined by one space).  Windows are judged on the
    input, so every copy of a passage goes.  Null texts and texts without words
    keep nothing and remove nothing; texts shorter than a window stay whole.
    Repeated rows count as repeats of each other.  Ids may repeat or be null.
    Other columns are ignored.
    """
    row = [F.col(id_col), F.col(text_col)]
    rows = docs.select(F.xxhash64(*row).alias("row_key"), F.hash(*row).alias("row_key2"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    anchored = checkpoint_freeing_shuffles(_repeated(rows.mapInArrow(_anchors(window), _ANCHORS)))
    windows = rows.join(anchored, "row_key").mapInArrow(_windows(window), _WINDOWS)
    repeated = checkpoint_freeing_shuffles(_repeated(windows))
    return (rows.join(repeated, ["row_key", "row_key2"], "left")
            .mapInArrow(_cut(window), f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
