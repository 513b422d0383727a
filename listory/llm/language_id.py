"""Language of whole texts by a small convolutional network over bytes.

Texts are cut into windows of fixed length.  In each window, filters two to
four bytes wide slide over embedded bytes, the strongest answer of each filter
is kept, and a softmax layer turns these into language probabilities.  A text
gets the mean of its windows.  Everything is trained here, with numpy.

An embedding followed by a filter is one table row per byte value, so both
training and prediction add rows of small tables instead of multiplying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listory.llm.words import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
_BATCH = 32


class ByteNetwork:
    """Embedding, filters and softmax layer; ``languages`` names the outputs."""

    def __init__(self, languages: list[str], embedding: int = 8, filters: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        total = filters * len(WIDTHS)
        self.languages = languages
        self.starts = [sum(w <= j for w in WIDTHS) * filters for j in range(max(WIDTHS))]
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"bytes": normal(256, embedding), "filters": normal(max(WIDTHS), embedding, total),
                        "bias": np.zeros(total, np.float32), "out": normal(total, len(languages)),
                        "out_bias": np.zeros(len(languages), np.float32)}
        self._tabulate()

    def _tabulate(self) -> None:
        """Answer of each filter position to each byte; narrow filters stop early."""
        self.tables = [np.ascontiguousarray(self.weights["bytes"] @ f[:, start:])
                       for f, start in zip(self.weights["filters"], self.starts, strict=True)]

    def _answers(self, windows: np.ndarray) -> np.ndarray:
        places = windows.shape[1] - max(WIDTHS) + 1
        answers = self.tables[0][windows[:, :places]]
        for j in range(1, max(WIDTHS)):
            answers[:, :, self.starts[j]:] += self.tables[j][windows[:, j:j + places]]
        return answers

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.weights["bias"], 0) @ self.weights["out"] + self.weights["out_bias"]
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        pooled = [self._answers(windows[a:a + _BATCH]).max(axis=1) for a in range(0, len(windows), _BATCH)]
        return self._softmax(np.concatenate(pooled))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.01, seed: int = 5) -> None:
        """Minimise cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), _BATCH):
                step += 1
                gradients = self._gradients(windows[order[at:at + _BATCH]], labels[order[at:at + _BATCH]])
                for name, gradient in gradients.items():
                    mean, square = moments[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[name] -= pace * mean / (np.sqrt(square) + 1e-8)
                self._tabulate()

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        answers = self._answers(windows)
        best = answers.argmax(axis=1)
        pooled = np.take_along_axis(answers, best[:, None], axis=1)[:, 0]
        hidden = np.maximum(pooled + w["bias"], 0)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ w["out"].T) * (hidden > 0)
        filters, embedding = np.zeros_like(w["filters"]), np.zeros_like(w["bytes"])
        for j, start in enumerate(self.starts):        # only the strongest place of each filter learns
            seen = np.take_along_axis(windows, best[:, start:] + j, axis=1)
            filters[j, :, start:] = np.einsum("nf,nfe->ef", back[:, start:], w["bytes"][seen])
            np.add.at(embedding, seen, back[:, start:, None] * w["filters"][j, :, start:].T)
        return {"bytes": embedding, "filters": filters, "bias": back.sum(axis=0),
                "out": hidden.T @ error, "out_bias": error.sum(axis=0)}


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in windows, the last of each padded with spaces; and the windows' rows."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


#: The sample of a language is drawn in as many parts first, so that no task ranks more than their leaders.
SAMPLE_PARTS = 64


def train_on_sample(docs: DataFrame, per_language: int = 400, snippets: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Fit a network on a bounded sample: ``snippets`` windows from ``per_language`` texts of each language.

    The sample depends only on ids.  Rows with null text or language are left
    out; without any labelled row the network knows no language.
    """
    text = F.col(text_col)
    place = lambda k: F.pmod(F.xxhash64(F.lit(k), F.col(id_col)), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    first = lambda *key: F.row_number().over(Window.partitionBy("label", *key).orderBy("pick", "parts")) <= per_language
    rows = (docs.filter(F.col(lang_col).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang_col).alias("label"), F.xxhash64(F.col(id_col)).alias("pick"),
                    F.array(*[F.substring(text, place(k).cast("int"), F.lit(WINDOW)) for k in range(snippets)]).alias("parts"))
            .withColumn("part", F.pmod("pick", F.lit(SAMPLE_PARTS)))
            .withColumn("first", first("part")).filter("first").withColumn("first", first()).filter("first")
            .orderBy("label", "pick", "parts").collect())
    network = ByteNetwork(sorted({r.label for r in rows}))
    texts = [part.encode()[:WINDOW] for r in rows for part in r.parts]
    labels = np.repeat([network.languages.index(r.label) for r in rows], snippets)
    windows, owner = cut_windows(texts)
    if len(windows):
        network.train(windows, labels[owner])
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: the id, ``lang_pred`` and ``score``,
    the mean probability of that language over the text's windows (0 to 1).
    Texts that are null or have no letter, and all texts if the network knows
    no language, get ``und`` with score 0.  Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            windows, owner = cut_windows(texts)
            if network.languages and len(windows):
                chances = network.predict(windows)
                means = np.stack([np.bincount(owner, c, len(texts)) for c in chances.T], axis=1)
                means /= np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
                scores = np.minimum(means.max(axis=1), 1)
                names = [network.languages[k] if s else UNKNOWN for k, s in zip(means.argmax(axis=1), scores, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), lettered.alias("text"))
    return (rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
