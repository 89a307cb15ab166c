"""Language identification with a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths run over a window,
their strongest responses feed a softmax over the languages, and a text gets the mean of its
windows' probabilities, so every byte of it counts. The network is trained in numpy on a bounded
sample of labelled texts.

Letters are folded to small ones, and runs of ASCII signs, digits and white space to one blank.
Defined results: a null text, or one without a letter, is ``und`` with score 0; so is every text
if there is nothing to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.text import add_fields, in_slices, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled texts of each language that the network learns from, and windows of each text.
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_TEXT = 6
SYMBOLS = 155
#: Blank 0, letters 1 to 26, and each byte beyond ASCII.
CODES = np.zeros(256, np.uint8)
CODES[0x41:0x5B] = CODES[0x61:0x7B] = np.arange(1, 27)
CODES[0x80:] = np.arange(27, SYMBOLS)
GUESS = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts as codes, the text each belongs to, and its length before padding."""
    content, bounds = text_bytes(texts)
    codes = CODES[content]
    kept = codes > 0
    kept[1:] |= codes[:-1] > 0
    bounds = np.append(0, np.cumsum(kept))[bounds]
    codes = np.append(codes[kept], np.zeros(WINDOW, np.uint8))
    counts = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = bounds[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    length = np.minimum(bounds[text + 1] - start, WINDOW)
    cells = codes[start[:, None] + np.arange(WINDOW)]
    cells[np.arange(WINDOW) >= length[:, None]] = 0
    return cells, text, length


class ByteNetwork:
    """One convolution layer over byte codes, max pooling and a softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [draw.normal(0, 0.1, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = draw.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pooled(self, cells: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each window, and where it occurs if asked for."""
        strongest, at = [], []
        for table in self.filters:
            span = cells.shape[1] - len(table) + 1
            response = table[0][cells[:, :span]]
            for j in range(1, len(table)):
                response += table[j][cells[:, j : j + span]]
            if places:
                at.append(response.argmax(axis=1))
            strongest.append(response.max(axis=1))
        return np.concatenate(strongest, axis=1), np.concatenate(at, axis=1) if places else None

    def probabilities(self, cells: np.ndarray, step: int = 256) -> np.ndarray:
        parts = [self.softmax(np.tanh(self.pooled(cells[i : i + step])[0])) for i in range(0, len(cells), step)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def softmax(self, hidden: np.ndarray) -> np.ndarray:
        raised = hidden @ self.dense[:-1] + self.dense[-1]
        raised = np.exp(raised - raised.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)

    def fit(self, cells: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 128, rate: float = 0.005) -> ByteNetwork:
        """Minimise cross-entropy with Adam."""
        draw = np.random.default_rng(11)
        weights = [*self.filters, self.dense]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(cells))
            for i in range(0, len(order), batch):
                step += 1
                rows = order[i : i + batch]
                for k, slope in enumerate(self.slopes(cells[rows], labels[rows])):
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope * slope - second[k])
                    scaled = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    weights[k] -= rate * scaled
        return self

    def slopes(self, cells: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss; only a filter's strongest place passes one on."""
        pooled, at = self.pooled(cells, places=True)
        hidden = np.tanh(pooled)
        error = self.softmax(hidden)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        dense = np.vstack([hidden.T @ error, error.sum(axis=0)])
        back = (error @ self.dense[:-1].T) * (1 - hidden * hidden)
        out, rows = [], np.arange(len(cells))[:, None]
        for k, table in enumerate(self.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            slope = np.zeros_like(table)
            for j in range(len(table)):
                np.add.at(slope[j], (cells[rows, at[:, own] + j], np.arange(FILTERS)), back[:, own])
            out.append(slope)
        return [*out, dense]

    def guess(self, texts: pa.Array) -> pa.Array:
        """Each text's likeliest language and its mean probability."""
        cells, text, length = windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, text, self.probabilities(cells) * length[:, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        names = pa.array([self.languages[i] for i in total.argmax(axis=1)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(total.max(axis=1))], fields=list(GUESS))


def some_windows(texts: pa.Array) -> pa.Array:
    """A few windows of each text, evenly spread, as bytes."""
    cells, text, _ = windows(texts)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    spread = [np.unique(np.linspace(a, b - 1, WINDOWS_PER_TEXT).astype(int)) if b > a else [] for a, b in zip(first, first[1:])]
    return pa.array([cells[rows].tobytes() if len(rows) else None for rows in spread], pa.binary())


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network fitted on about ``texts_per_language`` texts of each language, chosen by a hash of ``key``."""
    labelled = labelled.select(F.xxhash64(key).alias("order"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))))
    part = F.pmod("order", F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
    rows = labelled.where(part).select("order", "lang", F.arrow_udf(in_slices(some_windows), "binary")("text").alias("cells"))
    rows = rows.where("cells is not null").orderBy("order", "cells").collect()
    languages = sorted(counts)
    cells = [np.frombuffer(r.cells, np.uint8).reshape(-1, WINDOW) for r in rows]
    if not cells:
        return None
    labels = np.repeat([languages.index(r.lang) for r in rows], [len(c) for c in cells])
    return ByteNetwork(languages).fit(np.concatenate(cells), labels)


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language."""
    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return add_fields(docs, nothing, ["lang_pred", "score"])
    guess = F.arrow_udf(in_slices(network.guess), "lang_pred string, score double")(F.col(text))
    return add_fields(docs, F.when(has_letter(text), guess).otherwise(nothing), ["lang_pred", "score"])
