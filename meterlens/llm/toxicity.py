"""Toxic texts, learned from confirmed examples and unlabelled text.

A linear model over hashed words and word beginnings minimises the non-negative risk for
positive and unlabelled examples: the unlabelled texts stand for the negative class after the
share that the class prior expects to be toxic is taken out, and a batch in which this estimate
falls below zero is pushed back instead. The model is trained in numpy on bounded samples.

Features count once for each text, so a long text weighs no more than a short one. Defined
results: a null or empty text gets the score of a text without any known feature; without
confirmed examples every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.text import LOWER, WORD_BYTES, add_fields, in_slices, prefix_hashes, sampled, text_bytes, word_spans

#: Bytes of the word beginnings that are features besides the whole words.
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 20
FEATURES = 1500
#: Texts that the model learns from.
POSITIVES, UNLABELLED = 4000, 12000


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word beginning."""
    content, bounds = text_bytes(texts)
    content = LOWER[content]
    starts, ends, first = word_spans(WORD_BYTES[content], bounds)
    stops = [ends, *(np.minimum(starts + k, ends) for k in BEGINNINGS)]
    hashes = prefix_hashes(content, starts, ends, stops) + np.arange(len(stops), dtype=np.uint64)[:, None]
    return np.repeat(np.arange(len(texts)), np.diff(first)), (hashes % np.uint64(BUCKETS)).astype(np.int32)


def distinct_features(texts: pa.Array) -> pa.Array:
    """The distinct buckets of each text as 32-bit numbers."""
    text, buckets = text_features(texts)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return pa.array([np.unique(buckets[:, a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


class PositiveUnlabelledModel:
    """Weights of the buckets that tell confirmed examples from other texts."""

    def __init__(self, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float):
        in_positive, in_unlabelled = (np.bincount(np.concatenate(x), minlength=BUCKETS) / len(x) for x in (positive, unlabelled))
        spread = np.sqrt((in_unlabelled + 1 / len(unlabelled)) * (1 / len(positive) + 1 / len(unlabelled)))
        telling = (in_positive - in_unlabelled) / spread
        self.buckets = np.argsort(-telling, kind="stable")[:FEATURES]
        self.buckets = np.sort(self.buckets[telling[self.buckets] > 3])
        self.place = np.full(BUCKETS, len(self.buckets), np.int16)
        self.place[self.buckets] = np.arange(len(self.buckets))
        self.weights = np.zeros(len(self.buckets), np.float32)
        self.bias = float(np.log(prior / (1 - prior)))
        self.fit(self.table(positive), self.table(unlabelled), prior)

    def table(self, texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.buckets) + 1), np.bool_)
        for row, buckets in zip(out, texts):
            row[self.place[buckets]] = True
        return out[:, :-1]

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 30, batch: int = 500, rate: float = 0.02) -> None:
        """Adam on the non-negative risk with logistic loss."""
        draw = np.random.default_rng(3)
        first, second, step = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1), 0
        for _ in range(epochs):
            order = draw.permutation(len(unlabelled))
            for i in range(0, len(order), batch):
                step += 1
                u = unlabelled[order[i : i + batch]].astype(np.float32)
                p = positive[draw.integers(0, len(positive), batch)].astype(np.float32)
                at_u, at_p = u @ self.weights + self.bias, p @ self.weights + self.bias
                as_negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
                on_u, on_p = 1 / (1 + np.exp(-at_u)) / len(u), prior / (1 + np.exp(-at_p)) / len(p)
                if as_negative >= 0:
                    # Both terms of the positives together: their slope is the same everywhere.
                    on_p = np.full(len(p), -prior / len(p))
                else:
                    on_u = -on_u
                slope = np.append(u.T @ on_u + p.T @ on_p, on_u.sum() + on_p.sum())
                slope[:-1] += 1e-4 * self.weights
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.weights -= move[:-1].astype(np.float32)
                self.bias -= float(move[-1])

    def score(self, texts: pa.Array) -> pa.Array:
        """The probability that each text is toxic."""
        text, buckets = text_features(texts)
        places = self.place[buckets]
        kind, word = np.nonzero(places < len(self.buckets))
        found = np.unique(text[word] * len(self.buckets) + places[kind, word]) if len(word) else np.zeros(0, np.int64)
        size = max(len(self.buckets), 1)
        raised = self.bias + np.bincount(found // size, self.weights[found % size] if len(found) else None, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-raised)))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> PositiveUnlabelledModel | None:
    """A model from the confirmed toxic ``docs`` and a sample of all ``docs``, whatever their label.

    The class prior is the toxic share of the labelled rows. Samples are taken by a hash of the
    id, about ``POSITIVES`` and ``UNLABELLED`` texts.
    """
    marks = labels.where(F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(toxic).alias("toxic"))
    marks = marks.join(docs.select(F.col(doc_id).alias("id")), "id", "left_semi")
    prior = marks.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if not prior:
        return None

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")

    def features(rows: DataFrame) -> list[np.ndarray]:
        found = rows.select("id", F.arrow_udf(in_slices(distinct_features), "binary")("text").alias("buckets"))
        return [np.frombuffer(r.buckets, np.int32) for r in found.orderBy("id", "buckets").collect()]

    # About POSITIVES ids, so they may be sent to every task.
    chosen = F.broadcast(sampled(marks.where("toxic = 1").select("id"), "id", POSITIVES))
    positive, unlabelled = features(texts.join(chosen, "id")), features(sampled(texts, "id", UNLABELLED))
    if not unlabelled or not positive:
        return None
    return PositiveUnlabelledModel(positive, unlabelled, min(prior, 0.99))


def score(docs: DataFrame, model: PositiveUnlabelledModel | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on."""
    value = F.lit(0.0) if model is None else F.arrow_udf(in_slices(model.score), "double")(F.col(text))
    scored = add_fields(docs, F.struct(value.alias("score")), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
