"""A hidden Markov language model over words.

Each document is a sequence of words and one end. Latent states emit symbols: the most frequent
words have a symbol of their own, and every other word belongs to one of a fixed number of tails,
in which it has its share of the corpus counts. Together this is a distribution over all words,
with room for unseen ones.

Word counts cover the whole training corpus and grow with it. Baum-Welch starts on a bounded
sample, then runs over every training document: tasks sum expected counts and Spark adds them up.
For training a document is cut into stretches of ``STRETCH`` symbols. Scores come from the scaled
forward recursion over whole documents.

Words are runs without ASCII white space, with A-Z in small letters, told apart by a 64-bit hash.
A null text counts as empty: it has the end only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.llm.blocks import PARTS, ask, fill, pack, unpack
from meterlens.llm.files import saved
from meterlens.llm.text import LOWER, byte_set, sampled, slices, span_hashes, text_bytes, word_spans

NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: The end of a document, among the hashes of words.
END = np.uint64(0)
STATES = 8
HEAD_WORDS = 4096
TAILS = 1024
STRETCH = 128
SAMPLE_TEXTS = 1500
#: Characters that a text of this first sample has at most. Training itself reads all texts whole.
SAMPLE_CHARS = 20_000
SAMPLE_ROUNDS = 12
CORPUS_ROUNDS = 2
ANSWERS = pa.schema([*PARTS, ("word", pa.int64()), ("uses", pa.int64()), ("words", pa.int64())])
ANSWERS_DDL = "block long, part int, data binary, word long, uses long, words long"
#: ``part`` of the rows that hold a frequent word, or a tail's totals, instead of an answer.
FREQUENT, TAIL = -1, -2


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, an end after each, and where each text begins."""
    content, bounds = text_bytes(texts)
    content = LOWER[content]
    starts, ends, first = word_spans(NOT_SPACE[content], bounds)
    return np.insert(span_hashes(content, starts, ends), first[1:], END), first + np.arange(len(first))


class Vocabulary:
    """Symbols of words: frequent ones by themselves, others by tail."""

    def __init__(self, frequent: list[tuple[int, int]], tails: dict[int, tuple[int, int]]):
        words = np.array([w for w, _ in frequent], np.int64).view(np.uint64)
        order = np.argsort(words)
        self.words = words[order]
        counts = np.array([c for _, c in frequent], np.int64)[order]
        self.uses, self.distinct = np.zeros((2, TAILS), np.int64)
        for tail, (uses, distinct) in tails.items():
            self.uses[tail], self.distinct[tail] = uses, distinct
        self.total, self.size = int(self.uses.sum()), int(self.distinct.sum())
        own = (self.words % np.uint64(TAILS)).astype(np.int64)
        np.subtract.at(self.uses, own, counts)
        np.subtract.at(self.distinct, own, 1)
        self.symbol_counts = np.append(counts, self.uses) + 0.5

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        tail = len(self.words) + (hashes % np.uint64(TAILS)).astype(np.int64)
        if not len(self.words):
            return tail
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, tail)

    def within_tail(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of each word's share of its symbol."""
        tail = np.maximum(symbols - len(self.words), 0)
        share = (counts + 0.5) / (self.uses[tail] + 0.5 * (self.distinct[tail] + 1))
        return np.where(symbols >= len(self.words), np.log10(share), 0.0)


class HiddenMarkovModel:
    """Start, move and emission probabilities of the latent states."""

    def __init__(self, symbol_counts: np.ndarray, states: int = STATES):
        draw = np.random.default_rng(5)
        self.smooth = symbol_counts / symbol_counts.sum()
        self.start = np.full(states, 1 / states)
        self.move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        self.emit = self.smooth[:, None] * draw.uniform(0.5, 1.5, (len(self.smooth), states))
        self.emit /= self.emit.sum(axis=0)

    def expected(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of some documents, by forward and backward recursion."""
        lengths = np.diff(first)
        pieces = -(-lengths // STRETCH)
        begin = np.repeat(first[:-1], pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(np.repeat(first[1:], pieces) - begin, STRETCH)
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(STRETCH), "left")
        states = len(self.start)
        starts, moves, emissions = np.zeros(states), np.zeros((states, states)), np.zeros_like(self.emit)
        ahead, scale, seen = [], [], []
        state = np.broadcast_to(self.start, (len(begin), states))
        for t in range(int(length[0]) if len(length) else 0):
            n = active[t]
            seen.append(self.emit[symbols[begin[:n] + t]])
            state = (state[:n] @ self.move if t else state[:n]) * seen[t]
            scale.append(state.sum(axis=1, keepdims=True))
            state = state / scale[t]
            ahead.append(state)
        back = np.ones((0, states))
        gammas, places = [], []
        for t in reversed(range(len(ahead))):
            n = active[t]
            back = np.concatenate([back, np.ones((n - len(back), states))])
            gammas.append(ahead[t] * back)
            places.append(symbols[begin[:n] + t])
            weighted = back * seen[t] / scale[t]
            if t:
                moves += self.move * (ahead[t - 1][:n].T @ weighted)
                back = weighted @ self.move.T
            else:
                starts += gammas[-1].sum(axis=0)
        if gammas:
            gamma, place = np.concatenate(gammas), np.concatenate(places)
            for k in range(states):
                emissions[:, k] = np.bincount(place, gamma[:, k], minlength=len(emissions))
        return starts, moves, emissions

    def update(self, starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> None:
        """New probabilities from expected counts, smoothed so that nothing becomes impossible."""
        self.start = (starts + 0.1) / (starts + 0.1).sum()
        self.move = (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)
        raised = emissions + (1 + 0.001 * emissions.sum(axis=0)) * self.smooth[:, None]
        self.emit = raised / raised.sum(axis=0)

    def log10_likelihood(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of each whole document's probability."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, out = first[:-1][order], np.zeros(len(order))
        state = np.broadcast_to(self.start, (len(order), len(self.start)))
        active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max()) if len(lengths) else 0), "left")
        for t, n in enumerate(active.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[begin[:n] + t]]
            scale = state.sum(axis=1)
            out[:n] += np.log10(scale)
            state = state / scale[:, None]
        back = np.empty(len(order))
        back[order] = out
        return back


def word_counts(docs: DataFrame, text: str, trained: Column) -> DataFrame:
    """Each block's words with their uses in all training texts, the frequent words, and the tails' totals."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def collect(wanted: list, batch: pa.RecordBatch) -> None:
        hashes, first = sequences(batch.column("text"))
        learns = np.repeat(batch.column("trained").to_numpy(zero_copy_only=False), np.diff(first))
        codes, words = pd.factorize(hashes)
        wanted.append((words, np.bincount(codes, learns, minlength=len(words)).astype(np.int64)))

    def deal(wanted: list) -> Iterator[tuple[int, pa.Table]]:
        codes, words = pd.factorize(np.concatenate([w for w, _ in wanted]))
        uses = np.bincount(codes, np.concatenate([u for _, u in wanted])).astype(np.int64)
        order = np.lexsort((words, words % np.uint64(shards)))
        words, uses = words[order], uses[order]
        cuts = np.searchsorted(words % np.uint64(shards), np.arange(shards + 1))
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield shard, pa.table({"word": words[a:b], "uses": uses[a:b]})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(n.as_py(), unpack(d.as_py())) for b in batches for n, d in zip(b.column("block"), b.column("data"))]
        if not rows:
            return
        asked = [t.column("word").to_numpy() for _, t in rows]
        codes, words = pd.factorize(np.concatenate(asked))
        uses = np.bincount(codes, np.concatenate([t.column("uses").to_numpy() for _, t in rows])).astype(np.int64)
        ends = np.cumsum([len(a) for a in asked])
        for (number, _), own, end in zip(rows, asked, ends):
            table = pa.table({"word": own, "uses": uses[codes[end - len(own) : end]]})
            yield pa.RecordBatch.from_pylist([{"block": number, "part": 0, "data": pack(table)}], ANSWERS)
        top = np.argsort(-uses, kind="stable")[:HEAD_WORDS]
        found = [{"block": -1, "part": FREQUENT, "word": int(words[k].view(np.int64)), "uses": int(uses[k])} for k in top.tolist() if uses[k]]
        known = uses > 0
        tail = (words[known] % np.uint64(TAILS)).astype(np.int64)
        by_tail = zip(np.bincount(tail, uses[known], minlength=TAILS), np.bincount(tail, minlength=TAILS))
        found += [{"block": -1, "part": TAIL, "word": k, "uses": int(u), "words": int(n)} for k, (u, n) in enumerate(by_tail) if n]
        if found:
            yield pa.RecordBatch.from_pylist(found, ANSWERS)

    asked = ask(docs.select(F.col(text).alias("text"), trained.alias("trained")), "text", collect, deal)
    return saved(asked.repartitionById(shards, F.col("shard")).mapInArrow(answer, ANSWERS_DDL))


def vocabulary(counts: DataFrame) -> Vocabulary:
    frequent = counts.where(F.col("part") == FREQUENT).orderBy(F.desc("uses"), "word").limit(HEAD_WORDS).select("word", "uses")
    tails = counts.where(F.col("part") == TAIL).groupBy("word").agg(F.sum("uses"), F.sum("words"))
    return Vocabulary([tuple(r) for r in frequent.collect()], {r[0]: (r[1], r[2]) for r in tails.collect()})


def train(texts: DataFrame, key: str, text: str, words: Vocabulary) -> HiddenMarkovModel:
    """Baum-Welch over ``texts``, after a start on about ``SAMPLE_TEXTS`` of them,
    chosen by a hash of ``key``.
    """
    model = HiddenMarkovModel(words.symbol_counts)
    shape = model.emit.shape
    sample = sampled(texts.where(F.length(text) < SAMPLE_CHARS).select(F.col(key).alias("key"), F.col(text).alias("text")), "key", SAMPLE_TEXTS)
    sample = sample.orderBy("key", "text").select("text")
    parts = [sequences(pa.array([r[0] for r in sample.collect()], pa.string()))]
    for _ in range(SAMPLE_ROUNDS if len(parts[0][0]) else 0):
        model.update(*model.expected(words.symbols(parts[0][0]), parts[0][1]))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(shape[1]), np.zeros((shape[1], shape[1])), np.zeros(shape)]
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, first = sequences(part)
                for whole, more in zip(total, model.expected(words.symbols(hashes), first)):
                    whole += more
        # The three tables one below the other, each row with a column for each state.
        rows = np.vstack([total[0][None], *total[1:]])
        place = np.flatnonzero(rows.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(rows.ravel()[place])], ["place", "amount"])

    for _ in range(CORPUS_ROUNDS):
        found = texts.select(text).mapInArrow(expect, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
        rows = np.zeros((1 + shape[1] + shape[0]) * shape[1])
        rows[found["place"].to_numpy(np.int64)] = found["amount"].to_numpy(float)
        rows = rows.reshape(-1, shape[1])
        if rows.any():
            model.update(rows[0], rows[1 : 1 + shape[1]], rows[1 + shape[1] :])
    return model


def score(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` scored by a model learned from the rows for which ``trained`` holds.

    Adds ``n_tokens``, ``n_known`` (words seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts alone) and ``score`` (by the hidden Markov model).
    """
    counts = word_counts(docs, text, trained)
    words = vocabulary(counts)
    model = train(docs.where(trained), key, text, words)

    def use(tables: list[pa.Table]):
        hashes = np.concatenate([t.column("word").to_numpy() for t in tables])
        uses = np.concatenate([t.column("uses").to_numpy() for t in tables])
        order = np.argsort(hashes)
        hashes, uses = hashes[order], uses[order]

        def work(texts: pa.Array) -> list[pa.Array]:
            found, first = sequences(texts)
            codes, distinct = pd.factorize(found)
            place = np.minimum(np.searchsorted(hashes, distinct), len(hashes) - 1)
            if (hashes[place] != distinct).any():
                raise RuntimeError("the rows changed between two reads of the same partition; write them to a table first")
            symbols = words.symbols(distinct)
            own = uses[place]
            sums = (
                np.add.reduceat(values[codes], first[:-1])
                for values in (
                    (own > 0).astype(np.int64),
                    np.log10((own + 0.5) / (words.total + 0.5 * (words.size + 1))),
                    words.within_tail(symbols, own),
                )
            )
            known, base, tails = sums
            whole = model.log10_likelihood(symbols[codes], first) + tails
            return [pa.array(x) for x in (np.diff(first), known, np.full(len(texts), words.total), base, whole)]

        return work

    names = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    answers = counts.where("part = 0").select("block", "part", "data")
    return fill(docs, text, answers, use, T.StructType([T.StructField(*n) for n in names]))
