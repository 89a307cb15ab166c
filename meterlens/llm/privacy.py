"""Personal data in texts: patterns, and a skip-chain conditional random field that adds to them.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The random field
then labels every token with a digit or ``@``; other tokens are always outside. Neighbouring
tokens share a potential, and so do distant tokens with the same letters and digits, such as a
phone number that returns without its country code sign. Loopy message passing makes the labels
of a document agree. Tokens that the field labels and no pattern covers become further spans.

The field's weights maximise the pseudo-likelihood of the patterns' own labels on a bounded sample
of texts. Repeats are linked each to the one before, so a token that returns a thousand times
costs a thousand links. Positions count code points. A null text has no spans.
"""

from __future__ import annotations

import re
from binascii import crc32
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.text import add_fields, byte_set, in_slices, sampled, text_bytes, word_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
TELLING = byte_set((0x30, 0x39), (0x40, 0x40))
EDGES = "\"'.,;:!?()[]{}<>="
BUCKETS = 1 << 13
#: Texts with a digit or ``@`` that the field learns from.
TRAINING_TEXTS = 10_000
#: Places with such a character that each of these texts gives, from its beginning.
TRAINING_PLACES = 20
ROUNDS = 8
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
SPANS_DDL = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    by_pattern: bool


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, however long the text around it."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = at - (len(local) - len(local.rstrip(LOCAL_PART)))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the four patterns find, sorted by start and kind."""
    spans = [Span(a, 0, b, True) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end(), True))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span(m.start(), 2, m.end(), True))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(Span(m.start(), 3, m.end(), True))
    return sorted(spans)


class Tokens:
    """The tokens with a digit or ``@`` of some texts, with their features, links and pattern labels."""

    def __init__(self, texts: pa.Array):
        content, bounds = text_bytes(texts)
        starts, ends, first = word_spans(NOT_SPACE[content], bounds)
        told = np.append(0, np.cumsum(TELLING[content]))
        picked = np.flatnonzero(told[ends] > told[starts])
        self.doc = np.searchsorted(first, picked, "right") - 1
        characters = np.append(0, np.cumsum((content & 0xC0) != 0x80))
        self.start = characters[starts[picked]] - characters[bounds[self.doc]]
        self.end = characters[ends[picked]] - characters[bounds[self.doc]]
        self.next_to = np.flatnonzero((np.diff(picked) == 1) & (np.diff(self.doc) == 0))
        self.spans = {d: pattern_spans(texts[d].as_py()) for d in np.unique(self.doc).tolist()}
        self.features = np.zeros((len(picked), 3), np.int64)
        self.label = np.zeros(len(picked), np.int64)
        before: dict[tuple[int, str], int] = {}
        repeats = []
        for k, (i, doc) in enumerate(zip(picked.tolist(), self.doc.tolist())):
            token = content[starts[i] : ends[i]].tobytes().decode()
            left = content[starts[i - 1] : ends[i - 1]].tobytes() if i > first[doc] else b""
            shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", token.strip(EDGES))))
            rough = re.sub(r"(.)\1+", r"\1", shape)
            for column, said in enumerate((f"shape {shape}", f"rough {rough}", f"after {left.lower()!r}")):
                self.features[k, column] = crc32(said.encode()) % BUCKETS
            bare = "".join(c for c in token.lower() if c.isalnum())
            if len(bare) >= 4:
                if (doc, bare) in before:
                    repeats.append((before[doc, bare], k))
                before[doc, bare] = k
        self.repeats = np.array(repeats, np.int64).reshape(-1, 2)
        for doc, spans in self.spans.items():
            a, b = np.searchsorted(self.doc, [doc, doc + 1])
            for span in spans:
                i, j = a + np.searchsorted(self.end[a:b], span.start, "right"), a + np.searchsorted(self.start[a:b], span.end)
                self.label[i:j] = np.where(self.label[i:j] == 0, span.kind + 1, self.label[i:j])


class SkipChainField:
    """Potentials of tokens, of neighbours and of repeats, and inference over whole documents."""

    def __init__(self) -> None:
        self.token = np.zeros((BUCKETS, LABELS))
        self.chain = np.zeros((LABELS, LABELS))
        self.repeat = np.zeros((LABELS, LABELS))

    def fit(self, batches: list[Tokens], steps: int = 150, rate: float = 0.1) -> SkipChainField:
        """Maximise the pseudo-likelihood: each token given the labels of those it is linked to."""
        weights = [self.token, self.chain, self.repeat]
        second = [np.zeros_like(w) for w in weights]
        count = max(1, sum(len(t.label) for t in batches))
        for _ in range(steps):
            slopes = [1e-5 * w for w in weights]
            for t in batches:
                a, b = t.next_to, t.next_to + 1
                c, d = t.repeats.T
                raised = self.token[t.features].sum(axis=1)
                np.add.at(raised, b, self.chain[t.label[a]])
                np.add.at(raised, a, self.chain[:, t.label[b]].T)
                np.add.at(raised, d, self.repeat[t.label[c]])
                np.add.at(raised, c, self.repeat[:, t.label[d]].T)
                error = np.exp(raised - raised.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(error)), t.label] -= 1
                error /= count
                for column in t.features.T:
                    np.add.at(slopes[0], column, error)
                np.add.at(slopes[1], t.label[a], error[b])
                np.add.at(slopes[1].T, t.label[b], error[a])
                np.add.at(slopes[2], t.label[c], error[d])
                np.add.at(slopes[2].T, t.label[d], error[c])
            for weight, slope, square in zip(weights, slopes, second):
                square += slope * slope
                weight -= rate * slope / (np.sqrt(square) + 1e-9)
        return self

    def beliefs(self, t: Tokens) -> np.ndarray:
        """Each token's label probabilities after some rounds of messages along all links."""
        own = self.token[t.features].sum(axis=1)
        source = np.concatenate([t.next_to, t.repeats[:, 0]])
        target = np.concatenate([t.next_to + 1, t.repeats[:, 1]])
        pair = np.concatenate([np.broadcast_to(self.chain, (len(t.next_to), LABELS, LABELS)), np.broadcast_to(self.repeat, (len(t.repeats), LABELS, LABELS))])
        ahead, back = np.zeros((2, len(source), LABELS))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, ahead)
            np.add.at(total, source, back)
            ahead, back = (
                0.5 * old + 0.5 * self.message(total[end] - other, table)
                for old, end, other, table in ((ahead, source, back, pair), (back, target, ahead, pair.transpose(0, 2, 1)))
            )
        total = own.copy()
        np.add.at(total, target, ahead)
        np.add.at(total, source, back)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    @staticmethod
    def message(inner: np.ndarray, pair: np.ndarray) -> np.ndarray:
        joint = inner[:, :, None] + pair
        top = joint.max(axis=1, keepdims=True)
        out = np.log(np.exp(joint - top).sum(axis=1)) + top[:, 0]
        return out - out.max(axis=1, keepdims=True)

    def find(self, texts: pa.Array) -> pa.Array:
        """All spans of each text, sorted by start and kind."""
        t = Tokens(texts)
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        for doc, spans in t.spans.items():
            found[doc] += spans
        if len(t.doc):
            belief = self.beliefs(t)
            label = np.where(belief.max(axis=1) > 0.5, belief.argmax(axis=1), 0)
            joined = set(t.next_to.tolist())
            last = None
            for k in np.flatnonzero((label > 0) & (t.label == 0)).tolist():
                doc, kind = int(t.doc[k]), int(label[k]) - 1
                token = texts[doc].as_py()[t.start[k] : t.end[k]]
                start = int(t.start[k]) + len(token) - len(token.lstrip(EDGES))
                end = int(t.end[k]) - len(token) + len(token.rstrip(EDGES))
                if last == k - 1 and last in joined and found[doc][-1].kind == kind:
                    found[doc][-1] = found[doc][-1]._replace(end=end)
                elif start < end:
                    found[doc].append(Span(start, kind, end, False))
                else:
                    continue
                last = k
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_pattern": s.by_pattern} for s in sorted(x)] for x in found]
        return pa.array(rows, SPANS)


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", texts: int = TRAINING_TEXTS) -> SkipChainField:
    """A field fitted on about ``texts`` texts with a digit or ``@``, chosen by a hash of ``key``.

    Only the surroundings of these characters reach the driver: 200 characters on either side.
    """
    near = F.regexp_extract_all(F.col(text), F.lit(r"(?s).{0,200}[0-9@].{0,200}"), F.lit(0))
    told = docs.where(F.col(text).rlike("[0-9@]")).select(F.col(key).alias("key"), F.col(text))
    rows = sampled(told, "key", texts).select("key", F.slice(near, 1, TRAINING_PLACES).alias("near")).collect()
    # Sorted here: a sort in Spark would search the texts a second time to choose its ranges.
    rows.sort(key=lambda r: (r.key is not None, r.key, r.near))
    parts = pa.array([p for r in rows for p in r.near], pa.string())
    return SkipChainField().fit([Tokens(parts)] if len(parts) else [])


def find_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start, end, and whether a pattern found it."""
    return add_fields(docs, F.struct(F.arrow_udf(in_slices(field.find), SPANS_DDL)(F.col(text)).alias("spans")), ["spans"])


def mask(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[email]``."""

    def hide(texts: pa.Array) -> pa.Array:
        out = []
        for value, spans in zip(texts, field.find(texts)):
            whole = value.as_py()
            if len(spans):
                parts, done = [], 0
                for span in spans.as_py():
                    if span["start"] >= done:
                        parts += [whole[done : span["start"]], f"[{span['kind']}]"]
                    done = max(done, span["end"])
                whole = "".join([*parts, whole[done:]])
            out.append(whole)
        return pa.array(out, pa.string())

    return docs.withColumn(text, F.arrow_udf(in_slices(hide), "string")(F.col(text)))
