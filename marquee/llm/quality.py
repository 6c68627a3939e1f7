"""Text quality by logistic regression over hashed word n-grams.

The model learns online with follow-the-regularised-leader updates and scores a text as one sparse
dot product.  Words enter in two spellings: as written in lower case, and as their outline (kinds of
characters), so that writing habits carry over to words never seen before.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed features (a power of two).
FEATURES = 1 << 18
#: Labelled documents that a model learns from, at most; taken by a hash of their ids.
SAMPLE = 12_000
EPOCHS = 3
#: Learning rate, its smoothing, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-3
ACCEPTED = 0.7
KNOWN_WORDS = 150_000

_RUNS = re.compile(r"(.)\1+")
_OUTLINE = str.maketrans({**dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"), **dict.fromkeys("0123456789", "0")})
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(text: str) -> int:
    """A hash that is the same in every process."""
    return xxhash.xxh64_intdigest(text.encode(), 7)


class Words(dict):
    """Maps a word to the hashes of its spelling and of its outline."""

    def __missing__(self, word: str) -> tuple[int, int]:
        outline = word.translate(_OUTLINE)
        if not word.isascii():
            outline = "".join("A" if c.isupper() else "a" if c.isalpha() else c for c in outline)
        pair = _hash(word.lower()), _hash("\0" + _RUNS.sub(r"\1", outline))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = pair
        return pair


def features(text: str, known: Words) -> np.ndarray:
    """Hashed n-grams of a text, one entry per occurrence: words, outlines, pairs of either, and repeats."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64)
    pairs = np.array([known[w] for w in words], np.uint64)
    spelling, outline = pairs[:, 0], pairs[:, 1]
    neighbours = [kind[:-1] * _MIX + kind[1:] for kind in (spelling, outline)]
    again = np.where(spelling[:-1] == spelling[1:], np.uint64(1), np.uint64(2)) * _MIX
    return (np.concatenate([spelling, outline, *neighbours, again]) >> np.uint64(20)).astype(np.int64) & (FEATURES - 1)


@dataclass
class Model:
    """Weights of the hashed features, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        margin = self.bias + (float(self.weights[found].sum()) / len(found) ** 0.5 if len(found) else 0.0)
        return 1 / (1 + np.exp(-min(max(margin, -30.0), 30.0)))


def learn(labelled: Iterable[tuple[str | None, int]], epochs: int = EPOCHS) -> Model:
    """Fit a model to labels 0 and 1, one text at a time; both classes weigh the same in total.

    Only the features of each text are kept, so the texts may be read as they come.
    """
    known, z, n = Words(), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    examples, target = [], []
    for text, label in labelled:
        at, count = np.unique(features(text or "", known), return_counts=True)
        examples.append((np.append(at, FEATURES).astype(np.int32), np.append(count / max(count.sum(), 1) ** 0.5, 1.0).astype(np.float32)))
        target.append(float(label))
    share = min(max(float(np.mean(target)), 0.01), 0.99) if target else 0.5

    def weights(at) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= L1, 0.0, -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at, x = examples[i]
            w = weights(at)
            margin = min(max(float(w @ x), -30.0), 30.0)
            balance = 0.5 / share if target[i] else 0.5 / (1 - share)
            g = (1 / (1 + np.exp(-margin)) - target[i]) * balance * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) * ALPHA**-1 * w
            n[at] += g * g
    fitted = weights(slice(None))
    return Model(fitted[:-1].astype(np.float32), float(fitted[-1]))


def examples(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts with their labels, at most ``sample`` rows: repeats are dropped, the rest is chosen by hashes."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").dropDuplicates(["doc_id", "text"])
    return rows.orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text").limit(sample)  # ids may repeat with other texts


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the labelled documents, or from ``sample`` of them where there are more.

    ``labels`` has doc_id and quality (0 or 1; others are ignored).  Without labels every text scores 0.5.
    One task learns, reading the texts batch by batch; the driver receives the weights alone.
    """
    rows = examples(docs, labels, sample).coalesce(1).sortWithinPartitions("doc_id", "text").select("text", "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = learn((text.as_py(), label.as_py()) for batch in batches for text, label in zip(*batch.columns))
        yield pa.record_batch({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = rows.mapInArrow(fit, "weights binary, bias double").first()
    if fitted is None:
        return learn([])
    return Model(np.frombuffer(bytes(fitted["weights"]), np.float32), fitted["bias"])


def score(text: Column, model: Model) -> Column:
    """How likely each whole text is of good quality (0 to 1); null and empty texts get the model's bias."""

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Words()
        for batch in batches:
            yield pa.array([float(model.score(features(t.as_py() or "", known))) for t in batch], pa.float64())

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)


def accepted(docs: DataFrame, model: Model, least: float = ACCEPTED) -> DataFrame:
    """``docs`` without those that score below ``least``."""
    return docs.where(score(F.col("text"), model) >= least)
