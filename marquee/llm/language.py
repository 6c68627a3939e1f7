"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads stretches of ``STRETCH`` bytes from both ends, gives every position a probability
for each language, and a document gets the mean over all its positions.  It is trained here, in numpy,
by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Distinct texts per language that a model learns from, at most, and stretches drawn from all over each.
SAMPLE, STRETCHES = 400, 22
STRETCH = 96
HIDDEN = 8
STEPS, BATCH, RATE = 300, 128, 0.03
#: Stretches that pass through the network together.
TOGETHER = 2048

@dataclass
class Layer:
    """One direction: what each byte adds to the gates and the candidate state, and what the last state adds."""

    byte: np.ndarray  # (256, 3 * hidden): update gate, reset gate, candidate
    gates: np.ndarray  # (hidden, 2 * hidden)
    state: np.ndarray  # (hidden, hidden)

    def run(self, codes: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States (time, batch, hidden) over ``codes`` (time, batch); ``kept`` gets what training needs."""
        size = self.state.shape[0]
        h = np.zeros((codes.shape[1], size), np.float32)
        states = np.empty((*codes.shape, size), np.float32)
        for t, code in enumerate(codes):
            x = self.byte[code]
            gate = h @ self.gates
            gate += x[:, : 2 * size]
            gate *= 0.5
            np.tanh(gate, out=gate)  # the logistic function, by way of tanh
            gate *= 0.5
            gate += 0.5
            z, r = gate[:, :size], gate[:, size:]
            new = (r * h) @ self.state
            new += x[:, 2 * size :]
            np.tanh(new, out=new)
            if kept is not None:
                kept.append((h, z, r, new))
            h = new + z * (h - new)
            states[t] = h
        return states

    def learn(self, codes: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of byte, gates and state, from the errors of the states, last position first."""
        size = self.state.shape[0]
        d_byte, d_gates, d_state = np.zeros_like(self.byte), np.zeros_like(self.gates), np.zeros_like(self.state)
        later = np.zeros_like(errors[0])
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, new = kept[t]
            d_h = errors[t] + later
            d_new = d_h * (1 - z) * (1 - new * new)
            d_rh = d_new @ self.state.T
            d_gate = np.concatenate([d_h * (h - new) * z * (1 - z), d_rh * h * r * (1 - r)], 1)
            later = d_h * z + d_rh * r + d_gate @ self.gates.T
            d_state += (r * h).T @ d_new
            d_gates += h.T @ d_gate
            np.add.at(d_byte, codes[t], np.concatenate([d_gate, d_new], 1))
        return [d_byte, d_gates, d_state]


@dataclass
class Model:
    languages: list[str]
    forward: Layer
    backward: Layer
    out: np.ndarray  # (2 * hidden + 1, languages)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities (languages, time, batch) of every position."""
        there, back = self.forward.run(codes), self.backward.run(codes[::-1])[::-1]
        size = there.shape[2]
        scores = (there @ self.out[:size] + back @ self.out[size:-1] + self.out[-1]).transpose(2, 0, 1).copy()
        np.exp(scores, out=scores)  # states lie within -1 and 1, so scores are small
        scores /= scores.sum(0)
        return scores

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (documents, languages) over all positions; empty texts get zeros."""
        counts = np.array([-(-len(t) // STRETCH) for t in texts])
        codes = np.frombuffer(b"".join(t.ljust(c * STRETCH, b"\0") for t, c in zip(texts, counts)), np.uint8).reshape(-1, STRETCH)
        sums = np.zeros((len(codes), len(self.languages)))
        for at in range(0, len(codes), TOGETHER):
            part = np.ascontiguousarray(codes[at : at + TOGETHER].T)
            sums[at : at + TOGETHER] = (self.positions(part) * (part > 0)).sum(1).T
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, np.repeat(np.arange(len(texts)), counts), sums)
        return totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)


def learn(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 0) -> Model:
    """Train a network on texts and their languages; all languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    layers = [Layer(small(256, 3 * HIDDEN), small(HIDDEN, 2 * HIDDEN), small(HIDDEN, HIDDEN)) for _ in range(2)]
    model = Model(languages, *layers, small(2 * HIDDEN + 1, len(languages)))
    pools = [
        np.concatenate([np.frombuffer(t.ljust(-(-len(t) // STRETCH) * STRETCH, b"\0"), np.uint8).reshape(-1, STRETCH) for t, label in zip(texts, labels) if label == one])
        for one in languages
    ]
    weights = [w for layer in layers for w in (layer.byte, layer.gates, layer.state)] + [model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        answer = rng.integers(len(languages), size=BATCH)
        codes = np.stack([pools[a][rng.integers(len(pools[a]))] for a in answer]).T
        kept: tuple[list, list] = ([], [])
        both = [layers[0].run(codes, kept[0]), layers[1].run(codes[::-1], kept[1])[::-1]]
        states = np.concatenate([*both, np.ones((*codes.shape, 1), np.float32)], 2)
        scores = np.exp(states @ model.out)
        errors = scores / scores.sum(2, keepdims=True)
        errors[:, np.arange(BATCH), answer] -= 1
        errors *= (codes > 0)[:, :, None] / np.float32(max((codes > 0).sum(), 1))
        d_states = errors @ model.out.T
        slopes = layers[0].learn(codes, kept[0], d_states[:, :, :HIDDEN]) + layers[1].learn(codes[::-1], kept[1], d_states[::-1, :, HIDDEN:-1])
        slopes.append(states.reshape(-1, states.shape[2]).T @ errors.reshape(-1, len(languages)))
        rate = RATE * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, slopes, first, second):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from documents with a known ``lang``, at most ``sample`` distinct texts of each language; None if there are none.

    The languages themselves must be few (they are the classes).  A hash of each text decides whether it is
    picked.  Long texts give stretches at even distances from their start to their end, shorter ones everything.
    """
    known = docs.where("lang is not null and text rlike '\\\\p{L}'").select("lang", F.xxhash64("text").alias("pick"), "text")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = known.select("lang", "pick").distinct().withColumn("nth", nth).where(F.col("nth") <= sample).drop("nth")
    gap = (F.length("text") - STRETCH) / (STRETCHES - 1)
    drawn = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.col("text").substr((i * gap).cast("int") + 1, F.lit(STRETCH))), " ")
    stretch = F.when(F.length("text") > STRETCH * STRETCHES, drawn).otherwise(F.col("text"))
    rows = known.join(F.broadcast(picked), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min(stretch).alias("text")).select("lang", "text").toArrow()
    if not len(rows):
        return None
    rows = rows.sort_by([("lang", "ascending"), ("text", "ascending")])
    return learn([t.encode() for t in rows["text"].to_pylist()], rows["lang"].to_pylist())


def predict(text: Column, model: Model | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text; texts without a letter are ``und``, with score 0."""

    def predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            written = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))] if model else []
            if written:
                means = model.documents([texts[i].encode() for i in written])
                for i, best, score in zip(written, means.argmax(1), means.max(1)):
                    names[i], scores[i] = model.languages[best], float(min(score, 1.0))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predictions.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predictions, "struct<lang:string,score:double>")(text)
