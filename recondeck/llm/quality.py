"""Document quality by attention-based multiple-instance learning.

Only whole documents carry labels, but junk often sits in a part of one. Each
passage is encoded, gated attention weighs the passages, and the weighted sum
is classified; encoder, attention and classifier learn together from document
labels."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a passage.
PASSAGE = 64
#: Training documents, chosen by a hash of their ids; all their passages are read.
SAMPLE = 6000
UNITS, STEPS, RATE = 12, 400, 0.03
UPPER, DIGIT = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
LETTER = UPPER + UPPER.lower() + bytes(range(128, 256))
STOP = b".,;:'"


def passages(text: str | None) -> list[tuple[float, ...]]:
    """What the encoder sees of each passage. An empty or null text is one
    passage of zeros."""
    words = (text or "").encode("utf-8", "replace").split()
    out = []
    for i in range(0, len(words), PASSAGE):
        part = words[i:i + PASSAGE]
        n, joined = len(part), b"".join(part)
        size = len(joined)
        rest = joined.translate(None, LETTER)
        odd = rest.translate(None, STOP + DIGIT)
        out.append((
            1.0, size / n / 8, (size - len(joined.translate(None, UPPER))) / size,
            (len(rest) - len(rest.translate(None, DIGIT))) / size, (len(rest) - len(odd)) / n, len(odd) / n,
            len(set(part)) / n, sum(map(eq, part, part[1:])) / n, n / PASSAGE,
            sum(1 for w in part if len(w) == 1) / n))
    return out or [(0.0,) * 10]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """`weights`: encoder, tanh gate, sigmoid gate, attention, classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """x: all passages' features; starts: where each document's begin."""
        enc, tan, gat, att, out = self.weights
        x = np.c_[(x - self.mean) / self.scale, np.ones(len(x))]
        h = np.tanh(x @ enc)
        a, g = np.tanh(h @ tan), sigmoid(h @ gat)
        sizes = np.diff(np.r_[starts, len(x)])
        raw = a * g @ att
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        p = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(p[:, None] * h, starts)
        return {"x": x, "h": h, "a": a, "g": g, "sizes": sizes, "p": p, "z": z,
                "score": sigmoid(z @ out[:-1] + out[-1])}

    def gradients(self, f: dict[str, np.ndarray], label: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy."""
        _, tan, gat, att, out = self.weights
        d = (f["score"] - label) / len(label)
        dz = np.repeat(d[:, None] * out[:-1], f["sizes"], axis=0)
        dp = (dz * f["h"]).sum(1)
        starts = np.r_[0, np.cumsum(f["sizes"])[:-1]]
        raw = f["p"] * (dp - np.repeat(np.add.reduceat(f["p"] * dp, starts), f["sizes"]))
        da = raw[:, None] * att * f["g"] * (1 - f["a"] ** 2)
        dg = raw[:, None] * att * f["a"] * f["g"] * (1 - f["g"])
        dh = f["p"][:, None] * dz + da @ tan.T + dg @ gat.T
        return [f["x"].T @ (dh * (1 - f["h"] ** 2)), f["h"].T @ da, f["h"].T @ dg,
                (raw[:, None] * f["a"] * f["g"]).sum(0), np.r_[f["z"].T @ d, d.sum()]]


def fit(bags: list[np.ndarray], labels: list[float], seed: int = 7) -> AttentionModel:
    """Adam over all documents at once. With no document, every score is 0.5."""
    width = len(passages("")[0])
    if not bags:
        return AttentionModel(np.zeros(width), np.ones(width), [
            np.zeros((width + 1, UNITS)), np.zeros((UNITS, UNITS)), np.zeros((UNITS, UNITS)), np.zeros(UNITS),
            np.zeros(UNITS + 1)])
    rng = np.random.default_rng(seed)
    x, label = np.concatenate(bags), np.array(labels)
    starts = np.r_[0, np.cumsum([len(b) for b in bags])[:-1]]
    shapes = [(width + 1, UNITS), (UNITS, UNITS), (UNITS, UNITS), (UNITS,), (UNITS + 1,)]
    model = AttentionModel(x.mean(0), x.std(0) + 0.01, [rng.normal(0, 0.3, s) for s in shapes])
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):
        for i, d in enumerate(model.gradients(model.forward(x, starts), label)):
            d = d + 1e-4 * model.weights[i]
            first[i] = 0.9 * first[i] + 0.1 * d
            second[i] = 0.99 * second[i] + 0.01 * d * d
            model.weights[i] = model.weights[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, only: Column | None = None, sample: int = SAMPLE) -> AttentionModel:
    """Fit to at most `sample` labelled documents for which `only` holds. Texts
    are the sole input. Null labels are left out; of a document with several
    labels, their mean counts."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("mark"))
    if only is not None:
        marks = marks.where(only)
    # Keep about twice the sample by hash first, so that tasks don't each send a whole one.
    every = max(1, marks.count() // (2 * sample))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")  # `sample` rows at most

    @F.pandas_udf("array<array<double>>")
    def seen(texts: pd.Series) -> pd.Series:
        return pd.Series([[list(p) for p in passages(t)] for t in texts])

    got = rows.select("doc_id", "mark", seen("text").alias("bag")).collect()
    got.sort(key=lambda r: (r["doc_id"], r["bag"]))
    return fit([np.array(r["bag"]) for r in got], [r["mark"] for r in got])


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Probability that a whole text is good, from all of its passages."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(texts), 500):
            bags = [passages(t) for t in texts.iloc[i:i + 500]]
            starts = np.cumsum([0, *map(len, bags)])[:-1]
            out.append(model.forward(np.array([p for b in bags for p in b]), starts)["score"])
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return score(text)
