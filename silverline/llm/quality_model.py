"""Score the quality of texts with a naive Bayes support vector machine.

A text is a set of indicators: which character n-grams it has, and how much of it
lies in repeated word windows. Each indicator is scaled by the log ratio of its
counts in good and bad training texts, and a linear model with hinge loss is
fitted to the scaled indicators by dual coordinate descent. Margins become
scores between 0 and 1 by a logistic curve fitted to training texts that the
model has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.arrow_text import map_batches, map_text, text_slices
from silverline.llm.line_labels import SLICE_BYTES, Lines
from silverline.session import table_path

#: Character n-grams are hashed into this many indicators.
BUCKETS = 1 << 16
#: Tenths of the words that lie in repeated windows, each with an indicator of its own.
REPEAT_LEVELS = 11
INDICATORS = BUCKETS + REPEAT_LEVELS
NGRAM_BYTES = 4
#: The model is fitted to at most this many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 6000
GOOD_SCORE = 0.7


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """The indicators that each text has, ascending."""
    counts = Lines(texts)
    repeats = 10 * counts.n_repeat_words // np.maximum(counts.n_words, 1)
    found = []
    for raw, level in zip(texts.cast(pa.large_binary()).to_pylist(), repeats):
        data = np.frombuffer(raw, np.uint8).astype(np.uint32)
        grams = np.zeros(max(len(data) - NGRAM_BYTES + 1, 0), np.uint32)
        for i in range(NGRAM_BYTES):
            grams |= data[i:len(grams) + i] << np.uint32(8 * i)
        has = np.zeros(INDICATORS, bool)
        has[(grams * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
        has[BUCKETS + level] = counts.n_words[len(found)] > 0
        found.append(np.flatnonzero(has))
    return found


@dataclass
class QualityModel:
    """Per indicator, its weight and its squared scale; and the logistic curve of the scores."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    curve: tuple[float, float] = (1.0, 0.0)

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / max(np.sqrt(self.squares[r].sum()), 1e-9) for r in rows]) + self.bias

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        slope, offset = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.margins(rows) + offset, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per indicator, the log of its share among good texts over that among bad ones."""
    counts = np.ones((2, INDICATORS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = np.log(counts / counts.sum(1, keepdims=True))
    return shares[1] - shares[0]


def fit_margins(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> QualityModel:
    """Dual coordinate descent: one dual variable per text, each set to its best value in turn."""
    ratios = log_count_ratios(rows, good)
    scaled = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same, however rare one of them is.
    most = penalty * len(rows) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    weights, bias, dual = np.zeros(INDICATORS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ scaled[i] + bias)
            step = np.clip(dual[i] + slack / 2, 0, most[i]) - dual[i]  # a text has length 1, and so has its bias
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * scaled[i]
                bias += step * signs[i]
    return QualityModel(weights * ratios, ratios ** 2, bias)


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The logistic curve that best turns margins into the chance of a good label (Newton's method)."""
    # Labels are drawn in a little, so that the curve stays finite where classes are apart.
    want = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (want - chance) - 1e-3 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0]), float(curve[1])


def fit_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
              most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit to at most ``most`` labelled documents that are ``usable``.

    Without labels of both kinds, every text gets the same score.
    """
    known = labels.filter("quality is not null and doc_id is not null").filter(F.lit(True) if usable is None else usable)
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batches):
        for part in text_slices(batches, limit=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["quality"].cast(pa.int64()),
                 pa.array([r.astype(np.int32) for r in indicators(part["text"])], pa.list_(pa.int32()))],
                ["doc_id", "quality", "has"])

    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = map_batches(training, measure, "doc_id long, quality long, has array<int>").toArrow().sort_by("doc_id")
    good = table["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(INDICATORS), np.ones(INDICATORS), 0.0, (1.0, 2.0 if good.any() else 0.0))
    rows = [row.values.to_numpy() for row in table["has"]]
    unseen = np.random.default_rng(0).random(len(rows)) < 0.25
    fitted = fit_margins([r for r, u in zip(rows, unseen) if not u], good[~unseen])
    curve = fit_curve(fitted.margins([r for r, u in zip(rows, unseen) if u]), good[unseen])
    return QualityModel(fitted.weights, fitted.squares, fitted.bias, curve)


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and quality score (0 to 1, higher is better) of every row; a null text counts as empty."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(model.scores(indicators(rows["text"])))],
                                          ["doc_id", "score"])

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, score double", limit=SLICE_BYTES)


def held_out() -> Column:
    """One document in four, by a checksum of its id, is never used to fit the model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model fitted to labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    scored = score_texts(docs, fit_model(docs, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
