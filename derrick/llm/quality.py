"""Scoring the quality of documents with a Naive Bayes support vector machine.

Each text is the set of its byte trigrams (hashed) and of the lengths of its runs of one repeated word. Each indicator
is scaled by the log ratio of its frequency in good and in bad texts, and a linear model with hinge loss is fitted on
the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
RUNS = (2, 3, 4, 6)


def indicators(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The sorted distinct feature numbers of ``text``. ``seen`` is an all-false work array of ``BUCKETS`` + 4 flags."""
    held = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(held) >= 3:
        grams = (held[:-2] << np.uint32(16)) | (held[1:-1] << np.uint32(8)) | held[2:]
        seen[(grams * np.uint32(0x9E3779B1)) >> np.uint32(14)] = True
    words = text.split()
    same = bytes(map(operator.eq, words, words[1:]))
    for i, n in enumerate(RUNS):
        seen[BUCKETS + i] = b"\1" * (n - 1) in same
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def hinge_weights(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Weights of a linear hinge-loss model on unit-length rows of scaled indicators, by dual coordinate descent.

    Each step solves one row's dual variable exactly within 0 and ``cost`` (more for the rarer class) and moves the
    weights with it.
    """
    weights = np.zeros(len(scale))
    values = [scale[r] / max(np.sqrt(np.square(scale[r]).sum()), 1e-12) for r in rows]
    squares = np.array([np.square(v).sum() for v in values])
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    bound = cost * 0.5 / np.maximum(share, 1e-9)
    alpha = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            if squares[i] == 0:
                continue
            slope = y[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), bound[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4:
            break
    return weights


@dataclass
class QualityModel:
    """A fitted model: class log ratios, weights, and the line that turns margins into log odds."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        scale = self.scale[features]
        length = np.sqrt(np.square(scale).sum())
        return float(self.weights[features] @ scale / length) if length else 0.0

    def score(self, features: np.ndarray) -> float:
        """The probability of a good text, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -500, 500))))


def _log_odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of ``good`` given the margin, by Newton steps on smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * line)
        line -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(line[0], 0.0), line[1]


def fit_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, cost: float = 1.0, passes: int = 20
) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1); a doc_id with both values counts as 0. Other values and NULL ids play no
    part. The sample's ids are few, so they are broadcast and the texts are read where they lie. With no labelled row
    every score is 0.5; with one class only, the scores lean to that class.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + len(RUNS), bool)
        for batch in batches:
            held = [indicators(t.encode(), seen).astype(np.int32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch["quality"]], names=["f", "quality"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.select("text", "quality").mapInArrow(featurise, "f binary, quality int").toArrow()
    pairs = sorted(zip(found["f"].to_pylist(), found["quality"].to_pylist(), strict=True))  # free of the rows' order
    rows = [np.frombuffer(f, np.int32) for f, _ in pairs]
    good = np.array([q == 1 for _, q in pairs], bool)
    counts = np.ones((2, BUCKETS + len(RUNS)))
    for row, is_good in zip(rows, good, strict=True):
        counts[int(is_good), row] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    if not rows:
        return QualityModel(scale, np.zeros(len(scale)), 1.0, 0.0)
    weights = hinge_weights(rows, np.where(good, 1.0, -1.0), scale, cost, passes)
    model = QualityModel(scale, weights, 1.0, 0.0)
    model.slope, model.offset = _log_odds_line(np.array([model.margin(r) for r in rows]), good)
    return model


def with_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``documents`` with the model's score of each whole text in a new double column; NULL texts count as empty.

    An existing column of that name is replaced. Only the text is read for the score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        seen = np.zeros(BUCKETS + len(RUNS), bool)
        fitted = shared.value
        return pd.Series([fitted.score(indicators((t or "").encode(), seen)) for t in texts], dtype="float64")

    return documents.withColumn(column, score(F.col("text")))


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept out of training: one fold in ``folds`` by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **fit) -> DataFrame:
    """Score every document with a model fitted on the labelled ones that are not held out.

    Columns: doc_id, held_out, score, predicted (1 from ``threshold`` on, else 0).
    """
    model = fit_quality(documents, labels.where(~held_out()), **fit)
    scored = with_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
