"""Document quality from a naive Bayes weighted linear support vector machine.

Features are indicators: which hashed character n-grams occur in a text, and
which runs of repeated neighbouring words.  Each indicator is scaled by its
log-count ratio between the two classes, and a linear hinge-loss model is
fitted on the scaled indicators by dual coordinate descent.  A sigmoid fitted
on out-of-fold margins turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts
from gridlight.llm.grams import SparseRows, gram_set, sigmoid

GRAM_BITS = 16
CHAR_GRAMS = (1, 2, 3, 4)
REPEAT_GRAMS = (3,)


@dataclass
class QualityModel:
    """Weight per indicator (log-count ratio times SVM weight), bias, and sigmoid."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, text: bytes) -> float:
        f = indicators(text)
        r = self.ratio[f]
        margin = float(r @ self.weight[f]) / max(1e-9, float(np.sqrt(r @ r))) + self.bias
        return float(sigmoid(np.float64(self.slope * margin + self.offset)))


def indicators(text: bytes) -> np.ndarray:
    """Ids of the n-grams that occur in a text; the empty text has none."""
    words = text.split()
    repeats = bytes(map(eq, words, words[1:]))
    return np.concatenate(
        [
            gram_set(text, CHAR_GRAMS, GRAM_BITS),
            gram_set(repeats, REPEAT_GRAMS, 8) + (1 << GRAM_BITS),
        ]
    )


def log_count_ratio(rows: SparseRows, label: np.ndarray) -> np.ndarray:
    """log of each indicator's share among positive rows over its share among negative ones."""
    size = (1 << GRAM_BITS) + 256
    owner = np.repeat(label, np.diff(rows.starts)) > 0
    p = 1.0 + np.bincount(rows.features[owner], minlength=size)
    q = 1.0 + np.bincount(rows.features[~owner], minlength=size)
    return np.log((p / p.sum()) / (q / q.sum())).astype(np.float32)


def fit_svm(rows: SparseRows, ratio: np.ndarray, label: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Hinge-loss linear model on scaled, length-normalised indicators by dual coordinate descent."""
    scaled = []
    for i in range(len(rows)):
        f, _ = rows.row(i)
        r = ratio[f]
        scaled.append((f, r / max(1e-9, float(np.sqrt(r @ r)))))
    sign = np.where(label > 0, 1.0, -1.0)
    # the rarer class weighs more, so that both count alike
    upper = cost * np.where(label > 0, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    weight, bias, alpha = np.zeros(len(ratio), np.float32), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            f, x = scaled[i]
            gradient = sign[i] * (float(x @ weight[f]) + bias) - 1.0
            # a row has unit length, and the bias adds one more
            new = min(max(alpha[i] - gradient / 2.0, 0.0), upper[i])
            if step := (new - alpha[i]) * sign[i]:
                weight[f] += np.float32(step) * x
                bias += step
                alpha[i] = new
    return weight, bias


def fit_sigmoid(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that map margins to probabilities, by Newton steps on the log loss."""
    n1, n0 = label.sum(), len(label) - label.sum()
    target = np.where(label > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(a * margin + b)
        w = p * (1 - p)
        g = np.array([(p - target) @ margin, (p - target).sum()])
        h = np.array([[w @ (margin * margin), w @ margin], [w @ margin, w.sum()]]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(a), float(b)


def fit(rows: SparseRows, label: np.ndarray, cost: float = 1.0, epochs: int = 12, folds: int = 3) -> QualityModel:
    """Fit on sparse indicator rows; with one class only, every text gets that class's share."""
    ratio = log_count_ratio(rows, label)
    if len(label) < 2 * folds or label.min() == label.max():
        share = float(label.mean()) if len(label) else 0.5
        odds = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(ratio, np.zeros_like(ratio), 0.0, 0.0, float(odds))
    part, margin = np.arange(len(label)) % folds, np.zeros(len(label))
    for k in range(folds):
        inside = np.flatnonzero(part != k)
        train = SparseRows.stack([rows.row(i) for i in inside])
        own = log_count_ratio(train, label[inside])
        weight, bias = fit_svm(train, own, label[inside], cost, epochs)
        for i in np.flatnonzero(part == k):
            f, _ = rows.row(i)
            margin[i] = float(own[f] @ weight[f]) / max(1e-9, float(np.sqrt(own[f] @ own[f]))) + bias
    slope, offset = fit_sigmoid(margin, label)
    weight, bias = fit_svm(rows, ratio, label, cost, epochs)
    return QualityModel(ratio, weight, bias, slope, offset)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Only indicator ids
    reach the driver, and both limits bound them.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            ids = [indicators(v).astype(np.int32) for v in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.tobytes() for i in ids], pa.binary()), part.column("quality").cast(pa.int32())],
                ["ids", "quality"],
            )

    sample = texts.labelled_sample(docs, labels, ["quality"], max_rows, max_chars)
    found = sample.mapInArrow(features, "ids binary, quality int").toArrow().to_pydict()
    order = sorted(range(len(found["ids"])), key=lambda i: (found["ids"][i], found["quality"][i]))
    np.random.default_rng(0).shuffle(order)
    rows = [np.frombuffer(found["ids"][i], np.int32) for i in order]
    label = np.array([found["quality"][i] for i in order], np.float64)
    return fit(SparseRows.stack([(r, np.ones(len(r))) for r in rows]), label)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every document, from its whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            found = pa.array([shared.value.probability(v) for v in values], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs, held_out = texts.documents(spark, tables_dir), texts.fold("doc_id", 5) == 0
    model = train_quality(docs, texts.labels(spark, tables_dir).where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
