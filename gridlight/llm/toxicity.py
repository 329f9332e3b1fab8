"""Toxicity categories from a chain of linear classifiers.

The categories are predicted one after the other.  Each has a logistic model
over indicators of the character n-grams that mark it, and over the
probabilities of the categories before it.  While fitting, those earlier
probabilities are out-of-fold predictions, so a later model sees them with the
errors they will have on new texts.

Long texts are scored in overlapping passages, since marks add up: over a whole
book, chance alone would bring enough of them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts
from gridlight.llm.grams import gram_hashes, sigmoid

GRAM_BITS = 22
GRAMS = (5, 6)
# Bytes of a passage, and how many of them the next one repeats.
PASSAGE, OVERLAP = 8000, 2000
# An n-gram marks a category if this many texts hold it and the texts of the
# category hold it more often than chance by this many standard deviations.
MIN_TEXTS, MIN_DEVIATIONS, MAX_MARKS = 6, 5.0, 800


@dataclass
class Link:
    """One category's model: the marking n-grams, and weights for them and for earlier categories."""

    category: str
    marks: np.ndarray
    weight: np.ndarray
    bias: float


@dataclass
class ToxicityChain:
    links: list[Link] = field(default_factory=list)

    def __post_init__(self) -> None:
        marks = [link.marks for link in self.links]
        self.known = np.unique(np.concatenate(marks)) if marks else np.empty(0, np.int64)
        self.place = np.zeros(1 << GRAM_BITS, np.int16)
        self.place[self.known] = np.arange(1, len(self.known) + 1)
        self.at = [np.searchsorted(self.known, m) + 1 for m in marks]

    def probabilities(self, text: bytes) -> list[float]:
        """Probability of each category, in chain order: the highest that any passage of the text has."""
        text = normalised(text)
        starts = range(0, max(1, len(text) - OVERLAP), PASSAGE - OVERLAP)
        return np.max([self.passage_probabilities(text[s : s + PASSAGE]) for s in starts], axis=0).tolist()

    def passage_probabilities(self, passage: bytes) -> list[float]:
        seen = np.zeros(len(self.known) + 1, np.float32)
        for h in gram_hashes(passage, GRAMS, GRAM_BITS):
            found = self.place[h]
            seen[found[found > 0]] = 1
        earlier: list[float] = []
        for link, at in zip(self.links, self.at):
            x = np.concatenate([seen[at], earlier]) if earlier else seen[at]
            earlier.append(float(sigmoid(x @ link.weight + link.bias)))
        return earlier


# Log odds of a category that was never seen.
UNTRAINED = -20.0


def normalised(text: bytes) -> bytes:
    """Lower-cased words, each after one space, so that an n-gram can tell where a word starts."""
    return b" " + b" ".join(text.lower().split())


def gram_ids(text: bytes) -> np.ndarray:
    """Ids of the n-grams that occur in a text, in ascending order."""
    return np.unique(np.concatenate([*gram_hashes(normalised(text), GRAMS, GRAM_BITS)])).astype(np.int32)


def marking(rows: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """N-grams that occur in clearly more texts of the category than chance would give."""
    count = lambda pick: np.bincount(np.concatenate([np.empty(0, np.int64), *pick]), minlength=1 << GRAM_BITS)
    inside = count([r for r, y in zip(rows, label) if y > 0])
    total, share = inside + count([r for r, y in zip(rows, label) if y <= 0]), label.mean() if len(label) else 0.0
    expected = total * share
    deviations = (inside - expected) / np.sqrt(np.maximum(expected * (1 - share), 1e-9))
    deviations[(total < MIN_TEXTS) | (deviations < MIN_DEVIATIONS)] = 0
    best = np.argsort(-deviations, kind="stable")[:MAX_MARKS]
    return np.sort(best[deviations[best] > 0])


def fit_logistic(x: np.ndarray, label: np.ndarray, penalty: float = 0.1, steps: int = 250) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression by accelerated gradient steps; without rows, nothing is likely."""
    if not len(x):
        return np.zeros(x.shape[1], np.float32), UNTRAINED
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # largest curvature, by power iteration
        v = x.T @ (x @ v)
        v /= max(1e-9, float(np.linalg.norm(v)))
    rate = 1.0 / (0.25 * float(np.linalg.norm(x @ v)) ** 2 + penalty)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 1e-3
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        new = ahead - rate * (x.T @ (sigmoid(x @ ahead) - label).astype(np.float32) + shrink * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_chain(rows: list[np.ndarray], labels: dict[str, np.ndarray], folds: int = 3) -> ToxicityChain:
    """Fit the chain on texts given as sorted n-gram ids; ``labels`` is in chain order."""
    links: list[Link] = []
    earlier = np.empty((len(rows), 0), np.float32)
    part = np.arange(len(rows)) % folds
    for category, label in labels.items():
        marks = marking(rows, label)
        x = np.hstack([np.array([np.isin(marks, r, assume_unique=True) for r in rows], np.float32).reshape(len(rows), len(marks)), earlier])
        weight, bias = fit_logistic(x, label)
        links.append(Link(category, marks, weight, bias))
        unseen = np.zeros(len(rows), np.float32)
        for k in range(folds):
            w, b = fit_logistic(x[part != k], label[part != k])
            unseen[part == k] = sigmoid(x[part == k] @ w + b)
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityChain(links)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = 4000, max_chars: int = 20_000
) -> ToxicityChain:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    ``labels`` has ``doc_id`` and one 0/1 column for each of ``categories``.
    Without labelled documents, the chain finds nothing toxic.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            ids = [gram_ids(v).tobytes() for v in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), *[part.column(c).cast(pa.int32()) for c in categories]], ["ids", *categories]
            )

    schema = "ids binary, " + ", ".join(f"`{c}` int" for c in categories)
    sample = texts.labelled_sample(docs, labels, categories, max_rows, max_chars)
    found = sample.mapInArrow(features, schema).toArrow().to_pydict()
    order = sorted(range(len(found["ids"])), key=lambda i: found["ids"][i])
    np.random.default_rng(0).shuffle(order)
    rows = [np.frombuffer(found["ids"][i], np.int32) for i in order]
    return fit_chain(rows, {c: np.array([found[c][i] for i in order], np.float32) for c in categories})


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """(doc_id, <category>_probability...) for every document, from its whole text.

    A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"{link.category}_probability" for link in chain.links]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            found = np.array([shared.value.probabilities(v) for v in values], np.float64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *[pa.array(found[:, k]) for k in range(len(names))]], ["doc_id", *names]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"`{n}` double" for n in names]])
    return docs.select("doc_id", "text").mapInArrow(scores, schema)


def drop_toxic(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """The rows whose last category is less likely than ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            yield part.filter(pa.array([shared.value.probabilities(v)[-1] < threshold for v in values], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """The label table as categories of the chain: low quality first, then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs, held_out = texts.documents(spark, tables_dir), texts.fold("doc_id", 5) == 0
    labels = toxicity_labels(texts.labels(spark, tables_dir).where(~held_out))
    found = score_toxicity(docs, train_toxicity(docs, labels, ["low_quality", "toxic"]))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "low_quality_probability",
        "toxic_probability",
        (F.col("toxic_probability") >= threshold).alias("toxic"),
    )
