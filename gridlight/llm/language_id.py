"""Language identification with sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams.  The document
frequencies cover every text that may be learned from; the weights are fitted
on a bounded sample with follow-the-regularised-leader steps and elastic-net
penalties, which leave most weights at zero.  A temperature fitted on unseen
sample rows makes the probabilities match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts
from gridlight.llm.grams import SparseRows, gram_counts, gram_set

GRAM_BITS = 15
GRAMS = (1, 2, 3)
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: bytes) -> tuple[str, float]:
        """Most likely language and its probability; ties go to the first in alphabetical order."""
        ids, x = tf_idf(text, self.idf)
        p = softmax((x @ self.weight[ids] + self.bias) / self.temperature)
        k = int(p.argmax())
        return self.languages[k], float(p[k])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def tf_idf(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram ids and unit-length TF-IDF values of a lower-cased text."""
    ids, counts = gram_counts(text.lower(), GRAMS, GRAM_BITS)
    x = (1 + np.log(counts)) * idf[ids]
    return ids, (x / max(1e-9, float(np.sqrt(x @ x)))).astype(np.float32)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """IDF of each hashed n-gram over all of ``docs``.

    Each task sums its own texts first, so the shuffle carries one small table
    per task and the result has one row per hash value.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << GRAM_BITS, np.int64), 0
        for _, values in texts.slices(batches):
            for v in values:
                total[gram_set(v.lower(), GRAMS, GRAM_BITS)] += 1
            n += len(values)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids, -1)), pa.array(np.append(total[ids], n))], ["gram", "texts"]
        )

    found = docs.select("text").mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    held = found.toArrow()
    gram, n = held["gram"].to_numpy(), held["texts"].to_numpy()
    seen = np.zeros(1 << GRAM_BITS)
    seen[gram[gram >= 0]] = n[gram >= 0]
    total = n[gram < 0].sum()
    return np.log((1 + total) / (1 + seen)) + 1


def fit_ftrl(
    rows: SparseRows, label: np.ndarray, classes: int, epochs: int = 2, alpha: float = 1.0, l1: float = 0.05, l2: float = 0.01
) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial weights by follow-the-regularised-leader with L1 and L2 penalties."""
    size = 1 << GRAM_BITS
    z, n = np.zeros((size + 1, classes)), np.zeros((size + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    order = np.random.default_rng(2)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            f, x = rows.row(i)
            f, x = np.append(f, size), np.append(x, 1.0)  # the last feature is the bias
            w = weights(f)
            error = softmax(x @ w)
            error[int(label[i])] -= 1
            g = x[:, None] * error
            z[f] += g - (np.sqrt(n[f] + g * g) - np.sqrt(n[f])) / alpha * w
            n[f] += g * g
    w = weights(np.arange(size + 1))
    return w[:-1].astype(np.float32), w[-1]


def fit_temperature(scores: np.ndarray, label: np.ndarray) -> float:
    """The temperature with the least log loss on unseen rows, on a log-spaced grid."""
    if not len(scores):
        return 1.0

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), label]).mean())

    return float(min(np.geomspace(0.05, 5, 80), key=loss))


def train_language(docs: DataFrame, max_rows: int = 6000, max_chars: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    Document frequencies cover all of ``docs``, and so do the languages.  The
    weights are fitted on a sample of about ``max_rows`` that holds rows of each
    language, from the first ``max_chars`` characters of each text; every tenth
    row of a language only sets the temperature.
    """
    docs = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    idf = inverse_document_frequency(docs)
    begun = docs.where(F.length("text") > 0).withColumn("text", F.substring("text", 1, max_chars))
    picked = texts.sample_by(begun, ["lang"], max_rows).select("place", "lang", "text").toArrow().to_pydict()
    order = sorted(zip(picked["place"], picked["lang"], picked["text"]), key=lambda x: (x[0] % 10 == 0, x))
    held = [(v.encode(), lang) for _, lang, v in order]
    languages = sorted({lang for _, lang in held}) or [UNDETERMINED]
    rows = SparseRows.stack([tf_idf(v, idf) for v, _ in held])
    label = np.array([languages.index(lang) for _, lang in held], np.int64)
    cut = sum(place % 10 != 0 for place, _, _ in order)
    fitted = SparseRows(rows.starts[: cut + 1], rows.features, rows.values)
    weight, bias = fit_ftrl(fitted, label[:cut], len(languages))
    unseen = np.array([rows.row(i)[1] @ weight[rows.row(i)[0]] + bias for i in range(cut, len(held))])
    return LanguageModel(languages, idf, weight, bias, fit_temperature(unseen, label[cut:]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            letters = part.column("letters").to_pylist()
            found = [shared.value.predict(v) if has else (UNDETERMINED, 0.0) for v, has in zip(values, letters)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two folds in three."""
    docs, held_out = texts.documents(spark, tables_dir), texts.fold("doc_id", 3) == 1
    model = train_language(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
