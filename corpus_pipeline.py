"""The corpus pipeline: raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the tables directory; all but the last
return documents with the same columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlight.llm import near_duplicates, packing, quality_rules, secrets, texts, toxicity
from gridlight.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain calls toxic."""
    labels = toxicity.toxicity_labels(texts.labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels, ["low_quality", "toxic"]))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break a quality rule."""
    return quality_rules.keep_good(docs, quality_rules.order_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the texts by a mark; ``n_chars`` follows the new text."""
    return secrets.redact_documents(docs, secrets.new_ledger(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    The result of each stage is written as Parquet under the shared checkpoint
    folder and read again by the next one.
    """
    docs = texts.documents(spark, sf_dir)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, sf_dir)
