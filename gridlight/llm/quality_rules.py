"""Quality rules run as a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules are
not evaluated on it.  The order is chosen for speed: each rule's cost and
share of rejections are measured on a sample, and the rules with the most
rejections per second come first.  The order never changes which documents are
kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


class TextFacts:
    """Counts of one text, each computed when a rule first asks for it.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters that belong to words."""
        return len(self.text.translate(None, SPACES).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        n = self.n_words
        if n < 4:
            return 0
        place = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        ids = np.fromiter(map(place.__getitem__, self.words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(place) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(place) + ids[2:], return_inverse=True, return_counts=True)
        twice = count[window] > 1
        inside = np.zeros(n, bool)
        for shift in range(3):
            inside[shift : n - 2 + shift] |= twice
        return int(inside.sum())

    @cached_property
    def n_upper(self) -> int:
        """Upper-case letters A-Z."""
        return len(self.text) - len(self.text.translate(None, bytes(range(65, 91))))


@dataclass(frozen=True)
class Rule:
    """A named test that is true for a text to reject."""

    name: str
    breaks: Callable[[TextFacts], bool]


RULES = (
    Rule("few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 12 * t.n_words),
    Rule("many_symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 5 * len(t.lines)),
    Rule("shouting", lambda t: 10 * t.n_upper > 5 * t.word_chars),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second of work, measured on about ``sample_rows`` documents.

    Rules that reject nothing in the sample come last, cheapest first.
    """
    rules = list(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for _, values in texts.slices(batches):
            for k, rule in enumerate(rules):
                began = time.thread_time()
                rejected[k] += sum(rule.breaks(TextFacts(v)) for v in values)
                spent[k] += time.thread_time() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rules)), pa.int64()), pa.array(spent), pa.array(rejected, pa.int64())], ["rule", "spent", "rejected"]
        )

    share = min(1.0, 2 * sample_rows / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=7).limit(sample_rows)
    found = sample.mapInArrow(measure, "rule long, spent double, rejected long").groupBy("rule")
    cost = {r.rule: (-r.rejected / max(r.spent, 1e-9), r.spent, r.rule) for r in found.agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: cost.get(k, (0.0, 0.0, k)))]


def first_broken(facts: TextFacts, rules: Sequence[Rule]) -> str | None:
    """Name of the first rule that the text breaks; later rules are not evaluated."""
    return next((rule.name for rule in rules if rule.breaks(facts)), None)


def judge(docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()) -> DataFrame:
    """(doc_id, <measures>..., rejected_by) for every document, from its whole text.

    ``measures`` names counts of ``TextFacts`` to report for every document,
    rejected or not.  ``rejected_by`` is null for a document that is kept.  A
    null text counts as empty.
    """

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            counts, broken = [], []
            for facts in map(TextFacts, values):
                counts.append([getattr(facts, m) for m in measures])
                broken.append(first_broken(facts, rules))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(measures))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns, pa.array(broken, pa.string())], ["doc_id", *measures, "rejected_by"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"{m} long" for m in measures], "rejected_by string"])
    return docs.select("doc_id", "text").mapInArrow(verdicts, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break no rule, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            yield part.filter(pa.array([first_broken(TextFacts(v), rules) is None for v in values], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = texts.documents(spark, tables_dir)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = judge(docs, order_rules(docs), counts)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *counts, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
