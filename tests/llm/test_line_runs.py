"""Removal of shared lines against a plain count."""

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlight.llm import line_runs


def plain(rows, common_from):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    held = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < common_from]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


@pytest.mark.parametrize("frequent", [line_runs.FREQUENT, 5])
def test_shared_lines_go_everywhere(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_runs, "FREQUENT", frequent)
    r = random.Random(3)
    lines = ["", " ", "Menu", "menu\r", "\tMENU ", "Ärger", "ärger", " x", *[f"line {k}" for k in range(30)]]
    rows = [(i, "\n".join(r.choices(lines, k=r.randint(1, 9)))) for i in range(60)]
    rows += [(None, None), (None, "menu\nmenu\nown"), (3, ""), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, "old", t) for i, t in rows], "doc_id long, n_lines string, text string").repartition(6)
    got = line_runs.remove_shared_lines(docs, common_from=4)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, got.collect())) == plain(rows, 4)


def test_runs_are_merged_by_level(spark):
    r = random.Random(4)
    rows = [(i, "\n".join(r.choices("abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=3))) for i in range(40)]
    lines = line_runs.document_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    runs = line_runs.LineRuns(spark, tempfile.mkdtemp(prefix="line-runs-"), common_from=12)
    for batch in range(9):
        runs.add(lines.where(F.col("doc_id") % 9 == batch))
    assert sorted(level for level, _ in runs.runs()) == [0, 1, 1]
    held = Counter(line for _, text in rows for line in set(text.split("\n")))
    want = {line_runs.line_hashes(line.encode())[0] for line, n in held.items() if n >= 12}
    assert {bytes(r.line) for r in runs.common().collect()} == want


def test_odd_and_missing_texts(odd_docs, no_docs):
    assert line_runs.remove_shared_lines(no_docs).count() == 0
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = line_runs.remove_shared_lines(odd_docs, common_from=2).select("doc_id", "text", "n_lines", "n_dropped")
    assert Counter(map(tuple, got.collect())) == plain(rows, 2)
