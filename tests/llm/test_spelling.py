"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from gridlight.llm import spelling


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def made_up_words(r):
    words = Counter({"".join(r.choices("abé", k=r.randint(1, 7))): 5 ** r.randint(0, 4) for _ in range(150)})
    return words | Counter({"q" * 3_000: 2, "q" * 3_001: 9, "z" * 5_000 + "y": 1, "z" * 5_000 + "x": 4})


@pytest.mark.parametrize("members, visitors", [(spelling.MEMBERS, spelling.VISITORS), (3, 5)])
def test_near_words_match_all_pairs(spark, monkeypatch, members, visitors):
    monkeypatch.setattr(spelling, "MEMBERS", members)
    monkeypatch.setattr(spelling, "VISITORS", visitors)
    words = made_up_words(random.Random(5))
    got = Counter(map(tuple, spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()))
    short = [w for w in words if len(w) < 100]
    want = Counter((a, b, words[b]) for a in short for b in short if edits(a, b) == 1)
    for a, b in (("q" * 3_000, "q" * 3_001), ("z" * 5_000 + "y", "z" * 5_000 + "x")):
        want |= Counter([(a, b, words[b]), (b, a, words[a])])
    assert got == want


def test_variants_follow_the_more_frequent_form(spark):
    counts = {"harbours": 200, "harbour": 20, "harbor": 2, "harboursé": 20, "HARBOURX": 1}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()] + [(None,), ("",)], "text string")
    rows = {r.word: tuple(r)[1:] for r in spelling.group_variants(docs, min_length=6, min_count=1).collect()}
    assert rows == {
        "harbours": (None, "harbours", 200, 3, None),
        "harbour": ("harbours", "harbours", 20, 3, 200),
        "harbor": ("harbour", "harbours", 2, 1, 20),
        "harboursé": ("harbours", "harbours", 20, 1, 200),
        "harbourx": ("harbours", "harbours", 1, 2, 200),
    }


def test_odd_and_missing_texts(odd_docs, no_docs):
    assert spelling.group_variants(no_docs).count() == 0
    found = {r.word: r for r in spelling.group_variants(odd_docs).collect()}
    assert found["children"].n == 404 and found["children"].form is None and "word" not in found
