"""Spelling variants: words one letter apart, each tied to its most frequent near word.

Two words are near if inserting, deleting or replacing one letter turns one into
the other.  Then the squared distance of their letter counts is 1 or 2, and their
lengths differ by one at most.  A NumPy product of two blocks of letter counts
gives all distances between them, and only pairs at most two apart are compared
letter by letter.

Blocks hold words of one cell: the same number of letters in each of six groups
of letters.  One edit moves a word to one of 21 cells on one side of its own, or
to one on the other side, from where it is found, so most pairs never meet.  A
crowded cell is split into blocks of bounded size, and every two blocks that
may hold near words meet once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlight.llm import texts

# Letter groups that cells count; a letter's group is its code point modulo this.
GROUPS = 6
# A cell is the number of letters per group, ten bits each.  Very long words may
# share a cell with others, which costs time and changes nothing.
PLACES = [1 << 10 * g for g in range(GROUPS)]
# Cells that one edit leads to, on one side: the word's own, one letter more, one replaced.
STEPS = np.array([0, *PLACES, *[b - a for a, b in combinations(PLACES, 2)]], np.int64)
# Largest number of words compared with each other, and of words compared with them, in one block.
MEMBERS = 8_192
VISITORS = 65_536
# Rows that one task takes at once, and distances or letters that it holds at once.
TASK_ROWS = 200_000
HELD = 1 << 22


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) of the maximal runs of Latin letters in all whole texts, with A-Z lower-cased.

    Words shorter than ``min_length`` letters or found less than ``min_count``
    times are left out.  A null text holds none.
    """
    find = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in texts.slices(batches):
            found = Counter()
            for text in values:
                found.update(find(text.lower().decode()))  # bytes.lower changes A-Z only
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and the length of each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), np.fromiter(map(len, words), np.int64, len(words))


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once as a member of its cell, and once as a visitor of its own and each next cell.

    ``role`` is 0 for a member, 1 for a visitor of its own cell and 2 for others.
    """
    roles = np.array([0, 1] + [2] * (len(STEPS) - 1), np.int32)
    for batch in batches:
        if not batch.num_rows:
            continue
        letters, lengths = _letters(batch.column("word").to_pylist())
        cells = np.add.reduceat(np.array(PLACES, np.int64)[letters % GROUPS], np.cumsum(lengths) - lengths)
        targets = cells[:, None] + np.concatenate([[0], STEPS])
        row = pa.array(np.repeat(np.arange(batch.num_rows), len(roles)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(targets.ravel()), pa.array(np.tile(roles, batch.num_rows)), batch.column("word").take(row), batch.column("n").take(row)],
            ["cell", "role", "word", "n"],
        )


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of letters ``a`` and ``b``, where ``b`` has as many letters or one more: whether one edit leads from a to b."""
    size = a.shape[1]
    head = a != b[:, :size]
    if b.shape[1] == size:
        return head.sum(1) == 1
    tail = a != b[:, 1:]
    first = np.where(head.any(1), head.argmax(1), size)  # before it, the words agree
    last = np.where(tail.any(1), size - 1 - tail[:, ::-1].argmax(1), -1)  # after it, they agree one letter on
    return last < first


def _pairs(visitors: np.ndarray, members: np.ndarray, letters: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(visitor, member) positions of words one edit apart; the arguments hold letter numbers, a word per row.

    Members are as long as visitors or one letter longer.
    """

    def counts(words: np.ndarray) -> np.ndarray:
        # sums of squares stay exact in 32-bit floats up to about 2,800 letters
        kind = np.float32 if members.shape[1] < 2_000 else np.float64
        cells = np.arange(len(words))[:, None] * letters + words
        return np.bincount(cells.ravel(), minlength=len(words) * letters).reshape(-1, letters).astype(kind)

    held = counts(members)
    right = np.concatenate([held, np.ones_like(held[:, :1]), (held**2).sum(1, keepdims=True)], 1).T
    apart = 2 if members.shape[1] == visitors.shape[1] else 1
    step = max(1, HELD // max(len(members), visitors.shape[1]))
    for start in range(0, len(visitors), step):
        part = visitors[start : start + step]
        own = counts(part)
        left = np.concatenate([-2 * own, (own**2).sum(1, keepdims=True), np.ones_like(own[:, :1])], 1)
        v, m = np.nonzero(left @ right == apart)
        at_once = max(1, HELD // members.shape[1])
        for k in range(0, len(v), at_once):
            i, j = v[k : k + at_once], m[k : k + at_once]
            near = one_edit_apart(part[i], members[j])
            yield i[near] + start, j[near]


def _compare(table: pa.Table) -> pa.Table:
    """(word, near, near_n) for all near pairs, from both sides, in the blocks of one group of rows."""
    role = table.column("role").to_numpy()
    block, cell = table.column("block").to_numpy(), table.column("cell").to_numpy()
    size = _letters(table.column("word").to_pylist())[1]
    order = np.lexsort([size, role > 0, block, cell])
    table, role, block, cell, size = table.take(order), role[order], block[order], cell[order], size[order]
    codes, _ = _letters(table.column("word").to_pylist())
    known, numbers = np.unique(codes, return_inverse=True)
    ends = np.cumsum(size)
    # runs of rows with the same cell, block, side and length
    key = np.stack([cell, block, role > 0, size])
    starts = np.concatenate([[0], np.nonzero((key[:, 1:] != key[:, :-1]).any(0))[0] + 1, [len(role)]])
    words = [numbers[ends[a] - size[a] : ends[b - 1]].reshape(b - a, size[a]) for a, b in zip(starts, starts[1:])]
    members: list[int] = []
    found = [], []
    for r, a in enumerate(starts[:-1]):
        if members and (cell[a], block[a]) != (cell[starts[members[0]]], block[starts[members[0]]]):
            members = []
        if role[a] == 0:
            members.append(r)
            continue
        for m in members:
            if size[starts[m]] - size[a] in (0, 1):
                for i, j in _pairs(words[r], words[m], len(known)):
                    i, j = i + a, j + starts[m]
                    both = role[i] == 2  # words of one cell visit each other
                    found[0].extend((i, j[both]))
                    found[1].extend((j, i[both]))
    of, near = (pa.array(np.concatenate([*side, np.empty(0, np.int64)]).astype(np.int64)) for side in found)
    return pa.table({"word": table.column("word").take(of), "near": table.column("word").take(near), "near_n": table.column("n").take(near)})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two near words of ``words`` (distinct ``word``, with its count ``n``), from both sides."""
    visits = words.mapInArrow(_visits, "cell long, role int, word string, n long")
    member = F.col("role") == 0
    cells = visits.groupBy("cell").agg(F.count_if(member).alias("members"), F.count_if(~member).alias("visitors"))
    cells = cells.where("members > 0 and visitors > 1").select(
        "cell", F.ceil(F.col("members") / MEMBERS).alias("across"), F.ceil(F.col("visitors") / VISITORS).alias("down"), "members", "visitors"
    ).checkpoint()
    rows = cells.agg(F.sum(F.expr("members * down + visitors * across"))).first()[0] or 0
    # a member meets every block of visitors, a visitor every block of members
    own, other = F.when(member, F.col("across")).otherwise(F.col("down")), F.when(member, F.col("down")).otherwise(F.col("across"))
    placed = visits.join(cells, "cell").select(
        "cell", "role", "word", "n", "down", F.pmod(F.xxhash64("word"), own).alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other")
    )
    block = F.when(member, F.col("own") * F.col("down") + F.col("other")).otherwise(F.col("other") * F.col("down") + F.col("own"))
    blocks = placed.select("cell", block.alias("block"), "role", "word", "n")
    tasks = F.pmod(F.xxhash64("cell", "block"), F.lit(rows // TASK_ROWS + 1))
    return blocks.groupBy(tasks).applyInArrow(_compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms from a word ends.

    Each round doubles the steps taken.  ``forms`` has no cycle.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word of ``docs``: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the word's most frequent near word (ties: the first by code
    points) if that is at least ``ratio`` (over 1) times as frequent, else null.
    ``root`` follows forms to the last, so it names the group.  Only the column
    ``text`` is read; without texts there are no rows.
    """
    words = texts.saved(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    formed = texts.saved(
        words.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.col1")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
