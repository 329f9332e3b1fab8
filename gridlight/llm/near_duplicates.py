"""Groups of near-duplicate documents from SimHash fingerprints and vantage-point trees.

Two documents link if their 64-bit fingerprints differ in at most ``distance``
bits.  The fingerprint is cut into blocks, each with a radius, so that two that
link are within the radius in at least one block.  A vantage-point tree divides the values of a block by their
Hamming distance from vantage points, and its leaves are the shards.  Each
fingerprint belongs to the shard of its value, and also visits those shards
that the triangle inequality cannot rule out.  Within a shard the full
fingerprints are compared, which leaves exactly the linking pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlight.llm import texts
from gridlight.operators.components import connected_components

HASH_SEED = 42
# Shingles hashed at a time, and fingerprint pairs compared at a time.
SHINGLE_STEP, PAIR_STEP = 1 << 18, 1 << 21
# Members that one task compares; a shard with more is split.
SHARD_MEMBERS = 20_000
# Rows that one task compares with them; a shard with more is split, too.
SHARD_ROWS = 160_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash over shingles of lower-cased words, repeats included.

    A bit is set if more than half of the shingle hashes set it.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), SHINGLE_STEP):
        span = zip(first[at : at + SHINGLE_STEP].tolist(), last[at : at + SHINGLE_STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in span], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(last), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, print) of every document; ``print`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in texts.slices(batches):
            found = np.array([fingerprint(v, shingle) for v in values], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


@dataclass
class VantageTree:
    """Leaf of each block value, and the further leaves that hold values within the radius.

    Values visit only leaves after their own: of two close values in different
    leaves, the one in the earlier leaf visits the other.
    """

    leaves: int
    home: np.ndarray
    starts: np.ndarray
    visits: np.ndarray

    @staticmethod
    def build(bits: int, radius: int, leaf_values: int) -> VantageTree:
        everything = np.arange(1 << bits, dtype=np.uint32)
        home = np.zeros(1 << bits, np.int32)
        visits: list[tuple[np.ndarray, np.ndarray]] = []
        random, leaves = np.random.default_rng(3), 0
        stack = [(everything, everything)]
        while stack:
            members, queries = stack.pop()
            if len(members) > leaf_values:
                vantage = random.choice(members)
                near, reach = np.bitwise_count(members ^ vantage), np.bitwise_count(queries ^ vantage).astype(np.int32)
                bound = int(np.median(near))
                if near.max() == bound:
                    bound -= 1
                # a ball around a query meets the inside if it starts within the bound, the outside if it ends beyond it
                stack.append((members[near > bound], queries[reach + radius > bound]))
                stack.append((members[near <= bound], queries[reach - radius <= bound]))
                continue
            home[members] = leaves
            visits.append((queries, np.full(len(queries), leaves, np.int32)))
            leaves += 1
        query, leaf = np.concatenate([q for q, _ in visits]), np.concatenate([x for _, x in visits])
        later = leaf > home[query]
        query, leaf = query[later], leaf[later]
        order = np.argsort(query, kind="stable")
        starts = np.searchsorted(query[order], np.arange((1 << bits) + 1))
        return VantageTree(leaves, home, starts, leaf[order])

    def shards(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, is the row's own leaf) for each leaf that each value belongs to or visits."""
        n = self.starts[values + 1] - self.starts[values]
        row = np.repeat(np.arange(len(values)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        visited = self.visits[self.starts[values][row] + within]
        own = np.arange(len(values))
        return (
            np.concatenate([own, row]),
            np.concatenate([self.home[values], visited]),
            np.concatenate([np.ones(len(own), bool), np.zeros(len(row), bool)]),
        )


def link_forest(prints: np.ndarray, member: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one that it is linked to, directly or through others.

    Links run between any fingerprint and a member.  Only this label per row is
    kept, so a large group of near copies gives no more output than it has rows.
    """
    label, at = np.arange(len(prints)), np.flatnonzero(member)
    step = max(1, PAIR_STEP // max(1, len(at)))
    changed = True
    while changed:
        changed = False
        for i in range(0, len(prints), step):
            close = np.bitwise_count(prints[i : i + step, None] ^ prints[None, at]) <= distance
            close[np.arange(len(close))[:, None] + i == at[None, :]] = False
            rows, members = np.nonzero(close)
            if not len(rows):
                continue
            rows, members = rows + i, at[members]
            least = np.minimum(label[rows], label[members])
            if (label[rows] != label[members]).any():
                changed = True
                np.minimum.at(label, rows, least)
                np.minimum.at(label, members, least)
    return label


def block_radii(distance: int, blocks: int) -> list[int]:
    """A radius per block, so that ``distance`` differing bits keep within the radius of at least one block.

    To be beyond every radius takes one bit more than each, ``distance + 1`` in
    all.  A block with radius -1 is not needed.
    """
    share, rest = divmod(distance + 1, blocks)
    return [share - 1 + (block < rest) for block in range(blocks)]


def close_links(nodes: DataFrame, distance: int = 4, blocks: int = 4, shard_prints: int = 256) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``nodes`` has a unique ``node`` (long) and ``print`` (long), and is read
    three times.  Not every close pair is returned, but every close pair is
    connected by the links.  ``shard_prints`` is the number of members to aim at
    per shard.
    """
    bits = 64 // blocks
    leaf_values = max(1, (shard_prints << bits) // max(1, nodes.count()))
    radii = block_radii(distance, blocks)
    trees = {r: VantageTree.build(bits, r, leaf_values) for r in set(radii) if r >= 0}
    shared = nodes.sparkSession.sparkContext.broadcast(trees)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, prints = batch.column("node").to_numpy(), batch.column("print").to_numpy()
            for block, radius in enumerate(radii):
                if radius < 0:
                    continue
                tree = shared.value[radius]
                values = ((prints.view(np.uint64) >> np.uint64(block * bits)) & np.uint64((1 << bits) - 1)).astype(np.int64)
                row, leaf, own = tree.shards(values)
                for i in range(0, len(row), 1 << 16):
                    at = slice(i, i + (1 << 16))
                    shard = leaf[at].astype(np.int64) + block * tree.leaves
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node[row[at]]), pa.array(prints[row[at]]), pa.array(shard), pa.array(own[at])],
                        ["node", "print", "shard", "own"],
                    )

    placed = nodes.select("node", "print").mapInArrow(assign, "node long, print long, shard long, own boolean")
    # a crowded shard is split: every block of its members meets every block of its rows in a part of its own
    sizes = placed.groupBy("shard").agg(F.count_if("own").alias("members"), F.count(F.lit(1)).alias("rows"))
    crowded = sizes.where((F.col("members") > SHARD_MEMBERS) | (F.col("rows") > SHARD_ROWS)).select(
        "shard", F.ceil(F.col("members") / SHARD_MEMBERS).cast("int").alias("down"), F.ceil(F.col("rows") / SHARD_ROWS).cast("int").alias("across")
    )
    placed = placed.join(crowded, "shard", "left").withColumns({c: F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("down", "across")})
    row = F.pmod(F.xxhash64("node"), "down").cast("int")
    column = F.pmod(F.xxhash64("node", F.lit(1)), "across").cast("int")
    as_row = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda r: r * F.col("across") + column)
    as_member = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda c: row * F.col("across") + c)
    parts = F.when(F.col("own"), F.array_union(as_row, as_member)).otherwise(as_row)
    placed = placed.withColumn("part", F.explode(parts)).select(
        "shard", "part", "node", "print", (F.col("own") & (F.floor(F.col("part") / F.col("across")) == row)).alias("member")
    )

    def compare(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        label = link_forest(table["print"].to_numpy().view(np.uint64), table["member"].to_numpy(), distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": node[linked], "b": node[label[linked]]})

    return placed.groupBy("shard", "part").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included.  A null text counts as empty, and texts without words are
    linked to each other.  A document without an id links nothing; its
    component is that of its fingerprint, or null.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    # one node for each distinct fingerprint, so copies are never paired
    nodes = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").cast("long").alias("node")).checkpoint()
    groups = connected_components(close_links(nodes, distance))
    named = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of one document of each group, the one with the smallest id, with all their columns.

    Rows that share an id count as one document.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(texts.documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
