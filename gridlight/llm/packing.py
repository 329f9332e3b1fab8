"""Best-fit packing of tokenized documents into sequences of a fixed length.

Packing is online with bounded space: a fixed number of sequences is open, in
a bitset keyed by their free space.  A piece goes to the open sequence with the
least free space that still holds it.  Where none does, a new sequence opens,
and if too many are open, the fullest closes first.  Pieces arrive in slices of a
few megabytes of text, the largest of a slice first, which leaves fewer gaps.
Every task packs its own documents, so nothing is shuffled and a lost task is
packed again alike.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gridlight.llm import texts

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The fast encoder fails on white space of about twice this length.
LONG_SPACE = 200_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")


class ByteTokenizer:
    """Token ids of a byte-level BPE tokenizer file, as the ``tokenizers`` library gives them.

    Ranks built from the file's own vocabulary encode most texts, several times
    faster.  A text that holds the string of an added token or very long white
    space, or that the fast encoder refuses, goes through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            held = json.load(f)
        self.added = [t["content"] for t in held["added_tokens"]]
        # printable bytes stand for themselves, the others for characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain}
        byte |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte[c] for c in t): i for t, i in held["model"]["vocab"].items() if t not in self.added}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if not any(t in text for t in self.added) and not (len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            try:
                return self.fast.encode_ordinary(text)
            except Exception:  # the fast encoder gives up on some very long runs of one kind
                pass
        return self.library.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    return ByteTokenizer(path)


class OpenSequences:
    """At most ``limit`` open sequences of ``length`` tokens, kept by free space."""

    def __init__(self, length: int, limit: int, first: int = 0):
        self.length, self.limit, self.next = length, limit, first
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]
        self.spaces = 0  # bit f is set if an open sequence has f tokens free
        self.open = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens, 1 to ``length``."""
        if fitting := self.spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.next
            self.next += 1
        if left := space - size:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.length - space


def cut(size: int, length: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the pieces of a document: whole if it fits, else full pieces after a shorter first one."""
    start = 0
    while start < size:
        end = start + ((size - start) % length or length)
        yield start, end
        start = end


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2, open_sequences: int = 1024, checksums: bool = False
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the
    document's tokens before it), ``length``, ``ids`` (its token ids; with
    ``checksums`` their CRC-32 as ``ids_crc32`` instead), ``sequence_id`` and
    ``offset``, its place in the sequence.  A null text counts as empty and
    still gives its end token, and a very long one is cut into pieces like any
    other.  ``tokenizer_path`` must be readable on all
    executors.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        bins = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 36)
        for part, values in texts.slices(batches):
            rows: list[tuple] = []
            for row, text in enumerate(values):
                ids = np.array([*encode(text.decode()), end_id], "<u4")
                for piece, (start, end) in enumerate(cut(len(ids), length)):
                    held = ids[start:end]
                    content = zlib.crc32(held) if checksums else held.astype(np.int32)
                    rows.append((row, piece, start, end - start, content))
            of, piece, start, size, content = zip(*rows)
            placed = np.empty((len(rows), 2), np.int64)
            for k in sorted(range(len(rows)), key=lambda k: -size[k]):
                placed[k] = bins.place(size[k])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64())]
                + [pa.array(content, pa.int64() if checksums else pa.list_(pa.int32()))]
                + [pa.array(placed[:, 0]), pa.array(placed[:, 1])],
                ["doc_id", "piece", "start", "length", "ids_crc32" if checksums else "ids", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    content = "ids_crc32 long" if checksums else "ids array<int>"
    schema = f"doc_id {kind}, piece int, start long, length long, {content}, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(texts.documents(spark, tables_dir), path, checksums=True)
