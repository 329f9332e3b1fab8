"""SentencePiece encoding and decoding with a forward pass shared between words.

The distinct words of a slice of texts, each marked with its leading space, are
sorted, which is a depth-first walk through their trie.  The forward pass keeps
for each prefix the piece that ends its best segmentation, and two neighbours
in the walk share that of their common prefix.

For a byte-pair vocabulary the best segmentation is the one that merging by
score would leave.  A piece may follow another only if merging the two
together leaves them apart; exactly one piece per prefix can, and the ids are
those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridlight.llm import texts

SPACE = "▁"
# Words whose ids a worker remembers between slices.
REMEMBERED_WORDS = 450_000


class PieceTokenizer:
    """Encoder and decoder of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.bytes.append(piece.replace(SPACE, " ").encode())
        self.longest: dict[str, int] = {}  # longest piece by its last three characters
        for piece in self.ids:
            if len(piece) > 2:
                self.longest[piece[-3:]] = max(len(piece), self.longest.get(piece[-3:], 0))
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}
        # line ends are in no piece, so they separate words like spaces do
        self.split = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall

    def merges_apart(self, a: str, b: str) -> bool:
        """Whether merging the best-scoring neighbours of ``a + b`` again and again leaves ``a`` and ``b``."""
        score, none = self.scores.get, -np.inf
        parts, border = [*a, *b], len(a) - 1  # the pair of parts that lies across the border
        gain = [score(x + y, none) for x, y in zip(parts, parts[1:])]
        while (best := max(gain)) != none:
            at = gain.index(best)
            if at == border:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del gain[at]
            border -= at < border
            if at:
                gain[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(gain):
                gain[at] = score(parts[at] + parts[at + 1], none)
        return len(parts) == 2

    def stay_apart(self, a: str, b: str) -> bool:
        """``merges_apart``, remembered."""
        key = (a, b)
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) > 4 * REMEMBERED_WORDS:
                self.apart.clear()
            known = self.apart[key] = self.merges_apart(a, b)
        return known

    def segment(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of each of the sorted ``words``."""
        ids, longest, apart = self.ids, self.longest, self.apart
        before, last = "", [""]  # last[i]: the piece that ends the best segmentation of the first i characters
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest.get(word[max(0, end - 3) : end], 2)), end):
                    piece = word[start:end]
                    if piece in ids or end - start == 1:
                        if start == 0:
                            break
                        follows = apart.get((last[start], piece))
                        if follows or follows is None and self.stay_apart(last[start], piece):
                            break
                last.append(piece)
            before, found, end = word, [], len(word)
            while end:
                piece = last[end]
                known = ids.get(piece)
                if known is None:
                    found.extend(reversed(self.piece_ids(piece)))
                else:
                    found.append(known)
                end -= len(piece)
            found.reverse()
            yield found

    def piece_ids(self, piece: str) -> list[int]:
        """A character outside the vocabulary is written as its bytes."""
        return [self.byte_ids[b] for b in piece.encode()]

    def encode(self, values: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and where each text starts (with the end of the last)."""
        parts = [self.split(SPACE + v.replace(" ", SPACE)) if v else [] for v in values]
        place = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        new = sorted(w for w in place if w not in self.words)
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words, new = {}, sorted(place)
        self.words.update(zip(new, self.segment(new)))
        held = [self.words[w] for w in place]
        sizes = np.fromiter(map(len, held), np.int64, len(held))
        flat = np.fromiter(chain.from_iterable(held), np.int32, int(sizes.sum()))
        n = np.fromiter(map(len, parts), np.int64, len(parts))
        of = np.fromiter(map(place.__getitem__, chain.from_iterable(parts)), np.int64, int(n.sum()))
        ids = flat[texts.runs((np.cumsum(sizes) - sizes)[of], sizes[of])]
        ends = np.concatenate([[0], np.cumsum(sizes[of])])
        return ids, ends[np.concatenate([[0], np.cumsum(n)])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a model file, loaded once in each Python worker."""
    return PieceTokenizer(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, restored) for every document, from its whole text.

    ``restored`` tells whether decoding gives the text back; it does unless the
    text holds the mark character for spaces itself.  A null text counts as
    empty and has no ids.  ``model_path`` must be readable on all executors.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(model_path)
        for part, values in texts.slices(batches):
            written = [v.decode() for v in values]
            ids, starts = model.encode(written)
            restored = [model.decode(ids[a:b]) == v for a, b, v in zip(starts, starts[1:], written)]
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(restored)], ["doc_id", "ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(model_path)
        for batch in batches:
            found = [model.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(texts.documents(spark, tables_dir), path)
