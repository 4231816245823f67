"""Packing documents into training sequences of a fixed length.

Sum-of-squares packing places documents one at a time.  A level array counts
the partly filled sequences at every fill; each document goes where it leaves
the smallest sum of squared counts.  That keeps many different gaps open, so
that later documents find one they fill exactly.

Every Spark task packs the documents of its own partition.  What is still
partly filled at the end is strung together and cut into full sequences, and
the last stretch into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.token_ids import TokenIds

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Partly filled sequences that a task keeps open (16 KB of ids each); beyond
# that they are closed early, by cutting, without losing a token.
MAX_OPEN = 4096


@dataclass
class Piece:
    """A stretch of one document's ids."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def split(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[4 * n:], self.doc_tokens))


class Packer:
    """Sum-of-squares packing of one stream of documents."""

    def __init__(self, size: int = SEQUENCE_TOKENS, max_open: int = MAX_OPEN) -> None:
        self.size, self.max_open = size, max_open
        self.level = np.zeros(size + 1, np.int64)  # partly filled sequences by fill; both ends stay 0
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that this completes."""
        while len(piece) >= self.size:
            full, piece = piece.split(self.size)
            yield [full]
        n = len(piece)
        if not n:
            return
        fills = self.level[:self.size - n + 1]
        # Change of the sum of squares, halved: the old fill loses a sequence
        # and the new fill gains one (a full sequence is no longer counted).
        change = self.level[n:] - fills + 1.0
        change[-1] -= 0.5
        change[0] = self.level[n] + 0.5
        change[1:][fills[1:] == 0] = np.inf
        fill = int(np.argmin(change))
        sequence = []
        at = self.without(piece.doc_id, fill)
        if at is None:
            fill = 0
        else:
            sequence = self.open[fill].pop(at)
            self.level[fill] -= 1
            self.n_open -= 1
        sequence.append(piece)
        if fill + n == self.size:
            yield sequence
            return
        self.open[fill + n].append(sequence)
        self.level[fill + n] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self.close(last=False)

    def without(self, doc_id: object, fill: int) -> int | None:
        """Place of the newest sequence at this fill that does not hold the document yet.

        A document that the corpus repeats is so spread over sequences.
        """
        own = self.open[fill] if fill else []
        return next((i for i in range(len(own) - 1, -1, -1)
                     if doc_id is None or all(p.doc_id != doc_id for p in own[i])), None)

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Cut what is partly filled into full sequences.

        The rest, shorter than a sequence, stays open, or is cut at powers of
        two if it is the ``last``.
        """
        pieces = [p for fill in sorted(self.open, reverse=True) for s in self.open[fill] for p in s]
        self.open.clear()
        self.level[:] = 0
        self.n_open = 0
        left = sum(map(len, pieces))
        pieces.reverse()
        while left >= self.size or (last and left):
            room = min(self.size, 1 << (left.bit_length() - 1)) if left < self.size else self.size
            left -= room
            sequence = []
            while room:
                piece = pieces.pop()
                if len(piece) > room:
                    piece, rest = piece.split(room)
                    pieces.append(rest)
                sequence.append(piece)
                room -= len(piece)
            yield sequence
        if left:
            pieces.reverse()
            self.open[left].append(pieces)
            self.level[left] = self.n_open = 1


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack whole documents into sequences of ``size`` tokens.

    Each document's ids are followed by ``end_id``; a NULL text has only that
    one.  Repeated rows are packed as often as they occur.  Returns one row
    per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (where it begins in the sequence) and ``sequence_tokens``.  Sequences that
    are not full have a power of two of tokens.
    """
    with open(tokenizer_path, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_field = rows.schema["doc_id"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = TokenIds.shared(vocabulary.value), Packer(size)
        sequence_id = TaskContext.get().partitionId() << 32
        id_type = None

        def out(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            found = []
            for sequence in sequences:
                total, offset = sum(map(len, sequence)), 0
                for p in sequence:
                    found.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset, total))
                    offset += len(p)
                sequence_id += 1
            columns = list(zip(*found)) or [[]] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            done = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), map(words.encode, batch.column("text").to_pylist())):
                done += packer.add(Piece(doc_id, 0, ids + end, len(ids) // 4 + 1))
                if len(done) >= 1000:
                    yield out(done)
                    done = []
            yield out(done)
        if id_type is not None:
            yield out(list(packer.close()))

    return rows.mapInArrow(run, f"doc_id {id_field.dataType.simpleString()}, start long, length long, ids_crc32 long, "
                                "doc_tokens long, sequence_id long, offset long, sequence_tokens long")
