"""Packing of tokenized documents into sequences of fixed length by best-fit decreasing.

Documents longer than a sequence are cut; all others stay whole.  Pieces are
dealt into blocks of bounded size, and each block is packed on its own: the
longest piece first, into the open sequence with the least room that still
takes it, which a segment tree over the remaining capacities finds in
logarithmic time.  Only lengths travel, never tokens, and a block leaves at
most a few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.encoding import byte_level_ids
from adtally.llm.storage import Scratch

BLOCK_PIECES = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occupied = [False] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, occupied: bool) -> None:
        node = room + self.leaves
        self.occupied[node] = occupied
        while node > 1:
            node //= 2
            state = self.occupied[2 * node] or self.occupied[2 * node + 1]
            if self.occupied[node] == state:
                break
            self.occupied[node] = state

    def add(self, sequence: int, room: int) -> None:
        if not self.sequences[room]:
            self._mark(room, True)
        self.sequences[room].append(sequence)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (sequence, room) with the least room of at least `length`."""
        node = length + self.leaves
        while not self.occupied[node]:
            while node & 1:           # a right child: what lies further right hangs on an ancestor
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occupied[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self._mark(room, False)
        return sequence, room


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and the CRC-32 of its ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, digest = [], [], [], [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for row, ids in enumerate(byte_level_ids(tokenizer_path).encode(texts)):
                ids += end
                total, at, number = len(ids) // 4, 0, 0
                upto = (total - 1) % capacity + 1      # the first piece takes what full ones leave
                while at < total:
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(upto - at)
                    digest.append(zlib.crc32(ids[4 * at:4 * upto]))
                    at, upto, number = upto, upto + capacity, number + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, digest))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _pack(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, count = OpenSequences(capacity), 0
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            sequences, offsets = [], []
            for length in batch.column("length").to_pylist():
                sequence, room = opened.take_tightest(length) or (count, capacity)
                count += sequence == count
                sequences.append(first + sequence)
                offsets.append(capacity - room)
                if room > length:
                    opened.add(sequence, room - length)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                             [*batch.schema.names, "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents (columns doc_id, text; others are ignored) into sequences of `capacity` tokens.

    A document is its text's ids followed by `end_id`; a null text is empty.
    One longer than a sequence is cut into full pieces, the first of which may
    be shorter.  Returns per piece doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.write(tokenized_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    blocks = -(-pieces.count() // BLOCK_PIECES) or 1
    order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    packed = (pieces.repartition(blocks, F.xxhash64("doc_id", "piece", "ids_crc32", "start")).sortWithinPartitions(*order)
              .mapInArrow(_pack(capacity), PIECES + ", sequence_id long, offset long"))
    return scratch.write(packed, "packed")
