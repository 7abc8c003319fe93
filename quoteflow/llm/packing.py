"""Pack tokenised documents into training sequences of a fixed length.

Pieces are placed one by one, best fit first: into the open sequence with the
least free space that still holds them.  Only a fixed number of sequences is
open at a time; when a new one is needed beyond that, the fullest is closed.
The free spaces in use are the bits of one integer, so the best fit is its
lowest set bit from the piece's length upwards.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tokens
from quoteflow.llm.tables import map_batches, saved
from quoteflow.llm.tokenizing import word_tokenizer

PIECES_PER_TASK = 100_000


class OpenSequences:
    """At most ``most`` partly filled sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int, first_id: int = 0):
        self._size, self._most, self._next = size, most, first_id
        self._spaces, self._count = 0, 0  # bit f is set if a sequence with f free tokens is open
        self._by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequences = self._by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self._spaces ^= 1 << space
        self._count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._count == self._most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            space, sequence = self._size, self._next
            self._next += 1
        left = space - length
        if left:
            self._spaces |= 1 << left
            self._by_space[left].append(sequence)
            self._count += 1
        return sequence, self._size - space


def _pieces(path: str, size: int, end_id: int):
    def run(batch):
        tokenizer = word_tokenizer(path)
        end = np.array([end_id], np.uint32)
        for row, data, offsets in tokens.slices(batch.column(1), 2 * tokens.SLICE_BYTES):
            ids, counts = tokenizer.encode(data, offsets)
            ids = ids.astype("<u4", copy=False)
            out, at = [], 0
            for i, n in enumerate(counts.tolist()):
                own = np.concatenate([ids[at:at + n], end])
                at += n
                for piece, start in enumerate(range(0, n + 1, size)):
                    part = own[start:start + size]
                    out.append((row + i, piece, start, len(part), zlib.crc32(part.tobytes())))
            owner, *columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return run


def packed_sequences(documents: DataFrame, tokenizer_file: str, size: int = 4096, open_sequences: int = 1024,
                     end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens into sequences of at most ``size`` tokens.

    A document is the ids of its text followed by ``end_id``.  Only documents
    longer than ``size`` are cut, into pieces of ``size`` tokens and a rest.
    Returns one row per piece: ``id_col, piece, start`` (ids before it in its
    document), ``length, ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` there, without gaps.  Null texts count as
    empty and take one token.  Repeated rows are packed as often as they
    occur; other columns are ignored.

    ``tokenizer_file`` must be readable on every executor.  Each task packs
    about 100,000 pieces in random order with its own open sequences, which
    leaves well under one percent of the space unused.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = saved(map_batches(texts, _pieces(tokenizer_file, size, end_id), columns))
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def place(batches):
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([p[i] for p in placed], pa.int64()) for i in (0, 1))],
                names=[*batch.schema.names, "sequence_id", "offset"])

    # A fixed shuffled order, so that a task that runs again packs the same way.
    order = F.xxhash64("id", "piece", "ids_crc32")
    return (pieces.repartition(tasks, order).sortWithinPartitions(order, "id", "piece")
            .mapInArrow(place, f"{columns}, sequence_id bigint, offset bigint")
            .withColumnRenamed("id", id_col))
