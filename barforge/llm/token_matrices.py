"""Write documents as packed token-id matrices by best-fit decreasing.

Pieces are placed longest first, each into the row with the least room that
still fits it. A segment tree over room sizes finds that row in a logarithmic
number of steps. Each task packs its own documents, one matrix after the
other, so memory is bounded and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barforge.llm.tokens import pieces
from barforge.llm.words import small_batches

SCHEMA = ("matrix_id bigint, n_rows int, width int, ids binary, positions binary, "
          "segment_ends array<bigint>, doc_ids array<bigint>, doc_starts array<bigint>")


class Rooms:
    """Open rows by room left; finds the least room of at least some size."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, row) of the tightest row that fits ``size``; it is no longer open."""
        node = size + self.leaves
        while not self.counts[node]:  # climb to the first filled subtree at or right of size
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of indexes into ``lengths``, placed longest first into the tightest row."""
    rooms, rows = Rooms(width), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = rooms.take(lengths[i]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            rooms.put(room - lengths[i], row)
    return rows


def pack_matrices(docs: DataFrame, tokenizer: str, width: int = 2048, end_id: int | None = 50256,
                  pad_id: int = 0, tokens_per_matrix: int = 1 << 20) -> DataFrame:
    """One row per matrix of token ids; needs doc_id and text, ignores other columns.

    ``ids`` and ``positions`` hold n_rows x width little-endian unsigned 32-
    and 16-bit numbers, row by row; unused places hold ``pad_id``. Segment k of the
    matrix ends at ``segment_ends[k]`` in the flattened matrix (padding is a
    segment of its own, with a null document), comes from ``doc_ids[k]`` and starts
    at that document's token ``doc_starts[k]``. Positions restart in each segment.
    Documents over ``width`` are split without loss. A null or empty text is
    the end id alone.
    """
    if not 0 < width <= 1 << 16:
        raise ValueError("width must be between 1 and 65536")

    def matrix(number: int, held: list) -> tuple:
        rows = best_fit_rows([len(p[3]) for p in held], width)
        ids = np.full((len(rows), width), pad_id, dtype="<u4")
        positions = np.zeros((len(rows), width), dtype="<u2")
        ends, doc_ids, starts = [], [], []
        for r, members in enumerate(rows):
            at = 0
            for doc_id, _, start, piece in (held[i] for i in members):
                ids[r, at:at + len(piece)] = piece
                positions[r, at:at + len(piece)] = np.arange(len(piece))
                at += len(piece)
                ends.append(r * width + at)
                doc_ids.append(doc_id)
                starts.append(start)
            if at < width:
                positions[r, at:] = np.arange(width - at)
                ends.append((r + 1) * width)
                doc_ids.append(None)
                starts.append(None)
        return number, len(rows), width, ids.tobytes(), positions.tobytes(), ends, doc_ids, starts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, tokens = TaskContext.get().partitionId() << 33, [], 0
        names = ["matrix_id", "n_rows", "width", "ids", "positions", "segment_ends", "doc_ids", "doc_starts"]
        numbers = pa.list_(pa.int64())
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), numbers, numbers, numbers]

        def emit() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(matrix(number, held), kinds)], names)

        for item in pieces(batches, tokenizer, width, end_id):
            held.append(item)
            tokens += len(item[3])
            if tokens >= tokens_per_matrix:
                yield emit()
                number, held, tokens = number + 1, [], 0
        if held:
            yield emit()

    return small_batches(docs).select("doc_id", "text").mapInArrow(pack, SCHEMA)
