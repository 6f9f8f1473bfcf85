"""Pack documents into fixed-length sequences, first fit decreasing in random groups, without padding.

Each task deals its documents at random into a few groups. When a group holds
enough tokens, its pieces go longest first into the first sequence with room,
which a tournament tree over the rooms finds in a logarithmic number of steps.
First fit leaves small gaps. They are closed with cuts of the pieces from the emptiest
sequences, so only a few documents that would fit whole are cut. What a
task has left over at its end becomes sequences whose lengths are powers of two.

Nothing is shuffled, and a task holds at most one round of groups and one document.
"""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barforge.llm.tokens import document_ids
from barforge.llm.word_tokens import word_encoder
from barforge.llm.words import small_batches

GROUPS = 4
GROUP_TOKENS = 1 << 20
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    """Token ids of a document from its token ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Tournament:
    """A tree over the rooms of sequences; every node holds the larger room of its two children."""

    def __init__(self, sequences: int, room: int) -> None:
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.rooms = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first sequence with room for it and return its number."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.rooms[2 * node] < size)
        sequence = node - self.leaves
        self.rooms[node] -= size
        while node > 1:
            node >>= 1
            self.rooms[node] = max(self.rooms[2 * node], self.rooms[2 * node + 1])
        return sequence


def first_fit_decreasing(pieces: Iterable[Piece], width: int) -> list[list[Piece]]:
    """Sequences of at most ``width`` tokens; no piece may be longer than that."""
    ordered = sorted(pieces, key=lambda p: -len(p.ids))
    tree, sequences = Tournament(len(ordered), width), []
    for piece in ordered:
        at = tree.place(len(piece.ids))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(piece)
    return sequences


def take(pieces: deque[Piece], size: int) -> list[Piece]:
    """Take ``size`` tokens from the front of ``pieces``, cutting the last piece if need be."""
    taken = []
    while size:
        piece = pieces.popleft()
        if len(piece.ids) > size:
            piece, rest = piece.cut(size)
            pieces.appendleft(rest)
        taken.append(piece)
        size -= len(piece.ids)
    return taken


def close_gaps(sequences: list[list[Piece]], width: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, and fewer than ``width`` tokens left over.

    The gaps of the fullest sequences are filled from the emptiest ones.
    """
    open_ones = deque(sorted(([sum(len(p.ids) for p in s), s] for s in sequences), key=lambda x: -x[0]))
    full, loose, held = [], deque(), 0
    while open_ones:
        size, sequence = open_ones.popleft()
        while held < width - size and open_ones:
            more, emptiest = open_ones.pop()
            loose.extend(emptiest)
            held += more
        if held < width - size:
            loose.extend(sequence)
            held += size
            break
        full.append(sequence + take(loose, width - size))
        held -= width - size
    while held >= width:
        full.append(take(loose, width))
        held -= width
    return full, list(loose)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """All tokens of ``pieces`` as sequences whose lengths are different powers of two."""
    left, size = deque(pieces), sum(len(p.ids) for p in pieces)
    for bit in reversed(range(size.bit_length())):
        if size >> bit & 1:
            yield take(left, 1 << bit)


def pack_in_groups(docs: DataFrame, tokenizer: str, width: int = 4096, end_id: int | None = 2) -> DataFrame:
    """One row per piece of a document, with its place in a sequence; no sequence needs padding.

    Needs doc_id and text; other columns are ignored. ``tokenizer`` is the JSON text of
    a BPE tokenizer with word ends. Every sequence has ``width`` tokens, but for a task's last
    ones, whose lengths are powers of two. A null or empty text is the end id alone.
    Repeated rows are packed as often as they occur. ``start`` is the piece's
    place in its document of ``doc_tokens`` tokens; ``ids`` holds little-endian unsigned
    32-bit numbers. An empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        draw, number = random.Random(task), task << 33
        groups: list[list[Piece]] = [[] for _ in range(GROUPS)]
        held = [0] * GROUPS

        def rows(sequences: Iterable[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            found = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    found.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                    offset += len(p.ids)
                number += 1
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*found), SCHEMA)], schema=SCHEMA)

        for doc_id, ids in document_ids(batches, word_encoder(tokenizer), end_id):
            if not len(ids):
                continue
            whole = len(ids) - len(ids) % width
            document = Piece(doc_id, 0, ids, len(ids))
            yield from rows([document._replace(start=at, ids=ids[at:at + width])] for at in range(0, whole, width))
            if whole == len(ids):
                continue
            group = draw.randrange(GROUPS)
            groups[group].append(document._replace(start=whole, ids=ids[whole:].copy()))
            held[group] += len(ids) - whole
            if held[group] >= GROUP_TOKENS:
                full, groups[group] = close_gaps(first_fit_decreasing(groups[group], width), width)
                held[group] = sum(len(p.ids) for p in groups[group])
                yield from rows(full)
        left: list[Piece] = []
        for group in groups:
            full, rest = close_gaps(first_fit_decreasing(group, width), width)
            left += rest
            yield from rows(full)
        full, left = close_gaps(first_fit_decreasing(left, width), width)
        yield from rows(full)
        yield from rows(powers_of_two(left))

    return small_batches(docs).select("doc_id", "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
