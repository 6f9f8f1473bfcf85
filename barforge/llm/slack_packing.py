"""Pack documents into as few fixed-length sequences as possible by minimum bin slack.

For each sequence, a subset-sum over the lengths at hand finds the fullest
combination that fits, and its pieces are removed. Sums are bits of one
integer, so a whole step of the subset-sum is a shift and an or. The result
depends on lengths only, so one combination is used for as many sequences as
the lengths at hand allow.

Each task packs its own part of the documents from a pool of bounded size and
carries what is left into the next pool. Nothing is shuffled, and only a
task's last sequence or two can have much slack.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barforge.llm.tokens import pieces
from barforge.llm.words import small_batches

POOL_TOKENS = 1 << 21
SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids binary, "
          "sequence_id bigint, offset bigint")


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths of the fullest sequence that holds the longest piece at hand."""
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    longest = lengths[0]
    room = capacity - longest
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == longest), room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, [longest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_sequences(pool: dict[int, list], capacity: int, leave: int = 0) -> Iterator[list]:
    """Take pieces out of ``pool`` (by length) as sequences until ``leave`` tokens remain."""
    counts = {n: len(items) for n, items in pool.items()}
    left = sum(n * c for n, c in counts.items())
    while left > leave:
        chosen = fullest_combination(counts, capacity)
        needed = Counter(chosen)
        for _ in range(min(counts[n] // c for n, c in needed.items())):
            yield [pool[n].pop() for n in chosen]
            left -= sum(chosen)
        for n in needed:
            counts[n] = len(pool[n])


def pack_by_minimum_slack(docs: DataFrame, tokenizer: str, capacity: int = 1024,
                          end_id: int | None = 2) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Needs doc_id and text; other columns are ignored. Only documents longer
    than ``capacity`` are cut. A null or empty text is the end id alone.
    Repeated rows are packed as often as they occur. ``ids`` holds the token
    ids as little-endian unsigned 32-bit numbers.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        pool, held = defaultdict(list), 0

        def emit(leave: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for members in fill_sequences(pool, capacity, leave):
                offset = 0
                for doc_id, piece, start, ids in members:
                    rows.append((doc_id, piece, start, len(ids), ids.tobytes(), sequence, offset))
                    offset += len(ids)
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        for item in pieces(batches, tokenizer, capacity, end_id):
            pool[len(item[3])].append(item)
            held += len(item[3])
            if held >= POOL_TOKENS:
                yield from emit(POOL_TOKENS // 4)
                held = sum(n * len(items) for n, items in pool.items())
        yield from emit(0)

    return small_batches(docs).select("doc_id", "text").mapInArrow(pack, SCHEMA)
