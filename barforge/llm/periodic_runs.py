"""Find stretches of a text that repeat a phrase at least four times in a row.

A run is a longest stretch of words with one smallest period. Periods from
``scale`` to twice that are found at that scale (4, 8, 16, ... words) with a string
synchronising set: a word is chosen if, of all windows of ``scale`` words that start
from there up to ``scale`` words on, the one with the smallest hash starts at either end.
The choice depends on the next 2 * scale words only, so it is the same in every repetition of a
phrase, and some word in every ``scale`` is chosen. Hence the next chosen word with
the same 2 * scale words ahead is one period away, and comparing words onwards
and backwards from there gives the run. Windows that themselves repeat something short
take no part: their periods were found at smaller scales, and those
under four words by comparing each word with the first to third next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.words import Powers, Words, mix, small_batches, sums_by_row, text_slices, words_of

REPEATS = 4     # The method needs at least four; 4 * scale words hold a chosen one and its copy.
MIN_WORDS = 6
RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

_NEVER = np.uint64(2**64 - 1)
_OTHER = np.uint64(0xD6E8FEB86659FD93)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two parts put together."""
    return mix(left + mix(right ^ _OTHER))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    n, width = len(values) - size + 1, 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width:size - width + n])


def _equal_words(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step``, equal the one a period later."""
    count, chunk = 0, 64
    while True:
        a = at + step * count
        size = min(chunk, a + 1) if step < 0 else min(chunk, len(codes) - period - a)
        if size <= 0:
            return count
        low = a - size + 1 if step < 0 else a
        same = (codes[low:low + size] == codes[low + period:low + period + size])[::step]
        if not same.all():
            return count + int(np.argmin(same))
        count += size
        chunk *= 2


def _short_periods(codes: np.ndarray, period: int) -> np.ndarray:
    """Runs (start, end, period) with a period of one to three words."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]]).astype(np.int8)
    edges = np.diff(same)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long = ends - starts >= REPEATS * period
    starts, ends = starts[long], ends[long]
    if period > 1:  # one repeated word has these periods too
        varied = np.any([codes[starts] != codes[starts + i] for i in range(1, period)], axis=0)
        starts, ends = starts[varied], ends[varied]
    return np.stack([starts, ends, np.full(len(starts), period)], axis=1)


def _periods_at_scale(codes: np.ndarray, windows: np.ndarray, contexts: np.ndarray, scale: int,
                      known: np.ndarray) -> np.ndarray:
    """Runs with a period from ``scale`` to below twice that."""
    short = known[(known[:, 2] * REPEATS <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    if len(short):
        inside = np.zeros(len(windows) + 1, dtype=np.int64)
        np.add.at(inside, short[:, 0], 1)
        np.add.at(inside, short[:, 1] - scale + 1, -1)
        windows = np.where(np.cumsum(inside[:-1]) > 0, _NEVER, windows)
    n, least = len(contexts), _least(windows, scale + 1)
    chosen = np.flatnonzero(((windows[:n] == least) | (windows[scale:scale + n] == least)) & (least != _NEVER))
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    here, following = order[:-1], order[1:]
    period = following - here
    fits = (period >= scale) & (period < 2 * scale) & (contexts[here] == contexts[following])
    here, period = here[fits], period[fits]
    order = np.lexsort([here, period])
    here, period = here[order], period[order]
    # Words chosen close to each other with the same period are in the same run.
    first = np.ones(len(here), dtype=bool)
    first[1:] = (period[1:] != period[:-1]) | (here[1:] - here[:-1] > 2 * scale)
    last = np.append(first[1:], True)[:len(here)]
    runs = []
    for a, b, p in zip(here[first].tolist(), here[last].tolist(), period[first].tolist()):
        start = a - _equal_words(codes, a - 1, p, -1)
        end = b + _equal_words(codes, b, p, 1) + p
        if end - start >= REPEATS * p:
            runs.append((start, end, p))
    return np.array(runs, dtype=np.int64).reshape(-1, 3)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) of a sequence of word hashes, by start, then period.

    Texts that follow each other need a hash of its own kind between them;
    ``longest`` is the number of words of the longest text.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    found += [_short_periods(codes, p) for p in (1, 2, 3) if longest >= REPEATS * p]
    scale, windows = 1, codes
    while REPEATS * scale <= longest:
        contexts = _join(windows[:-scale], windows[scale:])
        if scale >= 4:
            found.append(_periods_at_scale(codes, windows, contexts, scale, np.concatenate(found)))
        scale, windows = 2 * scale, contexts
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    rows, starts, ends = words.rows[keep], words.starts[keep], words.ends[keep].copy()
    spaced = np.append(rows[1:] == rows[:-1], False)[:len(rows)]  # followed by another kept word
    data = words.data.copy()
    data[ends[spaced]] = 0x20
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    edges[starts] += 1
    np.add.at(edges, ends + spaced, -1)
    inside = np.cumsum(edges[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(sums_by_row(inside, words.offsets))]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(words.counts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


def _runs_of_texts(texts: pa.Array) -> pa.Array:
    powers = Powers()
    parts = []
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        counts, rows = words.counts, words.rows
        # One hash that occurs once after every text keeps runs inside their text.
        places = np.arange(len(rows)) + rows
        codes = mix(np.arange(len(rows) + len(counts), dtype=np.uint64) ^ _NEVER)
        codes[places] = words.hashes
        runs = find_runs(codes, int(counts.max()))
        row = np.searchsorted(words.firsts[1:] + np.arange(len(counts)), runs[:, 0], "left")
        start, length, period = runs[:, 0] - row, runs[:, 1] - runs[:, 0], runs[:, 2]
        dropped = np.zeros(len(rows) + 1, dtype=np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))]).astype(np.int32)
        parts.append(pa.StructArray.from_arrays([
            pa.array(counts.astype(np.int64)),
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [pa.array(start - words.firsts[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])),
            _join_words(words, np.cumsum(dropped[:-1]) == 0)], ["n_words", "runs", "collapsed"]))
    return pa.concat_arrays(parts)


def add_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add the column periodic: n_words, runs and collapsed of every text.

    ``runs`` has the first word, length and period in words of each run of at
    least four repetitions and MIN_WORDS words, by start, then period. ``collapsed`` is the text with
    only the first repetition of every run, its words joined by one space. A null or
    empty text has no words and no runs. Repeated rows get the same result;
    other columns stay, but for one already called periodic, which is replaced.
    """
    return small_batches(docs).withColumn("periodic", F.arrow_udf(_runs_of_texts, RUNS)("text"))
