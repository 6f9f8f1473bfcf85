"""Judge documents by boosted trees over statistics of their text.

The statistics cover the whole text: length, symbols, repeated lines and
repeated five-word phrases, letter case, digits, and words that the labelled documents
show to be a mark of bad ones, such as insults. A few plain limits come first; the
trees, fitted to labelled documents, judge the rest. More symbols, repeated lines,
repeated phrases or marked words can only lower a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.boosted_trees import Trees, fit_trees
from barforge.llm.words import Powers, mix, range_hashes, small_batches, sums_by_row, text_slices, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct", "n_bad_words")
# Features and the direction in which each may move the score (0: either).
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "line_words": 0, "upper": 0, "digits": 0, "marks": 0, "distinct": 0, "bad_words": -1}
PHRASE = 5
# Most labelled documents used for fitting, those with the lowest hashed ids.
MAX_LABELLED = 20_000
# Share of good labelled documents that the trees may reject.
MAX_GOOD_LOSS = 0.002
# A bad word has this share of its occurrences in bad documents, and there at least
# about this many different words after it: copies of one text don't make a word bad.
BAD_SHARE = 0.95
MIN_FOLLOWERS = 8

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_MARK = np.isin(np.arange(256), list(b"!?.,;:"))
# A-Z as a-z; all other ASCII characters but a-z as spaces.
_PLAIN = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)
_NONE = np.zeros(0, dtype=np.uint64)


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where (row, hash) occurs more than once, as (first of its kind, repeated) flags."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return later, repeated


def bad_words(known: DataFrame) -> list[str]:
    """Words in lower case that mark bad documents; ``known`` has text and good (0 or 1).

    Occurrences are counted before the shuffle, one narrow row for each word.
    """
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(plain, "[\\x00-`{-\\x7F]+")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("after"))
    bad = 1 - F.col("good")
    # Each following word sets one of 64 bits.
    follower = F.expr("shiftleft(1L, cast(pmod(xxhash64(after), 64) as int))")
    found = (known.select("good", F.inline(pairs).alias("word", "after")).where("word != ''")
             .groupBy("word").agg(F.avg(bad).alias("share"), F.bit_or(F.when(bad == 1, follower)).alias("followers"))
             .where((F.col("share") >= BAD_SHARE) & (F.bit_count("followers") >= MIN_FOLLOWERS)))
    return sorted(row.word for row in found.select("word").collect())


def hashed_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.unique(words_of(data, np.array([0, len(data)]), Powers()).hashes)


def count_texts(texts: pa.Array, bad: np.ndarray = _NONE) -> np.ndarray:
    """One row of COUNTS per text; ``bad`` has the hashes of bad words."""
    powers, parts = Powers(), [np.zeros((0, len(COUNTS)), dtype=np.int64)]
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        rows, n = words.rows, len(offsets) - 1
        characters = (data & 0xC0) != 0x80
        in_words = np.zeros(len(data) + 1, dtype=np.int8)
        in_words[words.starts] += 1
        in_words[words.ends] -= 1
        in_words = np.cumsum(in_words[:-1], dtype=np.int8).astype(bool)

        # Lines end at \n and at the end of each text.
        breaks = np.flatnonzero(data == 10)
        line_starts = np.concatenate([offsets[:-1], breaks + 1])
        line_rows = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])
        order = np.lexsort((line_starts, line_rows))
        line_starts, line_rows = line_starts[order], line_rows[order]
        line_ends = np.append(line_starts[1:] - 1, len(data))
        last = np.append(line_rows[1:] != line_rows[:-1], True)
        line_ends[last] = offsets[line_rows[last] + 1]
        filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
        line_rows, line_starts, line_ends = line_rows[filled], line_starts[filled], line_ends[filled]
        later, _ = _repeated(line_rows, range_hashes(words.codes, line_starts, line_ends, powers))

        first, hashes = words.windows(PHRASE)
        _, repeated = _repeated(rows[first], hashes)
        covered = np.zeros(len(rows) + 1, dtype=np.int64)
        np.add.at(covered, first[repeated], 1)
        np.add.at(covered, first[repeated] + PHRASE, -1)
        again, _ = _repeated(rows, words.hashes)
        plain = words_of(_PLAIN[data], offsets, powers) if len(bad) else words
        parts.append(np.stack([
            words.counts, sums_by_row(characters & in_words, offsets), sums_by_row(_SYMBOLS[data], offsets),
            np.bincount(line_rows[later], minlength=n),
            sums_by_row(np.cumsum(covered[:-1]) > 0, words.firsts),
            np.bincount(line_rows, minlength=n), sums_by_row(_UPPER[data], offsets),
            sums_by_row(_DIGIT[data], offsets), sums_by_row(_MARK[data], offsets),
            words.counts - np.bincount(rows[again], minlength=n),
            sums_by_row(np.isin(plain.hashes, bad), plain.firsts)], axis=1))
    return np.concatenate(parts)


def features_of(counts: np.ndarray) -> np.ndarray:
    """The trees' inputs (FEATURES) from rows of COUNTS."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
                     c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words,
                     words / np.maximum(c["n_lines"], 1), c["n_upper"] / chars, c["n_digits"] / chars,
                     c["n_marks"] / words, c["n_distinct"] / words, c["n_bad_words"]], axis=1)


@dataclass
class QualityModel:
    bad: np.ndarray               # hashes of bad words
    trees: Trees | None = None
    min_score: float = 0.0


def add_statistics(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the column statistics: COUNTS and, if the model has trees, the score (else null)."""
    kind = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("score", T.DoubleType())])

    def statistics(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts, model.bad)
        score = pa.nulls(len(counts), pa.float64()) if model.trees is None else \
            pa.array(model.trees.predict(features_of(counts)))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), score], [*COUNTS, "score"])

    return small_batches(docs).withColumn("statistics", F.arrow_udf(statistics, kind)("text"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit to at most ``max_labelled`` labelled documents.

    ``labels`` has doc_id, quality (0 or 1) and may have toxic (0 or 1, null as 0);
    documents of quality that are not toxic are good. Labels of a repeated id are
    averaged; null ids and qualities are left out. The score below which a document is
    rejected is at most 0.5, and so low that at most MAX_GOOD_LOSS of the good
    labelled documents fall below it. Without both kinds of labels nothing is rejected.
    """
    toxic = F.coalesce("toxic", F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    good = F.when(toxic > 0, 0).otherwise(F.col("quality"))
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.avg(good) >= 0.5).cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled narrow rows are broadcast, and as many come back.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    bad = hashed_words(bad_words(known))
    rows = (add_statistics(known, QualityModel(bad)).groupBy("doc_id")
            .agg(F.min("good").alias("good"), F.min(F.struct(*[f"statistics.{c}" for c in COUNTS])).alias("s"))
            .orderBy("doc_id").select("good", "s.*").toPandas())
    y = rows["good"].to_numpy(dtype=float)
    x = features_of(rows[list(COUNTS)].to_numpy(dtype=np.int64))
    trees = fit_trees(x, y, list(FEATURES.values()))
    if not 0 < y.sum() < len(y):
        return QualityModel(bad, trees)
    return QualityModel(bad, trees, min(0.5, float(np.quantile(trees.predict(x[y == 1]), MAX_GOOD_LOSS))))


def judge_quality(docs: DataFrame, model: QualityModel, min_words: int = 10,
                  max_repeat_percent: int = 20) -> DataFrame:
    """Add statistics, base_failed and kept; columns of these names are replaced.

    A document fails the plain limits with fewer than ``min_words`` words or
    with more than ``max_repeat_percent`` of them in repeated phrases. A null
    text counts as empty, so it fails.
    """
    s = F.col("statistics")
    failed = (s.n_words < min_words) | (100 * s.n_repeat_words > max_repeat_percent * s.n_words)
    return (add_statistics(docs, model).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (s.score >= model.min_score)))
