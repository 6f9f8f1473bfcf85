"""Document fingerprints by one-permutation MinHash over five-word shingles.

Each shingle is hashed once; the top bits choose a bin and every bin keeps
its smallest hash. An empty bin copies the first filled bin in an order of its
own (optimal densification), which is the same for every document. Only the low
eight bits of each bin are stored; likeness corrects for bins that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.words import Powers, range_hashes, text_slices, words_of

SHINGLE = 5
BINS = 256
BITS = 8
# Row j: the order in which bin j looks for a filled bin when it is empty.
_SEARCH = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def sketch_texts(texts: pa.Array) -> np.ndarray:
    """One row of BINS low-order bytes per text; under five words the whole text is one shingle."""
    powers, parts = Powers(), [np.zeros((0, BINS), dtype=np.uint8)]
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        first, hashes = words.windows(SHINGLE)
        short = np.flatnonzero(words.counts < SHINGLE)
        rows = np.concatenate([words.rows[first], short])
        hashes = np.concatenate([hashes, range_hashes(
            words.hashes, words.firsts[short], words.firsts[short + 1], powers)])
        bins = np.full((len(offsets) - 1, BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(bins.reshape(-1), rows * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
        filled = np.zeros(bins.shape, dtype=bool)
        filled[rows, (hashes >> np.uint64(56)).astype(np.int64)] = True
        low = (bins & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        row, empty = np.nonzero(~filled)
        for step in range(BINS):
            if not len(row):
                break
            source = _SEARCH[empty, step]
            found = filled[row, source]
            low[row[found], empty[found]] = low[row[found], source[found]]
            row, empty = row[~found], empty[~found]
        parts.append(low)
    return np.concatenate(parts)


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles (Jaccard) of sketches, row by row."""
    chance = 2.0 ** -BITS
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _unpack(column: pa.Array) -> np.ndarray:
    text = "".join(column.to_pylist())
    return np.frombuffer(bytes.fromhex(text), dtype=np.uint8).reshape(len(column), BINS)


def _pack(sketches: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in sketches], pa.string())


def fingerprint(text: str | Column = "text") -> Column:
    """Fingerprint of a text as hexadecimal digits; null counts as empty."""
    def sketch(texts: pa.Array) -> pa.Array:
        return _pack(sketch_texts(texts))
    return F.arrow_udf(sketch, T.StringType())(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(likeness_of(_unpack(left), _unpack(right)))
    return F.arrow_udf(compare, T.DoubleType())(a, b)


def with_next(docs: DataFrame, columns: dict[str, str], key: str = "doc_id") -> DataFrame:
    """Add columns of the next row in descending ``key`` order; the last row's next is the first.

    ``columns`` maps each column to the name its next value gets. Rows are
    dealt into ranges of the key, and each range also gets the first row of the range
    that follows, so no task sees more than its range. Null keys come last; rows
    with equal keys follow in an order of their contents.
    """
    order_key = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    docs = docs.withColumn("_key", order_key)
    # As many ranges as shuffle partitions: one boundary and one first row each.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.25 / parts) if parts > 1 else []
    splits = [-float("inf"), *(sorted(set(bounds)) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_number", outputCol="_range").transform(
        docs.withColumn("_number", F.col("_key").cast("double"))).drop("_number")
    downwards = Window.orderBy(F.desc("_range"))
    firsts = ranged.groupBy("_range").agg(F.max("_key").alias("_first")).select("_first", F.coalesce(
        F.lag("_range").over(downwards),
        F.min("_range").over(downwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("_before"))
    places = F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest")))))
    dealt = (ranged.join(F.broadcast(firsts), F.col("_key") == F.col("_first"), "left")
             .withColumn("_place", F.explode(places)).drop("_range", "_first", "_before"))
    contents = [F.xxhash64(c) for c in columns]
    following = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_key"), *contents)
    return (dealt.withColumns({name: F.lead(c).over(following) for c, name in columns.items()})
            .where("not _place.guest").drop("_key", "_place"))
