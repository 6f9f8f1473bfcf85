"""Find near-duplicate documents by order MinHash and alignment.

Every five-word shingle is labelled with its occurrence number. Each of
several sketches samples the three smallest labelled shingles under a hash order of
its own and keeps them in text order, so that texts share a sketch if they have the
same passages in the same order. Texts that share a sketch are first compared with two
leaders of that bucket, which joins most of them. Then all pairs of a bucket that are still
in different components are compared, but for those whose shingle counts
rule out enough similarity. An alignment of both shingle sequences within a band
decides. Classes are the connected components of what it confirms.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.components import connected_components
from barforge.llm.words import Powers, Words, mix, range_hashes, small_batches, text_slices, words_of

SHINGLE = 5
SKETCHES = 20
SAMPLED = 3
MIN_SIMILARITY = 0.8
BINS = 256   # shingles of a text are counted by the first byte of their hash
BLOCK = 512  # texts of a bucket that are held against another block at once

_LARGEST = np.uint64(np.iinfo(np.uint64).max)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)


def labelled_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle with its occurrence number, in text order.

    A text of fewer than five words is one shingle.
    """
    first, hashes = words.windows(SHINGLE)
    short = np.flatnonzero(words.counts < SHINGLE)
    rows = np.concatenate([words.rows[first], short])
    hashes = np.concatenate([hashes, range_hashes(words.hashes, words.firsts[short], words.firsts[short + 1], words.powers)])
    if len(short):
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    starts = np.flatnonzero(new)
    occurrence = np.empty(len(keys), dtype=np.uint64)
    occurrence[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return rows, mix(hashes + occurrence * np.uint64(0xD6E8FEB86659FD93))


def order_sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: SKETCHES hashes, each of the sampled shingles in text order; number of shingles; counts by bin.

    Counts stop at 255.
    """
    powers, parts = Powers(), [np.zeros((0, SKETCHES), dtype=np.int64)]
    sizes, counts = [np.zeros(0, dtype=np.int64)], [np.zeros((0, BINS), dtype=np.uint8)]
    for _, _, data, offsets in text_slices(texts):
        rows, shingles = labelled_shingles(words_of(data, offsets, powers))
        n = len(offsets) - 1
        starts = np.searchsorted(rows, np.arange(n))  # every text has a shingle
        out = np.zeros((n, SKETCHES), dtype=np.uint64)
        for k, seed in enumerate(_SEEDS):
            ranks = mix(shingles ^ seed)
            places = np.full((n, SAMPLED), len(ranks), dtype=np.int64)
            for j in range(SAMPLED):
                found = np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts)[rows])
                found = found[np.append(True, rows[found][1:] != rows[found][:-1])]
                places[:, j] = np.where(ranks[found] == _LARGEST, len(ranks), found)
                ranks[found] = _LARGEST
            places.sort(axis=1)
            sampled = np.append(shingles, np.uint64(0))[places]
            for j in range(SAMPLED):
                out[:, k] = mix(out[:, k] * np.uint64(0x9E3779B97F4A7C15) + sampled[:, j])
        parts.append(out.view(np.int64))
        binned = np.bincount(rows * BINS + (shingles >> np.uint64(56)).astype(np.int64), minlength=n * BINS)
        sizes.append(np.bincount(rows, minlength=n))
        counts.append(np.minimum(binned, 255).astype(np.uint8).reshape(n, BINS))
    return np.concatenate(parts), np.concatenate(sizes), np.concatenate(counts)


def most_unshared(total: np.ndarray | int, least: float = MIN_SIMILARITY) -> np.ndarray | float:
    """How many of all shingles of two texts can lack a partner at a similarity of ``least``."""
    return total * (1 - least) / (1 + least)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Shingles aligned in order, over all shingles of both texts; 0 if surely below ``least``.

    For a similarity of ``least``, no aligned shingle can lie further off the
    diagonal than the band. Labelled shingles are unique within a text, so the longest
    alignment is the longest increasing run of their places.
    """
    total = len(a) + len(b)
    band = int(most_unshared(total, least)) + 1
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    in_a, in_b = in_a[near], in_b[near]
    if len(in_a) < least / (1 + least) * total:
        return 0.0
    places = in_b[np.argsort(in_a)]
    common = len(places)
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (total - common)


def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the texts of each pair are at least MIN_SIMILARITY alike."""
    powers = Powers()

    def shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_slices(texts):
            rows, hashes = labelled_shingles(words_of(data, offsets, powers))
            yield from np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))

    return pa.array([aligned_similarity(a, b) >= MIN_SIMILARITY
                     for a, b in zip(shingles(left), shingles(right))], pa.bool_())


def shared_sketches(texts: DataFrame) -> DataFrame:
    """(node, order, sketch, size) of sketches that ``size`` > 1 texts have; needs a unique node and its sketches."""
    sketches = texts.select("node", F.posexplode("sketches").alias("order", "sketch"))
    sizes = sketches.groupBy("order", "sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return sketches.join(sizes, ["order", "sketch"]).select("node", "order", "sketch", "size")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text and the two leaders of each of its buckets."""
    bucket = ["order", "sketch"]
    # The text that shares most sketches is the most central: its copies resemble
    # it more than each other. A second leader is drawn anew for every bucket.
    central = shared.groupBy("node").agg(F.sum("size").alias("ties"))
    shared = shared.join(central, "node").select("node", *bucket, "ties")
    leaders = shared.groupBy(*bucket).agg(
        F.max(F.struct("ties", "node")).getField("node").alias("first"),
        F.min(F.struct(F.xxhash64("order", "node"), "node")).getField("node").alias("second"))
    return (shared.join(leaders, bucket).withColumn("leader", F.explode(F.array("first", "second")))
            .where("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def _close_pairs(block: pa.Table) -> pa.Table:
    """Pairs of different components, one text of each side, that may be similar by their counts."""
    node, component, size = (block.column(c).to_numpy() for c in ("node", "component", "size"))
    side = block.column("side").to_numpy()
    counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), dtype=np.uint8).reshape(-1, BINS)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for i in np.flatnonzero(side < 2):
        others = (component != component[i]) & (side == 2 if side[i] else node > node[i])
        others = np.flatnonzero(others & (np.abs(size - size[i]) <= most_unshared(size + size[i]) + 1))
        apart = (np.maximum(counts[others], counts[i]) - np.minimum(counts[others], counts[i])).sum(axis=1, dtype=np.int64)
        others = others[apart <= most_unshared(size[others] + size[i]) + 1]
        pairs.append(np.stack([np.minimum(node[others], node[i]), np.maximum(node[others], node[i])], axis=1))
    a, b = np.concatenate(pairs).T
    return pa.table({"a": a, "b": b})


def unjoined_pairs(shared: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a sketch but no component and may be similar by their shingle counts.

    ``members`` has node, component, size (number of shingles) and counts. A bucket is dealt
    into blocks, and every two blocks meet in a group of their own. A component that
    fills a block has its own ones, which need not meet each other.
    """
    bucket = ["order", "sketch"]
    # Leaders have met all others, which leaves nothing to compare in a bucket of two.
    rows = shared.where("size > 2").select("node", *bucket).join(members.select("node", "component"), "node")
    parts = rows.groupBy(*bucket, "component").agg(F.count(F.lit(1)).alias("n"))

    def pool(component: Column, n: Column) -> Column:
        return F.struct(component.alias("pool"), F.ceil(n / BLOCK).cast("int").alias("blocks"))

    pools = parts.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("components"),
        F.collect_list(F.when(F.col("n") >= BLOCK, pool(F.col("component"), F.col("n")))).alias("large"),
        F.sum(F.when(F.col("n") < BLOCK, F.col("n")).otherwise(0)).alias("rest")).where("components > 1")
    pools = pools.select(*bucket, F.filter(F.concat("large", F.array(pool(F.lit(None).cast("long"), F.col("rest")))),
                                           lambda p: p.blocks > 0).alias("pools"))
    rows = rows.join(pools, bucket).withColumn(
        "pool", F.when(F.exists("pools", lambda p: p.pool.eqNullSafe(F.col("component"))), F.col("component")))
    blocks = F.filter("pools", lambda p: p.pool.eqNullSafe(F.col("pool")))[0].blocks
    rows = rows.withColumn("block", F.struct("pool", F.pmod(F.xxhash64("order", "node"), blocks).cast("int").alias("number")))
    met = F.flatten(F.transform(
        F.filter("pools", lambda p: p.pool.isNull() | ~p.pool.eqNullSafe(F.col("pool"))),
        lambda p: F.transform(F.sequence(F.lit(0), p.blocks - 1),
                              lambda i: F.struct(p.pool.alias("pool"), i.alias("number")))))
    rows = rows.withColumn("met", F.explode(met)).select(
        "node", *bucket, F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
        F.when(F.col("block") == F.col("met"), 0).when(F.col("block") < F.col("met"), 1).otherwise(2).alias("side"))
    return (rows.join(members.select("node", "component", "size", "counts"), "node")
            .groupBy(*bucket, "low", "high").applyInArrow(_close_pairs, "a long, b long").distinct())


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Add text_id, class_id (the smallest doc_id of the document's class) and is_first.

    Needs doc_id and text; columns of the added names are replaced. Exact copies
    share a text_id and a class, null texts count as empty, and texts under five
    words have no other near duplicates. ``is_first`` marks the document with the
    class's id; rows that repeat both its id and text are all marked. A class
    with only null ids has a null class_id.

    Only sketches, counts and ids are gathered from all documents; texts move to be
    compared, once with leaders and once with the rest of their buckets. Sketches and
    pairs are checkpointed in the shared folder.
    """
    kind = T.StructType([T.StructField("sketches", T.ArrayType(T.LongType())), T.StructField("size", T.LongType()),
                         T.StructField("counts", T.BinaryType())])

    def sketch(column: pa.Array) -> pa.Array:
        sketches, sizes, counts = order_sketches(column)
        return pa.StructArray.from_arrays(
            [pa.array(list(sketches), pa.list_(pa.int64())), pa.array(sizes, pa.int64()),
             pa.array([c.tobytes() for c in counts], pa.binary())], ["sketches", "size", "counts"])

    docs = small_batches(docs.drop("text_id", "class_id", "is_first"))
    docs = docs.withColumn("text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = docs.select(F.col("text_id").alias("node"), "doc_id", "text")
    copies = (texts.withColumn("sketch", F.arrow_udf(sketch, kind)("text"))
              .groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch"))
              .select("node", "first_id", "sketch.*").checkpoint())
    shared = shared_sketches(copies).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        # One row of each text in a pair: the one with the smallest id, or any with a null id.
        compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        single = (texts.join(copies.select("node", "first_id").join(compared, "node"), "node")
                  .where(F.col("doc_id").eqNullSafe(F.col("first_id"))).dropDuplicates(["node"]))
        return (pairs.join(single.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(single.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .where(F.arrow_udf(are_similar, T.BooleanType())("text_a", "text_b")).select("a", "b"))

    def with_component(components: DataFrame) -> DataFrame:
        return copies.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    with_leaders = leader_pairs(shared).checkpoint()
    joined = connected_components(similar(with_leaders))
    others = unjoined_pairs(shared, with_component(joined)).join(with_leaders, ["a", "b"], "left_anti").checkpoint()
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(similar(others))
    members = with_component(connected_components(links)).select("node", "first_id", "component")
    firsts = members.groupBy("component").agg(
        F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "node"))).alias("first"),
        F.min("node").alias("any_node"))
    classes = members.join(firsts, "component").select(
        F.col("node").alias("text_id"), F.col("first.first_id").alias("class_id"),
        F.coalesce("first.node", "any_node").alias("_first"))
    is_first = (F.col("text_id") == F.col("_first")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return docs.join(classes, "text_id").withColumn("is_first", is_first).drop("_first")
