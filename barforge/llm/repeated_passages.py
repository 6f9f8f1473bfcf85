"""Remove passages that already stand in an earlier document.

A passage is a run of at least 13 words, the same word for word. Searching one index
of everything for every document would cost the square of the input, so passages are
first sorted by anchors: the smallest hash among the five-word phrases of a 13-word
window. Equal windows have equal anchors, and neighbouring windows mostly share
one. Only stretches of text whose anchor also occurs in another document are sent
on, each to the shard of its anchor. A shard builds a compressed full-text index of its
stretches and searches it backwards for every 13-word window.

Of equal texts only the first is searched: the later ones repeat it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.fm_index import FMIndex
from barforge.llm.words import Powers, Words, range_hashes, small_batches, text_slices, words_of

WINDOW = 13
PHRASE = 5
# An anchor with more rows than this is split: each of its windows is sent by its own hash.
# A text gives an anchor a row for every 16 different windows.
COMMON = 10_000
ROW_WINDOWS = 16
# Longer stretches are cut. Only text that repeats itself has them, and its parts are mostly equal.
PART = 60
SHARD_BYTES = 1 << 21

STRETCH = T.StructType([T.StructField("shard", T.LongType()), T.StructField("words", T.BinaryType()),
                        T.StructField("place", T.IntegerType())])
MATCH = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("least", T.LongType())])


def anchored_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window."""
    first, hashes = words.windows(WINDOW)
    if not len(first):
        return first, hashes, hashes
    begins = np.arange(len(words.hashes) - PHRASE + 1)
    phrases = range_hashes(words.hashes, begins, begins + PHRASE, words.powers)
    anchors = phrases[first]
    for step in range(1, WINDOW - PHRASE + 1):
        anchors = np.minimum(anchors, phrases[first + step])
    return first, hashes, anchors


def _places_in_runs(begins: np.ndarray) -> np.ndarray:
    """Place of each element in its run, from 0; ``begins`` marks where runs begin."""
    starts = np.flatnonzero(begins)
    return np.arange(len(begins)) - np.repeat(starts, np.diff(np.append(starts, len(begins))))


def _anchors(texts: pa.Array) -> pa.Array:
    """Distinct anchors of each text, repeated for every ROW_WINDOWS different windows."""
    powers, values, counts = Powers(), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        first, hashes, anchors = anchored_windows(words)
        rows = words.rows[first]
        order = np.lexsort((hashes, anchors, rows))
        rows, anchors, hashes = rows[order], anchors[order], hashes[order]
        different = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
        rows, anchors = rows[different], anchors[different]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
        listed = _places_in_runs(new) % ROW_WINDOWS == 0
        values.append(anchors[listed])
        counts.append(np.bincount(rows[listed], minlength=len(offsets) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                    pa.array(np.concatenate(values).view(np.int64)))


def _stretches(texts: pa.Array, shared: pa.Array, common: pa.Array) -> pa.Array:
    """Stretches of each text whose windows have one anchor of its list ``shared``.

    Windows with an anchor of the list ``common`` are stretches of their own.
    """
    powers, shards, stretches = Powers(), [np.zeros(0, np.uint64)], []
    places, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for at, to, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        first, hashes, anchors = anchored_windows(words)
        rows = words.rows[first]
        chosen, single = np.zeros(len(first), dtype=bool), np.zeros(len(first), dtype=bool)
        bounds = np.searchsorted(rows, np.arange(to - at + 1))
        for i in range(to - at):
            part = slice(bounds[i], bounds[i + 1])
            chosen[part] = np.isin(anchors[part], shared[at + i].values.to_numpy().view(np.uint64))
            if len(common[at + i]):
                single[part] = np.isin(anchors[part], common[at + i].values.to_numpy().view(np.uint64))
        first, rows, single = first[chosen], rows[chosen], single[chosen]
        keys = np.where(single, hashes[chosen], anchors[chosen])
        begins = np.append(True, (np.diff(first) != 1) | (np.diff(rows) != 0) | (keys[1:] != keys[:-1])
                           | single[1:])[:len(first)]
        begins = _places_in_runs(begins) % PART == 0
        ends = np.append(begins[1:], True)[:len(first)]
        text = data.tobytes()
        stretches += [text[a:b] for a, b in zip(words.starts[first[begins]].tolist(),
                                                words.ends[first[ends] + WINDOW - 1].tolist())]
        shards.append(keys[begins])
        places.append((first - words.firsts[rows])[begins])
        counts.append(np.bincount(rows[begins], minlength=to - at))
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(np.concatenate(shards).view(np.int64)),
                                    pa.array(stretches, pa.binary()),
                                    pa.array(np.concatenate(places), pa.int32())], STRETCH.names))


def earliest_matches(stretches: pa.Array, least: np.ndarray, most: np.ndarray) -> pa.Array:
    """Windows of each stretch that an earlier document than its last holder's has.

    ``least`` and ``most`` are the first and last document holding each stretch.
    Returns (first word, first document with the window) lists.
    """
    lengths = np.array([len(x) for x in stretches.to_pylist()], dtype=np.int64)
    data = np.frombuffer(b"".join(stretches.to_pylist()), dtype=np.uint8)
    words = words_of(data, np.append(0, np.cumsum(lengths)), Powers())
    # Ids from 1, and a 0 after every stretch.
    ids = np.zeros(len(words.hashes) + len(lengths), dtype=np.int64)
    ids[np.arange(len(words.hashes)) + words.rows] = np.unique(words.hashes, return_inverse=True)[1] + 1
    owners = np.repeat(np.arange(len(lengths)), words.counts + 1)
    first, _ = words.windows(WINDOW)
    rows = words.rows[first]
    index = FMIndex(ids, WINDOW)
    matched, low, high = index.search(ids, first + rows, WINDOW)
    # Occurrences of different whole windows don't overlap in suffix order.
    earliest = least[rows]
    whole = np.flatnonzero(matched == WINDOW)
    if len(whole):
        bounds, which = np.unique(low[whole], return_index=True)
        ranges = np.column_stack([bounds, high[whole][which]]).ravel()
        holders = np.append(least[owners[index.order]], np.iinfo(np.int64).max)
        minima = np.minimum.reduceat(holders, ranges)[::2]
        earliest[whole] = minima[np.searchsorted(bounds, low[whole])]
    found = earliest < most[rows]
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(rows[found], minlength=len(lengths)))), pa.int32()),
        pa.StructArray.from_arrays([pa.array((first - words.firsts[rows])[found], pa.int32()),
                                    pa.array(earliest[found], pa.int64())], MATCH.names))


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index and search stretches sorted by shard, whole shards at a time."""
    held, size = [], 0

    def searched(rows: pa.Table) -> pa.RecordBatch:
        matches = earliest_matches(rows["words"].combine_chunks(), rows["least"].to_numpy(), rows["most"].to_numpy())
        return pa.RecordBatch.from_arrays([rows["stretch"].combine_chunks(), matches], ["stretch", "matches"])

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            rows = pa.Table.from_batches(held)
            shards = rows["shard"].to_numpy()
            whole = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on
            if whole:
                yield searched(rows[:whole])
                held = rows[whole:].combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if sum(b.num_rows for b in held):
        yield searched(pa.Table.from_batches(held))


def _without(texts: pa.Array, repeated: pa.Array, is_first: pa.Array) -> pa.Array:
    """Word counts and what is left of each text without its repeated windows.

    All windows are repeated where ``is_first`` is null: an earlier document has the same text.
    """
    powers, n_words, n_removed, kept = Powers(), [], [], []
    for at, to, data, offsets in text_slices(texts):
        words = words_of(data, offsets, powers)
        for i in range(to - at):
            begin, end = words.firsts[i], words.firsts[i + 1]
            covered = np.zeros(end - begin + 1, dtype=np.int64)
            places = repeated[at + i].values
            if places is not None and len(places):
                places = np.unique(places.to_numpy(zero_copy_only=False))
                np.add.at(covered, places, 1)
                np.add.at(covered, places + WINDOW, -1)
            stays = np.cumsum(covered[:-1]) == 0
            if end - begin >= WINDOW and not is_first[at + i].is_valid:
                stays[:] = False
            text = data[offsets[i]:offsets[i + 1]].tobytes()
            spans = zip((words.starts[begin:end][stays] - offsets[i]).tolist(),
                        (words.ends[begin:end][stays] - offsets[i]).tolist())
            n_words.append(end - begin)
            n_removed.append(end - begin - int(stays.sum()))
            kept.append(b" ".join([text[a:b] for a, b in spans]).decode())
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Add n_words, n_removed and kept_text: the words left, joined by single spaces.

    Needs doc_id and text; columns of the added names are replaced. A window
    counts as repeated if a document with a smaller doc_id holds it too, removed there or
    not. A null doc_id is smaller than all others. Null and empty texts have no words.
    Rows that repeat both id and text get the same result.
    """
    docs = small_batches(docs.drop("n_words", "n_removed", "kept_text")).withColumn(
        "_doc", F.xxhash64("doc_id", "text"))
    # All joins with texts need the same columns, so texts are shuffled once for them.
    texts = docs.select("doc_id", "text", "_doc")
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))

    firsts = (texts.groupBy(F.xxhash64("text"), F.length("text")).agg(F.min_by("_doc", place).alias("_doc"))
              .select("_doc", F.lit(True).alias("_is_first")))
    anchors = texts.join(firsts, "_doc").select("doc_id", "_doc", F.explode(
        F.arrow_udf(_anchors, T.ArrayType(T.LongType()))("text")).alias("anchor"))
    same = Window.partitionBy("anchor")
    shared = (anchors.withColumns({"least": F.min(place).over(same), "most": F.max(place).over(same),
                                   "rows": F.count("*").over(same)})
              .where("least < most").groupBy("_doc")
              .agg(F.collect_set("anchor").alias("shared"),
                   F.collect_set(F.when(F.col("rows") > COMMON, F.col("anchor"))).alias("common")))
    stretches = (texts.join(shared, "_doc")
                 .select(place.alias("holder"), "_doc", F.explode(
                     F.arrow_udf(_stretches, T.ArrayType(STRETCH))("text", "shared", "common")).alias("s"))
                 .select("holder", "_doc", "s.*").withColumn("stretch", F.xxhash64("shard", "words")))
    # Equal stretches are indexed once, with their first and last holder.
    matches = (stretches.groupBy("stretch").agg(
                   F.first("shard").alias("shard"), F.first("words").alias("words"),
                   F.min("holder").alias("least"), F.max("holder").alias("most"))
               .repartition("shard").sortWithinPartitions("shard")
               .mapInArrow(_search_shards, T.StructType([T.StructField("stretch", T.LongType()),
                                                         T.StructField("matches", T.ArrayType(MATCH))]))
               .where(F.size("matches") > 0))
    earlier = F.transform(F.filter("matches", lambda m: m.least < F.col("holder")),
                          lambda m: m.place + F.col("place"))
    repeated = (stretches.select("stretch", "holder", "_doc", "place").join(matches, "stretch")
                .select("_doc", F.explode(earlier).alias("place"))
                .groupBy("_doc").agg(F.collect_set("place").alias("_repeated")))
    result = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept_text", T.StringType())])
    left = F.arrow_udf(_without, result)("text", "_repeated", "_is_first")
    found = firsts.join(repeated, "_doc", "left")
    return (docs.join(found, "_doc", "left").withColumn("_left", left)
            .withColumns({c: F.col(f"_left.{c}") for c in ("n_words", "n_removed", "kept_text")})
            .drop("_doc", "_repeated", "_is_first", "_left"))
