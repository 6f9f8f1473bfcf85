"""Mix sources to target weights by repeating documents.

Each source's share of all words follows its weight, up to a limit on how
often its documents may repeat. A document is taken floor(rate) times, plus
one copy drawn with the rate's fraction as probability. Draws are seeded by
hashes, so reruns agree. They are spread evenly over documents sorted by size:
long documents would otherwise push a small source far off its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.words import WORD

# Documents of a source that draw together. Sources are split into groups of
# about this size, so a source of any size is spread over many tasks.
DRAW_GROUP = 10_000
# With up to this many sources their targets are sent to every task, so that no
# task gets a whole source; with more, both sides are shuffled by source.
MAX_SENT_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_repeats: float = 3) -> DataFrame:
    """One row per source: its size and its target size.

    ``sizes`` has the columns source and size. Sources sorted by name, null
    last, weigh ``weights`` in turn and share the total size. No target exceeds
    ``max_repeats`` times the source; what is over is shared again among the
    others by weight. The windows here order the sources, one row each.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / DRAW_GROUP).alias("groups"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources that reach their limit first come first. With all before it at
    # their limit, the rest would share what is left at this level per weight.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    open_level = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.max(open_level).over(everything)
    return sources.select("source", "source_size", "groups", F.least(
        "most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3,
                seed: int = 17) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the document).

    Needs the columns doc_id, text and source; columns of the added names are
    replaced. Null and empty texts have size 0. A null source is a source of
    its own. Repeated rows draw each for itself.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count())
    # The mark in front keeps every name apart from the null source's stand-in.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    targets = source_targets(docs.select("source", "size"), weights, max_repeats)
    targets = targets.withColumn("_source", key).drop("source").checkpoint()
    if targets.count() <= MAX_SENT_SOURCES:
        targets = F.broadcast(targets)
    docs = docs.withColumns({"_source": key, "_hash": F.xxhash64(F.lit(seed), "doc_id", "text")})
    mixed = docs.join(targets, "_source").withColumn("_group", F.pmod("_hash", "groups"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = rate - F.floor(rate)
    # Of documents in order of size, every 1/part-th gets the extra copy, from
    # a hashed start on: each with the probability `part`.
    place = F.row_number().over(Window.partitionBy("_source", "_group").orderBy("size", "_hash", "doc_id"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source", "_group"), 11) / F.lit(float(1 << 53))
    extra = F.floor(place * part + start) - F.floor((place - 1) * part + start)
    return (mixed.withColumn("copies", (F.floor(rate) + extra).cast("long"))
            .drop("_source", "_hash", "_group", "groups"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for every copy that the mix takes."""
    copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.withColumn("_copy", copy).drop("_copy")
