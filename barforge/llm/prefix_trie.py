"""The trie of conversation prefixes, by peeling conversations from their ends.

Every distinct sequence of first turns is a node. Each task starts at the
greatest depth of its conversations and goes up one turn at a time: conversations that
end at a depth join the nodes that survive from below, all are grouped by prefix and written out
with what they have gathered, and lose their last turn. Nodes that several tasks have found
are then merged by a grouped sum, which combines before it shuffles. So
the number of Spark stages doesn't depend on the length of conversations, and a prefix that most
conversations share is never in one task.

A first pass finds the nodes and counts conversations. What depends on all of a
node's conversations, such as whether it is a leaf, is then set on one of them and
gathered by a second pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("depth", "low", "high")  # a node: number of turns and 128 bits of their hash
_COLUMNS = ["conv_id", *KEY, "parent_low", "parent_high", "size", "first_sum", "second_sum"]
_BATCH = 20_000


def _conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation; ``ends`` is 1 for the whole one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("size"),
                          F.xxhash64(F.lit(1), role, text).alias("low"), F.xxhash64(F.lit(2), text, role).alias("high"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "low", "high")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    # A prefix's hash combines those of its turns, each hashed with its place.
    order = Window.partitionBy("conv_id").orderBy("depth")
    prefixes = placed.withColumns({k: F.bit_xor(F.xxhash64("depth", "low", "high", F.lit(k))).over(order)
                                   for k in ("low", "high")})
    prefixes = prefixes.select(
        "conv_id", *KEY, F.lag("low", 1, 0).over(order).alias("parent_low"),
        F.lag("high", 1, 0).over(order).alias("parent_high"), "size",
        F.when(F.lead("depth").over(order).isNull(), 1).otherwise(0).cast("long").alias("ends"))
    zero = F.lit(0).cast("long")
    return conversations.where("conv_id is not null").distinct().join(prefixes, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, zero).alias(c) for c in (*KEY, "parent_low", "parent_high", "size")),
        F.coalesce("ends", F.lit(1)).cast("long").alias("ends"))


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one task's conversations, with sums over all that starts with them.

    Rows come by falling depth. Only the nodes of one depth are held.
    """
    def gathered() -> list:
        return [None, 0, 0, 0, 0, 0]  # least conv_id, parent, size, sums

    def merge(node: list, conv_id: int, first: int, second: int) -> None:
        node[0] = conv_id if node[0] is None else min(node[0], conv_id)
        node[4] += first
        node[5] += second

    def strip(depth: int, nodes: dict) -> dict:
        above = defaultdict(gathered)
        if depth:
            for conv_id, low, high, _, first, second in nodes.values():
                merge(above[low, high], conv_id, first, second)
        return above

    def rows(depth: int, nodes: dict) -> Iterator[pa.RecordBatch]:
        found = [(conv_id, depth, *key, *rest) for key, (conv_id, *rest) in nodes.items()]
        for at in range(0, len(found), _BATCH):
            columns = zip(*found[at:at + _BATCH])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COLUMNS)

    depth, nodes = None, {}
    for batch in batches:
        for conv_id, at, low, high, *rest, first, second in zip(*(c.to_pylist() for c in batch.columns)):
            while depth != at:
                if depth is None:
                    depth, nodes = at, defaultdict(gathered)
                else:
                    yield from rows(depth, nodes)
                    depth, nodes = depth - 1, strip(depth, nodes)
            node = nodes[low, high]
            merge(node, conv_id, first, second)
            node[1:4] = rest
    while depth is not None and depth >= 0:
        yield from rows(depth, nodes)
        depth, nodes = depth - 1, strip(depth, nodes)


def _peeled(prefixes: DataFrame, first: str, second: str) -> DataFrame:
    """Per node, the least conversation and the sums of two columns over its subtree."""
    rows = prefixes.select(*_COLUMNS[:-2], F.col(first).alias("first_sum"), F.col(second).alias("second_sum"))
    local = (rows.repartition("conv_id").sortWithinPartitions(F.desc("depth"))
             .mapInArrow(_peel, ", ".join(f"{c} bigint" for c in _COLUMNS)))
    return local.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), *(F.max(c).alias(c) for c in ("parent_low", "parent_high", "size")),
        F.sum("first_sum").alias(first), F.sum("second_sum").alias(second))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie of ``turns`` (conv_id, turn, role, text); other columns are ignored.

    A conversation's turns are ordered by turn, null first, then by role and content; repeated
    rows are repeated turns. A null role or text counts as empty; a null conv_id is no conversation. ``conversations`` (conv_id) adds
    conversations that may have no turns; these end at the root, the node without turns.

    ``nodes``: depth, low and high (the node's key), conv_id (its smallest
    conversation), parent_conv_id (the same of its parent), n_convs, n_children, n_leaves
    (childless nodes of its subtree, itself included) and saved_tokens (bytes of last turns that
    its subtree needn't hold again for further conversations). ``ends``: conv_id and the
    key of the node at which that conversation ends. No conversations give no rows.
    Both are built from prefixes checkpointed in the session's shared checkpoint folder.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    prefixes = _conversation_prefixes(turns, ids).withColumn("none", F.lit(0).cast("long")).checkpoint()
    found = _peeled(prefixes, "ends", "none").withColumnRenamed("ends", "n_convs").drop("none").checkpoint()

    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_low").alias("low"), F.col("parent_high").alias("high")]
    children = found.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, list(KEY), "left").fillna(0, ["n_children"])
    own = nodes.select("conv_id", "depth", F.expr("if(n_children = 0, 1L, 0L)").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    sums = _peeled(prefixes.join(own, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"]),
                   "n_leaves", "saved_tokens").select(*KEY, "n_leaves", "saved_tokens")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("low").alias("parent_low"),
                           F.col("high").alias("parent_high"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(sums, list(KEY)).join(parents, ["depth", "parent_low", "parent_high"], "left")
             .select(*KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return nodes, prefixes.where("ends = 1").select("conv_id", *KEY)
