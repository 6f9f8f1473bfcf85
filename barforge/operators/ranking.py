"""Global positions in sort order without funnelling rows through one task.

A window with no partition key would move every row into one partition.
Instead rows are range-partitioned and sorted, numbered inside each
partition, and shifted by the sizes of the partitions before them; only one
count per partition ever meets in a single place. Range boundaries are sampled
anew each time a frame is evaluated, so the numbered rows are checkpointed once
and both the counts and the result come from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, order_cols: Sequence[str], name: str = "rank") -> DataFrame:
    """Append 1-based positions in ascending ``order_cols`` order (ties arbitrary)."""
    order_cols = list(order_cols)
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition id in the upper bits and
    # the row's index within the partition in the lower 33 bits.
    ranged = ranged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1).cast("int")) \
        .drop("_pid", "_local", "_offset")
