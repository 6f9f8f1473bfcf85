"""Comparisons across all symbols of one day.

Rows are dealt by date, and one grouped pass ranks all columns of a day at once. A group has
one row per symbol listed on that day, however long the histories are, and a task
sorts its rows once for all columns.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.schema import require_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECIMALS = 9


def comparable(name: str) -> Column:
    """A column as it is compared: rounded to DECIMALS, negative zero as zero."""
    return (F.round(F.col(name).cast("double"), DECIMALS) + F.lit(0.0)).alias(name)


def mean_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Ascending rank of each value, from 1; ties share the mean of their ranks. Nulls come first, NaN last."""
    missing = values.is_null().to_numpy()
    nulls = missing.sum()
    ranks = np.full(len(missing), (nulls + 1) / 2)
    _, place, ties = np.unique(values.drop_null().to_numpy(), return_inverse=True, return_counts=True)
    ranks[~missing] = nulls + (np.cumsum(ties) - (ties - 1) / 2)[place]
    return ranks


def day_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its rank over the day's number of rows: in (0, 1], with mean (m + 1) / 2m."""
    require_columns(rows, ["date", *columns], "day ranks")
    columns = list(columns)

    def rank(day: pa.Table) -> pa.Table:
        for c in columns:
            day = day.set_column(day.schema.get_field_index(c), c, pa.array(mean_ranks(day[c]) / len(day)))
        return day

    compared = rows.select(*[comparable(c) if c in columns else c for c in rows.columns])
    return compared.groupBy("date").applyInArrow(rank, compared.schema)


def rank_correlations(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Per date, the rank correlation of each column with ``target``; null where either has one value only."""
    require_columns(rows, ["date", *columns, target], "rank correlations")
    columns = list(columns)

    def correlate(day: pa.Table) -> pa.Table:
        centred = {c: mean_ranks(day[c]) - (len(day) + 1) / 2 for c in (*columns, target)}
        y = centred[target]
        found = {"date": day["date"][:1]}
        for c in columns:
            x = centred[c]
            spread = np.sqrt((x @ x) * (y @ y))
            found[c] = pa.array([x @ y / spread if spread else None], pa.float64())
        return pa.table(found)

    compared = rows.where(F.col(target).isNotNull()).select("date", *map(comparable, (*columns, target)))
    schema = T.StructType([compared.schema["date"], *[T.StructField(c, T.DoubleType()) for c in columns]])
    return compared.groupBy("date").applyInArrow(correlate, schema)


def summarise_correlations(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: days with a correlation, their mean, deviation and the ratio of both."""
    totals = daily.agg(*[F.struct(F.count(c).alias("days"), F.avg(c).alias("mean_ic"),
                                  F.stddev_samp(c).alias("std_ic")).alias(c) for c in columns])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("s")) for c in columns])).alias("r"))
    return rows.select("r.feature", "r.s.*").withColumn(
        "ic_ratio", F.try_divide("mean_ic", "std_ic"))
