"""Features of new bars from the state an earlier run left, without the whole history.

A symbol's state holds its last TAIL bars and the running averages of MACD, RSI and ATR.
The bars cover every window of the factor families and the longest warm-up of a
recurrence, so features of later bars equal those of a full computation to the
last bit. A refresh may re-base a symbol's old prices (forward adjustment); then its state
is void and its features are computed anew.
"""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import nan_to_null
from barforge.operators.dataset import window_features
from barforge.operators.technical import continue_atr, continue_macd, continue_rsi
from barforge.schema import FEATURE_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAIL = 34
BARS = ["high", "low", "close", "volume", "turnover"]
AVERAGES = ["macd_state", "rsi_state", "atr_state"]
STATE_SCHEMA = ("code string, since date, tail array<struct<date:date,{}>>, {}".format(
    ",".join(f"{c}:double" for c in BARS), ", ".join(f"{c} array<double>" for c in AVERAGES)))


def _mark(inside: Column) -> list[Column]:
    """Aggregates that agree for two histories only if the rows ``inside`` are the same."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in BARS])
    values = [F.coalesce(F.col(c), F.lit(0.0)) for c in BARS]
    return [F.count_if(inside), *[F.bit_xor(F.when(inside, F.xxhash64(F.lit(seed), "date", missing, *values)))
                                  for seed in (1, 2)]]


def mark_modes(before: DataFrame, after: DataFrame, starts: DataFrame, last_run: str) -> DataFrame:
    """Add ``mode`` to refreshed bars: 'continued' if the refresh left the code's history as it was.

    Compared are the rows from the code's ``start_date`` to ``last_run``; there must be one. ``before``
    holds the clean bars of the last run, ``after`` the refreshed ones with ``rejected`` and
    ``start_date``, ``starts`` the same start dates by code.
    """
    overlap = F.col("date").between(F.col("start_date"), F.lit(last_run).cast("date"))
    names = ["_n", "_a", "_b"]
    earlier = (before.select("code", "date", *BARS).join(starts.select("code", "start_date"), "code").groupBy("code")
               .agg(*[m.alias(f"{n}_before") for m, n in zip(_mark(overlap), names)]))
    whole = Window.partitionBy("code")
    now = after.withColumns({n: m.over(whole) for m, n in zip(_mark(overlap & ~F.col("rejected")), names)})
    same = (F.col("_n") > 0) & (F.col("_n") == F.col("_n_before")) \
        & (F.col("_a") == F.col("_a_before")) & (F.col("_b") == F.col("_b_before"))
    return (now.join(earlier, "code", "left")
            .withColumn("mode", F.when(same, "continued").otherwise("recomputed"))
            .drop(*names, *[f"{n}_before" for n in names]))


def _continue(bars: pa.Table) -> pa.Table:
    """Recurrences of one symbol: its earlier bars, if any, then the new ones.

    The window features pass through as they are, without a copy.
    """
    days = bars["date"].cast("int32").to_numpy()
    if (days[1:] < days[:-1]).any():
        bars = bars.sort_by("date")
    old = pc.sum(pc.invert(bars["new"])).as_py()
    high, low, close = (bars[c].to_pylist() for c in ("high", "low", "close"))
    states = [bars[name][0].as_py() for name in AVERAGES]
    # Without a state, a recurrence starts with the earlier bars.
    macd_at, rsi_at, atr_at = (0 if state is None else old for state in states)

    *macd, macd_state = continue_macd(close[macd_at:], states[0])
    rsi, rsi_state = continue_rsi(close[rsi_at:], states[1])
    atr, atr_state = continue_atr(high[atr_at:], low[atr_at:], close[atr_at:], states[2], close[atr_at - 1] if atr_at else None)
    columns = {name: values[old - macd_at:] for name, values in zip(("macd", "macd_signal", "macd_hist"), macd)}
    columns |= {"rsi": rsi[old - rsi_at:], "atr_14": atr[old - atr_at:]}
    before = [None] * (len(close) - old - 1)
    last = {"last": [False] * len(before) + [True]} | {
        name: before + [state] for name, state in zip(AVERAGES, (macd_state, rsi_state, atr_state))}
    kinds = {"last": pa.bool_()} | dict.fromkeys(AVERAGES, pa.list_(pa.float64()))
    new = bars.slice(old)
    return pa.table({c: pa.array(columns[c], pa.float64()) if c in columns else new[c]
                     for c in ["code", "date", "mode", *FEATURE_COLUMNS]}
                    | {c: pa.array(values, kinds[c]) for c, values in last.items()})


def continue_features(bars: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, tails) of new bars: those of continued codes follow their state.

    ``bars`` has code, date, mode and BARS, unique by code and date; codes whose mode is 'recomputed' bring
    their whole history. ``features`` also has the running averages on each code's ``last`` row;
    ``tails`` has the code's last TAIL bars. A group of the grouped pass is one symbol's bars.
    """
    columns = ["code", "date", *BARS]
    continued = bars.where("mode = 'continued'").select("code").distinct().join(state, "code")
    old = continued.select("code", F.explode("tail").alias("bar")).select(
        "code", "bar.date", *[f"bar.{c}" for c in BARS], F.lit("continued").alias("mode"), F.lit(False).alias("new"))
    rows = bars.select(*columns, "mode", F.lit(True).alias("new")).unionByName(old)
    backwards = Window.partitionBy("code").orderBy(F.desc("date"))
    tails = (rows.withColumn("_place", F.row_number().over(backwards)).where(F.col("_place") <= TAIL)
             .groupBy("code").agg(F.array_sort(F.collect_list(F.struct("date", *BARS))).alias("tail")))
    featured = window_features(rows).join(continued.select("code", *AVERAGES), "code", "left")
    kinds = {c: "double" for c in FEATURE_COLUMNS} | {"last": "boolean"} | {c: "array<double>" for c in AVERAGES}
    features = featured.groupBy("code").applyInArrow(
        _continue, "code string, date date, mode string, " + ", ".join(f"{c} {k}" for c, k in kinds.items()))
    return features.withColumns({c: nan_to_null(c) for c in FEATURE_COLUMNS}), tails
