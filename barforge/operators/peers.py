"""For each symbol, the others whose daily returns move most closely with its own."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CODES = 500  # symbols on each side that are compared at once
FEW_BLOCKS = 8  # blocks that give enough tasks; every history is sent to each block once
TASK_BLOCKS = 8  # a block of symbols holds at most so many times BLOCK_CODES


def pair_correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``a`` with each of ``b``; NaN marks a missing return.

    The correlation is NaN with fewer than ``min_days`` common days, or if a side's returns on
    them are all equal at nine decimals.
    """
    def sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(x)
        centred = np.where(known, x - np.nanmean(x, axis=1, keepdims=True), 0.0)
        return known.astype(float), centred, centred ** 2

    (known_a, x, xx), (known_b, y, yy) = sums(a), sums(b)
    days = known_a @ known_b.T
    sum_x, sum_y = x @ known_b.T, known_a @ y.T
    square_x, square_y = days * (xx @ known_b.T), days * (known_a @ yy.T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    enough = days >= min_days
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.where(enough, (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), np.nan)
    # Where returns hardly vary, sums lose too many digits: those pairs are computed one by one.
    flat = (spread_x <= days ** 2 * 1e-14 + 1e-6 * square_x) | (spread_y <= days ** 2 * 1e-14 + 1e-6 * square_y)
    for i, j in np.argwhere(enough & flat):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        sides = a[i][common], b[j][common]
        varies = all(np.ptp(np.round(side, 9)) > 0 for side in sides)
        found[i, j] = np.corrcoef(*sides)[0, 1] if varies else np.nan
    return days.astype(np.int64), np.clip(found, -1.0, 1.0)


def block_count(codes: int) -> int:
    """Blocks to deal the symbols into; each history is copied so many times."""
    return max(1, min(FEW_BLOCKS, -(-codes // BLOCK_CODES)), -(-codes // (BLOCK_CODES * TASK_BLOCKS)))


def correlated_peers(returns: DataFrame, value: str = "return_1d", top: int = 10, min_days: int = 60) -> DataFrame:
    """Per code its ``top`` peers by correlation over common dates, with rank and days.

    ``returns`` has code, date and ``value``; nulls are left out. Correlations are compared at nine
    decimals, and ties go to the smaller peer code. Codes are dealt into blocks, every two blocks
    meet in one task as matrices, and only each code's best peers leave it. There are few large blocks, so
    that histories are copied a fixed number of times until the memory of a task asks for more.
    """
    part = BLOCK_CODES
    histories = (returns.where(F.col(value).isNotNull()).groupBy("code")
                 .agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col(value).alias("value"))).alias("h"))
                 .where(F.size("h") >= min_days)
                 .select("code", F.col("h.day").alias("days"), F.col("h.value").alias("values")).checkpoint())
    blocks = block_count(histories.count())
    own = F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int")
    met = (histories.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("code", ignore_index=True)
        all_days = np.unique(np.concatenate(pdf["days"].to_list()))
        matrix = np.full((len(pdf), len(all_days)), np.nan)
        for i, (days, values) in enumerate(zip(pdf["days"], pdf["values"])):
            matrix[i, np.searchsorted(all_days, days)] = values
        codes, same = pdf["code"].to_numpy(), pdf["low"][0] == pdf["high"][0]
        low, high = ([own[i:i + part] for i in range(0, len(own), part)]
                     for own in (np.flatnonzero(pdf["block"] == pdf[side]) for side in ("low", "high")))
        parts = [pd.DataFrame({"code": [], "peer": [], "days": [], "correlation": []})]
        for i, j in np.ndindex(len(low), len(high)):
            if same and j < i:
                continue
            days, found = pair_correlations(matrix[low[i]], matrix[high[j]], min_days)
            within = same and i == j
            if within:  # each pair once, and none of a code with itself
                found = np.where(np.tri(len(low[i]), dtype=bool), np.nan, found)
                found = np.where(np.isnan(found), found.T, found)
            for rows, peers, n, r in [(low[i], high[j], days, found), (high[j], low[i], days.T, found.T)][:1 if within else 2]:
                order = np.argsort(-np.round(r, 9), axis=1, kind="stable")[:, :top]  # NaN last
                at = np.repeat(np.arange(len(rows)), order.shape[1]), order.ravel()
                parts.append(pd.DataFrame({"code": codes[rows[at[0]]], "peer": codes[peers[at[1]]],
                                           "days": n[at], "correlation": r[at]}).dropna())
        found = pd.concat(parts[1:] or parts)
        order = found.assign(correlation=-found["correlation"].round(9)).reset_index(drop=True).sort_values(["correlation", "peer"])
        # As plain objects: joined string columns may have several chunks, which Spark doesn't take.
        return found.iloc[order.groupby("code").head(top).index].astype({"code": object, "peer": object})

    pairs = met.groupBy("low", "high").applyInPandas(best, "code string, peer string, days long, correlation double")
    order = Window.partitionBy("code").orderBy(F.round("correlation", 9).desc(), "peer")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("code", "peer", "rank", "days", "correlation"))
