"""MACD, RSI and ATR: recurrences over a symbol's whole history.

Each value depends on every earlier bar, so no bounded window gives exact
results. One grouped pandas pass per symbol computes all three families after
the native windows, on the code partitioning those windows already produced,
so the pass adds no shuffle. A group is one symbol's deduplicated bars: at
most one row per trading day.

Definitions (``j`` counts from the first usable row of a symbol):

- EMA(n): ``e[j] = e[j-1] + k * (x[j] - e[j-1])`` with ``k = 2 / (n + 1)``.
- MACD(12, 26, 9): both averages start at ``j = 25``; the slow one with the
  mean of ``x[0..25]``, the fast one with the mean of ``x[14..25]``. The
  signal is EMA(9) of the line, started at ``j = 33`` with the mean of
  ``macd[25..33]``. All three are null before ``j = 33``.
- Wilder(n): ``s[n] = mean(v[1..n])``, then ``s[j] = (s[j-1] * (n-1) + v[j]) / n``.
- RSI(14): Wilder averages of close-to-close gains and losses;
  ``100 * G / (G + L)``, or 0 when both are 0.
- ATR(14): Wilder average of the true range
  ``max(high - low, |high - prev_close|, |low - prev_close|)``; a null
  previous close leaves ``high - low``.

Leading nulls are skipped; from an interior null onward values are null.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barforge.schema import refuse_overwrite, require_columns

# The per-symbol functions below run in Python workers; shipping them by
# value means executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MACD_COLUMNS = ["macd", "macd_signal", "macd_hist"]
RSI_COLUMNS = ["rsi"]
ATR_COLUMNS = ["atr_14"]


def _usable_span(ok: list[bool]) -> tuple[int, int]:
    """First usable index and the end of the run of usable values after it."""
    n = len(ok)
    start = 0
    while start < n and not ok[start]:
        start += 1
    end = start
    while end < n and ok[end]:
        end += 1
    return start, end


def _missing(v) -> bool:
    return v is None or v != v  # only NaN differs from itself


# A recurrence's state after its last row: None before its first value, ENDED after
# an interior null, otherwise its running averages.
ENDED: list[float] = []


def continue_macd(close: list, state: list | None = None, fast: int = 12, slow: int = 26,
                  signal: int = 9) -> tuple[list, list, list, list | None]:
    """MACD line, signal and histogram of closes that follow ``state``, and the new state.

    Without a state the closes must hold everything since the first usable one.
    """
    n = len(close)
    line, sig, hist = [None] * n, [None] * n, [None] * n
    if state is not None and not len(state):
        return line, sig, hist, ENDED
    ks, kf, k9 = 2.0 / (slow + 1), 2.0 / (fast + 1), 2.0 / (signal + 1)
    start, end = _usable_span([not _missing(v) for v in close])
    if state is None:
        at = start + slow + signal - 2
        if end <= at:
            return line, sig, hist, ENDED if end < n else None
        e_slow = sum(close[start:start + slow]) / slow
        e_fast = sum(close[start + slow - fast:start + slow]) / fast
        raw = [e_fast - e_slow]
        for x in close[start + slow:at + 1]:
            e_slow = e_slow + ks * (x - e_slow)
            e_fast = e_fast + kf * (x - e_fast)
            raw.append(e_fast - e_slow)
        s = sum(raw) / signal
        line[at], sig[at], hist[at] = raw[-1], s, raw[-1] - s
        at += 1
    else:
        e_slow, e_fast, s = state
        at, end = 0, end if start == 0 else 0
    for j in range(at, end):
        x = close[j]
        e_slow = e_slow + ks * (x - e_slow)
        e_fast = e_fast + kf * (x - e_fast)
        value = e_fast - e_slow
        s = s + k9 * (value - s)
        line[j], sig[j], hist[j] = value, s, value - s
    return line, sig, hist, ENDED if end < n else [e_slow, e_fast, s]


def macd_values(close: list, fast: int = 12, slow: int = 26, signal: int = 9):
    """MACD line, signal and histogram for one ordered close series."""
    return continue_macd(close, None, fast, slow, signal)[:3]


def continue_rsi(close: list, state: list | None = None, period: int = 14
                 ) -> tuple[list, list | None]:
    """RSI of closes that follow ``state`` (see :func:`continue_macd`), and the new state."""
    n = len(close)
    out = [None] * n
    if state is not None and not len(state):
        return out, ENDED
    start, end = _usable_span([not _missing(v) for v in close])
    if state is None:
        at = start + period
        if end <= at:
            return out, ENDED if end < n else None
        moves = [b - a for a, b in zip(close[start:at], close[start + 1:at + 1])]
        g = sum(d if d > 0 else 0.0 for d in moves) / period
        lo = sum(-d if d < 0 else 0.0 for d in moves) / period
        out[at] = 100.0 * (g / (g + lo)) if g + lo != 0 else 0.0
        previous, at = close[at], at + 1
    else:
        previous, g, lo = state
        at, end = 0, end if start == 0 else 0
    for j in range(at, end):
        d, previous = close[j] - previous, close[j]
        g = (g * (period - 1) + (d if d > 0 else 0.0)) / period
        lo = (lo * (period - 1) + (-d if d < 0 else 0.0)) / period
        out[j] = 100.0 * (g / (g + lo)) if g + lo != 0 else 0.0
    return out, ENDED if end < n else [previous, g, lo]


def rsi_values(close: list, period: int = 14) -> list:
    """RSI for one ordered close series."""
    return continue_rsi(close, None, period)[0]


def continue_atr(high: list, low: list, close: list, state: list | None = None, before: float | None = None,
                 period: int = 14) -> tuple[list, list | None]:
    """ATR of bars that follow ``state`` (see :func:`continue_macd`), and the new state.

    ``before`` is the close of the bar before the first one.
    """
    n = len(high)
    out = [None] * n
    if state is not None and not len(state):
        return out, ENDED
    start, end = _usable_span([not (_missing(h) or _missing(lo)) for h, lo in zip(high, low)])

    def true_range(j: int) -> float:
        previous = close[j - 1] if j else before
        spread = high[j] - low[j]
        if _missing(previous):
            return spread
        return max(spread, abs(high[j] - previous), abs(low[j] - previous))

    if state is None:
        at = start + period
        if end <= at:
            return out, ENDED if end < n else None
        s = out[at] = sum(true_range(j) for j in range(start + 1, at + 1)) / period
        at += 1
    else:
        s, = state
        at, end = 0, end if start == 0 else 0
    for j in range(at, end):
        s = out[j] = (s * (period - 1) + true_range(j)) / period
    return out, ENDED if end < n else [s]


def atr_values(high: list, low: list, close: list, period: int = 14) -> list:
    """Average true range for one ordered bar series."""
    return continue_atr(high, low, close, None, None, period)[0]


def _as_list(s: pd.Series) -> list:
    arr = s.to_numpy(dtype="float64", na_value=np.nan)
    return [None if math.isnan(v) else float(v) for v in arr]


def technical_factors(df: DataFrame, key: str = "code", macd: bool = True,
                      rsi: bool = True, atr: bool = True) -> DataFrame:
    """Append MACD, RSI and/or ATR columns per symbol in one grouped pass.

    Input rows must be unique per ``(key, date)``. Every other column passes
    through unchanged; project away what later steps don't need first, since
    Spark cannot prune columns across the Python pass.
    """
    new_cols = (MACD_COLUMNS if macd else []) + (RSI_COLUMNS if rsi else []) + \
        (ATR_COLUMNS if atr else [])
    needed = [key, "date"] + (["close"] if (macd or rsi or atr) else []) + \
        (["high", "low"] if atr else [])
    require_columns(df, needed, "technical factors")
    refuse_overwrite(df, new_cols, "technical factors")
    out_schema = T.StructType(list(df.schema.fields) +
                              [T.StructField(c, T.DoubleType(), True) for c in new_cols])

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        close = _as_list(pdf["close"])
        if macd:
            line, sig, hist = macd_values(close)
            pdf["macd"] = pd.Series(line, dtype="float64")
            pdf["macd_signal"] = pd.Series(sig, dtype="float64")
            pdf["macd_hist"] = pd.Series(hist, dtype="float64")
        if rsi:
            pdf["rsi"] = pd.Series(rsi_values(close), dtype="float64")
        if atr:
            pdf["atr_14"] = pd.Series(atr_values(_as_list(pdf["high"]), _as_list(pdf["low"]),
                                                 close), dtype="float64")
        return pdf

    return df.groupBy(key).applyInPandas(per_symbol, schema=out_schema)
