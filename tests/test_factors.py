import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barforge.operators.factors import price_factors, volatility_windows, volume_factors
from barforge.operators.labels import add_labels
from barforge.operators.technical import (atr_values, macd_values, rsi_values,
                                          technical_factors)

SCHEMA = "code string, date date, high double, low double, close double, volume double, turnover double"


def series_rows(closes, code="600000", start=dt.date(2024, 1, 1), volume=None):
    rows = []
    for i, c in enumerate(closes):
        v = (1000.0 + i) if volume is None else volume[i]
        hi = None if c is None else c + 0.5
        lo = None if c is None else c - 0.5
        rows.append((code, start + dt.timedelta(days=i), hi, lo, c, v, 0.5 + 0.01 * i))
    return rows


def sine_closes(n=80):
    return [10 + 10 * i / (n - 1) + math.sin(i / 3) for i in range(n)]


def to_pandas(df):
    return df.toPandas().sort_values(["code", "date"]).reset_index(drop=True)


def close_enough(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_price_factors_match_formulas(spark):
    closes = sine_closes()
    out = to_pandas(price_factors(spark.createDataFrame(series_rows(closes), SCHEMA)))
    s = pd.Series(closes)
    for n in (1, 5, 10):
        expected = s / s.shift(n) - 1
        assert all(close_enough(a, b) for a, b in zip(expected, out[f"return_{n}d"]))
    for n in (5, 10):
        expected = s - s.shift(n)
        assert all(close_enough(a, b) for a, b in zip(expected, out[f"momentum_{n}d"]))
    assert out["return_10d"][:10].isna().all() and not math.isnan(out["return_10d"][10])


def test_volume_factors_match_formulas_and_warm_up(spark):
    closes = sine_closes()
    vol = [1000.0 + 37 * (i % 7) for i in range(80)]
    out = to_pandas(volume_factors(spark.createDataFrame(series_rows(closes, volume=vol), SCHEMA)))
    v = pd.Series(vol)
    ma5 = v.rolling(5).mean()
    assert all(close_enough(a, b) for a, b in zip(ma5, out["volume_ma_5"]))
    assert all(close_enough(a, b) for a, b in zip(v.rolling(10).mean(), out["volume_ma_10"]))
    assert all(close_enough(a, b) for a, b in zip(v / ma5, out["volume_ratio_5"]))
    assert all(close_enough(a, b) for a, b in zip(v / v.shift(5) - 1, out["volume_change_5d"]))
    assert out["volume_ma_5"][:4].isna().all()


def test_volume_average_needs_every_value(spark):
    vol = [1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    rows = series_rows([10.0] * 9, volume=vol)
    out = to_pandas(volume_factors(spark.createDataFrame(rows, SCHEMA)))
    assert out["volume_ma_5"][:7].isna().all()
    assert out["volume_ma_5"][7] == pytest.approx(6.0)


def test_zero_divisor_gives_null(spark):
    vol = [0.0, 10.0, 10.0]
    out = to_pandas(volume_factors(spark.createDataFrame(series_rows([10.0] * 3, volume=vol), SCHEMA)))
    assert math.isnan(out["volume_change_1d"][1])


def test_volatility_windows_match_pandas(spark):
    closes = sine_closes()
    out = to_pandas(volatility_windows(spark.createDataFrame(series_rows(closes), SCHEMA)))
    r = pd.Series(closes).pct_change()
    for n, col in ((5, "rolling_std_5"), (10, "rolling_std_10")):
        assert all(close_enough(a, b) for a, b in zip(r.rolling(n).std(), out[col]))
    hv = r.rolling(20).std() * math.sqrt(252)
    assert all(close_enough(a, b) for a, b in zip(hv, out["historical_volatility_20"]))
    assert out["rolling_std_5"][:5].isna().all()


def test_straight_line_gives_closed_form_indicators(spark):
    b = 0.1
    closes = [10 + b * i for i in range(80)]
    out = to_pandas(technical_factors(spark.createDataFrame(series_rows(closes), SCHEMA)))
    assert out["macd"][:33].isna().all()
    for i in range(33, 80):
        assert out["macd"][i] == pytest.approx(7 * b, rel=1e-9)
        assert out["macd_signal"][i] == pytest.approx(7 * b, rel=1e-9)
        assert out["macd_hist"][i] == pytest.approx(0.0, abs=1e-12)
    assert out["rsi"][:14].isna().all() and (out["rsi"][14:] == 100.0).all()
    assert out["atr_14"][:14].isna().all()
    assert np.allclose(out["atr_14"][14:], 1.0)


def brute_ema(x, n, seed_from, seed_to):
    """EMA restated with pandas: seed with a mean, then the standard recurrence."""
    k = 2 / (n + 1)
    out = [None] * len(x)
    e = float(np.mean(x[seed_from:seed_to + 1]))
    out[seed_to] = e
    for j in range(seed_to + 1, len(x)):
        e = e + k * (x[j] - e)
        out[j] = e
    return out


def test_macd_uses_late_fast_seed_on_a_sine_series():
    x = sine_closes()
    slow = brute_ema(x, 26, 0, 25)
    fast = brute_ema(x, 12, 14, 25)
    line = [None if s is None else f - s for f, s in zip(fast, slow)]
    sig = brute_ema([v if v is not None else 0.0 for v in line], 9, 25, 33)
    got_line, got_sig, got_hist = macd_values(x)
    for j in range(33, 80):
        assert got_line[j] == pytest.approx(line[j], rel=1e-12)
        assert got_sig[j] == pytest.approx(sig[j], rel=1e-12)
        assert got_hist[j] == pytest.approx(line[j] - sig[j], abs=1e-12)
    assert all(v is None for v in got_line[:33])


def test_leading_nulls_shift_and_interior_nulls_stop_recurrences():
    x = [None, None] + sine_closes(60)
    line, _, _ = macd_values(x)
    assert line[34] is None and line[35] is not None
    y = sine_closes(60)
    y[45] = None
    line, _, _ = macd_values(y)
    rsi = rsi_values(y)
    assert line[44] is not None and all(v is None for v in line[45:])
    assert rsi[44] is not None and all(v is None for v in rsi[45:])


def test_rsi_bounds_and_all_flat_is_zero():
    assert all(v == 0.0 for v in rsi_values([5.0] * 30)[14:])
    vals = [v for v in rsi_values(sine_closes()) if v is not None]
    assert all(0 <= v <= 100 for v in vals)


def test_atr_null_previous_close_keeps_range_and_null_high_stops():
    high = [11.0] * 30
    low = [10.0] * 30
    close = [10.5] * 30
    close[5] = None
    assert atr_values(high, low, close)[14] == pytest.approx(1.0)
    high[20] = None
    out = atr_values(high, low, close)
    assert out[19] is not None and all(v is None for v in out[20:])


def test_labels_boundary_and_tail(spark):
    rows = series_rows([10.0, 10.2, 10.0])
    df = spark.createDataFrame(rows, SCHEMA)
    assert to_pandas(add_labels(df, horizon=1, threshold=0.02))["label"].tolist() == [1, 0]
    assert to_pandas(add_labels(df, horizon=1, threshold=0.03))["label"].tolist() == [0, 0]
    twenty = spark.createDataFrame(series_rows([10 + 2 * i / 19 for i in range(20)]), SCHEMA)
    assert add_labels(twenty, horizon=5).count() == 15
    assert add_labels(twenty, horizon=3).count() == 17
    assert add_labels(twenty, horizon=0).count() == 0
    assert add_labels(spark.createDataFrame(series_rows([1.0] * 5), SCHEMA), horizon=5).count() == 0


def test_null_future_return_labels_zero_and_keeps_interior_rows(spark):
    rows = series_rows([10.0, 11.0, None, 12.0, 13.0])
    out = to_pandas(add_labels(spark.createDataFrame(rows, SCHEMA), horizon=2))
    assert len(out) == 3
    assert out["label"].tolist() == [0, 1, 0]
    assert math.isnan(out["future_return"][0])


def test_results_do_not_depend_on_other_symbols_or_order(spark):
    a = series_rows(sine_closes(), code="000001")
    b = series_rows([20 - 0.05 * i for i in range(70)], code="000002")
    both = spark.createDataFrame(list(reversed(a + b)), SCHEMA).repartition(3)
    alone = spark.createDataFrame(a, SCHEMA)
    fa = to_pandas(technical_factors(price_factors(alone)))
    fb = to_pandas(technical_factors(price_factors(both)))
    fb = fb[fb["code"] == "000001"].reset_index(drop=True)
    for col in ("macd", "rsi", "atr_14", "return_5d"):
        assert all(close_enough(x, y) for x, y in zip(fa[col], fb[col]))


def test_existing_column_is_not_overwritten(spark):
    df = spark.createDataFrame(series_rows([1.0, 2.0]), SCHEMA).withColumn("return_1d", F.lit(1.0))
    with pytest.raises(ValueError, match="return_1d"):
        price_factors(df)
