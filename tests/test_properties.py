"""Property checks: the cleaner against a plain pandas restatement on random bars."""

import datetime as dt
import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barforge.operators import bars as ops
from barforge.schema import BAR_COLUMNS, BAR_VALUES, DUPLICATE_ORDER

SCHEMA = ", ".join(f"{c} {'string' if c in ('code', 'date') else 'double'}" for c in BAR_COLUMNS)

value = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 1.0, 2.0, 3.0]))
row = st.tuples(
    st.sampled_from(["000001", "000002", "600000"]),
    st.sampled_from(["2024-01-02", "2024-1-3", "2024-01-04", "bad-date", "2024-02-30"]),
    *[value for _ in BAR_VALUES])


def parse(text):
    parts = text.split("-")
    if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[0]) != 4:
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def key_of(r):
    # Ascending with nulls first, field by field.
    return tuple((0, 0.0) if r[c] is None else (1, r[c]) for c in DUPLICATE_ORDER)


def brute_force(rows):
    """Dedup and reject exactly as specified, one Python dict at a time."""
    groups = {}
    for r in rows:
        rec = dict(zip(BAR_COLUMNS, r))
        for c in BAR_VALUES:
            if rec[c] is not None and math.isnan(rec[c]):
                rec[c] = None
        rec["date"] = parse(rec["date"])
        if rec["date"] is None:
            continue
        groups.setdefault((rec["code"], rec["date"]), []).append(rec)
    kept = [min(g, key=key_of) for g in groups.values()]

    def broken(r):
        o, h, lo, c, v, t = r["open"], r["high"], r["low"], r["close"], r["volume"], r["turnover"]
        checks = [
            None not in (h, o, c) and h < max(o, c),
            None not in (lo, o, c) and lo > min(o, c),
            None not in (h, lo) and h < lo,
            c is not None and c <= 0,
            v is not None and v < 0,
            t is not None and t < 0,
        ]
        return any(checks)

    bad = {r["code"] for r in kept if broken(r)}
    return sorted(((r["code"], r["date"], *[r[c] for c in BAR_VALUES]) for r in kept
                   if r["code"] not in bad), key=repr)


def normalised(rows):
    return [tuple(None if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_clean_bars_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA) if rows else spark.createDataFrame([], SCHEMA)
    got = sorted((tuple(r) for r in ops.clean_bars(df.repartition(3)).collect()), key=repr)
    want = brute_force(rows)
    assert normalised(got) == normalised(want)


def test_brute_force_agrees_on_a_known_case():
    rows = [("1", "2024-01-02", None, 5.0, 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("1", "2024-01-02", 1.0, 5.0, 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    assert brute_force(rows)[0][2] is None
    assert pd.isna(brute_force(rows)[0][2])


def reference_macd(close):
    """MACD restated from its definition: seeds, EMAs, signal, null handling."""
    n = len(close)
    out = [(None, None, None)] * n
    idx = [i for i, v in enumerate(close) if v is not None]
    if not idx:
        return out
    start = idx[0]
    end = start
    while end < n and close[end] is not None:
        end += 1
    x = close[start:end]
    if len(x) < 34:
        return out
    slow = sum(x[0:26]) / 26
    fast = sum(x[14:26]) / 12
    line = {25: fast - slow}
    for j in range(26, len(x)):
        slow += (2 / 27) * (x[j] - slow)
        fast += (2 / 13) * (x[j] - fast)
        line[j] = fast - slow
    sig = sum(line[j] for j in range(25, 34)) / 9
    result = list(out)
    for j in range(33, len(x)):
        if j > 33:
            sig += (2 / 10) * (line[j] - sig)
        result[start + j] = (line[j], sig, line[j] - sig)
    return result


closes = st.lists(st.one_of(st.none(), st.floats(min_value=1, max_value=100)),
                  min_size=0, max_size=90)


@settings(max_examples=60, deadline=None)
@given(closes, st.integers(min_value=0, max_value=5))
def test_macd_matches_its_definition(values, leading_nulls):
    from barforge.operators.technical import macd_values

    series = [None] * leading_nulls + values
    line, sig, hist = macd_values(series)
    want = reference_macd(series)
    for got, exp in zip(zip(line, sig, hist), want):
        for g, e in zip(got, exp):
            assert (g is None) == (e is None)
            if g is not None:
                assert math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=60, deadline=None)
@given(closes)
def test_rsi_stays_in_range_and_stops_at_interior_nulls(values):
    from barforge.operators.technical import rsi_values

    out = rsi_values(values)
    seen = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(out):
        if v is not None:
            assert 0.0 <= v <= 100.0
            first = seen[0]
            # Every close from the first usable one up to here is present.
            assert all(values[k] is not None for k in range(first, i + 1))
            assert i - first >= 14


def reference_atr(high, low, close, period=14):
    """ATR restated from its definition, with the null rules spelled out."""
    n = len(high)
    out = [None] * n
    ok = [h is not None and lo is not None for h, lo in zip(high, low)]
    if True not in ok:
        return out
    start = ok.index(True)
    end = start
    while end < n and ok[end]:
        end += 1
    if end - start <= period:
        return out
    tr = {}
    for j in range(start + 1, end):
        prev = close[j - 1]
        rng = high[j] - low[j]
        tr[j] = rng if prev is None else max(rng, abs(high[j] - prev), abs(low[j] - prev))
    s = sum(tr[start + k] for k in range(1, period + 1)) / period
    out[start + period] = s
    for j in range(start + period + 1, end):
        s = (s * (period - 1) + tr[j]) / period
        out[j] = s
    return out


bar = st.tuples(st.one_of(st.none(), st.floats(min_value=10, max_value=20)),
                st.one_of(st.none(), st.floats(min_value=1, max_value=9)),
                st.one_of(st.none(), st.floats(min_value=1, max_value=20)))


@settings(max_examples=60, deadline=None)
@given(st.lists(bar, min_size=0, max_size=60))
def test_atr_matches_its_definition(bars):
    from barforge.operators.technical import atr_values

    high = [b[0] for b in bars]
    low = [b[1] for b in bars]
    close = [b[2] for b in bars]
    got = atr_values(high, low, close)
    want = reference_atr(high, low, close)
    for g, e in zip(got, want):
        assert (g is None) == (e is None)
        if g is not None:
            assert math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9)
