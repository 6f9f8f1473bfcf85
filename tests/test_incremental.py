"""Features continued from stored state against full recomputations."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barforge.operators.bars import keep_valid
from barforge.operators.dataset import add_factors
from barforge.operators.technical import (atr_values, continue_atr, continue_macd, continue_rsi,
                                          macd_values, rsi_values)
from barforge.plans.incremental import incremental_state_features, read_features, run_features, update_features
from barforge.plans.refresh import AS_OF, PREVIOUS, refreshed_bars_for, windows_for
from barforge.schema import FEATURE_COLUMNS

BARS = ["high", "low", "close", "volume", "turnover"]


def test_recurrences_continue_to_the_last_bit():
    rng = random.Random(4)
    for n in (0, 1, 15, 34, 35, 90):
        for missing in (None, 0, 3, 50):
            close = [10 + rng.random() for _ in range(n)]
            high, low = [c + rng.random() for c in close], [c - rng.random() for c in close]
            if missing is not None and missing < n:
                close[missing] = low[missing] = None
            for cut in range(0, n + 1, 7):
                *_, state = continue_macd(close[:cut])
                at = cut if state is not None else 0
                assert [v[cut - at:] for v in continue_macd(close[at:], state)[:3]] == \
                    [v[cut:] for v in macd_values(close)]
                state = continue_rsi(close[:cut])[1]
                at = cut if state is not None else 0
                assert continue_rsi(close[at:], state)[0][cut - at:] == rsi_values(close)[cut:]
                state = continue_atr(high[:cut], low[:cut], close[:cut])[1]
                at = cut if state is not None else 0
                before = close[at - 1] if at else None
                assert continue_atr(high[at:], low[at:], close[at:], state, before)[0][cut - at:] == \
                    atr_values(high, low, close)[cut:]


def rows_by_key(df):
    return {(r["code"], r["date"]): tuple(r[c] for c in FEATURE_COLUMNS) for r in df.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_continued_and_recomputed_features(spark, data_root, size):
    path, last = f"{data_root}/{size}", dt.date.fromisoformat(PREVIOUS)
    before, after = ({(r["code"], r["date"]): tuple(r[c] for c in BARS) for r in keep_valid(
        refreshed_bars_for(spark, path, day)).collect()} for day in (PREVIOUS, AS_OF))
    starts = {r["code"]: r["start_date"] for r in refreshed_bars_for(spark, path).where("saved")
              .select("code", "start_date").distinct().collect()}
    history, modes = [], {}
    for code, start in starts.items():
        old, new = ({k: v for k, v in bars.items() if k[0] == code and start <= k[1] <= last} for bars in (before, after))
        modes[code] = "continued" if old and old == new else "recomputed"
        history += [(*k, *v) for k, v in after.items() if k[0] == code and (k[1] > last or modes[code] == "recomputed")]
        history += [(*k, *v) for k, v in before.items() if k[0] == code and modes[code] == "continued"]
    assert modes
    bars = spark.createDataFrame(history, "code string, date date, " + ", ".join(f"{c} double" for c in BARS))
    want = {k: v for k, v in rows_by_key(add_factors(bars)).items() if modes[k[0]] == "recomputed" or k[1] > last}
    got = incremental_state_features(spark, path).cache()
    assert rows_by_key(got) == want and got.count() == len(want)
    assert all(modes[r["code"]] == r["mode"] for r in got.select("code", "mode").distinct().collect())


def made_bars(spark, days, prices):
    """Made-up bars: ``prices`` maps codes to a function from day number to close."""
    start = dt.date(2024, 1, 1)
    rows = [(code, start + dt.timedelta(i), p + 1, p - 1, p, 100.0 + i % 7, 1.5 + i % 3, p <= 0, start)
            for code, price in prices.items() for i in days if (p := price(i)) is not None]
    return spark.createDataFrame(rows, "code string, date date, high double, low double, close double, "
                                       "volume double, turnover double, rejected boolean, start_date date")


def test_store_over_runs_reruns_and_a_stop(spark, tmp_path, monkeypatch):
    home = str(tmp_path / "features")
    wave = {c: lambda i, c=c: 20 + math.sin(i / (2 + int(c))) for c in ("1", "2", "3", "4", "5")}
    first = made_bars(spark, range(60), wave)
    update_features(spark, home, "2024-02-29", first)
    # 2 is re-based, 3 becomes invalid, 4 isn't refreshed, 5 brings nothing new, 6 is new.
    changed = {"1": wave["1"], "2": lambda i: wave["2"](i) / 2, "3": lambda i: -1.0, "6": wave["1"],
               "5": lambda i: wave["5"](i) if i < 60 else None}
    second, old = made_bars(spark, range(70), changed), first.where("not rejected")
    starts = second.select("code", "start_date").distinct()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    stored = rows_by_key(read_features(spark, home))
    with monkeypatch.context() as patched:
        patched.setattr("barforge.plans.incremental.dt", type("Clock", (), {"datetime": type("D", (), {"now": stop})}))
        with pytest.raises(RuntimeError, match="stopped"):
            update_features(spark, home, "2024-03-10", second, old, starts)
    assert rows_by_key(read_features(spark, home)) == stored
    for _ in range(2):  # a rerun changes nothing
        update_features(spark, home, "2024-03-10", second, old, starts)
        full = second.where("not rejected").unionByName(first.where("code = '4'")).select("code", "date", *BARS)
        got = read_features(spark, home)
        assert rows_by_key(got) == rows_by_key(add_factors(full)) and got.count() == full.count()
    added = run_features(spark, home, "2024-03-10").groupBy("code", "mode").agg(F.count("*").alias("n")).collect()
    assert sorted(map(tuple, added)) == [("1", "continued", 10), ("2", "recomputed", 70), ("6", "recomputed", 70)]
    third = made_bars(spark, range(75), {"1": wave["1"], "4": wave["4"]})
    update_features(spark, home, "2024-03-15", third, second.where("not rejected").unionByName(first.where("code = '4'")),
                    third.select("code", "start_date").distinct())
    got = {k: v for k, v in rows_by_key(read_features(spark, home)).items() if k[0] in "14"}
    assert got == rows_by_key(add_factors(third.select("code", "date", *BARS)))
    with pytest.raises(ValueError, match="already stored"):
        update_features(spark, home, "2024-03-10", second, old, starts)
