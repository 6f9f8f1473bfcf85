import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators.dataset import complete_rows
from barforge.operators.scaling import fit_robust, fit_robust_approx, robust_scale
from barforge.plans.dataset import dataset_from_bars, unscaled_from_bars, yield_report
from barforge.schema import BAR_COLUMNS, DATASET_COLUMNS, FEATURE_COLUMNS


def feature_frame(spark, rows, features):
    schema = "code string, date date, " + ", ".join(f"{c} double" for c in features) + \
        ", future_return double, label long"
    return spark.createDataFrame(rows, schema)


def test_scaler_on_six_rows_gives_known_values(spark):
    features = ["macd", "rsi", "return_1d"]
    rows = [("600000", dt.date(2024, 1, i + 1), 1.0 + i, 10.0 + i, 20.0 + i, 0.01, 0)
            for i in range(6)]
    out = robust_scale(feature_frame(spark, rows, features), features).orderBy("date").toPandas()
    expected = [-1, -0.6, -0.2, 0.2, 0.6, 1]
    for c in features:
        assert np.allclose(out[c], expected)
    assert (out["future_return"] == 0.01).all()


def test_null_feature_row_dropped_null_target_kept(spark):
    features = ["macd", "rsi"]
    rows = [("1", dt.date(2024, 1, i + 1), None if i == 0 else float(i), float(i),
             None if i == 1 else 0.1, 0) for i in range(5)]
    df = complete_rows(feature_frame(spark, rows, features), features)
    got = sorted(r["date"].day for r in df.collect())
    assert got == [2, 3, 4, 5]


def test_fit_matches_numpy_and_zero_spread_counts_as_one(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=37)
    rows = [("1", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v), 3.0, 0.0, 0)
            for i, v in enumerate(values)]
    params = {r["feature"]: r for r in
              fit_robust(feature_frame(spark, rows, ["macd", "rsi"]), ["macd", "rsi"]).collect()}
    q25, q50, q75 = np.percentile(values, [25, 50, 75])
    assert params["macd"]["center"] == pytest.approx(q50)
    assert params["macd"]["scale"] == pytest.approx(q75 - q25)
    assert params["rsi"]["scale"] == 1.0 and params["macd"]["n"] == 37


def test_approximate_quartiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=500)
    rows = [("1", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(v), 0.0, 0) for i, v in
            enumerate(values)]
    got = fit_robust_approx(feature_frame(spark, rows, ["macd"]), ["macd"]).collect()[0]
    ordered = np.sort(values)
    n = len(values)
    for p, q in ((0.25, got["q25"]), (0.5, got["q50"]), (0.75, got["q75"])):
        assert q in set(values)
        rank = int(np.searchsorted(ordered, q)) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1
    assert got["q25"] <= got["q50"] <= got["q75"] and got["n"] == n


def test_train_range_fit_uses_only_training_rows(spark):
    rows = [("1", dt.date(2024, 12, 28) + dt.timedelta(days=i), float(i), 0.0, 0) for i in range(8)]
    df = feature_frame(spark, rows, ["macd"])
    out = robust_scale(df, ["macd"], fit_on=F.col("date") <= F.lit(dt.date(2024, 12, 31)))
    got = [r["macd"] for r in out.orderBy("date").collect()]
    # Training values 0..3: median 1.5, IQR 1.5.
    assert got == pytest.approx([(i - 1.5) / 1.5 for i in range(8)])
    none = robust_scale(df, ["macd"], fit_on=F.col("date") <= F.lit(dt.date(2020, 1, 1)))
    assert none.count() == 0


def gap_free_bars(spark, n, code="600000"):
    rows = []
    for i in range(n):
        c = 10 + 10 * i / (n - 1) + math.sin(i / 3)
        rows.append((code, (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat(), c - 0.1,
                     c + 0.5, c - 0.5, c, 1000.0 + i, c * (1000 + i), 1.0, 0.01, 0.1, 0.5))
    schema = ", ".join(f"{c} {'string' if c in ('code', 'date') else 'double'}" for c in BAR_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_gap_free_series_yields_n_minus_38_rows_in_layout(spark):
    raw = gap_free_bars(spark, 80)
    out = dataset_from_bars(raw).select(*DATASET_COLUMNS)
    assert out.columns == DATASET_COLUMNS
    assert out.count() == 80 - 38
    unscaled = unscaled_from_bars(raw)
    assert unscaled.count() == 75
    assert dict(out.dtypes)["label"] == "bigint"


def test_short_and_rejected_symbols_yield_nothing(spark):
    short = gap_free_bars(spark, 30, "000001")
    bad = gap_free_bars(spark, 60, "000002").withColumn(
        "high", F.when(F.col("date") == "2024-01-05", F.lit(0.0)).otherwise(F.col("high")))
    raw = gap_free_bars(spark, 60, "000003").unionByName(short).unionByName(bad)
    report = {r["code"]: r for r in yield_report(raw, dataset_from_bars(raw)).collect()}
    assert report["000001"]["status"] == "too_short" and report["000001"]["rows"] == 0
    assert report["000002"]["status"] == "rejected" and report["000002"]["rows"] == 0
    assert report["000003"]["status"] == "ok" and report["000003"]["rows"] == 22


def test_dataset_does_not_depend_on_input_order(spark):
    raw = gap_free_bars(spark, 70, "000001").unionByName(gap_free_bars(spark, 65, "000002"))
    a = dataset_from_bars(raw).orderBy("code", "date").collect()
    b = dataset_from_bars(raw.orderBy(F.rand(5)).repartition(5)).orderBy("code", "date").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for c in FEATURE_COLUMNS:
            assert x[c] == pytest.approx(y[c], rel=1e-9, abs=1e-12)


def test_finishing_pass_scaling_equals_window_scaler(spark):
    from barforge.operators import bars as bar_ops
    from barforge.operators.dataset import scaled_dataset, unscaled_dataset

    raw = gap_free_bars(spark, 90, "000001").unionByName(gap_free_bars(spark, 75, "000002"))
    clean = bar_ops.clean_bars(raw)
    one_pass = scaled_dataset(clean).orderBy("code", "date").collect()
    windowed = robust_scale(complete_rows(unscaled_dataset(clean))).select(*DATASET_COLUMNS) \
        .orderBy("code", "date").collect()
    assert len(one_pass) == len(windowed) == (90 - 38) + (75 - 38)
    for x, y in zip(one_pass, windowed):
        assert (x["code"], x["date"], x["label"]) == (y["code"], y["date"], y["label"])
        for c in FEATURE_COLUMNS:
            assert x[c] == pytest.approx(y[c], rel=1e-9, abs=1e-12)


def test_user_family_is_carried_into_the_dataset(spark):
    from barforge.plans.dataset import INTRADAY_RANGE_COLUMNS, intraday_range_factors

    raw = gap_free_bars(spark, 80)
    plain = dataset_from_bars(raw).orderBy("date").collect()
    extended = dataset_from_bars(raw, extra_families=[intraday_range_factors],
                                 extra_columns=INTRADAY_RANGE_COLUMNS,
                                 extra_inputs=["amount"]).orderBy("date")
    assert extended.columns == DATASET_COLUMNS[:-2] + INTRADAY_RANGE_COLUMNS + DATASET_COLUMNS[-2:]
    rows = extended.collect()
    assert len(rows) == len(plain)
    for a, b in zip(rows, plain):
        assert a["macd"] == pytest.approx(b["macd"], rel=1e-9, abs=1e-12)
    # Every output row is a fitting row, so the scaled median is zero.
    assert abs(float(np.median([r["range_pct"] for r in rows]))) < 1e-9


def test_pass_fitted_parameters_equal_native_fit(spark):
    from barforge.operators import bars as bar_ops
    from barforge.operators.dataset import scaler_parameters, unscaled_dataset

    raw = gap_free_bars(spark, 90, "000001").unionByName(gap_free_bars(spark, 30, "000002"))
    clean = bar_ops.clean_bars(raw)
    a = {(r["code"], r["feature"]): r for r in scaler_parameters(clean).collect()}
    b = {(r["code"], r["feature"]): r for r in
         fit_robust(complete_rows(unscaled_dataset(clean))).collect()}
    assert set(a) == set(b) and len(a) == 20
    for k in a:
        assert a[k]["n"] == b[k]["n"]
        assert a[k]["center"] == pytest.approx(b[k]["center"], rel=1e-9, abs=1e-12)
        assert a[k]["scale"] == pytest.approx(b[k]["scale"], rel=1e-9, abs=1e-12)


def test_stored_parameters_apply_by_feature_name(spark):
    from barforge.operators.scaling import apply_robust

    features = ["macd", "rsi"]
    rows = [("1", dt.date(2024, 1, i + 1), float(i), 2.0 * i, 0.0, 0) for i in range(9)] + \
        [("2", dt.date(2024, 1, i + 1), float(i * i), 1.0, 0.0, 0) for i in range(5)]
    df = feature_frame(spark, rows, features)
    params = fit_robust(df, features)
    # Parameters listed in another order still match by name.
    shuffled = params.orderBy(F.col("feature").desc())
    applied = apply_robust(df, shuffled, features).orderBy("code", "date").collect()
    direct = robust_scale(df, features).orderBy("code", "date").collect()
    for a, b in zip(applied, direct):
        for c in features:
            assert a[c] == pytest.approx(b[c])
    only_one = params.where(F.col("code") == "1")
    assert apply_robust(df, only_one, features).select("code").distinct().count() == 1


def test_approximate_quartiles_on_landed_bars_stay_within_rank_error(spark, data_root):
    from barforge.plans.dataset import complete_feature_rows, robust_scaler_fit_approx

    path = f"{data_root}/odd"
    rows = complete_feature_rows(spark, path).toPandas()
    approx = robust_scaler_fit_approx(spark, path).collect()
    assert len(approx) == rows["code"].nunique() * len(FEATURE_COLUMNS)
    for r in approx:
        values = np.sort(rows.loc[rows["code"] == r["code"], r["feature"]].to_numpy(dtype="float64"))
        n = len(values)
        assert r["n"] == n
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            # Any rank the value occupies may serve, since ties share a value.
            lo = int(np.searchsorted(values, q, side="left")) + 1
            hi = int(np.searchsorted(values, q, side="right"))
            assert hi >= lo, "the quartile must be an observed value"
            target = p * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n + 1
