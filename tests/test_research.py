"""Ranks, rank correlations and folds on small made-up rows against pandas."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from barforge.operators import peers
from barforge.operators.cross_section import day_ranks, rank_correlations, summarise_correlations
from barforge.plans.dataset import complete_feature_rows
from barforge.plans.research import read_fold, run_walk_forward, walk_forward
from barforge.schema import DATASET_COLUMNS
from barforge.sources.tables import read_stored_bars


@pytest.fixture(scope="module")
def days():
    rng = random.Random(8)
    rows = [(dt.date(2024, 1, 1 + d), str(c), rng.choice([-0.0, 0.0, 0.1 + 0.2, 0.3, rng.random()]), rng.random(),
             None if c == 7 else rng.choice([rng.random(), 0.5])) for d in range(9) for c in range(12)]
    rows += [(dt.date(2024, 2, 1), str(c), 1.0, rng.random(), 0.1 * c) for c in range(5)]  # all tied
    rows.append((dt.date(2024, 2, 2), "1", 5.0, 6.0, 7.0))                                # a single code
    return pd.DataFrame(rows, columns=["date", "code", "a", "b", "future"])


def test_day_ranks(spark, days):
    got = day_ranks(spark.createDataFrame(days), ["a", "b"]).toPandas().sort_values(["date", "code"], ignore_index=True)
    want = days.sort_values(["date", "code"], ignore_index=True)
    for c in ("a", "b"):
        ranks = want[c].round(9).groupby(want["date"]).rank(pct=True)
        assert got[c].tolist() == pytest.approx(ranks.tolist(), abs=1e-12)
    sizes = got.groupby("date")["a"].agg(["mean", "size"])
    assert sizes["mean"].tolist() == pytest.approx(((sizes["size"] + 1) / (2 * sizes["size"])).tolist())


def test_rank_correlations(spark, days):
    rows = [[None if pd.isna(v) else v for v in row] for row in days.itertuples(index=False)]
    frame = spark.createDataFrame(rows, "date date, code string, a double, b double, future double")
    flipped = frame.selectExpr("date", "code", "a", "b", "-a as c", "future")
    got = {r["feature"]: r for r in summarise_correlations(
        rank_correlations(flipped, ["a", "b", "c"], "future"), ["a", "b", "c"]).collect()}
    for c, n in (("a", 9), ("b", 10)):
        ics = []
        for _, day in days.dropna().groupby("date"):
            x, y = day[c].round(9).rank(), day["future"].round(9).rank()
            if x.nunique() > 1 and y.nunique() > 1:
                ics.append(x.corr(y))
        ics = pd.Series(ics)
        assert got[c]["days"] == len(ics) == n
        assert [got[c][k] for k in ("mean_ic", "std_ic", "ic_ratio")] == pytest.approx(
            [ics.mean(), ics.std(), ics.mean() / ics.std()])
    assert got["c"]["mean_ic"] == pytest.approx(-got["a"]["mean_ic"])
    assert got["c"]["std_ic"] == pytest.approx(got["a"]["std_ic"])
    nothing = summarise_correlations(rank_correlations(flipped.limit(0), ["a"], "future"), ["a"]).first()
    assert tuple(nothing) == ("a", 0, None, None, None)


def test_a_day_is_sorted_once_for_all_columns(spark, days, capsys):
    frame = spark.createDataFrame(days)
    for ranked in (day_ranks(frame, ["a", "b"]), rank_correlations(frame, ["a", "b"], "future")):
        ranked.explain()
        plan = capsys.readouterr().out
        assert plan.count("Sort [") == 1 and "Window" not in plan


def test_nulls_and_not_a_number_rank_at_the_ends(spark):
    frame = spark.createDataFrame([(dt.date(2024, 1, 1), str(i), v) for i, v in enumerate(
        [2.0, None, float("nan"), None, float("inf"), 2.0])], "date date, code string, a double")
    got = {r["code"]: r["a"] * 6 for r in day_ranks(frame, ["a"]).collect()}
    assert got == pytest.approx({"1": 1.5, "3": 1.5, "0": 3.5, "5": 3.5, "4": 5.0, "2": 6.0})


def test_folds_are_written_apart(spark, data_root, tmp_path):
    bars = read_stored_bars(spark, f"{data_root}/sf0.001")
    run_walk_forward(spark, bars, str(tmp_path / "folds"))
    rows = walk_forward(bars).toPandas()
    for (fold, role), part in rows.groupby(["fold", "role"]):
        got = read_fold(spark, str(tmp_path / "folds"), fold, role).toPandas()
        assert got.columns.tolist() == DATASET_COLUMNS and len(got) == len(part)
        assert set(zip(got["code"], got["date"])) == set(zip(part["code"], part["date"]))
    for fold, part in rows.groupby("fold"):
        train, test = (part[part["role"] == r]["date"] for r in ("train", "test"))
        assert train.max() < test.min()
    few = complete_feature_rows(spark, f"{data_root}/sf0.001").select("date").distinct().orderBy("date").limit(1)
    assert walk_forward(bars.where(bars["date"] < str(few.first()["date"]))).count() == 0


def test_classifier_beats_the_majority_on_separable_rows(spark):
    from barforge.operators.classifier import score_rows, train_up_model

    rng = random.Random(9)
    rows = [(str(i), x, rng.gauss(0, 1e6 if i % 50 == 0 else 1), int(x + rng.gauss(0, 0.2) > 0.5))
            for i in range(600) for x in [rng.gauss(0, 1)]]
    frame = spark.createDataFrame(rows, "code string, a double, b double, label long")
    model = train_up_model(frame.where("code < '5'"), ["a", "b"])
    scored = score_rows(model, frame.where("code >= '5'"), ["a", "b"]).toPandas()
    assert scored.columns.tolist() == ["code", "label", "up_probability", "predicted"]
    majority = max(scored["label"].mean(), 1 - scored["label"].mean())
    assert (scored["label"] == scored["predicted"]).mean() > majority + 0.15
    assert scored["up_probability"].between(0, 1).all()


def test_classifier_scores_the_last_dates(spark, data_root):
    from barforge.plans.research import label_classifier

    scored = label_classifier(spark, f"{data_root}/sf0.001").toPandas()
    rows = walk_forward(read_stored_bars(spark, f"{data_root}/sf0.001")).where("fold = 5 and role = 'test'").toPandas()
    assert set(zip(scored["code"], scored["date"])) == set(zip(rows["code"], rows["date"]))


def test_histories_are_copied_a_fixed_number_of_times():
    assert [peers.block_count(n) for n in (0, 500, 1_500, 4_000, 32_000, 96_000)] == [1, 1, 3, 8, 8, 24]


@pytest.mark.parametrize("block", [500, 4, 1])
def test_peers_equal_those_of_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK_CODES", block)
    rng = np.random.default_rng(4)
    market = rng.normal(0, 0.02, 90)
    codes = {f"{i:06d}": np.round(market * (i % 3) + rng.normal(0, 0.01, 90), 4) for i in range(12)}
    codes["000012"] = codes["000003"]                    # a tie for every other code
    codes["000013"] = np.full(90, 0.1)                   # never varies
    codes["000014"] = np.where(np.arange(90) < 20, market, 0.1)
    for i, x in enumerate(codes.values()):
        x[rng.random(90) < 0.02 * i] = np.nan
    frame = pd.DataFrame(codes)
    want = {}
    for code in frame:
        found = []
        for peer in frame.columns.drop(code):
            both = frame[[code, peer]].dropna()
            if len(both) >= 60 and (both.round(9).nunique() > 1).all():
                found.append((-round(both.corr().iloc[0, 1], 9), peer, len(both)))
        want |= {(code, peer): (rank, days, pytest.approx(-r, abs=1e-8))
                 for rank, (r, peer, days) in enumerate(sorted(found)[:10], 1)}
    rows = [(code, dt.date(2026, 1, 1) + dt.timedelta(i), None if np.isnan(x) else float(x))
            for code in frame for i, x in enumerate(frame[code])]
    got = peers.correlated_peers(spark.createDataFrame(rows, "code string, date date, return_1d double"))
    assert {(r["code"], r["peer"]): (r["rank"], r["days"], r["correlation"]) for r in got.collect()} == want
