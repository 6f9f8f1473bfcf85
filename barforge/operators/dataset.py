"""The research dataset: factor chain, fixed 24-column layout, complete rows."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions import nan_to_null
from barforge.operators.factors import price_factors, volatility_windows, volume_factors
from barforge.operators.finish import add_technical, finish_dataset, fit_parameters
from barforge.operators.labels import add_labels
from barforge.operators.technical import technical_factors
from barforge.schema import DATASET_COLUMNS, FEATURE_COLUMNS, require_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FactorFamily = Callable[[DataFrame], DataFrame]

# Native window families; the grouped recurrence pass runs after them so it
# reuses their code partitioning.
WINDOW_FAMILIES: list[FactorFamily] = [price_factors, volume_factors, volatility_windows]


def add_factors(bars: DataFrame, extra_families: Sequence[FactorFamily] = (),
                ) -> DataFrame:
    """Append the 20 features (plus any extra families) to clean bars.

    ``extra_families`` are user functions ``DataFrame -> DataFrame`` that
    append their own columns; they run after the built-in windows and before
    the grouped recurrence pass.
    """
    out = window_features(bars, extra_families)
    out = technical_factors(out)
    # Keep one representation of "missing" for the null filter and the scaler.
    return out.withColumns({c: nan_to_null(c) for c in FEATURE_COLUMNS})


def window_features(bars: DataFrame, extra_families: Sequence[FactorFamily] = ()) -> DataFrame:
    """The native window families (and extra families), before the recurrence pass."""
    out = bars
    for family in list(WINDOW_FAMILIES) + list(extra_families):
        out = family(out)
    return out


BASE_INPUTS = ["code", "date", "high", "low", "close", "volume", "turnover"]


def _featured_and_labelled(bars: DataFrame, horizon: int, threshold: float,
                           extra_families: Sequence[FactorFamily],
                           extra_inputs: Sequence[str]) -> DataFrame:
    # Labels are windows too: computing them before the grouped pass keeps
    # every window on the one code partitioning.
    base = bars.select(*BASE_INPUTS, *[c for c in extra_inputs if c not in BASE_INPUTS])
    return add_labels(window_features(base, extra_families), horizon=horizon, threshold=threshold)


def unscaled_dataset(bars: DataFrame, horizon: int = 5, threshold: float = 0.02,
                     extra_families: Sequence[FactorFamily] = (),
                     extra_columns: Sequence[str] = (),
                     extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Clean bars to the 24-column layout (plus extra family columns), unscaled.

    ``extra_families`` append ``extra_columns`` and may read ``extra_inputs``
    (bar columns beyond close, high, low, volume and turnover).
    """
    labelled = _featured_and_labelled(bars, horizon, threshold, extra_families, extra_inputs)
    out = technical_factors(labelled)
    out = out.withColumns({c: nan_to_null(c) for c in FEATURE_COLUMNS})
    return build_dataset(out, extra_columns)


def scaled_dataset(bars: DataFrame, horizon: int = 5, threshold: float = 0.02,
                   extra_families: Sequence[FactorFamily] = (),
                   extra_columns: Sequence[str] = (), fit_on: Column | None = None,
                   extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Clean bars to the scaled research dataset (complete rows only).

    ``fit_on`` restricts the rows each symbol's scaler is fitted on (for
    example a training date range); symbols without such rows give none.
    Extra family columns are treated as features: required and scaled.
    """
    labelled = _featured_and_labelled(bars, horizon, threshold, extra_families, extra_inputs)
    fit_column = None
    if fit_on is not None:
        fit_column = "_fit"
        labelled = labelled.withColumn(fit_column, fit_on)
    features = list(FEATURE_COLUMNS) + list(extra_columns)
    output = DATASET_COLUMNS[:-2] + list(extra_columns) + DATASET_COLUMNS[-2:]
    return finish_dataset(labelled, features, output, scale=True, fit_column=fit_column)


def build_dataset(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Project the keys, 20 features and 2 targets in dataset order."""
    require_columns(df, DATASET_COLUMNS, "dataset layout")
    return df.select(*DATASET_COLUMNS[:-2], *extra_columns, *DATASET_COLUMNS[-2:])


def complete_rows(df: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS)) -> DataFrame:
    """Rows whose features are all present (not null, not NaN); targets may be null."""
    require_columns(df, features, "complete feature rows")
    cond = None
    for c in features:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def scaler_parameters(bars: DataFrame, horizon: int = 5, threshold: float = 0.02) -> DataFrame:
    """Per-symbol robust-scaler parameters of the complete dataset rows of clean bars."""
    labelled = _featured_and_labelled(bars, horizon, threshold, (), ())
    return fit_parameters(labelled, FEATURE_COLUMNS)


def _symbol_changes(before: pd.DataFrame, after: pd.DataFrame, columns: Sequence[str], tolerance: float) -> pd.DataFrame:
    """One row per column: how one symbol's values differ on the same dates."""
    both = before[["date", *columns]].merge(after[["date", *columns]], on="date", how="outer", suffixes=("_a", "_b"))
    a, b = (both[[f"{c}_{side}" for c in columns]].to_numpy("float64", na_value=np.nan) for side in "ab")
    in_a, in_b = ~np.isnan(a), ~np.isnan(b)
    change = np.abs(a - b)
    changed = change > tolerance * np.fmax(1.0, np.fmax(np.abs(a), np.abs(b)))
    largest = np.where(changed, change, -1.0).max(axis=0, initial=-1.0)
    return pd.DataFrame({
        "column_name": columns, "compared": (in_a & in_b).sum(axis=0), "changed": changed.sum(axis=0),
        "lost": (in_a & ~in_b).sum(axis=0), "gained": (in_b & ~in_a).sum(axis=0),
        "max_change": [None if v < 0 else v for v in largest]})


def compare_bars(before: DataFrame, after: DataFrame, columns: Sequence[str], horizon: int = 5,
                 threshold: float = 0.02) -> DataFrame:
    """Compare the unscaled datasets of two sets of clean bars (see :func:`compare_datasets`)."""
    sides = [_featured_and_labelled(bars, horizon, threshold, (), ()) for bars in (before, after)]
    return compare_datasets(*sides, columns, finish=add_technical)


def compare_datasets(before: DataFrame, after: DataFrame, columns: Sequence[str], tolerance: float = 1e-6,
                     finish: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Per column, how the values of the same code and date differ between two datasets.

    ``compared`` pairs have both values and are ``changed`` when they differ by more than ``tolerance``
    times the larger of 1 and both sizes; ``lost`` and ``gained`` values are on one side only.
    ``max_change`` is the largest difference among the changed. Both histories of a symbol meet in one
    grouped pass, and only its counts leave it. ``finish`` adds columns there to each side's
    rows in date order, so datasets need no pass and no shuffle of their own before.
    """
    columns = list(columns)

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if finish is not None:
            a, b = (finish(side.sort_values("date", kind="mergesort", ignore_index=True)) for side in (a, b))
        return _symbol_changes(a, b, columns, tolerance)

    schema = "column_name string, compared long, changed long, lost long, gained long, max_change double"
    found = before.groupBy("code").cogroup(after.groupBy("code")).applyInPandas(compare, schema)
    none = before.sparkSession.createDataFrame([(c, 0, 0, 0, 0, None) for c in columns], schema)
    return found.unionByName(none).groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("compared", "changed", "lost", "gained")], F.max("max_change").alias("max_change"))
