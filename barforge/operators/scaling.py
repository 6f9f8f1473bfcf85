"""Per-symbol robust scaling: median centre, interquartile-range scale.

Fitting and applying together use ``percentile(...)`` over a window
partitioned by symbol, so the parameters never need a join back and the
step adds no shuffle after the factor chain. Percentiles are exact and
interpolate linearly between order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.schema import FEATURE_COLUMNS, require_columns

QUARTILES = [0.25, 0.5, 0.75]


def _quartiles(x: Column) -> Column:
    return F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES]))


def _scale_of(q: Column) -> Column:
    spread = q[2] - q[0]
    return F.when(spread == 0, F.lit(1.0)).otherwise(spread)


def fit_robust(df: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS),
               key: str = "code") -> DataFrame:
    """Parameters per (key, feature): ``center``, ``scale`` and rows fitted ``n``.

    Input rows must be complete (no null feature). A zero spread counts as 1.
    """
    require_columns(df, [key, *features], "robust scaler fit")
    if not features:
        raise ValueError("robust scaler fit: no feature columns")
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                              *[_quartiles(F.col(c)).alias(c) for c in features])
    params = agg.select(key, "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in features
    ])).alias("p"))
    return params.select(key, F.col("p.feature").alias("feature"),
                         F.col("p.q")[1].alias("center"), _scale_of(F.col("p.q")).alias("scale"),
                         "n")


def fit_robust_approx(df: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS),
                      key: str = "code", relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per (key, feature) with a bounded rank error.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the rows of a symbol; the rank error is at most
    ``relative_error * n`` and the returned values are observed values.
    """
    require_columns(df, [key, *features], "approximate robust scaler fit")
    accuracy = int(round(1.0 / relative_error))
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(c, QUARTILES, accuracy).alias(c) for c in features])
    params = agg.select(key, "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in features
    ])).alias("p"))
    return params.select(key, F.col("p.feature").alias("feature"),
                         F.col("p.q")[0].alias("q25"), F.col("p.q")[1].alias("q50"),
                         F.col("p.q")[2].alias("q75"), "n")


def robust_scale(df: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS),
                 key: str = "code", fit_on: Column | None = None) -> DataFrame:
    """Scale complete rows by per-key median and interquartile range.

    ``fit_on`` restricts the fitting population (for instance a training date
    range) while every row is scaled; keys without fitting rows are dropped.
    Percentiles skip nulls, so the condition is applied inside the aggregate.
    """
    require_columns(df, [key, *features], "robust scaler")
    w = Window.partitionBy(key)
    fitted = F.lit(True) if fit_on is None else fit_on
    out = df.withColumn("_fit_rows", F.count_if(fitted).over(w))
    out = out.withColumns({
        f"_q_{c}": _quartiles(F.when(fitted, F.col(c))).over(w) for c in features})
    out = out.where(F.col("_fit_rows") > 0)
    out = out.withColumns({
        c: (F.col(c) - F.col(f"_q_{c}")[1]) / _scale_of(F.col(f"_q_{c}")) for c in features})
    return out.drop("_fit_rows", *[f"_q_{c}" for c in features])


def apply_robust(df: DataFrame, params: DataFrame, features: Sequence[str] = tuple(FEATURE_COLUMNS),
                 key: str = "code") -> DataFrame:
    """Scale rows with stored parameters ``(key, feature, center, scale)``.

    Parameters are matched by feature name, not position. Rows of keys
    without parameters are dropped; other columns pass through unchanged.
    The parameter table has one row per symbol and feature, so Spark
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    require_columns(df, [key, *features], "robust scaler apply")
    require_columns(params, [key, "feature", "center", "scale"], "robust scaler apply")
    wide = params.groupBy(key).agg(*[
        F.first(F.when(F.col("feature") == c, F.struct("center", "scale")), ignorenulls=True)
        .alias(f"_p_{c}") for c in features])
    joined = df.join(wide, key)
    out = joined.withColumns({
        c: (F.col(c) - F.col(f"_p_{c}.center")) / F.col(f"_p_{c}.scale") for c in features})
    return out.drop(*[f"_p_{c}" for c in features])
