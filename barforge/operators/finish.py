"""The per-symbol finishing pass of the research dataset.

After the native windows (features and labels), one grouped pandas pass per
symbol computes the recurrences (MACD, RSI, ATR), drops rows with a missing
feature and scales each feature by the symbol's own median and
interquartile range. Doing all three in the pass that the recurrences need
anyway means the wide featured rows are shuffled once, by the windows,
instead of again for the scaling.

Percentiles interpolate linearly between order statistics (position
``p * (n - 1)``), as the window-based scaler in ``scaling`` does; a zero
spread counts as 1.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barforge.operators.technical import (ATR_COLUMNS, MACD_COLUMNS, RSI_COLUMNS, _as_list,
                                          atr_values, macd_values, rsi_values)
from barforge.schema import require_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TECHNICAL_COLUMNS = MACD_COLUMNS + RSI_COLUMNS + ATR_COLUMNS


def add_technical(pdf: pd.DataFrame) -> pd.DataFrame:
    """Append MACD, RSI and ATR to one symbol's rows in date order."""
    close = _as_list(pdf["close"])
    line, sig, hist = macd_values(close)
    pdf["macd"] = pd.Series(line, dtype="float64")
    pdf["macd_signal"] = pd.Series(sig, dtype="float64")
    pdf["macd_hist"] = pd.Series(hist, dtype="float64")
    pdf["rsi"] = pd.Series(rsi_values(close), dtype="float64")
    pdf["atr_14"] = pd.Series(atr_values(_as_list(pdf["high"]), _as_list(pdf["low"]), close),
                              dtype="float64")
    return pdf


def robust_scale_frame(pdf: pd.DataFrame, features: Sequence[str],
                       fit_mask: np.ndarray | None = None) -> pd.DataFrame:
    """Scale one symbol's complete rows; no fitting rows leaves no rows."""
    fit = pdf if fit_mask is None else pdf[fit_mask]
    if len(fit) == 0:
        return pdf.iloc[0:0]
    values = fit[list(features)].to_numpy(dtype="float64")
    q25, q50, q75 = np.percentile(values, [25, 50, 75], axis=0)
    spread = q75 - q25
    spread[spread == 0] = 1.0
    out = pdf.copy()
    out[list(features)] = (pdf[list(features)].to_numpy(dtype="float64") - q50) / spread
    return out


def finish_dataset(df: DataFrame, features: Sequence[str], output: Sequence[str],
                   scale: bool = True, fit_column: str | None = None,
                   key: str = "code") -> DataFrame:
    """Recurrences, complete-row filter and per-symbol scaling in one grouped pass.

    ``df`` holds one symbol's unique dates per group with ``high``, ``low``
    and ``close`` plus the already computed window features and targets.
    ``fit_column`` names a boolean column restricting the rows the scaler
    is fitted on. Returns ``output`` columns.
    """
    require_columns(df, [key, "date", "high", "low", "close"], "dataset finishing pass")
    fields = {f.name: f for f in df.schema.fields}
    out_fields = [fields[c] if c in fields else T.StructField(c, T.DoubleType(), True)
                  for c in output]
    schema = T.StructType(out_fields)
    feats = list(features)
    cols = list(output)

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        pdf = add_technical(pdf)
        complete = pdf[feats].notna().all(axis=1).to_numpy()
        pdf = pdf[complete].reset_index(drop=True)
        if scale:
            mask = None if fit_column is None else pdf[fit_column].fillna(False).to_numpy(dtype=bool)
            pdf = robust_scale_frame(pdf, feats, mask)
        return pdf[cols]

    return df.groupBy(key).applyInPandas(per_symbol, schema=schema)


def fit_parameters(df: DataFrame, features: Sequence[str], key: str = "code") -> DataFrame:
    """Per-symbol scaler parameters from the same finishing pass, one row per feature.

    Only the parameters leave the pass (``features`` rows per symbol), so the
    complete feature rows are never shuffled to fit them. Columns: key,
    feature, center, scale (a zero spread counts as 1) and n (rows fitted).
    """
    require_columns(df, [key, "date", "high", "low", "close"], "scaler fit pass")
    feats = list(features)
    schema = T.StructType([
        df.schema[key], T.StructField("feature", T.StringType(), False),
        T.StructField("center", T.DoubleType(), True), T.StructField("scale", T.DoubleType(), True),
        T.StructField("n", T.LongType(), False)])

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = add_technical(pdf.sort_values("date", kind="mergesort").reset_index(drop=True))
        complete = pdf[pdf[feats].notna().all(axis=1)]
        if len(complete) == 0:
            return pd.DataFrame({key: pd.Series([], dtype=object),
                                 "feature": pd.Series([], dtype=object),
                                 "center": pd.Series([], dtype="float64"),
                                 "scale": pd.Series([], dtype="float64"),
                                 "n": pd.Series([], dtype="int64")})
        values = complete[feats].to_numpy(dtype="float64")
        q25, q50, q75 = np.percentile(values, [25, 50, 75], axis=0)
        spread = q75 - q25
        spread[spread == 0] = 1.0
        return pd.DataFrame({key: pd.Series([pdf[key].iloc[0]] * len(feats), dtype=object),
                             "feature": pd.Series(feats, dtype=object),
                             "center": pd.Series(q50, dtype="float64"),
                             "scale": pd.Series(spread, dtype="float64"),
                             "n": pd.Series([len(complete)] * len(feats), dtype="int64")})

    return df.groupBy(key).applyInPandas(per_symbol, schema=schema)
