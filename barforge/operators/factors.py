"""Factor families: price, volume and volatility features as native windows.

Each family appends its columns to a bar DataFrame holding many symbols,
refuses to overwrite existing columns and fails naming missing inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.windows import full_mean, full_stddev, ratio_change, series
from barforge.schema import PRICE_FEATURES, VOLUME_FEATURES, refuse_overwrite, require_columns

TRADING_DAYS_PER_YEAR = 252


def price_factors(df: DataFrame, key: str = "code") -> DataFrame:
    """Returns over 1, 5 and 10 rows and momentum over 5 and 10 rows."""
    require_columns(df, [key, "date", "close"], "price factors")
    refuse_overwrite(df, PRICE_FEATURES, "price factors")
    w = series(key)
    return df.withColumns({
        "return_1d": ratio_change("close", 1, key),
        "return_5d": ratio_change("close", 5, key),
        "return_10d": ratio_change("close", 10, key),
        "momentum_5d": F.col("close") - F.lag("close", 5).over(w),
        "momentum_10d": F.col("close") - F.lag("close", 10).over(w),
    })


def volume_factors(df: DataFrame, key: str = "code") -> DataFrame:
    """Volume change, volume averages, volume ratio and turnover features."""
    require_columns(df, [key, "date", "volume", "turnover"], "volume factors")
    refuse_overwrite(df, VOLUME_FEATURES, "volume factors")
    ma5 = full_mean("volume", 5, key)
    return df.withColumns({
        "volume_change_1d": ratio_change("volume", 1, key),
        "volume_change_5d": ratio_change("volume", 5, key),
        "volume_ma_5": ma5,
        "volume_ma_10": full_mean("volume", 10, key),
        "volume_ratio_5": F.try_divide(F.col("volume"), ma5),
        "turnover_ma_5": full_mean("turnover", 5, key),
        "turnover_change_1d": ratio_change("turnover", 1, key),
    })


def volatility_windows(df: DataFrame, key: str = "code") -> DataFrame:
    """Rolling 5- and 10-row volatility and annualised 20-row volatility.

    The daily return is computed once and reused by all three windows; no
    missing close is filled.
    """
    cols = ["rolling_std_5", "rolling_std_10", "historical_volatility_20"]
    require_columns(df, [key, "date", "close"], "volatility factors")
    refuse_overwrite(df, cols, "volatility factors")
    r = "_daily_return"
    out = df.withColumn(r, ratio_change("close", 1, key))
    out = out.withColumns({
        "rolling_std_5": full_stddev(r, 5, key),
        "rolling_std_10": full_stddev(r, 10, key),
        "historical_volatility_20": full_stddev(r, 20, key) * math.sqrt(TRADING_DAYS_PER_YEAR),
    })
    return out.drop(r)
