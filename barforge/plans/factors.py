"""Factor families over cleaned bars, one job per family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import bars as ops
from barforge.operators.factors import price_factors as _price
from barforge.operators.factors import volatility_windows, volume_factors as _volume
from barforge.operators.labels import add_labels
from barforge.operators.technical import technical_factors as _technical
from barforge.schema import PRICE_FEATURES, VOLUME_FEATURES
from barforge.sources.tables import read_stored_bars


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_bars(read_stored_bars(spark, data_dir))


def price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and momentum appended to every cleaned bar."""
    out = _price(_clean(spark, data_dir).select("code", "date", "close"))
    return out.select("code", "date", *PRICE_FEATURES)


def volume_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume change, averages, ratio and turnover features per cleaned bar."""
    out = _volume(_clean(spark, data_dir).select("code", "date", "volume", "turnover"))
    return out.select("code", "date", *VOLUME_FEATURES)


def volatility_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling volatility, annualised volatility and ATR(14) per cleaned bar."""
    out = volatility_windows(_clean(spark, data_dir).select("code", "date", "high", "low", "close"))
    out = _technical(out, macd=False, rsi=False, atr=True)
    return out.select("code", "date", "rolling_std_5", "rolling_std_10",
                      "historical_volatility_20", "atr_14")


def technical_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD(12, 26, 9) and RSI(14) per cleaned bar."""
    out = _technical(_clean(spark, data_dir).select("code", "date", "close"), atr=False)
    return out.select("code", "date", "macd", "macd_signal", "macd_hist", "rsi")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram per cleaned bar."""
    out = _technical(_clean(spark, data_dir).select("code", "date", "close"),
                     rsi=False, atr=False)
    return out.select("code", "date", "macd", "macd_signal", "macd_hist")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI(14) with Wilder smoothing per cleaned bar."""
    out = _technical(_clean(spark, data_dir).select("code", "date", "close"),
                     macd=False, atr=False)
    return out.select("code", "date", "rsi")


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATR(14) with Wilder smoothing per cleaned bar."""
    out = _technical(_clean(spark, data_dir).select("code", "date", "high", "low", "close"),
                     macd=False, rsi=False)
    return out.select("code", "date", "atr_14")


def labels(spark: SparkSession, data_dir: str, horizon: int = 5,
           threshold: float = 0.02) -> DataFrame:
    """Forward return and up label per cleaned bar, tail rows dropped."""
    out = add_labels(_clean(spark, data_dir).select("code", "date", "close"),
                     horizon=horizon, threshold=threshold)
    return out.select("code", "date", "future_return", "label")
