"""Column names, output layouts and the column contracts every step enforces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The twelve columns of a stored daily bar, in stored order.
BAR_COLUMNS = [
    "code", "date", "open", "high", "low", "close", "volume", "amount",
    "amplitude", "pct_change", "change", "turnover",
]
BAR_VALUES = BAR_COLUMNS[2:]

# When one (code, date) is stored more than once, the kept row is the first by
# these values in ascending order, nulls first.
DUPLICATE_ORDER = [
    "close", "volume", "open", "high", "low", "amount", "amplitude",
    "pct_change", "change", "turnover",
]

# The twenty research features, in dataset order.
TECHNICAL_FEATURES = ["macd", "macd_signal", "macd_hist", "rsi"]
PRICE_FEATURES = ["return_1d", "return_5d", "return_10d", "momentum_5d", "momentum_10d"]
VOLUME_FEATURES = [
    "volume_change_1d", "volume_change_5d", "volume_ma_5", "volume_ma_10",
    "volume_ratio_5", "turnover_ma_5", "turnover_change_1d",
]
VOLATILITY_FEATURES = ["rolling_std_5", "rolling_std_10", "historical_volatility_20", "atr_14"]
FEATURE_COLUMNS = TECHNICAL_FEATURES + PRICE_FEATURES + VOLUME_FEATURES + VOLATILITY_FEATURES
TARGET_COLUMNS = ["future_return", "label"]
KEY_COLUMNS = ["date", "code"]
DATASET_COLUMNS = KEY_COLUMNS + FEATURE_COLUMNS + TARGET_COLUMNS

# Security master columns.
MASTER_COLUMNS = ["code", "name", "exchange", "list_date"]
VALID_EXCHANGES = ["SH", "SZ", "BJ", "UNKNOWN"]

# Vendor bar fields as landed, in the order of the bar values they become.
VENDOR_FIELDS = {
    "open": "px_open", "high": "px_high", "low": "px_low", "close": "px_close",
    "volume": "vol", "amount": "amt", "amplitude": "amp_pct",
    "pct_change": "chg_pct", "change": "chg", "turnover": "turn_pct",
}

# Storage namespace defaults: provider, price adjustment and bar frequency.
DEFAULT_PROVIDER = "akshare"
DEFAULT_ADJUST = "qfq"
DEFAULT_FREQUENCY = "1d"


class MissingColumnsError(ValueError):
    """Raised when a step's input lacks columns it needs."""


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> None:
    """Fail naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{step}: missing required columns: {', '.join(missing)}")


def refuse_overwrite(df: DataFrame, columns: Iterable[str], step: str) -> None:
    """Fail when a step would replace a column that already exists."""
    clash = [c for c in columns if c in set(df.columns)]
    if clash:
        raise ValueError(f"{step}: columns already exist: {', '.join(clash)}")
