"""Research views of the feature rows: ranks within a day, predictive power, walk-forward folds."""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import peers
from barforge.operators.classifier import score_rows, train_up_model
from barforge.operators.cross_section import day_ranks, rank_correlations, summarise_correlations
from barforge.operators.dataset import complete_rows
from barforge.operators.finish import robust_scale_frame
from barforge.operators.windows import series
from barforge.plans import factors
from barforge.plans.dataset import HORIZON, complete_feature_rows, unscaled_from_bars
from barforge.schema import DATASET_COLUMNS, FEATURE_COLUMNS
from barforge.sources.tables import read_stored_bars

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDS = 5


def cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete dataset rows with each feature as its rank among all symbols of the day."""
    return day_ranks(complete_feature_rows(spark, data_dir), FEATURE_COLUMNS).select(*DATASET_COLUMNS)


def factor_ic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature's order of symbols predicts that of their next returns, over all days."""
    daily = rank_correlations(complete_feature_rows(spark, data_dir), FEATURE_COLUMNS, "future_return")
    return summarise_correlations(daily, FEATURE_COLUMNS)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols whose daily returns move most closely with each symbol's own."""
    return peers.correlated_peers(factors.price_factors(spark, data_dir).select("code", "date", "return_1d"))


def add_label_date(bars: DataFrame) -> DataFrame:
    """The date of the bar that a row's label looks ahead to."""
    return bars.withColumn("label_date", F.lead("date", HORIZON).over(series()))


def fold_spans(rows: DataFrame, folds: int = FOLDS) -> list[tuple[dt.date, dt.date]]:
    """First and last test date of each fold: equal parts of the last ``folds`` / (folds + 1) of all dates.

    The distinct trading dates are brought to the driver: about 250 a year at any number of symbols.
    """
    dates = [r["date"] for r in rows.select("date").distinct().orderBy("date").collect()]
    size = len(dates) // (folds + 1)
    starts = [len(dates) - (folds + 1 - k) * size for k in range(1, folds + 1)]
    return [(dates[at], dates[at + size - 1]) for at in starts] if size else []


def walk_forward(bars: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Train and test rows of each fold, scaled per symbol on that fold's train rows only.

    A row is for training if its label looks no further than the day before the fold's
    first test date. All folds come from one grouped pass over a symbol's rows.
    """
    unscaled = unscaled_from_bars(bars, extra_families=[add_label_date], extra_columns=["label_date"])
    rows = complete_rows(unscaled).checkpoint()
    spans = fold_spans(rows, folds)
    columns = ["fold", "role", *DATASET_COLUMNS]

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame(columns=columns)]
        for fold, (first, last) in enumerate(spans, 1):
            train = pdf["label_date"] < first
            chosen = pdf[train | pdf["date"].between(first, last)]
            scaled = robust_scale_frame(chosen, FEATURE_COLUMNS, train[chosen.index].to_numpy())
            if len(scaled):
                parts.append(scaled.assign(fold=fold, role=train[scaled.index].map({True: "train", False: "test"})))
        return pd.concat(parts[1:] or parts)[columns]

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields} | {"fold": "int", "role": "string"}
    return rows.groupBy("code").applyInPandas(split, ", ".join(f"{c} {kinds[c]}" for c in columns))


def walk_forward_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The research dataset as five walk-forward folds."""
    return walk_forward(read_stored_bars(spark, data_dir))


def label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows of the last fold with the chance of a rise, from a model of that fold's train rows."""
    last = walk_forward(read_stored_bars(spark, data_dir)).where(F.col("fold") == FOLDS).checkpoint()
    train, test = (last.where(F.col("role") == role).drop("fold", "role") for role in ("train", "test"))
    if train.select("label").distinct().count() < 2:  # nothing to tell apart
        share = train.agg(F.avg("label")).first()[0]
        return test.select("date", "code", "future_return", "label", F.lit(share).cast("double").alias("up_probability"),
                           F.lit(share).cast("long").alias("predicted"))
    return score_rows(train_up_model(train), test)


def run_walk_forward(spark: SparkSession, raw_bars: DataFrame, output_dir: str) -> None:
    """Write the folds to a new folder, a subfolder for each fold's train and test rows."""
    (walk_forward(raw_bars).repartition("fold", "role", "code").sortWithinPartitions("fold", "role", "code", "date")
     .write.partitionBy("fold", "role").parquet(output_dir))


def read_fold(spark: SparkSession, output_dir: str, fold: int, role: str) -> DataFrame:
    """The train or test rows of one fold; no other files are read."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/fold={fold}/role={role}").select(*DATASET_COLUMNS)
