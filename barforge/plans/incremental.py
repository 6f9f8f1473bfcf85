"""A feature store that each refresh brings up to date from per-symbol state.

Every run writes a folder of its own with the features it computed and the state of all
codes, and is then listed in ``runs``; before that, readers don't see it. A code's
features are its rows since the run that last computed them in full, so older rows are neither
rewritten nor deleted. A rerun starts from the state before it and replaces its earlier result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.bars import flag_rejected
from barforge.operators.continuation import (AVERAGES, BARS, STATE_SCHEMA, continue_features, mark_modes)
from barforge.plans.refresh import AS_OF, PREVIOUS, refreshed_bars_for, windows_for
from barforge.schema import FEATURE_COLUMNS
from barforge.session import new_run_dir
from barforge.sources.sinks import table_exists


def stored_runs(spark: SparkSession, home: str) -> dict[str, str]:
    """The folder of each run by run date, in order: one entry per refresh ever run."""
    if not table_exists(spark, f"{home}/runs"):
        return {}
    runs = spark.read.parquet(f"{home}/runs").groupBy("run_date").agg(
        F.max_by("folder", F.struct("stored_at", "folder")).alias("folder"))
    return {r["run_date"]: f"{home}/{r['folder']}" for r in runs.orderBy("run_date").collect()}


def update_features(spark: SparkSession, home: str, run_date: str, after: DataFrame,
                    before: DataFrame | None = None, starts: DataFrame | None = None) -> None:
    """Store the features of a refresh's codes and the state the next run continues from.

    ``after`` has the deduplicated bars of the refreshed codes, with ``rejected`` (see
    ``flag_rejected``) and ``start_date``; ``before`` the clean bars as the last run had them and
    ``starts`` (code, start_date) the refresh windows. Without an earlier run all is computed in full.
    """
    runs = stored_runs(spark, home)
    if runs and max(runs) > run_date:
        raise ValueError(f"features are already stored for {max(runs)}, after {run_date}")
    earlier = [day for day in runs if day < run_date]
    if earlier:
        state = spark.read.parquet(f"{runs[earlier[-1]]}/state")
        marked = mark_modes(before, after, starts, earlier[-1]).where(
            (F.col("mode") == "recomputed") | (F.col("date") > F.lit(earlier[-1]).cast("date")))
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
        marked = after.withColumn("mode", F.lit("recomputed"))
    marked = marked.select("code", "date", *BARS, "mode", "rejected").checkpoint()
    features, tails = continue_features(marked.where("not rejected"), state)

    folder = f"{run_date}-{uuid.uuid4().hex}"
    features.write.parquet(f"{home}/{folder}/features")
    averages = spark.read.parquet(f"{home}/{folder}/features").where("last").select("code", *AVERAGES)
    codes = marked.groupBy("code").agg(F.min("mode").alias("mode"))
    since = F.when(F.col("mode") == "recomputed", F.lit(run_date).cast("date")).otherwise(F.col("since"))
    fresh = (codes.join(state.select("code", "since"), "code", "left").withColumn("since", since)
             .join(tails, "code", "left").join(averages, "code", "left").select(*state.columns))
    (fresh.unionByName(state.join(codes, "code", "left_anti"))
     .write.parquet(f"{home}/{folder}/state"))
    (spark.createDataFrame([(run_date, folder, dt.datetime.now())], "run_date string, folder string, stored_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{home}/runs"))


def run_features(spark: SparkSession, home: str, run_date: str) -> DataFrame:
    """The feature rows that one run has stored, with the mode of their code."""
    return spark.read.parquet(f"{stored_runs(spark, home)[run_date]}/features").select(
        "code", "date", "mode", *FEATURE_COLUMNS)


def read_features(spark: SparkSession, home: str) -> DataFrame:
    """The features of every code after the newest run: code, date and the 20 features."""
    runs = stored_runs(spark, home)
    since = spark.read.parquet(f"{list(runs.values())[-1]}/state").select("code", "since")
    # Run folders start with their date, so one scan reads all runs.
    stored = spark.read.parquet(*[f"{folder}/features" for folder in runs.values()])
    run = F.regexp_extract(F.input_file_name(), r"/(\d{4}-\d{2}-\d{2})-[0-9a-f]{32}/features/[^/]*$", 1).cast("date")
    return (stored.withColumn("_run", run).join(since, "code").where(F.col("_run") >= F.col("since"))
            .select("code", "date", *FEATURE_COLUMNS))


def incremental_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that the current refresh adds or replaces, continued from the previous refresh's state.

    Both refreshes are run into a feature store in a fresh folder of the shared checkpoint location.
    """
    home = new_run_dir(spark, "incremental-features")
    before = flag_rejected(refreshed_bars_for(spark, data_dir, PREVIOUS)).where(
        F.col("date") <= F.lit(PREVIOUS).cast("date")).select("code", "date", *BARS, "rejected").checkpoint()
    update_features(spark, home, PREVIOUS, before)
    after = flag_rejected(refreshed_bars_for(spark, data_dir, AS_OF).where("saved"))
    update_features(spark, home, AS_OF, after, before.where("not rejected"), windows_for(spark, data_dir))
    return run_features(spark, home, AS_OF)
