"""Turn a table of documents into packed training sequences.

Each stage takes what the stage before it kept. Stages are written to the
session's shared checkpoint folder and read again, so a lost executor repeats part
of one stage at most. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.line_runs import delete_repeated_runs
from barforge.llm.mixing import mix_sources, repeat_documents
from barforge.llm.near_duplicates import near_duplicate_classes
from barforge.llm.quality_rules import fit_quality, judge_quality
from barforge.llm.slack_packing import pack_by_minimum_slack
from barforge.llm.tokens import tokenizer_text
from barforge.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judge_quality(docs, fit_quality(docs, labels)).where("kept").select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take later copies of repeated line runs out of the texts."""
    cleaned = delete_repeated_runs(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return near_duplicate_classes(docs).where("is_first").dropDuplicates(["text_id"]).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return repeat_documents(mix_sources(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    return pack_by_minimum_slack(docs, tokenizer_text())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("source mixing", mix_by_weight),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
