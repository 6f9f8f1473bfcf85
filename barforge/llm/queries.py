"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

Every job reads its whole tables, applies one operator with production
settings and returns its rows; digests stand in for long texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.fingerprints import fingerprint, likeness, with_next
from barforge.llm.group_packing import pack_in_groups
from barforge.llm.line_runs import delete_repeated_runs
from barforge.llm.mixing import mix_sources
from barforge.llm.near_duplicates import near_duplicate_classes
from barforge.llm.personal_data import KINDS, add_personal_data, fit_personal_data, joined_spans
from barforge.llm.quality_rules import fit_quality, judge_quality
from barforge.llm.repeated_passages import remove_repeated_passages
from barforge.llm.slack_packing import pack_by_minimum_slack
from barforge.llm.token_matrices import pack_matrices
from barforge.llm.tokens import tokenizer_text
from barforge.llm.url_rules import judge_urls, mine_rules, url_path

# Listed URL rules: host, start of the path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    packed = pack_by_minimum_slack(read(spark, data_dir, "documents"), tokenizer_text())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def group_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens without padding."""
    packed = pack_in_groups(read(spark, data_dir, "documents"), tokenizer_text(name="word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids, ready to be written."""
    return pack_matrices(read(spark, data_dir, "documents"), tokenizer_text())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by listed rules, else by rules mined from labels.

    A page's path ends in the number of the document made from it, whose label
    (toxic or of low quality) is the URL's.
    """
    pages = read(spark, data_dir, "pages")
    labels = read(spark, data_dir, "labels").select("doc_id", F.greatest("toxic", 1 - F.col("quality")).alias("bad"))
    number = F.regexp_extract(url_path(), r"([0-9]{1,18})[^/0-9]*/?$", 1)
    labelled = (pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
                .join(labels, "doc_id").select("url", "bad"))
    return judge_urls(pages, URL_RULES, mine_rules(labelled)).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping."""
    docs = read(spark, data_dir, "documents")
    judged = judge_quality(docs, fit_quality(docs, read(spark, data_dir, "labels")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"statistics.{c}" for c in counts), "base_failed", "kept", "statistics.score")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy's second half is replaced by the start of the next document.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("fingerprint", fingerprint()),
                     {"text": "next_text", "fingerprint": "next_fingerprint"})
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = docs.withColumn("n_chars", size.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)))
    return (edited.withColumn("edited_fingerprint", fingerprint("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint", likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and places."""
    found = add_personal_data(read(spark, data_dir, "documents"), fit_personal_data())

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined_spans("pattern_spans"), 256).alias("base_sha256"),
                        joined_spans("spans").alias("spans"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of all documents without later copies of repeated line runs."""
    return delete_repeated_runs(read(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_deleted", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents")).select("doc_id", "class_id", "is_first")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    left = remove_repeated_passages(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
