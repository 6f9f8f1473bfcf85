"""Delete later copies of runs of lines that repeat within or across documents.

A document is a sequence of line ids, and each line begins a suffix of it.
Prefix doubling names the first 1, 2, 4, ... lines of every suffix: the name
of twice as many lines comes from two names of half as many. Suffixes whose first
lines have the same name would stand side by side in a suffix array, as an
interval with that common prefix. The first one in document order stays; the
lines of the others are deleted.

Runs count from a number of words on, not of lines. For each line it is enough to
look at the shortest such runs that begin and that end with it: every line of any
longer repeated run lies in one of them. So a few doublings suffice whatever the
texts' lengths, all within one shuffle by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.words import WORD

_DOC = ("_id", "_text")


def _keyed(docs: DataFrame) -> DataFrame:
    # A repeated row has the same id and text, and so counts as the same document.
    return docs.withColumns({"_id": F.coalesce("doc_id", F.lit(0)), "_text": F.xxhash64("doc_id", "text")})


def repeated_runs(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Later copies of repeated runs of at least ``min_words`` words: (_id, _text, first, last line)."""
    lines = (_keyed(docs.select("doc_id", "text"))
             .select("doc_id", *_DOC, F.posexplode(F.split("text", "\n", -1)).alias("line", "words"))
             .select("doc_id", *_DOC, "line", F.xxhash64("words").alias("name0"),
                     F.regexp_count("words", F.lit(WORD)).alias("words"))
             .where("words > 0").repartition(*_DOC))
    copy = F.row_number().over(Window.partitionBy(*_DOC, "line").orderBy("line"))
    lines = lines.withColumn("_copy", copy).where("_copy = 1").drop("_copy")

    doc = Window.partitionBy(*_DOC).orderBy("line")
    levels = min_words.bit_length()  # each line here has a word, so a run has at most min_words lines
    for level in range(1, levels):
        half = F.col(f"name{level - 1}")
        lines = lines.withColumn(f"name{level}", F.xxhash64(half, F.lead(half, 1 << (level - 1)).over(doc)))

    def run(size: int, begins: bool) -> Column:
        """The run of ``size`` lines that begins or ends here, named by two runs that cover it."""
        level = size.bit_length() - 1
        at = 0 if begins else 1 - size
        name, rest = F.col(f"name{level}"), at + size - (1 << level)
        return F.struct(F.xxhash64(F.lit(size), F.lead(name, at).over(doc), F.lead(name, rest).over(doc)).alias("name"),
                        F.lead("line", at).over(doc).alias("first"),
                        F.lead("line", at + size - 1).over(doc).alias("last"))

    def shortest(begins: bool) -> Column:
        chosen = None
        for size in range(1, min_words + 1):
            rows = doc.rowsBetween(0, size - 1) if begins else doc.rowsBetween(1 - size, 0)
            enough = F.sum("words").over(rows) >= min_words
            chosen = (F.when if chosen is None else chosen.when)(enough, run(size, begins))
        return chosen

    found = lines.withColumns({"begins": shortest(True), "ends": shortest(False)})
    runs = (found.withColumn("run", F.explode(F.array_distinct(F.array_compact(F.array("begins", "ends")))))
            .select("doc_id", *_DOC, "run.*"))
    place = F.struct("doc_id", "_text", "first")
    origins = (runs.groupBy("name").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
               .where("origin != latest").select("name", "origin"))
    return (runs.join(origins, "name").where(~place.eqNullSafe(F.col("origin")))
            .select(*_DOC, "first", "last"))


def delete_repeated_runs(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Take later copies of repeated line runs out of the texts; add n_lines and n_deleted.

    Needs doc_id and text; columns of the added names are replaced. The copy
    with the smallest doc_id (null first) and line stays. Lines without a word never
    count, but go with a run around them. A document may lose all its lines
    and then has an empty text; null texts stay null, with no lines. Rows that repeat
    both id and text are one document and all get the same text.
    """
    spans = F.transform(F.collect_set(F.struct("first", "last")), lambda r: F.sequence(r["first"], r["last"]))
    deleted = repeated_runs(docs, min_words).groupBy(*_DOC).agg(F.array_distinct(F.flatten(spans)).alias("_deleted"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_deleted"))
    left = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    joined = _keyed(docs.drop("n_lines", "n_deleted")).join(deleted, [*_DOC], "left")
    return (joined.withColumn("_lines", lines)
            .withColumns({"n_lines": F.coalesce(F.size("_lines"), F.lit(0)),
                          "n_deleted": F.coalesce(F.size("_deleted"), F.lit(0)),
                          "text": F.when(F.col("_deleted").isNull(), F.col("text")).otherwise(left)})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_deleted")], "n_lines", "n_deleted"))
