"""Judge URLs by listed rules and by rules mined from labelled URLs.

Listed rules name a host (with all its subdomains) and the start of a path;
the longest that fits decides. For all other URLs, FP-growth finds combinations
of host and path tokens that many bad URLs share; those that few other URLs have are rules. An inverted index, from
each rule's rarest token to the rule, finds the rules that a URL meets. It travels to
the tasks while it is small; a larger one is a table that URLs are joined with.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDEX_BYTES = 16 << 20  # largest pickled index that every Python worker gets whole
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str = "url") -> Column:
    """Host of a URL with A-Z in lower case; empty without a scheme."""
    host = F.regexp_extract(F.col(url), _AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """Path of a URL up to its query or fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(F.col(url), _AFTER_SCHEME, 2), F.lit(""))


def url_tokens(url: str = "url") -> Column:
    """Distinct host labels and path segments, marked by where they stand."""
    hosts = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host "), x))
    steps = F.transform(F.split(url_path(url), "/"), lambda x: F.concat(F.lit("path "), x))
    return F.filter(F.array_distinct(F.concat(hosts, steps)), lambda x: F.length(x) > 5)


def mine_rules(labelled: DataFrame, min_urls: int = 30, min_confidence: float = 0.6) -> list[frozenset[str]]:
    """Token combinations of which at least ``min_confidence`` of the URLs are bad.

    ``labelled`` has url and bad (0 or 1); nulls are left out, repeated rows count each time.
    A rule holds for at least ``min_urls`` bad URLs, however many others there are. Rules that
    contain a shorter rule add nothing and are dropped before they reach the driver. Of tokens
    that stand in exactly the same URLs, longer rules name only the first, so that a deep path
    shared by many URLs counts as one token. Token counts and all rules found are
    checkpointed in the shared folder.
    """
    urls = (labelled.where("url is not null and bad is not null").groupBy("url")
            .agg(F.count_if(F.col("bad") > 0).alias("bad"), F.count(F.lit(1)).alias("urls")))
    places = urls.select("url", "bad", "urls", F.explode(url_tokens()).alias("token"))
    confident = F.col("bad") >= min_confidence * F.col("urls")
    # Equal sums of hashes stand for equal sets of URLs.
    tokens = (places.groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("urls").alias("urls"),
                                          F.sum(F.xxhash64("url").cast("decimal(20,0)")).alias("place"))
              .where(F.col("bad") >= min_urls).checkpoint())
    rules = [frozenset(row) for row in sorted(tokens.where(confident).select("token").collect())]
    # An item starts with its number of URLs: the least item of a set is its rarest.
    items = (tokens.where(~confident).groupBy("bad", "urls", "place").agg(F.min("token").alias("token"))
             .select("token", F.format_string("%018d %s", "urls", "token").alias("item")))
    baskets = (places.join(items, "token").groupBy("url", "bad", "urls")
               .agg(F.collect_list("item").alias("items")).checkpoint())
    bad = baskets.select("items", F.explode(F.array_repeat(F.lit(1), F.col("bad").cast("int")))).select("items")
    n_bad = bad.count()
    if n_bad < min_urls:
        return rules
    # Half a URL less, so that rounding never asks for one more.
    sets = (FPGrowth(minSupport=(min_urls - 0.5) / n_bad).fit(bad).freqItemsets.where(F.size("items") > 1)
            .select(F.array_min("items").alias("item"), F.array_sort("items").alias("set"), F.col("freq").alias("bad")))
    found = (baskets.select("urls", "items", F.explode("items").alias("item")).join(sets, "item")
             .where(F.size(F.array_except("set", "items")) == 0)
             .groupBy("set", "bad").agg(F.sum("urls").alias("urls")).where(confident)
             .select(F.array_sort(F.transform("set", lambda x: F.substring(x, 20, 1 << 30))).alias("_tokens")).checkpoint())
    longer: list[frozenset[str]] = []
    for (size,) in sorted(found.select(F.size("_tokens")).distinct().collect()):
        new = with_met(found.where(F.size("_tokens") == size), longer).where("not _met").select("_tokens").collect()
        longer += [frozenset(tokens) for (tokens,) in sorted(new)]
    return rules + longer


def rules_by_token(rules: Sequence[frozenset[str]]) -> dict[str, list[frozenset[str]]]:
    """Rules by the token of theirs that the fewest rules use."""
    uses = Counter(token for rule in rules for token in rule)
    index = defaultdict(list)
    for rule in rules:
        index[min(rule, key=lambda token: (uses[token], token))].append(rule)
    return dict(index)


def with_met(rows: DataFrame, rules: Sequence[frozenset[str]]) -> DataFrame:
    """Add _met: whether the column _tokens contains all tokens of a rule."""
    if not rules:
        return rows.withColumn("_met", F.lit(False))
    index = rules_by_token(rules)
    if len(pickle.dumps(index)) <= INDEX_BYTES:
        def match(column: pa.Array) -> pa.Array:
            return pa.array([any(rule.issubset(tokens) for token in tokens for rule in index.get(token, ()))
                             for tokens in column.to_pylist()], pa.bool_())

        return rows.withColumn("_met", F.arrow_udf(match, T.BooleanType())("_tokens"))
    table = rows.sparkSession.createDataFrame(
        [(token, sorted(rule)) for token, some in index.items() for rule in some], "token string, rule array<string>")
    met = (rows.select("_tokens").distinct().withColumn("token", F.explode("_tokens")).join(table, "token")
           .where(F.size(F.array_except("rule", "_tokens")) == 0).select("_tokens", F.lit(True).alias("_met")).distinct())
    return rows.join(met, "_tokens", "left").withColumn("_met", F.coalesce("_met", F.lit(False)))


def judge_urls(pages: DataFrame, listed: Sequence[tuple[str, str, str]],
               mined: Sequence[frozenset[str]]) -> DataFrame:
    """Add host, path, rule and verdict (allow or block); such columns are replaced.

    ``listed`` has (host, path start, verdict). URLs that no listed rule fits
    have a null rule and are blocked if they meet a mined rule. A null URL is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(), "path": url_path()})
    rule = verdict = None
    for host, path, decision in sorted(listed, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = (F.when if rule is None else rule.when)(fits, F.lit(host + path))
        verdict = (F.when if verdict is None else verdict.when)(fits, F.lit(decision))
    by_tokens = F.when(F.col("_met"), F.lit("block")).otherwise(F.lit("allow"))
    none = F.lit(None).cast("string")
    pages = with_met(pages.withColumn("_tokens", url_tokens()), mined)
    judged = pages.withColumns({"rule": none if rule is None else rule,
                                "verdict": by_tokens if verdict is None else F.coalesce(verdict, by_tokens)})
    return judged.drop("_tokens", "_met")
