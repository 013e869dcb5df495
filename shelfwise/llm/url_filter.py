"""Allow and block rules for URLs, looked up by hashes of host suffixes and path prefixes.

A rule names a host and the start of a path; it fits that host and its subdomains. Each
URL is expanded into one expression (a suffix of its host with a prefix of its path) for
every combination of host labels and path length that occurs among the rules, so their
number follows the variety of the rules, not their count. Expressions meet rules in an
equi-join on the first bytes of their digests. Full digests confirm a match, and the most
specific confirmed rule decides. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.storage import ready
from shelfwise.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Names of trades that live on unsolicited pages. A host with one of them among the parts
#: of its name is blocked where no rule fits.
UNWANTED = ["casino", "pills", "porn", "spam", "viagra"]
#: Digits of the digest that the join compares; the others only confirm.
PREFIX_DIGITS = 8
#: Rules up to this number (about 200 bytes each) are sent to every task. More are joined
#: by a shuffle, where each rule has SALTS copies, so that a rule for a busy host is shared.
BROADCAST_RULES = 200_000
SALTS = 32


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _digest(host: Column, path: Column) -> Column:
    """Hosts hold no slash, so the first one tells where the path begins."""
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def _prefix(digest: Column) -> Column:
    return F.substring(digest, 1, PREFIX_DIGITS)


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules (verdict, host, path) with what the join needs. A null host or path counts as
    empty. Without a verdict, or with a slash in its host, a rule fits nothing and is dropped.
    Of repeated rules with different verdicts, ``block`` stays."""
    host, path = _lower(F.coalesce("host", F.lit(""))), F.coalesce("path", F.lit(""))
    digest = _digest(F.col("host"), F.col("path"))
    return (rules.where("verdict is not null and not coalesce(contains(host, '/'), false)").select("verdict", host.alias("host"), path.alias("path"))
            .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
            .select(_prefix(digest).alias("rule_prefix"), digest.alias("rule_digest"),
                    _labels(F.col("host")).alias("labels"), F.length("path").alias("path_length"),
                    F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                             F.concat("host", "path").alias("rule"), "verdict").alias("decision")))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased) and
    path (from there to ``?`` or ``#``); both empty for null and where there is no ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return _lower(host), path


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (verdict, host, path).

    Returns page_id, host, path, rule and verdict. Of all rules that fit, the longest
    (host and path together) decides, at equal length the one with the longer host.
    Without one, ``rule`` is null, and the verdict is ``block`` for a host named after
    an unwanted trade, else ``allow``. Repeated rows are judged and returned each.
    """
    rules = prepare_rules(rules)
    # One row for each combination of host labels and path length, however many rules share it.
    shapes = rules.select("labels", "path_length").distinct().orderBy("labels", "path_length").collect()
    host, path = split_url(F.col("url"))
    # Expressions of a page stay in the partition that this grouping puts it in.
    rows = (pages.select("page_id", F.col("url").cast("string").alias("url"))
            .groupBy("page_id", "url").agg(F.count("*").cast("int").alias("copies"))
            .withColumns({"host": host, "path": path}))
    expressions = [F.when((_labels(F.col("host")) >= r.labels) & (F.length("path") >= r.path_length),
                          _digest(F.substring_index("host", ".", -r.labels), F.substring("path", 1, r.path_length)))
                   for r in shapes]
    expanded = rows.withColumn("digest", F.explode_outer(F.array_compact(F.array(*expressions)).cast("array<string>")))
    on = _prefix(F.col("digest")) == F.col("rule_prefix")
    if rules.count() <= BROADCAST_RULES:
        rules = F.broadcast(rules)
    else:
        rules = rules.withColumn("rule_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        on &= F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)) == F.col("rule_salt")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("decision"))
    named = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED)))
    return (expanded.join(rules, on, "left")
            .groupBy("page_id", "url", "host", "path", "copies").agg(F.max(confirmed).alias("decision"))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("page_id", "host", "path", F.col("decision.rule").alias("rule"),
                    F.coalesce("decision.verdict", F.when(named, "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rows of ``pages`` may enter a corpus, by RULES."""
    rules = ready(spark).createDataFrame(RULES, "verdict string, host string, path string")
    return judge(read_table(spark, source_dir, "pages"), rules)
