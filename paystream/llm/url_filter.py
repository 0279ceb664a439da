"""Allow or block pages by rules on their URLs.

A rule names a host and the start of a path, as in ``example.org/en/``. It fits
the host and all its subdomains. ``*`` stands for any characters, in the host
for any but a slash. Rules without ``*`` come first, and of those that fit a URL
the longest decides. Otherwise the longest fitting rule with ``*`` decides, and
what no rule fits is allowed.

Method: rules are indexed by their rarest literal token. The tokens of a rule
are the words that a fitting URL must hold whole; how often these occur in the
URLs at hand tells which is rarest. A URL's own tokens fetch the rules stored
under them, and only those run as regular expressions. A rule without a whole
token is stored under the empty one, which every URL has.

All work is done by built-in SQL functions.

Defined results: the host is lower-cased; a URL that is null or has no ``://``
has an empty host and path, and no rule fits it; every row gives one row; an
empty table gives an empty result; a null rule is ignored, and of equal rules
that disagree the one that blocks decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables

SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Gambling, advertising, spam, unlicensed medicine and adult pages.
UNWANTED = ("casino-*/", "free-bets.*/", "ads-track.*/", "spam-farm.*/", "cheap-pills.*/", "adult-*/")
RULES = (*SITE_RULES, *((rule, "block") for rule in UNWANTED))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """``rule, verdict`` rows from pairs."""
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])
    return spark.range(1).select(F.inline(pairs))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; the path ends before a query or fragment."""
    parts = F.regexp_extract(F.col(url), r"(?s)\A.*?://([^/?#]*)", 1), F.regexp_extract(F.col(url), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    host = F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(parts[1], F.lit(""))})


def _expression(rule: Column) -> Column:
    """The regular expression of a rule for texts of the form host + path."""

    def literal(part: Column, wildcard: str) -> Column:
        pieces = F.transform(F.split(part, r"\*", -1), lambda piece: F.regexp_replace(piece, r"([^\p{L}\p{N}\s])", r"\\$1"))
        return F.array_join(pieces, wildcard)

    host = F.substring_index(rule, "/", 1)
    return F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), literal(host, "[^/]*"), literal(F.substring(rule, F.length(host) + 1, F.length(rule)), ".*"))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([0-9a-z]+)"), F.lit(1)))


def _whole_tokens(rule: Column) -> Column:
    """Tokens that end on both sides within the rule; its end is open, its start is that of a host name."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.concat(rule, F.lit("*"))), F.lit(r"(?<![0-9a-z*])([0-9a-z]+)(?![0-9a-z*])"), F.lit(1)))


def rule_index(rules: DataFrame, sites: DataFrame) -> DataFrame:
    """The rules with their regular expressions, each under the token that is rarest in ``sites(site)``."""
    rules = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    tokens = rules.select("rule", F.explode_outer(_whole_tokens(F.col("rule"))).alias("token"))
    wanted = tokens.select("token").distinct()
    seen = sites.select(F.explode(_tokens(F.col("site"))).alias("token")).join(wanted, "token", "left_semi")
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("k"))
    rarest = tokens.join(counts, "token", "left").groupBy("rule").agg(F.min_by("token", F.struct(F.coalesce("k", F.lit(0)), "token")).alias("token"))
    return rules.join(rarest, "rule").select(F.coalesce("token", F.lit("")).alias("token"), "rule", "verdict", _expression(F.col("rule")).alias("expression"))


def judged(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule``, ``pattern`` (a fitting rule with ``*``) and ``verdict``.

    Columns of these names that the pages already have are replaced.
    """
    pages = with_host_and_path(pages, url).withColumn("_site", F.concat("host", "path"))
    sites = pages.where("host <> ''").select(F.col("_site").alias("site"))
    # stored, so that the planner knows its size
    index = tables.keep(rule_index(rules, sites), "url-rules")
    fetched = sites.select("site", F.explode(F.array_union(_tokens(F.col("site")), F.array(F.lit("")))).alias("token")).join(index, "token")
    fitting = fetched.where(F.regexp_like("site", F.col("expression")))
    choice = F.struct(F.length("rule").alias("size"), "rule", "verdict")
    wild = F.contains("rule", F.lit("*"))
    best = fitting.groupBy(F.col("site").alias("_site")).agg(F.max(F.when(~wild, choice)).alias("_rule"), F.max(F.when(wild, choice)).alias("_pattern"))
    return pages.join(best, "_site", "left").withColumns({
        "rule": F.col("_rule.rule"),
        "pattern": F.col("_pattern.rule"),
        "verdict": F.coalesce("_rule.verdict", "_pattern.verdict", F.lit("allow")),
    }).drop("_site", "_rule", "_pattern")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, with the rule that decides."""
    pages = tables.read(spark, tables_dir, "pages").select("page_id", "url")
    return judged(pages, rule_table(spark)).drop("url")
