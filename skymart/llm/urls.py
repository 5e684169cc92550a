"""URL rules found by their rarest literal token, as joins and built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separates literal tokens in hosts, paths and rules.
TOKEN_BREAK = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class HostRule:
    """Fits a host with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class PatternRule:
    """Fits where ``pattern`` is found in host and path. A fit always has one of ``literals``
    as a whole word; the rule is filed under each."""

    pattern: str
    literals: tuple[str, ...]
    verdict: str = "block"


# Advertising, tracking, account, shop and adult pages: no prose to learn from.
PATTERNS = (
    PatternRule(r"(^|[.-])ads?([.-][^/]*)?/", ("ad", "ads")),
    PatternRule(r"(^|[.-])track(er|ing)?([.-][^/]*)?/", ("track", "tracker", "tracking")),
    PatternRule(r"(^|[.-])(doubleclick|adserver)[.]", ("doubleclick", "adserver")),
    PatternRule(r"/(login|signup|cart|checkout)([/.]|$)", ("login", "signup", "cart", "checkout")),
    PatternRule(r"(^|[.-])(casino|porn|adult|xxx)([.-]|/)", ("casino", "porn", "adult", "xxx")),
)

RULE_SCHEMA = "rule string, verdict string, rank int, pattern string, literal string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def quoted(text: str) -> str:
    return "".join(c if c.isalnum() else f"[{c}]" if c not in "\\^[]" else f"\\{c}" for c in text)


def judge_urls(pages: DataFrame, host_rules: list[HostRule], patterns: tuple[PatternRule, ...] = PATTERNS) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` beside every row of ``pages``.

    The longest host rule that fits decides and is named; else the verdict is that of a
    pattern that fits (``rule`` stays null), else ``allow``. Null or odd urls have an empty
    host and path and are allowed. Columns of ``pages`` with these four names are replaced.

    Each rule is filed under its literal token that the fewest urls contain; the tokens of
    an url fetch the rules filed under them, and only those regular expressions run.
    Distinct urls are judged once, so copies of one url cost nothing more.
    """
    spark = pages.sparkSession
    # A path's last word may go on in the url, so only words that end inside the rule count.
    rules = spark.createDataFrame(
        [(f"{r.host}{r.path}", r.verdict, len(r.host) + len(r.path), rf"^([^/]*[.])?{quoted(r.host)}" + (quoted(r.path) or "(/|$)"),
          r.host + r.path.rstrip("".join(filter(str.isalnum, r.path)))) for r in host_rules]
        + [(None, r.verdict, -1, r.pattern, literal) for r in patterns for literal in r.literals], RULE_SCHEMA)
    literals = rules.withColumn("token", F.explode(F.array_distinct(F.split("literal", TOKEN_BREAK)))).where("token <> ''")

    judged = pages.select("url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    target = F.concat("host", "path")
    tokens = judged.select("url", target.alias("target"), F.explode(F.array_distinct(F.split(target, TOKEN_BREAK))).alias("token"))
    common = tokens.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").count()
    filed = literals.join(common, "token", "left").groupBy(*rules.columns).agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    fits = tokens.join(F.broadcast(filed), "token").where("target rlike pattern")
    best = fits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct("rank", "verdict", "rule")).alias("best"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept).join(best.withColumnRenamed("url", "judged_url"), pages.url == F.col("judged_url"), "left").select(
        *kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
