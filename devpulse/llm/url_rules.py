"""Judge URLs by host rules and by association rules mined from the URLs they label.

Listed rules decide the hosts they name. For the rest, frequent combinations of
URL tokens that go with one verdict become rules of their own. Tokens that the listed
rules name take no part: with them a verdict follows from the list itself and says
nothing about other hosts. A mined rule is
stored under its rarest token only, so a URL meets just the rules that its own tokens
lead to.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT, MIN_CONFIDENCE = 0.02, 0.7


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty where the URL is null or lacks ``://``."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, CAPITALS, SMALL), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of a URL, in small letters."""
    words = F.array_distinct(F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+"))
    return F.array_remove(words, "")


def _words(leaders: Column, alike: list[Row]) -> Column:
    """All tokens that the given ones stand for."""
    words = F.from_json(F.lit(json.dumps({r.words[0]: r.words for r in alike})), "map<string,array<string>>")
    return F.array_sort(F.flatten(F.transform(leaders, lambda t: F.try_element_at(words, t))))


def mine_rules(judged: DataFrame) -> DataFrame:
    """Token combinations that go with a verdict: ``tokens``, ``verdict``, ``confidence``, ``support`` and ``key``.

    ``judged`` has ``tokens`` (distinct) and ``verdict``. ``key`` is the rarest of the rule's tokens.
    Tokens that always occur together count as one, else each of their subsets would be a rule.
    A rule has to err less than half as often as its verdict would on all of ``judged``, so tokens
    that merely go with most URLs make none.
    """
    verdict = F.concat(F.lit("="), "verdict")  # no token holds an equals sign
    rows = judged.withColumn("row", F.xxhash64(*judged.columns).cast("decimal(20,0)"))
    places = rows.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows"))
    # A URL has few tokens, so few of them reach the support.
    often = places.filter(F.col("n") >= MIN_SUPPORT * judged.count())
    alike = often.groupBy("n", "rows").agg(F.array_sort(F.collect_list("token")).alias("words")).select("words").collect()
    leader = {w: r.words[0] for r in alike for w in r.words}
    names = F.from_json(F.lit(json.dumps(leader)), "map<string,string>")
    leaders = F.array_distinct(F.filter(F.transform("tokens", lambda t: F.try_element_at(names, t)), lambda t: t.isNotNull()))
    baskets = judged.select(F.concat(leaders, F.array(verdict)).alias("items"))
    model = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    share = F.col("confidence") / F.col("lift")  # of the verdict among all
    rules = model.associationRules.filter(1 - F.col("confidence") < (1 - share) / 2).filter(F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda t: t.startswith("=")))
    rules = rules.select(
        _words(F.col("antecedent"), alike).alias("tokens"), F.substring(F.col("consequent")[0], 2, 99).alias("verdict"), "confidence", "support"
    )
    counts = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keys = rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    return rules.join(keys, "tokens")


def judge_urls(pages: DataFrame, rules: list[HostRule], otherwise: str = "allow") -> DataFrame:
    """Verdict on the ``url`` of each row of ``pages``, which also has ``page_id``.

    The listed rule with the longest host and path wins; elsewhere the mined rule of
    the highest confidence, then support, then number of tokens, and ``otherwise`` if no rule
    fits. Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule as
    host and path, else null) and ``verdict``. Rows that repeat an id are judged each.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))

    def listed(value: str) -> Column:
        none = F.lit(None).cast("string")
        return reduce(lambda rest, r: F.when(r.fits(), F.lit(r.host + r.path if value == "rule" else r.verdict)).otherwise(rest), reversed(longest), none)

    named = F.flatten(F.array(*(url_tokens(F.lit(r.host), F.lit(r.path)) for r in rules)))
    tokens = F.array_except(url_tokens(F.col("host"), F.col("path")), named)
    urls = urls.select("*", listed("rule").alias("rule"), listed("verdict").alias("verdict"), tokens.alias("tokens"))
    mined = mine_rules(urls.filter("rule is not null")).select(
        F.col("tokens").alias("needed"), F.col("verdict").alias("mined"), "confidence", "support", "key"
    )
    # Equal hosts and paths are judged once.
    open_urls = urls.filter("rule is null").select("host", "path", "tokens").distinct()
    best = (
        open_urls.select("host", "path", "tokens", F.explode("tokens").alias("key"))
        .join(mined, "key")
        .filter(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("host", "path")
        .agg(F.max(F.struct("confidence", "support", F.size("needed").alias("n"), "needed", "mined")).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "best.mined", F.lit(otherwise)).alias("verdict")
    )
