"""URL filtering by rules and by the reputation of hosts.

Hosts are judged by what their pages hold: a good page is mostly running text.  Few pages say
little, so a host's share of good pages is shrunk towards its registered domain's, this
towards its suffix's, and this towards the share of all pages, by beta-binomial priors whose
strengths are estimated from the data.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("host", "domain", "suffix", "world")
LEAST_LETTERS = 200  # about 40 words; letters, as not every script puts spaces between words
# What a reader doesn't see; a part that is never closed reaches to the page's end.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|head)\b.*?(?:</\1\s*>|\z)"
LINK = r"(?is)<a\b.*?(?:</a\s*>|\z)"
MARKUP = r"<[^<>]*>|&#?\w{1,31};"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host, a slash and the start of a path, like ``example.com/en/``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A to Z lower-cased; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule], value: str) -> Column:
    """``value`` (a field of the rule) of the longest rule that fits a host, its subdomains and a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def good_page(html: Column) -> Column:
    """Whether a page has enough running text, no more text in links than outside, and isn't mostly shouted.

    NULL html says nothing and gives NULL.
    """
    def letters(text: Column, kind: str = "L") -> Column:
        return F.length(F.regexp_replace(text, rf"\P{{{kind}}}+", ""))

    seen = F.regexp_replace(html, HIDDEN, " ")
    all_text = F.regexp_replace(seen, MARKUP, " ")
    running = F.regexp_replace(F.regexp_replace(seen, LINK, " "), MARKUP, " ")
    enough = letters(running) >= LEAST_LETTERS
    return enough & (2 * letters(running) >= letters(all_text)) & (2 * letters(running, "Lu") <= letters(running))


def _strength(level: str) -> Column:
    """Pages that a prior is worth, by moments: the less groups differ beyond chance, the more."""
    mean = F.sum("good") / F.sum("n")
    spread = F.sum(F.col("good") * F.col("good") / F.col("n")) / F.sum("n") - mean * mean
    chance = mean * (1 - mean) * F.count("*") / F.sum("n")
    real = F.greatest(spread - chance, F.lit(1e-6))
    return F.least(F.greatest(mean * (1 - mean) / real - 1, F.lit(1.0)), F.lit(1000.0)).alias(f"{level}_strength")


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """``host, reputation, best_case`` from ``host, good`` rows; NULL outcomes only add the host.

    ``reputation`` is the posterior mean share of good pages; ``best_case`` lies
    ``deviations`` posterior standard deviations above it, at most 1.  Without any outcome
    both are NULL.
    """
    good = F.col("good").cast("double")
    stats = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(good), F.lit(0.0)).alias("good"))
    stats = stats.select(
        "*",
        F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.lit("").alias("world"),
    )
    for level in LEVELS[1:]:
        groups = stats.groupBy(level).agg(F.sum("n").alias(f"{level}_n"), F.sum("good").alias(f"{level}_good"))
        stats = stats.join(groups, level)
    strengths = [
        stats.where(f"{level}_n > 0" if level != "host" else "n > 0").groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).agg(_strength(level))
        for level in LEVELS[:-1]
    ]
    for one_row in strengths:
        stats = stats.join(F.broadcast(one_row))
    share, worth = F.when(F.col("world_n") > 0, F.col("world_good") / F.col("world_n")), F.col("world_n")
    for level, good, n in (("suffix", "suffix_good", "suffix_n"), ("domain", "domain_good", "domain_n"), ("host", "good", "n")):
        strength = F.col(f"{level}_strength")
        prior = strength * worth / (strength + worth)  # a parent that is itself hardly known counts little
        share = (F.col(good) + prior * share) / (F.col(n) + prior)
        worth = F.col(n) + prior
    best = F.least(share + deviations * F.sqrt(share * (1 - share) / (worth + 1)), F.lit(1.0))
    return stats.select("host", share.alias("reputation"), best.alias("best_case"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], least_reputation: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, verdict, reputation`` to pages with a ``url`` and, if known, their ``html``.

    The longest fitting rule decides, and only about the pages it fits.  Hosts get their
    reputation from the ``html`` of all their pages; a page that no rule fits is blocked if
    even the best case for its host is under ``least_reputation``, and allowed otherwise,
    also if nothing is known.  A NULL url, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the new names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "reputation")
    host, path = F.col("host"), F.col("path")
    ruled = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumns(
        {"rule": matching_rule(host, path, rules, "pattern"), "_ruled": matching_rule(host, path, rules, "verdict")}
    )
    good = good_page(F.col("html")) if "html" in pages.columns else F.lit(None).cast("boolean")
    known = host_reputation(ruled.select("host", good.alias("good")))
    known = known.select(F.col("host").alias("_host"), "reputation", "best_case")
    own = F.when(F.col("best_case") < least_reputation, "block").otherwise("allow")
    return (
        ruled.join(known, F.col("host") == F.col("_host"), "left")
        .withColumn("verdict", F.coalesce("_ruled", own))
        .drop("_ruled", "_host", "best_case")
    )
