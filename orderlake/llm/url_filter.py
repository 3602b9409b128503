"""Filter page addresses by rules and by the reputation of their hosts.

A rule allows or blocks the addresses below a host and path. Pages that a rule covers
are labelled outcomes; from them every host gets a posterior share of blocked pages.
Few pages say little about a host, so its share is shrunk towards that of its
registered domain, the domain's towards its suffix, and the suffix's towards the share
of all pages. How strongly is estimated from the data at each level (a beta-binomial
prior by the method of moments). A page without a rule is blocked when the lower bound
of its host's posterior lies above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """`address` is a host and a path, such as ``example.org/news/``."""

    verdict: str
    address: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for NULL."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as its address and its verdict; NULL where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.address), r.address))
    address, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in reversed(ordered):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        address = F.when(fits, F.lit(r.address)).otherwise(address)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return address, verdict


def _strength(groups: DataFrame, name: str) -> DataFrame:
    """One row: how many pages a parent's share is worth to its children (moments of the beta-binomial)."""
    seen = groups.where("pages > 0")
    sums = seen.agg(
        F.count("*").alias("k"),
        F.sum("pages").cast("double").alias("n"),
        F.sum(F.col("pages").cast("double") * F.col("pages")).alias("nn"),
        F.sum("blocked").cast("double").alias("b"),
        F.sum(F.col("blocked").cast("double") * F.col("blocked") / F.col("pages")).alias("bb"),
    )
    mean = F.try_divide(F.col("b"), F.col("n"))
    within = mean * (1 - mean)
    between = F.col("bb") - F.col("n") * mean * mean - (F.col("k") - 1) * within
    spread = F.try_divide(between, within * (F.col("n") - F.col("nn") / F.col("n") - F.col("k") + 1))
    spread = F.greatest(F.lit(0.01), F.least(F.lit(0.99), F.coalesce(spread, F.lit(0.5))))
    return sums.select((1 / spread - 1).alias(name), F.coalesce(mean, F.lit(0.5)).alias(f"{name}_mean"))


def host_reputation(labelled: DataFrame, confidence: float = 1.64) -> DataFrame:
    """Posterior of each host: `host`, `blocked_share` and its lower bound `blocked_bound`.

    `labelled` has `host`, `pages` and `blocked` (labelled pages and how many of them
    were blocked), one row per host; hosts without a labelled page take their domain's
    share. One-label hosts are their own domain and suffix.
    """
    hosts = labelled.select(
        "host",
        "pages",
        "blocked",
        F.substring_index("host", ".", -2).alias("domain"),
        F.substring_index("host", ".", -1).alias("suffix"),
    )
    counts = [F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")]
    domains = hosts.groupBy("domain", "suffix").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    shrunk = lambda mean, strength: (F.col("blocked") + strength * mean) / (F.col("pages") + strength)
    suffixes = suffixes.crossJoin(_strength(suffixes, "s")).select(
        "suffix", shrunk(F.col("s_mean"), F.col("s")).alias("suffix_share")
    )
    domains = (
        domains.join(suffixes, "suffix")
        .crossJoin(_strength(domains, "d"))
        .select("domain", shrunk(F.col("suffix_share"), F.col("d")).alias("domain_share"))
    )
    weight = F.col("pages") + F.col("h")
    share = shrunk(F.col("domain_share"), F.col("h"))
    return (
        hosts.join(domains, "domain")
        .crossJoin(_strength(hosts, "h"))
        .select("host", share.alias("blocked_share"), weight.alias("weight"))
        .select(
            "host",
            "blocked_share",
            (
                F.col("blocked_share")
                - confidence * F.sqrt(F.col("blocked_share") * (1 - F.col("blocked_share")) / (F.col("weight") + 1))
            ).alias("blocked_bound"),
        )
    )


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, confidence: float = 1.64
) -> DataFrame:
    """Verdict for every page address: page_id, host, path, rule, verdict, blocked_bound.

    `pages` needs `page_id` and `url`. A fitting rule decides; else the host's posterior
    bound does. A NULL or malformed url has an empty host, whose reputation is that of
    all such addresses: without labelled pages it is allowed unless most pages are blocked.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("rule_verdict"))
    labelled = judged.groupBy("host").agg(
        F.count("rule_verdict").alias("pages"), F.count_if(F.col("rule_verdict") == "block").alias("blocked")
    )
    by_host = F.when(F.col("blocked_bound") > threshold, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(host_reputation(labelled, confidence), "host").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_host).alias("verdict"), "blocked_bound"
    )
