"""Allowing and blocking pages by their address: fixed rules first, then the reputation of the host.

A host is judged by its pages whose outcome is known. Few outcomes say little, so
its share of bad pages is shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all pages.
How strongly is learned from how much hosts, domains and suffixes differ.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.lineage import checkpointed

# Suffixes of more than one name under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.jp", "co.kr",
                 "co.nz", "co.za")
# Share of bad pages that a host may have, and the chance that a blocked one has fewer.
MOST_BAD = 0.5
DOUBT = 0.1
SPREAD = 8


class Rule(NamedTuple):
    """A verdict (allow or block) on all paths that start with ``path`` at ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for NULL and for texts without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def by_rule(rules: Sequence[Rule], host: F.Column, path: F.Column) -> F.Column:
    """The longest fitting rule as (rule, verdict), or NULL; of equally long ones that with the longer host."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def registered_domain(host: F.Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> tuple[F.Column, F.Column]:
    """Suffix and registered domain (the suffix and the name before it) of a host."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*long_suffixes)
    return (F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)),
            F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two))


def _strength(groups: DataFrame) -> float:
    """How many outcomes the share expected of a group is worth, by how far groups (known, bad, expected) are from it.

    It is worth two at least, so that a single outcome never settles what a group is like.
    """
    noise = F.col("expected") * (1 - F.col("expected"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("known") * F.col("expected"), 2) - F.col("known") * noise).alias("excess"),
        F.sum(F.col("known") * (F.col("known") - 1) * noise).alias("most")).first()
    likeness = row.excess / row.most if row.most else 0.0
    return 1 / min(max(likeness, 1e-4), 1 / 3) - 1


def host_reputation(outcomes: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """Expected share of bad pages of each host, and the share it has at least.

    ``outcomes`` has a row per page: host and bad, NULL where unknown. Returns
    host, known and bad (pages), bad_share (posterior mean) and at_least: with a
    chance of 1 - ``doubt`` or more the true share is above it, by Cantelli's
    inequality on the posterior distribution.
    """
    suffix, domain = registered_domain(F.col("host"))
    hosts = checkpointed(outcomes.groupBy("host").agg(
        F.count("bad").alias("known"), F.count(F.when(F.col("bad"), True)).alias("bad"),
    ).withColumns({"suffix": suffix, "domain": domain}))
    sums = [F.sum("known").alias("known"), F.sum("bad").alias("bad")]
    domains = checkpointed(hosts.groupBy("suffix", "domain").agg(*sums))
    suffixes = checkpointed(domains.groupBy("suffix").agg(*sums))
    total = suffixes.agg(*sums).first()
    # What is expected of a group comes from the others it belongs with; its own pages count only once.
    # One bad page and one good one more than are known keep the share of all pages off 0 and 1.
    level = suffixes.withColumn("expected", (F.lit(total.bad or 0) - F.col("bad") + 1) / (
        F.lit(total.known or 0) - F.col("known") + 2))
    for name, below in (("suffix", domains), ("domain", hosts)):
        above = level.select(name, *[F.col(c).alias(f"all_{c}") for c in ("known", "bad", "expected")])
        strength = _strength(level)
        level = checkpointed(below.join(above, name).withColumn("expected", (
            F.col("all_bad") - F.col("bad") + strength * F.col("all_expected")) / (F.col("all_known") - F.col("known") + strength)))
    strength = _strength(level)
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("known") + strength + 1))
    return level.withColumn("bad_share", (F.col("bad") + strength * F.col("expected")) / (F.col("known") + strength)).select(
        "host", "known", "bad", "bad_share", (F.col("bad_share") - math.sqrt(1 / doubt - 1) * spread).alias("at_least"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = (), most_bad: float = MOST_BAD, doubt: float = DOUBT) -> DataFrame:
    """Allow or block each page (page_id, url, bad) by its address.

    ``bad`` tells whether a page turned out bad, NULL where that is unknown. The
    longest rule that fits decides. Other pages are blocked if the share of bad
    pages of their host is above ``most_bad`` but for a chance of ``doubt``.
    Returns page_id, host, path, rule (the rule's host and path, or NULL) and
    verdict (allow or block).

    A page without an address counts for the host ``""``. Repeated rows are
    judged each and count each; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    split = checkpointed(pages.select("page_id", host.alias("host"), path.alias("path"), "bad"))
    # A host may hold a large part of all pages: they meet its entry in several parts.
    blocked = host_reputation(split, doubt).where(F.col("at_least") > most_bad).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), F.lit("block").alias("by_host"))
    return split.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int")).join(
        blocked, ["host", "part"], "left").withColumn("found", by_rule(rules, F.col("host"), F.col("path"))).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "by_host", F.lit("allow")).alias("verdict"))
