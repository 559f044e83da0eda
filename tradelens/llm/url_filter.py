"""Filtering urls by explicit rules and by the reputation of their hosts.

Where no rule decides, a host's reputation does: the share of bad pages to
expect from it, given the labelled pages seen so far. Few hosts have many
labelled pages, so each host's counts are shrunk towards its registered
domain, the domain's towards its suffix, and the suffix's towards the overall
share, with beta-binomial priors whose strengths are estimated from how much
the shares differ at each level. A host is blocked when even the lower bound
of its posterior share is above a limit, so a host nobody has labelled is
judged by its domain, and one bad page condemns nobody.

Pages with the same url are judged alike. A null url has an empty host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm import urls
from tradelens.plans.lineage import cut_lineage

MAX_BAD_SHARE = 0.5
# A level above counts for as many labelled pages at least.
LEAST_PRIOR = 2.0
# Standard deviations between the posterior mean and its lower bound.
CAUTION = 1.64


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, or null.

    ``rules`` maps a host with a path, such as ``example.org/en/``, to a
    verdict. A rule fits its host and all subdomains of it, if the url's path
    starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spread(groups: DataFrame, of: str, mean: Column) -> float:
    """How strong a prior the members of a level deserve, in pages.

    From the variance of their shares around their parents' ``mean``: beyond
    what chance explains, it is the correlation of pages within a member.
    """
    pages, bad = F.col(f"{of}_pages"), F.col(f"{of}_bad")
    chance = mean * (1 - mean)
    squares, expected, room = groups.where(pages > 0).agg(
        F.sum((bad - pages * mean) ** 2 / pages), F.sum(chance), F.sum(chance * (pages - 1))
    ).first()
    correlation = (squares - expected) / room if room else 0.0
    return max(1 / max(correlation, 0.001) - 1, LEAST_PRIOR)


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host.

    ``hosts`` has a ``host`` per row, repeated or not; ``outcomes`` has a
    ``host`` and a boolean ``bad`` per labelled page. Returns host, pages
    (labelled ones), bad, bad_share (posterior mean) and bad_share_low.
    """
    seen = hosts.select("host", F.lit(0).alias("pages"), F.lit(0).alias("bad"))
    labelled = outcomes.where("bad IS NOT NULL").select(
        "host", F.lit(1).alias("pages"), F.col("bad").cast("int").alias("bad")
    )
    per_host = (
        seen.unionByName(labelled).groupBy("host")
        .agg(F.sum("pages").alias("host_pages"), F.sum("bad").alias("host_bad"))
        .withColumn("domain", urls.registered_domain(F.col("host")))
        .withColumn("suffix", urls.suffix(F.col("host")))
    )
    per_host = cut_lineage(per_host)

    def total(level, below):
        return below.groupBy(level).agg(
            *(F.sum(f"host_{part}").alias(f"{level}_{part}") for part in ("pages", "bad"))
        )

    table = per_host.join(total("domain", per_host), "domain").join(
        total("suffix", per_host), "suffix"
    )
    pages, bad = per_host.agg(F.sum("host_pages"), F.sum("host_bad")).first()
    mean = F.lit(((bad or 0) + 1) / ((pages or 0) + 2))
    for level in ("suffix", "domain", "host"):
        groups = table if level == "host" else table.dropDuplicates([level])
        strength = F.lit(_spread(groups, level, mean))
        good = F.col(f"{level}_pages") - F.col(f"{level}_bad") + strength * (1 - mean)
        poor = F.col(f"{level}_bad") + strength * mean
        mean = poor / (poor + good)
    deviation = F.sqrt(mean * (1 - mean) / (poor + good + 1))
    return table.select(
        "host", F.col("host_pages").alias("pages"), F.col("host_bad").alias("bad"),
        mean.alias("bad_share"), (mean - CAUTION * deviation).alias("bad_share_low"),
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str],
    url: str = "url", max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """``pages`` without other columns than they have, plus the verdict on each url.

    ``outcomes`` has a url and a boolean ``bad`` per labelled page. The new
    columns are host, path, rule (the one that decided, or null) and verdict
    (``allow`` or ``block``); columns of ``pages`` with these names give way.
    """
    placed = pages.withColumns({"host": urls.host(pages[url]), "path": urls.path(pages[url])})
    reputation = host_reputation(
        placed.select("host"), outcomes.select(urls.host(F.col("url")).alias("host"), "bad")
    )
    blocked = reputation.where(F.col("bad_share_low") > max_bad_share).select(
        "host", F.lit("block").alias("verdict")
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, verdict).otherwise(by_rule)
    return (
        placed.drop("rule", "verdict").join(blocked, "host", "left")
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(by_rule, "verdict", F.lit("allow")))
    )
