"""Judges URLs by rules and, where no rule fits, by the reputation of their host.

Pages that a rule decides are labelled outcomes: allowed or blocked. A host's share of
blocked pages is estimated with a beta-binomial model. A host with few labelled pages
is drawn towards its registered domain, that towards its suffix and that towards all
pages; how strongly is read off the data, from how much the members of a group differ.
A page is blocked if the share of its host lies above a threshold with high probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.storage import looked_up, stored

#: (verdict, host and path). A rule holds for the host and its subdomains, for paths that begin with its own.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Suffixes of several labels under which anybody can register a domain.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "org.au", "co.nz", "co.jp", "co.in", "co.za", "com.br", "com.mx")
#: A host is blocked if its share of blocked pages exceeds the threshold by this many standard deviations.
BLOCKED_SHARE = 0.5
DEVIATIONS = 1.645
LEVELS = ("host", "domain", "suffix")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(host: Column, path: Column, rules: Sequence[tuple[str, str]], value) -> Column:
    """``value`` of the longest rule that fits; of equally long ones that with the longer host."""
    ordered = sorted(rules, key=lambda rule: (len(rule[1]), rule[1].index("/")), reverse=True)
    cases = []
    for rule in ordered:
        rule_host, slash, rule_path = rule[1].partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        cases.append(F.when(fits, F.lit(value(rule))))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def domain_levels(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> dict[str, Column]:
    """The host, its suffix (the longest of ``suffixes`` that fits, else the last label) and its registered domain.

    The registered domain has one label more than the suffix.
    """
    suffix, domain = F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)
    for known in sorted(suffixes, key=len):
        fits = (host == known) | host.endswith("." + known)
        suffix = F.when(fits, F.lit(known)).otherwise(suffix)
        domain = F.when(fits, F.substring_index(host, ".", -2 - known.count("."))).otherwise(domain)
    return {"host": host, "domain": domain, "suffix": suffix}


def _strength(groups: DataFrame, prior: Column) -> DataFrame:
    """One row: how many labelled pages the prior is worth, by the method of moments.

    Members that differ no more than chance explains give a strong prior, members that
    differ a lot a weak one.
    """
    spread = (F.col("blocked") - F.col("labelled") * prior) ** 2
    chance = prior * (1 - prior)
    sums = groups.agg(
        F.sum(spread - F.col("labelled") * chance).alias("excess"),
        F.sum(F.col("labelled") * (F.col("labelled") - 1) * chance).alias("most"),
    )
    share = F.when(F.col("most") > 0, F.col("excess") / F.col("most")).otherwise(0.5)
    share = F.greatest(F.lit(0.001), F.least(F.lit(0.999), share))
    return sums.select((1 / share - 1).alias("strength"))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """(host, share, deviation): the posterior of each host's share of blocked pages.

    ``outcomes`` has a host and a boolean ``blocked``, null for pages without a label.
    Hosts without labelled pages have their domain's posterior mean.
    """
    labelled = [F.count("blocked").alias("labelled"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("blocked")]
    again = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    by_host = stored(outcomes.groupBy("host").agg(*labelled).withColumns(domain_levels(F.col("host"), suffixes)), "hosts")
    by_domain = by_host.groupBy("domain", "suffix").agg(*again)
    by_suffix = by_domain.groupBy("suffix").agg(*again)
    # One page of either outcome is added to the whole, so that its share is never 0 or 1.
    prior = by_suffix.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("prior"))
    groups = by_suffix.join(F.broadcast(prior))
    for level, members in (("suffix", by_domain), ("domain", by_host), ("host", None)):
        groups = groups.join(F.broadcast(_strength(groups, F.col("prior"))))
        blocked = F.col("blocked") + F.col("prior") * F.col("strength")
        total = F.col("labelled") + F.col("strength")
        share = blocked / total
        posterior = groups.select(level, share.alias("prior"), F.sqrt(share * (1 - share) / (total + 1)).alias("deviation"))
        if members is not None:
            groups = members.join(posterior.drop("deviation"), level)
    return posterior.withColumnRenamed("prior", "share")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict and blocked_share (null where a rule decides) to ``pages``.

    A null url, or one without ``://``, has an empty host and path; no rule fits it, and
    the reputation of the empty host decides. Columns of these names are replaced.
    """
    address = F.col(url).cast("string")
    rows = pages.withColumns({"_host": url_host(address), "_path": url_path(address)})
    host, path = F.col("_host"), F.col("_path")
    rows = rows.withColumns({
        "_rule": _fitting(host, path, rules, lambda rule: rule[1]),
        "_ruled": _fitting(host, path, rules, lambda rule: rule[0]),
    })
    reputation = host_reputation(rows.select(host.alias("host"), (F.col("_ruled") == "block").alias("blocked")))
    reputation = reputation.select(F.col("host").alias("_host"), F.col("share").alias("_share"), F.col("deviation").alias("_deviation"))
    judged = looked_up(rows, reputation, "_host")
    bad = F.col("_share") - DEVIATIONS * F.col("_deviation") > BLOCKED_SHARE
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "blocked_share")]
    return judged.select(
        *own,
        host.alias("host"),
        path.alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("_rule").isNull(), F.col("_share")).alias("blocked_share"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's host, path, rule and verdict."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")).drop("url")
