"""URL filters: explicit host and path rules, and host reputation for the rest.

Pages that a rule judges are labelled outcomes. The share of blocked pages of
a host is shrunk towards that of its registered domain, and the domain's
towards that of its suffix, through beta-binomial priors whose weight is
estimated from how much the shares differ; a suffix starts from a uniform
prior. A page without a rule is blocked if the lower bound of its host's
blocked share is above a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Public suffixes of two labels under which domains are registered; all others are taken as one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.nz", "co.za")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits, else null.

    A rule fits its host and all subdomains, where the path starts with the
    rule's path. Rules are a hand-kept list held in the program.
    """
    found = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Per host, the posterior share of blocked pages (``blocked_share``) and its lower bound (``blocked_bound``).

    ``outcomes`` has one row per page: ``host`` and ``blocked`` (1, 0, or null if
    unlabelled). Hosts without labels get their domain's share, with its
    uncertainty. Without any label the share is one half. An IP address is a
    domain of its own, and all addresses share a suffix.
    """
    name = F.regexp_replace("host", r":\d*$", "")
    two = F.substring_index(name, ".", -2)
    long_suffix = two.isin(*TWO_LABEL_SUFFIXES)
    address = name.rlike(r"^(\d+\.){3}\d+$|^\[")
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
        .withColumn("suffix", F.when(address, "").when(long_suffix, two).otherwise(F.substring_index(name, ".", -1)))
        .withColumn("domain", F.when(address, name).when(long_suffix, F.substring_index(name, ".", -3)).otherwise(two))
    )
    hosts = materialize(hosts, "url-hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    uniform = suffixes.withColumns({"prior": F.lit(0.5), "prior_variance": F.lit(1 / 12)})
    suffixes = _posterior(uniform, 2.0)
    domains = _shrink(domains.join(_as_prior(suffixes, "suffix"), "suffix"))
    hosts = _shrink(hosts.join(_as_prior(domains, "domain"), "domain"))
    return hosts.select(
        "host",
        F.col("n").alias("labelled_pages"),
        F.col("share").alias("blocked_share"),
        F.greatest(F.lit(0.0), F.col("share") - z * F.sqrt("variance")).alias("blocked_bound"),
    )


def _as_prior(groups: DataFrame, key: str) -> DataFrame:
    return groups.select(key, F.col("share").alias("prior"), F.col("variance").alias("prior_variance"))


def _shrink(groups: DataFrame) -> DataFrame:
    """Add each group's posterior ``share`` and its ``variance``, given its parent's.

    The prior's weight follows from the variance of the shares beyond that of
    binomial counts (method of moments), between 1 and 1,000 pages.
    """
    binomial = F.col("prior") * (1 - F.col("prior"))
    moments = groups.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(binomial).alias("binomial"),
        F.sum(binomial * (F.col("n") - 1)).alias("excess"),
    ).first()
    weight = 1000.0
    if moments["excess"]:
        correlation = (moments["seen"] - moments["binomial"]) / moments["excess"]
        weight = min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0
    return _posterior(groups, weight)


def _posterior(groups: DataFrame, weight: float) -> DataFrame:
    """The beta posterior's mean, and its variance with what is uncertain about the prior itself."""
    n = F.col("n") + weight
    share = (F.col("prior") * weight + F.col("bad")) / n
    groups = groups.withColumn("share", share)
    inherited = F.col("prior_variance") * F.pow(weight / n, 2)
    return groups.withColumn("variance", F.col("share") * (1 - F.col("share")) / (n + 1) + inherited)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    threshold: float = 0.5,
    z: float = 1.645,
    url_column: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``blocked_share`` and ``blocked_bound``.

    ``rules`` are pairs of ``host/path`` and ``allow`` or ``block``. Columns of
    the added names are replaced. Null urls and those without ``://`` have an
    empty host and path and are judged like any host without labels.
    """
    added = ("host", "path", "rule", "verdict", "blocked_share", "blocked_bound")
    kept = [c for c in pages.columns if c not in added]
    url = F.col(url_column)
    judged = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules if verdict == BLOCK]
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*blocking).cast("int"))
    reputation = host_reputation(judged.select("host", blocked.alias("blocked")), z).drop("labelled_pages")
    by_rule = F.when(blocked == 1, F.lit(BLOCK)).when(blocked == 0, F.lit(ALLOW))
    by_host = F.when(F.col("blocked_bound") > threshold, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.join(materialize(reputation, "url-reputation"), "host").select(
        *kept, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "blocked_share", "blocked_bound"
    )
