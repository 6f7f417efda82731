"""Judge page addresses by curated rules and, where none fits, by the host's reputation.

Labelled page outcomes are counted per host. A host's rate of bad pages is shrunk towards that of
its registered domain, the domain's towards its suffix, and the suffix's towards all pages, each
through a beta-binomial prior whose weight is fitted to the spread of the rates on that level. A
page is blocked when its host is bad beyond reasonable doubt.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm.quality import fit_beta_prior
from tidyfeed.session import ship_package

# Below two-letter country codes these labels are no names of their own: anyone can register under them.
OPEN_LABELS = ("ac", "co", "com", "edu", "gob", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
# Services that give each customer a host of their own.
SHARED_DOMAINS = ("blogspot.com", "github.io", "gitlab.io", "netlify.app", "vercel.app", "wordpress.com")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    certainty: float = 0.95,
    shared_domains: tuple[str, ...] = SHARED_DOMAINS,
) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``bad_rate_bound`` and ``verdict``.

    ``outcomes`` holds labelled pages: ``url`` and ``bad`` (boolean; NULL is ignored). ``rules`` holds
    ``rule_host``, ``prefix`` of the path and ``decision``; a rule fits its host and all subdomains,
    and the longest that fits wins. Without a rule, a page is blocked if the lower posterior bound of
    its host's rate of bad pages exceeds ``max_bad_rate``. A host without labelled pages is judged by
    the nearest level that has some; with no outcomes at all, every such page is allowed. A NULL
    address, or one without ``://``, has an empty host and path and is allowed. Repeated rows are
    judged alike; an empty table gives no rows; other columns are not read. All rules of one host
    are tried together, so a host may have thousands of them, but not millions.
    """
    located = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    hosts = located.select("host").distinct().where("host != ''")
    known = host_reputation(outcomes, hosts, certainty, shared_domains).join(rules_of_hosts(hosts, rules), "host", "left")
    fitting = F.get(F.filter("rules", lambda r: F.col("path").startswith(r.prefix)), F.lit(0))
    bad = F.coalesce(F.col("bad_rate_bound"), F.lit(0.0)) > max_bad_rate
    return located.join(known, "host", "left").withColumn("fitting", fitting).select(
        F.col("id").alias(id_col), "host", "path", F.col("fitting.name").alias("rule"), "bad_rate_bound",
        F.coalesce(F.col("fitting.decision"), F.when(bad, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_labels(host: Column, shared_domains: tuple[str, ...]) -> Column:
    """How many labels at the host's end belong to no one: 1 for ``com``, 2 for ``co.uk``."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.rlike(rf"^(?:{'|'.join(OPEN_LABELS)})\.[a-z]{{2}}$") | two.isin(*shared_domains), 2).otherwise(1)


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``, all rules for it and for the domains above it, the longest first."""
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    above = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(depth)), lambda i: _last_labels(F.col("host"), i))))
    name = F.concat("rule_host", "prefix")
    rule = F.struct((-F.char_length(name)).alias("minus_length"), name.alias("name"), "prefix", "decision")
    return (
        hosts.select("host", above.alias("rule_host")).join(rules, "rule_host")
        .groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))
    )


def _last_labels(host: Column, labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -labels)


def host_reputation(outcomes: DataFrame, hosts: DataFrame, certainty: float, shared_domains: tuple[str, ...] = SHARED_DOMAINS) -> DataFrame:
    """``host`` and ``bad_rate_bound``, above which its rate of bad pages lies with probability ``certainty``."""
    labelled = outcomes.where(F.col("bad").isNotNull()).groupBy(host_of(F.col("url")).alias("host")).agg(
        F.count("*").alias("pages"), F.sum(F.col("bad").cast("bigint")).alias("failures")
    )
    own = suffix_labels(F.col("host"), shared_domains)
    by_host = hosts.join(labelled.where("host != ''"), "host", "full").select(
        "host",
        _last_labels(F.col("host"), own + 1).alias("domain"),
        _last_labels(F.col("host"), own).alias("suffix"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("failures", F.lit(0)).alias("failures"),
    )
    totals = [F.sum("pages").alias("pages"), F.sum("failures").alias("failures")]
    by_domain = by_host.groupBy("suffix", "domain").agg(*totals)
    by_suffix = by_domain.groupBy("suffix").agg(*totals)
    pages, failures = by_suffix.agg(*totals).first()
    overall = F.lit(((failures or 0) + 0.5) / ((pages or 0) + 1))
    suffixes = by_suffix.select("suffix", _shrunk_rate(overall, _prior_weight(by_suffix)).alias("suffix_rate"))
    domains = by_domain.join(suffixes, "suffix").select("domain", _shrunk_rate(F.col("suffix_rate"), _prior_weight(by_domain)).alias("domain_rate"))
    weight = _prior_weight(by_host)
    bad = F.col("failures") + weight * F.col("domain_rate")
    good = F.col("pages") - F.col("failures") + weight * (1 - F.col("domain_rate"))
    ship_package(hosts.sparkSession)

    @F.pandas_udf("double")
    def lower_bound(a: pd.Series, b: pd.Series) -> pd.Series:
        return beta_quantile(a, b, 1 - certainty)

    return by_host.join(domains, "domain").select("host", lower_bound(bad, good).alias("bad_rate_bound"))


def _prior_weight(groups: DataFrame) -> float:
    """How many pages the level above counts for: few where rates differ much, many where they agree."""
    return sum(fit_beta_prior(groups.where("pages > 0")))


def _shrunk_rate(above: Column, weight: float) -> Column:
    return (F.col("failures") + weight * above) / (F.col("pages") + weight)


def beta_quantile(a: pd.Series, b: pd.Series, share: float) -> pd.Series:
    """The rate below which ``share`` of a beta distribution lies, for positive ``a`` and ``b`` of any size.

    The density is summed up over the rate's logit, on a grid that is fine around 0 and reaches far out.
    """
    logit = np.sinh(np.linspace(-9, 9, 1201))
    log_rate, log_rest = -np.logaddexp(0, -logit), -np.logaddexp(0, logit)
    found = []
    for start in range(0, len(a), 1000):
        shape = slice(start, start + 1000)
        log_density = np.outer(a[shape], log_rate) + np.outer(b[shape], log_rest)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        steps = (density[:, 1:] + density[:, :-1]) / 2 * np.diff(logit)
        below = np.cumsum(steps, axis=1) / steps.sum(axis=1, keepdims=True)
        found += [np.exp(np.interp(share, row, log_rate[1:])) for row in below]
    return pd.Series(found, dtype=float)
