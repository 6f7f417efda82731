import re

import numpy as np
import pandas as pd

from tidyfeed.llm import url_filter

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("com", "/de/", "block")]

# Made-up addresses.
URLS = [
    "https://Www.Good.ORG/a?b#c",
    "http://bad.org/x/1",
    "http://sub.bad.org/x/1",
    "http://notbad.org/x/1",
    "http://a.com/de/5",
    "http://a.com/en/5",
    "http://a.com",
    "http://b.net?q=http://c.org/",
    "mailto:someone",
    "",
    None,
    "x://y://z/p\nq",
    "https://müll.example.net/ÄÖ#",
]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "h", "p", "v") for i, u in enumerate(urls)], "page_id bigint, url string, host string, path string, verdict string")


def judge_urls(pages, outcomes, rules):
    table = pages.sparkSession.createDataFrame(rules, "rule_host string, prefix string, decision string")
    return url_filter.judge_urls(pages, outcomes, table)


def outcomes(spark, rows):
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_hosts_paths_and_rules(spark):
    judged = {r.page_id: r for r in judge_urls(pages(spark, URLS), outcomes(spark, []), RULES).collect()}
    for i, url in enumerate(URLS):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
        path = found[2] if found else ""
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (judged[i].host, judged[i].path, judged[i].rule, judged[i].verdict) == (host, path, rule, verdict)


def test_reputation_needs_evidence_and_is_inherited(spark):
    labelled = [(f"http://a.farm.net/{i}", True) for i in range(200)] + [("http://new.net/1", True)]
    labelled += [(f"http://s{i % 50}.fine.net/{i}", i % 40 == 0) for i in range(800)] + [("http://fine.net/", None)]
    asked = ["http://a.farm.net/9", "http://b.farm.net/9", "http://new.net/9", "http://s1.fine.net/9", "http://unseen.se/9"]
    judged = judge_urls(pages(spark, asked * 2), outcomes(spark, labelled), []).collect()
    verdicts = {(r.page_id % 5, r.verdict) for r in judged}
    assert len(judged) == 10 and all(0 <= r.bad_rate_bound <= 1 for r in judged)
    assert verdicts == {(0, "block"), (1, "block"), (2, "allow"), (3, "allow"), (4, "allow")}


def test_quantiles_of_the_beta_distribution():
    rng = np.random.default_rng(8)
    a, b = (pd.Series(x) for x in ([3.0, 20.0, 150.0, 0.8, 5000.0, 40.0], [40.0, 20.0, 9.0, 30.0, 70.0, 0.3]))
    for share in (0.05, 0.5):
        for i, bound in enumerate(url_filter.beta_quantile(a, b, share)):
            assert abs((rng.beta(a[i], b[i], 200_000) < bound).mean() - share) < 0.01, (a[i], b[i])


def test_registered_domains(spark):
    cases = {"shop.com.sg": "shop.com.sg", "a.shop.com.sg": "shop.com.sg", "x.y.de": "y.de", "me.github.io": "me.github.io", "b.me.github.io": "me.github.io", "localhost": "localhost"}
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    labels = url_filter.suffix_labels(hosts.host, url_filter.SHARED_DOMAINS)
    assert {r.host: r.domain for r in hosts.select("host", url_filter._last_labels(hosts.host, labels + 1).alias("domain")).collect()} == cases


def test_empty_table(spark):
    assert judge_urls(pages(spark, []), outcomes(spark, [("http://a.net/", True)]), RULES).count() == 0
