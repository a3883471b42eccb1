"""URL verdicts against plain rule matching, and exact cascades."""

import re

import numpy as np

from rebuy.llm.urls import RULES, build_cascade, judge_urls, page_verdicts

ODD = [
    None, "", "no scheme.org/x", "http://", "https://EXAMPLE.org/es/x?q#f", "http://a.example.org/en/17", "http://example.org", "http://example.org?x/",
    "http://notexample.org/es/", "x://com/fr/", "http://a.b.com/fr", "http://a.com/de/#z", "http://a..com/de/", "http://org:80/", "a://b://c.org/", "http://É.ORG/\nes/", "http://x.org/a\n?b",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(ODD)], "page_id long, url string, rule string, host int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {i: plain(u) for i, u in enumerate(ODD)}
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_pages_match_plain_rules(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in page_verdicts(spark, folder).collect()}
    assert found == {i: plain(u) for i, u in urls.items()}
    assert len({v[2] for v in found.values()}) > 3


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(50_000).withColumnRenamed("id", "key")
    listed = np.arange(0, 50_000, 97)
    cascade = build_cascade(listed, universe)
    assert np.array_equal(np.flatnonzero(cascade.holds(np.arange(50_000))), listed)
    assert len(cascade.levels) > 2 and sum(len(level.bits) for level in cascade.levels) < 20 * len(listed)
