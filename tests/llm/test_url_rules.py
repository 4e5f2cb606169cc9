"""URL rules against a plain loop over made-up URLs."""

import random
import re

from ordermart.llm.url_rules import PAGE_RULES, judge_pages, judge_urls

RULES = [*PAGE_RULES, ("example.net", "/en/a", "block"), ("blog.example.net", "/", "allow"), ("xample.net", "/", "block")]


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow"))


def urls():
    rng = random.Random(5)
    hosts = ["net", "example.net", "EXAMPLE.net", "blog.example.net", "a.blog.example.net", "example.com", "org", "x.org",
             "xample.net", "", "..", "bücher.example.net", "example.net:80", "İ.org"]
    paths = ["", "/", "/en/", "/en", "/en/a?x=1", "/de/x#y", "/fr/?q", "?/en/", "#/", "/en/a/://b"]
    made = ["http" + "://" + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    return [*made, None, "", "example.net/en/", "://", "a://b://c", *["http://example.net/en/1"] * 300]


def test_verdicts_match_a_plain_loop(spark):
    rows = list(enumerate(urls()))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    # A NULL makes a rule void.
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("org", None, "block")],
                                  "host string, path string, verdict string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found == {i: plain(u, RULES) for i, u in rows}


def test_odd_tables(spark):
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, rules).count() == 0
    pages = spark.createDataFrame([(None, "http://a.net/", "x", 1), (1, None, "y", 2), (1, None, "y", 2)],
                                  "page_id long, url string, host string, part int")
    assert sorted(r.verdict for r in judge_urls(pages, rules).collect()) == ["allow", "allow", "block"]
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_all_pages_are_judged(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark, f"{data_root}/sf0.01").collect()}
    assert found == {r.page_id: plain(r.url, PAGE_RULES) for r in pages.select("page_id", "url").collect()}
