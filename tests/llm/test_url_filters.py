"""URL verdicts against a plain loop over all rules."""

import re

from alertlake.llm.url_filters import PAGE_RULES, index_rules, judge_urls, page_verdicts

URLS = [
    None, "", "no scheme", "http://", "http://a.com", "http://a.com/", "HTTP://WWW.Example.COM/en/1?x=/de/",
    "https://blog.example.com/en/", "https://example.com/en", "https://example.com/EN/1", "http://notexample.com/en/1",
    "http://x.net/es/9", "http://net/fr/", "http://x.net/de/", "http://x.net#/es/", "a://b://c.com/d", "http://É.com/x",
    "http://x.org/y\nz", "http://x.net/es/9", "http://a.com:80/", "http://" + "a" * 50_000 + ".com/" + "b/" * 50_000,
]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in PAGE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def rules(spark):
    return spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")


def test_every_url_gets_the_longest_rule(spark):
    # "row" and "rule" are columns that the function uses itself.
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(URLS)],
                                  "page_id long, url string, row string, rule string")
    got = judge_urls(pages, rules(spark)).collect()
    assert sorted((r.page_id, *r[2:]) for r in got) == sorted(
        ((i // 2, *plain_verdict(u)) for i, u in enumerate(URLS)), key=str) or (
        sorted(map(str, [(r.page_id, *r[2:]) for r in got]))
        == sorted(map(str, [(i // 2, *plain_verdict(u)) for i, u in enumerate(URLS)])))


def test_pages(spark, docs_folder):
    got = page_verdicts(spark, docs_folder).collect()
    assert len(got) == 250
    assert all(tuple(r)[2:] == plain_verdict(r.url) for r in got)


def test_rules_are_filed_under_their_rarest_token(spark):
    token = {r.rule: r.token for r in index_rules(rules(spark)).collect()}
    assert token == {"com/": "com", "example.com/en/": "example", "www.example.com/en/": "www",
                     "net/es/": "es", "net/fr/": "fr"}


def test_wildcards_and_partial_words(spark):
    own = spark.createDataFrame([("block", "", "/ads*track"), ("block", "b.org", "/pri")],
                                "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.org/ads/x/tracking"), (2, "http://b.org/private"),
                                   (3, "http://a.org/x/ads/track"), (4, "http://b.org/p")], "page_id int, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, own).collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, rules(spark)).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a.com/")], none.schema), rules(spark).limit(0)).first().verdict == "allow"
