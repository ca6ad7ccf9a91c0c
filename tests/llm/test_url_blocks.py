"""Rules, and what they mean for redirects and canonical links."""

from paycanon.llm.url_blocks import Rule, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/x/", "block"), Rule("evil.net", "/", "block")]
PAGES = "page_id long, url string, host int"
LINKS = "url string, canonical string"


def _judged(spark, urls, links):
    pages = spark.createDataFrame([(k, u, 0) for k, u in enumerate(urls)], PAGES)
    found = judge_urls(pages, spark.createDataFrame(links, LINKS), RULES).orderBy("page_id").collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in found]


def test_parts_and_longest_rule(spark):
    urls = ["HTTP://A.Bad.ORG/x/1?q", "http://bad.org/y#t", "https://notbad.org/x/", "http://evil.net", "ftp://evil.net/a://b",
            None, "", "evil.net/", "x://h?://evil.net/"]
    assert _judged(spark, urls, []) == [
        ("a.bad.org", "/x/1", "bad.org/x/", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "/x/", "org/", "allow"),
        ("evil.net", "", None, "allow"), ("evil.net", "/a://b", "evil.net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("h", "", None, "allow")]


def test_aliases_inherit_and_allow_comes_first(spark):
    urls = [f"http://n.com/{k}" for k in range(6)] + ["http://ok.org/", "http://evil.net/z", "http://n.com/0"]
    links = [("http://n.com/0", "http://n.com/1"), ("http://n.com/1", "http://evil.net/unlisted"),  # blocked through a chain
             ("http://n.com/2", "http://evil.net/z"), ("http://ok.org/", "http://n.com/2"),          # an allow in the group wins
             ("http://n.com/3", "http://n.com/4"), ("http://n.com/3", "http://n.com/4"), (None, "http://n.com/5"),
             ("http://n.com/5", "http://n.com/5")]
    verdicts = [v for *_, v in _judged(spark, urls, links)]
    assert verdicts == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block", "block"]


def test_a_hub_and_a_long_chain_of_redirects(spark):
    chain = [f"http://c.com/{k:03d}" for k in range(200)]
    links = list(zip(chain, chain[1:])) + [(f"http://h.com/{k}", chain[50]) for k in range(500)] + [(chain[-1], "http://evil.net/")]
    assert {v for *_, v in _judged(spark, chain + [f"http://h.com/{k}" for k in range(500)], links)} == {"block"}


def test_no_pages(spark):
    assert _judged(spark, [], [("a://b", "a://c")]) == []
