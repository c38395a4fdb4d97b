"""URL parts and rules against plain Python; reputations by what they must do."""

import re

from flowsight.llm import url_reputation as ur


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(r, v) for r, v in ur.RULES if path.startswith(r[r.index("/"):])
            and ("." + host).endswith("." + r[:r.index("/")])]
    return host, path, max(fits, key=lambda f: len(f[0])) if fits else None


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "x://org",
            "x://org/", "x://notorg/a", "http://a.com/fr/://b", "http://a.com/de", "http://a.com/de/#", "http://ÄB.com?q",
            "http://user@b.com:80/fr/\n/x", "a://b://c/d", "http://example.org/en/1" + "9" * 50_000] * 2
    pages = spark.createDataFrame([(i, u, "allow") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in ur.judge_pages(pages).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = by_hand(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule[0])
        assert got[i].verdict == rule[1] if rule else got[i].verdict in ("allow", "block")
    assert ur.judge_pages(pages.limit(0)).count() == 0


def test_reputation_shrinks(spark):
    rows = [(f"h{i}.bad.com", 0) for i in range(40) for _ in range(5)] + [(f"h{i}.good.com", 1) for i in range(40) for _ in range(5)]
    rows += [("new.bad.com", None), ("new.good.com", None), ("once.good.com", 0), ("far.co.uk", None), ("10.0.0.1", None)]
    got = {r.host: r for r in ur.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["new.bad.com"].upper < 0.5 < got["new.good.com"].mean
    assert got["new.good.com"].mean > got["once.good.com"].mean > got["h1.bad.com"].mean
    assert 0.3 < got["far.co.uk"].mean < 0.7 and got["h1.bad.com"].n == 5


def test_judged_urls_decide_pages_without_a_rule(spark):
    """Invented hosts: complaints about one of them block its other pages, and those of its new subdomain."""
    pages = spark.createDataFrame(
        [(1, "http://a.spam.net/x"), (2, "http://new.spam.net/"), (3, "http://fine.net/"), (4, "http://spam.org/")], "page_id long, url string")
    judged = [("http://a.spam.net/%d" % i, 0) for i in range(60)] + [("http://b.spam.net/%d" % i, 0) for i in range(60)]
    judged += [("http://h%d.fine.net/" % i, 1) for i in range(200)] + [("http://fine.net/", None), (None, 1)]
    outcomes = spark.createDataFrame(judged, "url string, good int")
    got = {r.page_id: r.verdict for r in ur.judge_pages(pages, outcomes=outcomes).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}
