import re

import samples

from rowtide.llm.url_filter import PATTERNS, HostRule, host_and_path, judge_urls

HOSTS = [HostRule("org", "/", "allow"), HostRule("x.org", "/a/", "block"), HostRule("x.org", "/a/b", "allow"), HostRule("com", "/de", "block")]


def brute_force(url):
    host, path = host_and_path(url)
    fits = [r for r in HOSTS if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    return host, path, None, "block" if any(re.search(p.pattern, (url or "").lower()) for p in PATTERNS) else "allow"


def test_equals_running_every_rule(spark):
    urls = [None, "", "x.org/a/", "http://", "http://X.ORG", "HTTP://www.x.org/a/b?q", "http://x.org/a/c#d", "http://notx.org/a/",
            "ftp://a.com/de", "http://a.com?/de", "http://a.com/DE", "http://ads.site.net/", "http://loads.site.net/", "http://a-ads.net",
            "http://a.net/login", "http://a.net/blog/in?cart=1", "http://a.net/wp-admin/x", "http://é.org/ü", "a://b://c.org/"]
    pages = spark.createDataFrame([(i % 17, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    got = samples.table(judge_urls(pages, HOSTS), "page_id", "host", "path", "rule", "verdict")
    assert got == sorted(((i % 17, *brute_force(u)) for i, u in enumerate(urls * 2)), key=repr)
    assert judge_urls(pages.limit(0), HOSTS).count() == 0


def test_host_and_path():
    assert host_and_path("http://A.b/C?d/e#f") == ("a.b", "/C")
    assert host_and_path("http://a#b/c") == ("a", "")
    assert host_and_path("no scheme/") == ("", "")
