import itertools
import re

from zonestats.llm.url_filter import DEFAULT_RULES, judge_urls, rule_table


def brute_force(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, default))
    return host, path, best[2], best[3]


def test_matches_brute_force(spark):
    hosts = ["example.org", "A.Example.ORG", "notexample.org", "b.com", "com", "x.net", "", "a..com", "É.com", "org."]
    paths = ["", "/", "/es/1", "/en/1", "/en/12?x=://y", "/en/2", "/fr/#a", "/de/", "/de", "?q=/fr/", "#://org/"]
    urls = [None, "", "no scheme", "://", *(f"http://{h}{p}" for h, p in itertools.product(hosts, paths))]
    urls += urls[10:14]
    rules = [*DEFAULT_RULES, ("b.com", "", "block"), ("example.org", "/en/12", "allow")]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    table = rule_table(spark, [*rules, (None, "/", "block"), ("net", None, "block")])
    got = judge_urls(pages, table).collect()
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == brute_force(urls[r.page_id], rules), urls[r.page_id]
    assert {r.verdict for r in judge_urls(pages, table.limit(0), "block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), table).count() == 0
