from reelgrid.llm.url_rules import RULES, judge_urls, rule_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
URLS = [
    "http://example.org/es/1", "https://www.Example.ORG/en/12?x=/es/", "http://example.org/en/2", "http://notexample.org/es/1", "http://a.b.com/fr/", "http://com/de/x#y",
    "http://a.com/fr", "http://example.org", "http://example.org?x", "ftp://x.net/es/", "no scheme/es/", "", None, "http://", "http:///es/", "http://example.org./es/",
    "http://a.com/fr/1", "http://a.com/fr/1", "http://É.com/de/ü", "a://b.org/c://d.com/de/", "http://" + "s." * 500 + "example.org/es/" + "p" * 5000,
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].translate(LOWER), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id long, url string, host string")
    for prefix_bytes in (4, 0):  # without a prefix every digest meets every rule, and only the full digest decides
        found = [tuple(row) for row in judge_urls(pages, rule_table(spark, RULES), prefix_bytes=prefix_bytes).collect()]
        assert sorted(found, key=str) == sorted([(i, *expected(url)) for i, url in enumerate(URLS)] + [(0, *expected(URLS[0]))], key=str)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rule_table(spark, [])).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).collect() == []
