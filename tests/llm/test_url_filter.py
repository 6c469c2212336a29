from vitrina.llm.url_filter import PAGE_RULES, judge_urls, rule_table

URLS = ["http://a.example.org/es/1?x", "https://EXAMPLE.org/en/15#t", "http://example.org/en/2", "http://badexample.org/es/1",
        "ftp://x.com/fr/9", "http://x.com/de/", "http://x.com/dex", "http://example.org", "no scheme org/", None, "", "http://",
        "http://example.net/?u=http://example.org/es/", "http://a.b.c.d.e.f.example.org/es/\nz", "http://x.com/fr/9" + "/y" * 30000]


def by_hand(url, rules):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([i for c in "/?#" if (i := rest.find(c)) >= 0] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:]
    path = path[:min([i for c in "?#" if (i := path.find(c)) >= 0] or [len(path)])]
    fits = [(len(rule), rule, verdict) for rule, verdict in rules
            if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_are_judged_by_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id long, url string, host string")
    rows = judge_urls(pages, rule_table(spark, PAGE_RULES)).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        assert tuple(r)[1:] == by_hand(URLS[r.page_id], PAGE_RULES)


def test_no_pages_and_no_usable_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, rule_table(spark, PAGE_RULES)).collect() == []
    pages = spark.createDataFrame([(None, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages, rule_table(spark, [("a.org", "block")])).first().verdict == "allow"
    assert judge_urls(pages, rule_table(spark, [("a.org/", "allow"), ("a.org/", "block")])).first().verdict == "block"
