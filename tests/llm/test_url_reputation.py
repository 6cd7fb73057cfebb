from orderlens.llm.url_reputation import filter_urls, host_reputation

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))


URLS = [
    ("http://WWW.Example.com/en/1?x=/y#z", "www.example.com", "/en/1", "www.example.com/en/"),
    ("https://m.example.com/en/2", "m.example.com", "/en/2", "example.com/en/"),
    ("https://example.com/de/2", "example.com", "/de/2", "com/"),
    ("https://badexample.com/en/2", "badexample.com", "/en/2", "com/"),
    ("https://example.com", "example.com", "", None),
    ("https://a.org?u=http://example.com/en/", "a.org", "", None),
    ("https://É.com/a\nb", "É.com", "/a\nb", "com/"),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_urls_split_and_match_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u[0], "old") for i, u in enumerate(URLS)], "id int, url string, host string")
    got = sorted(filter_urls(pages, RULES).collect(), key=lambda r: r["id"])
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in got] == URLS
    assert all(r["verdict"] == dict(RULES)[r["rule"]] for r in got if r["rule"])


def test_hosts_without_labels_follow_their_domain_and_unknown_suffixes_are_left_alone(spark):
    outcomes = [("a.bad.net", 1)] * 40 + [("b.bad.net", 1)] * 20 + [("c.bad.net", None), ("x.fine.net", 0), ("new.org", None)]
    outcomes += [("x.fine.net", 0)] * 60 + [("one.fine.net", 1)]
    got = {r["host"]: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, blocked int")).collect()}
    assert got["a.bad.net"]["blocked_bound"] > 0.5
    assert got["x.fine.net"]["blocked_share"] < 0.1
    assert got["x.fine.net"]["blocked_share"] < got["one.fine.net"]["blocked_share"] < 1
    assert got["c.bad.net"]["blocked_share"] > 0.8
    assert got["new.org"]["blocked_share"] == 0.5 and got["new.org"]["blocked_bound"] < 0.1


def test_addresses_with_equal_ends_share_no_domain(spark):
    outcomes = [("10.0.7.7", 1)] * 60 + [("[::7.7]:80", 0)] * 60 + [("99.1.7.7:8080", None), ("99.1.7.7", None)]
    got = {r["host"]: r["blocked_share"] for r in host_reputation(spark.createDataFrame(outcomes, "host string, blocked int")).collect()}
    assert got["10.0.7.7"] > 0.9 and got["[::7.7]:80"] < 0.1
    assert 0.3 < got["99.1.7.7"] < 0.7 and got["99.1.7.7"] == got["99.1.7.7:8080"]


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
