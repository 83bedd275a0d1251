"""Verdicts of urls: given rules against plain Python, mined rules against counting."""

from itertools import combinations

from pyspark.sql import functions as F

from pricelens.llm.urls import Rule, fitting_rule, host_and_path, judge_urls, mine_rules

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_host_and_path(spark):
    urls = {
        None: ("", ""), "": ("", ""), "example.com/a": ("", ""), "http://": ("", ""), "x://A.É.Com": ("a.É.com", ""),
        "http://a.com?q=/b#c": ("a.com", ""), "http://a.com/B/c?d/e": ("a.com", "/B/c"), "http://a.com#/b": ("a.com", ""),
        "http://a.com/go?to=http://b.net/": ("a.com", "/go"), "http://a\n.com/b\nc": ("a\n.com", "/b\nc"),
        "http://" + "a." * 50_000 + "com/" + "b/" * 50_000: ("a." * 50_000 + "com", "/" + "b/" * 50_000),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0]: (r[1], r[2]) for r in df.select("url", *host_and_path(F.col("url"))).collect()} == urls


def test_longest_rule_wins(spark):
    cases = [("a.com", "/x", "com/"), ("a.com", "", None), ("acom", "/", None), ("example.com", "/en/1", "example.com/en/"), ("x.example.com", "/en", "com/"),
             ("b.www.example.com", "/en/", "www.example.com/en/"), ("myexample.com", "/en/", "com/"), ("", "", None), ("net", "/es/", "net/es/"), ("org", "/es/", None)]
    df = spark.createDataFrame(cases, "host string, path string, expected string")
    rows = df.select("expected", fitting_rule(F.col("host"), F.col("path"), RULES)["rule"].alias("rule")).collect()
    assert [r["rule"] for r in rows] == [c[2] for c in cases]


def test_mined_rules_equal_counting(spark):
    urls = [(f"s{i % 3}.{'net' if i % 2 else 'com'}", f"/{'en' if i % 5 else 'de'}/{i}", "block" if i % 2 and i % 5 else "allow") for i in range(120)]
    sets = [({*(f"host={t}" for t in h.split(".")), *(f"path={t}" for t in p.split("/") if t)}, v) for h, p, v in urls]
    expected = {}
    for size in range(1, 5):
        for combo in {c for s, _ in sets for c in combinations(sorted(s), size)}:
            verdicts = [v for s, v in sets if set(combo) <= s]
            for v in ("allow", "block"):
                n = verdicts.count(v)
                if n >= 0.05 * len(urls) and n >= 0.9 * len(verdicts):
                    expected[combo, v] = round(n / len(verdicts), 9)
    found = mine_rules(spark.createDataFrame(urls, "host string, path string, verdict string"), 0.05, 0.9).collect()
    assert {(tuple(sorted(r["tokens"])), r["verdict"]): round(r["confidence"], 9) for r in found} == expected
    assert expected and all(r["key"] in r["tokens"] for r in found)


def test_pages_of_any_kind(spark):
    urls = [f"http://s{i}.net/{'es' if i % 2 else 'shop'}/{i}" for i in range(40)] + [f"https://s{i}.com/blog/{i}" for i in range(40)]
    urls += ["http://a.org/es/1", "http://a.org/blog/1", "http://a.org/blog/1", None, "", "no url", "http://a.org/" + "es/" * 20_000]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)], "page_id long, url string, rule string, verdict string")
    rows = judge_urls(pages, RULES).select("page.page_id", "page.rule", F.col("rule").alias("given"), "verdict").orderBy("page_id").collect()
    assert [r["page_id"] for r in rows] == list(range(len(urls))) and {r[1] for r in rows} == {"r"}
    assert [(r["given"], r["verdict"]) for r in rows[80:]] == [
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]
    assert {(r["given"], r["verdict"]) for r in rows[:40:2]} == {(None, "block")}  # labelled pages of this host end are all blocked
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, []).collect()} == {"allow"}


def test_rules_come_from_whole_urls(spark):
    """The word that decides stands behind many others."""
    urls = [(f"a.b.c.d.e.f.g.h.i.s{i}.net", "/" + "/".join(f"d{k}" for k in range(12)) + ("/sale" if i % 2 else "/news"), "block" if i % 2 else "allow") for i in range(40)]
    found = mine_rules(spark.createDataFrame(urls, "host string, path string, verdict string"), 0.2, 0.9)
    assert {(r["tokens"][0], r["verdict"]) for r in found.where("size(tokens) = 1").collect()} == {("path=sale", "block"), ("path=news", "allow")}
