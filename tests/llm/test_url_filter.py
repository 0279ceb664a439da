"""URL rules against a plain loop over all rules. All URLs are made up for the test."""

from __future__ import annotations

import random
import re

from paystream.llm import url_filter

RULES = (*url_filter.RULES, ("shop.*/cart", "block"), ("*tracker*/", "block"), ("example.net/a.b", "block"), ("example.net/a", "allow"))


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    best = {}
    for rule, verdict in RULES:
        where, start = rule.split("/", 1)
        as_regex = lambda text, wild: wild.join(map(re.escape, text.split("*")))
        if host and re.match(r"([^/]*\.)?" + as_regex(where, "[^/]*") + as_regex("/" + start, ".*"), host + path, re.S):
            kind = "*" in rule
            best[kind] = max(best.get(kind, (0, "", "")), (len(rule), rule, verdict))
    rule, pattern = best.get(False), best.get(True)
    return host, path, rule and rule[1], pattern and pattern[1], (rule or pattern or (0, "", "allow"))[2]


def test_equals_plain_loop(spark):
    draw = random.Random(2)
    hosts = ["example.org", "www.Example.ORG", "badexample.org", "example.com", "org", "m.casino-win.example.net", "free-bets.net", "shop.x.net",
             "my-tracker-9.net", "example.net", "example.org:80", "user@example.org", "中文.org", "example.comx"]
    paths = ["", "/", "/es/", "/es/1.html", "/es", "/en/1", "/en/19/x", "/en/2", "/fr/a", "/de/a", "/DE/a", "/cart/9", "/a.b", "/aXb", "//de/"]
    urls = [draw.choice(["http://", "HTTPS://", "", "//"]) + h + p + draw.choice(["", "?q=/de/", "#x", "?u=http://a.org/"]) for h in hosts for p in paths]
    urls += [None, "", "://", "http://", "?x=http://example.org/es/1", urls[0], urls[0], "http://a.org/" + "x/" * 5000, "http://a.org/x\n/y"]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rows = url_filter.judged(pages, url_filter.rule_table(spark, RULES)).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["pattern"], r["verdict"]) for r in rows}
    assert len(rows) == len(urls)
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_rules_stand_under_their_rarest_token(spark):
    sites = spark.createDataFrame([("example.org/en/5",)] * 5 + [("a.org/es/",)], "site string")
    index = {r["rule"]: r["token"] for r in url_filter.rule_index(url_filter.rule_table(spark, RULES), sites).collect()}
    assert index["example.org/es/"] == "es" and index["example.org/en/1"] in ("en", "example") and index["*tracker*/"] == ""


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judged(pages, url_filter.rule_table(spark)).count() == 0


def test_no_python_in_the_plan(spark):
    pages = spark.createDataFrame([(1, "http://example.org/")], "page_id long, url string")
    plan = url_filter.judged(pages, url_filter.rule_table(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
