"""Address rules against regular expressions and a plain reading of the rules."""

import random
import re

from feedmill.llm import queries
from feedmill.llm.url_rules import PatternAutomaton, UrlRule, judge_urls

SITES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Invented addresses, odd ones included.
URLS = [None, "", "no scheme", "://", "http://", "http://ORG/", "http://org", "https://a.ORG?x=/", "https://Example.org/es/1", "https://www.example.org/en/12#top",
        "http://notexample.org/es/", "http://example.org.evil.net/es/", "http://x.net/example.org/es/", "http://b.com/fr/", "http://b.com/FR/", "http://com/de/?q=1",
        "ftp://user@x.com:80/de/", "http://x.net/a://b.org/", "http://é.org/ü", "http://spam-farm.example.net/en/1", "http://x.net/spam", "http://x.net/" + "long/" * 20_000]


def _expression(pattern):
    parts = re.findall(r"\\(.)|(\*+)|(\?)|(.)", pattern, re.DOTALL)
    return re.compile("".join((".*" if len(stars) > 1 else "[^/]*") if stars else "[^/]" if one else re.escape(escaped or plain)
                              for escaped, stars, one, plain in parts), re.DOTALL)


def test_patterns_match_like_regular_expressions():
    random.seed(5)
    for _ in range(400):
        patterns = ["".join(random.choices(["a", "b", "/", "*", "**", "?", "é", "\\*"], k=random.randint(0, 50))) for _ in range(5)] + ["**"] * random.randint(0, 1)
        texts = ["".join(random.choices("ab/é*x", k=random.randint(0, 12))) for _ in range(20)]
        wanted = [max((i for i, p in enumerate(patterns) if _expression(p).fullmatch(t)), default=-1) for t in texts]
        assert PatternAutomaton(patterns).last_match(texts).tolist() == wanted


def test_the_longest_site_rule_decides(spark, tmp_path):
    spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    for n, url in enumerate(URLS):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in SITES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (found[n].host, found[n].path, found[n].rule) == (host, path, rule)
        assert found[n].verdict == (SITES[rule] if rule else "block" if "spam" in host else "allow")


def test_addresses_keep_their_other_columns(spark):
    rows = spark.createDataFrame([("a://b/c", 1, "x"), ("a://b/c", 1, "x")], "url string, host int, verdict string")
    judged = judge_urls(rows, [UrlRule(("b/?",), "block", "mine")], "verdict").collect()
    assert [(r.host, r.verdict.rule, r.verdict.verdict) for r in judged] == [(1, "mine", "block")] * 2
    assert judge_urls(rows.limit(0), [], "judged").count() == 0
