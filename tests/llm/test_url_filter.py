"""URL filter: compared with one regular expression for each pattern, and with a scan over all rules."""

from __future__ import annotations

import random
import re

import numpy as np

from tiffin.llm.url_filter import Automaton, Rule, judge_urls

RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "Example.com/de/"), Rule("allow", "org/fr/"), Rule("block", "a*b/x?")]


def matches(pattern: bytes, text: bytes) -> bool:
    parts = re.findall(rb"(?s)\\.|.", pattern)
    shape = b"".join(b".*" if p == b"*" else b"." if p == b"?" else re.escape(p[-1:]) for p in parts)
    return re.fullmatch(shape, text, re.S) is not None


def test_automaton_equals_regular_expressions():
    rng = random.Random(5)
    for size in (0, 1, 3, 40):
        patterns = [bytes(rng.choices(b"ab*?", k=rng.randint(0, 9))) for _ in range(size)] + [b"\\*\\?b"] * (size > 1)
        texts = [bytes(rng.choices(b"ab?*", k=rng.randint(0, 12))) for _ in range(400)] + [b"*?b", b"a" * 3000]
        bounds = np.cumsum([0, *map(len, texts)])
        found = Automaton(patterns).first_match(np.frombuffer(b"".join(texts), np.uint8), bounds)
        assert found.tolist() == [next((i for i, p in enumerate(patterns) if matches(p, t)), -1) for t in texts]


def by_hand(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = []
    for rule in RULES:
        name, _, start = rule.place.lower().partition("/")
        if ("." + host).endswith("." + name) and path.startswith("/" + start):
            fit.append(rule)
    best = max(fit, key=lambda r: len(r.place), default=None)
    return (host, path, best.place if best else None, best.verdict if best else "allow")


def test_longest_rule_decides(spark):
    rng = random.Random(6)
    hosts = ["net", "a.net", "anet", "EXAMPLE.net", "www.example.net", "example.com", "x.example.COM", "b.org", "org", "a*b", "c.a*b", "aXb", "", "É.org", "net:80"]
    paths = ["", "/", "/en/", "/en", "/en/a/b", "/de/1", "/fr/", "/x?", "/x", "/a.net/", "?q=http://a.net/", "#/en/", "/de/\nx", "//en/"]
    urls = [f"{rng.choice(['http', '', 'x:y'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?a', '#b/'])}" for _ in range(600)]
    urls += [None, "", "net/", "http:/net/", "http://net/" + "long/" * 5000, "://", urls[0], urls[0]]
    rows = [(i if i % 7 else None, u, "x", 1) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, `match` int")
    got = judge_urls(pages, RULES, unwanted=()).collect()
    want = [(r[0], *by_hand(r[1])) for r in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_patterns_decide_where_no_rule_fits(spark):
    urls = {
        "http://casino.example.com/": "block",
        "http://www.casino-royal.com": "block",
        "http://example.com/casino": "allow",
        "http://example.com/login": "block",
        "http://example.com/login-tips": "allow",
        "http://spam.example.net/en/": "allow",
        "http://example.net/": "block",
        "http://loads.example.com/a": "allow",
        None: "allow",
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, RULES).orderBy("page_id").collect()] == list(urls.values())
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert judge_urls(pages, []).where("rule is not null").count() == 0
