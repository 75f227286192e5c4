"""URL verdicts against a plain reading of rules and of the same estimates."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from curata.llm import hot_keys
from curata.llm.url_reputation import host_reputation, with_verdicts

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def test_rules_and_parts(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "example.com/en/": ("", "", None),
        "http://example.com/en/1?x#y": ("example.com", "/en/1", "example.com/en/"),
        "http://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
        "http://a.www.example.com/en/é": ("a.www.example.com", "/en/é", "www.example.com/en/"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/"), "http://example.com": ("example.com", "", None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"), "http://É.net/fr/a://b.com/": ("É.net", "/fr/a://b.com/", "net/fr/"),
        "http://net/es/\nx?": ("net", "/es/\nx", "net/es/"), "http://a.com:80/": ("a.com:80", "/", None), "http://x.org#/?": ("x.org", "", None),
        "http://b.net?q=/fr/": ("b.net", "", None), "\n://com/": ("com", "/", "com/"),
    }
    pages = spark.createDataFrame([(k, url, "kept", "gone") for k, url in enumerate([*cases, *cases])], "page_id long, url string, size string, host string")
    found = with_verdicts(pages, RULES).collect()
    assert len(found) == 2 * len(cases) and {r.size for r in found} == {"kept"}
    for r in found:
        assert (r.host, r.path, r.rule) == cases[r.url]
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert with_verdicts(pages.where("false"), RULES).collect() == []


def plain_reputation(rows):
    """Bound of every host; the levels and formulas as documented, in plain Python."""
    suffix = lambda h: next((s for s in ("co.uk",) if h == s or h.endswith(f".{s}")), h.rsplit(".", 1)[-1])
    domain = lambda h: ".".join([*h[: -len(suffix(h)) - 1].split(".")[-1:], suffix(h)]) if h != suffix(h) else f".{h}"
    known = [b for _, b in rows if b is not None]
    parents = {None: ((sum(known) + 1) / (len(known) + 2), len(known) + 2)}
    for level, parent in ((suffix, lambda h: None), (domain, suffix), (lambda h: h, domain)):
        counts, above = defaultdict(lambda: [0, 0]), {}
        for host, blocked in rows:
            counts[level(host)][0] += blocked is not None
            counts[level(host)][1] += bool(blocked)
            above[level(host)] = parents[parent(host)]
        chance = {k: m * (1 - m) for k, (m, _) in above.items()}
        overlap = sum((b - n * above[k][0]) ** 2 - n * chance[k] for k, (n, b) in counts.items())
        most = sum(n * (n - 1) * chance[k] for k, (n, _) in counts.items())
        strength = min(max(most / overlap - 1, 0.5), 1000) if most and overlap > 0 else 1000
        parents, bounds = {}, {}
        for k, (n, b) in counts.items():
            prior, certainty = above[k]
            worth = 1 / (1 / strength + 1 / certainty)
            share = (worth * prior + b) / (worth + n)
            parents[k] = share, worth + n
            bounds[k] = share - 2.33 * math.sqrt(share * (1 - share) / (worth + n + 1))
    return bounds


@pytest.mark.parametrize("hot", [1000, 3])
def test_bounds_equal_plain_estimates(spark, monkeypatch, hot):
    monkeypatch.setattr(hot_keys, "HOT", hot)
    rng = random.Random(2)
    rate = {f"{a}.{b}.{c}": rng.random() ** 3 for a in "abcd" for b in "xyz" for c in ("com", "org", "co.uk")}
    hosts = [*rate, "", "localhost", "co.uk"]
    rows = [(h, rng.random() < rate.get(h, 0.5) if rng.random() < 0.7 else None) for h in (hosts[int(rng.paretovariate(0.5)) % len(hosts)] for _ in range(3000))]
    rows += [("new.x.com", None), ("new.info", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame([*rows, (None, True)], "host string, blocked boolean")).collect()}
    plain = plain_reputation(rows)
    assert found.keys() == plain.keys()
    for host, bound in plain.items():
        assert found[host].bound == pytest.approx(bound, abs=1e-6) and found[host].size == sum(h == host for h, _ in rows)


def test_bad_neighbourhoods_are_blocked_and_unknown_ones_are_not(spark):
    urls = [f"http://{h}.bad.net/fr/{k}" for h in "abcdef" for k in range(30)] + [f"http://{h}.com/{k}" for h in "abcdefgh" for k in range(60)]
    urls += ["http://new.bad.net/en/", "http://a.bad.net/en/", "http://new.org/"]
    found = {r.url: r.verdict for r in with_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert [found[u] for u in urls[-3:]] == ["block", "block", "allow"]
