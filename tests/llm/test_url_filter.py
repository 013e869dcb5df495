"""URL verdicts against a plain loop over all rules, on made-up addresses."""

import re

import pytest

from shelfwise.llm import url_filter
from shelfwise.llm.storage import ready

URLS = [None, "", "no scheme.org/x", "http://a.org", "http://a.org/", "HTTP://WWW.Example.ORG/es/x?y=/en/1", "x://example.org/en/1",
        "x://notexample.org/en/1", "x://org/en/12#a", "x://org?x/en/1", "x://b.com/fr/ü", "x://b.com/de/" + "long" * 50_000,
        "x://b.com/De/", "://://example.org/es/", "x://a.com:80/fr/", "x://cheap-pills.net/", "x://.org/\nes/", "x:// example.org/es/"]
RULES = url_filter.RULES + [("block", None, None), (None, "net", "/"), ("allow", "COM", "/de/"), ("allow", "a.org/", ""), ("block", "b.com", None)]


def judged(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for verdict, name, start in rules:
        name, start = re.sub("[A-Z]", lambda m: m[0].lower(), name or ""), start or ""
        if verdict and (host == name or host.endswith("." + name)) and path.startswith(start):
            fits.append((len(name + start), len(name), name + start, verdict))
    if fits:
        return host, path, *max(fits)[2:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(url_filter.UNWANTED) else "allow"


@pytest.mark.parametrize("broadcast", [url_filter.BROADCAST_RULES, 0])
@pytest.mark.parametrize("rules", [url_filter.RULES, RULES, []])
def test_verdicts_equal_a_loop_over_the_rules(spark, monkeypatch, broadcast, rules):
    monkeypatch.setattr(url_filter, "BROADCAST_RULES", broadcast)
    rows = [(k % 15, url, "x", "y") for k, url in enumerate(URLS + URLS[3:6])] + [(None, URLS[3], None, None)]
    pages = ready(spark).createDataFrame(rows, "page_id long, url string, host string, digest string")
    found = url_filter.judge(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((row[0], *judged(row[1], rules))) for row in rows)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge(pages, spark.createDataFrame(RULES, "verdict string, host string, path string")).count() == 0
