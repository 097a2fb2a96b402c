"""URL verdicts: rules against a version in plain Python, the classifier on held-out hosts. All URLs are made up."""

import random
import re

import pytest

from tablesmith.llm import urls


def parts(url):
    at = (url or "").find("://")
    if at < 0:
        return "", ""
    rest = url[at + 3:]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule(host, path):
    fit = [r for r, _ in urls.RULES if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
    return max(fit, key=len, default=None)


ODD = [None, "", "no scheme", "://", "http://", "HTTP://A.Example.NET/EN/x", "http://example.net/en/1", "http://notexample.net/en/1",
       "http://example.net", "http://example.net?x=/en/", "http://x.org/fr/#/de/", "http://É.org/fr/é", "a://b://c.net/d",
       "http://example.com/de/", "http://example.com/de", "http://u@example.com:80/de/x", "http://x.net/\nnew?line", "http://net/", "\nhttp://a.net/x"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeiourstln", k=draw.randint(4, 8)))
    junk = [f"http://{draw.choice(['casino', 'cheappills', 'poker'])}{draw.choice(['', '-', '.'])}{word()}.example.com/{word()}/{i}" for i in range(200)]
    fine = [f"https://{word()}.example.com/{word()}/{i}" for i in range(400)]
    rows = [(u, "block") for u in junk] + [(u, "allow") for u in fine]
    draw.shuffle(rows)
    return rows


def test_rules_and_parts(spark, labelled):
    known = spark.createDataFrame(labelled, "url string, label string")
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(ODD)] + [(1, "http://x.net/", "", ""), (None, "http://x.net/", "", "")],
                                  "page_id long, url string, host string, score string")
    got = urls.judge_urls(pages, known).collect()
    assert len(got) == len(ODD) + 2
    for row in got[:len(ODD)]:
        host, path = parts(ODD[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule(host, path)), ODD[row.page_id]
        if row.rule:
            assert row.verdict == dict(urls.RULES)[row.rule]
        elif not host:
            assert row.verdict == "allow" and row.score is None
        else:
            assert row.verdict == ("block" if row.score >= 0.5 else "allow")


def test_held_out_accuracy(spark, labelled):
    train = spark.createDataFrame(labelled[:400], "url string, label string")
    rest = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(labelled[400:])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(rest, train, rules=()).collect()}
    right = sum(got[i] == label for i, (_, label) in enumerate(labelled[400:]))
    assert right / len(got) >= 0.95


def test_labels_from_words(spark):
    table = [("http://my-casino.x.com/",), ("http://CASINO.x.com/a",), ("http://casinoroyale.x.com/",), ("http://x.com/casino",), (None,), ("y",), ("http://x.com/casino",)]
    got = urls.label_by_words(spark.createDataFrame(table, "link string"), "link").collect()
    assert sorted(map(tuple, got)) == [("http://CASINO.x.com/a", "block"), ("http://casinoroyale.x.com/", "allow"),
                                       ("http://my-casino.x.com/", "block"), ("http://x.com/casino", "allow")]
    assert urls.label_by_words(spark.createDataFrame(table, "link string"), "link", most=1).count() == 2


def test_without_labels_or_pages(spark):
    none = spark.createDataFrame([], "url string, label string")
    pages = spark.createDataFrame([(1, "http://casino.com/"), (2, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(pages, none).orderBy("page_id").collect()] == ["allow", "block"]
    assert urls.judge_urls(pages.limit(0), none).count() == 0


def test_job_over_the_pages(spark, tiny):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    got = urls.page_verdicts(spark, tiny).collect()
    assert len(got) == len(pages)
    for row in got:
        host, path = parts(pages[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule(host, path))
        junk = any(word in re.split("[.-]", host) for word in urls.JUNK_WORDS)
        assert row.verdict == (dict(urls.RULES)[row.rule] if row.rule else "block" if junk else "allow")
