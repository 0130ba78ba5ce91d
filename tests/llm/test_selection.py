"""Quality, URL rules and source mixing against brute force."""

import re
from collections import Counter

import pytest

from gridlens.llm.mixing import mix_sources
from gridlens.llm.quality import judge_documents
from gridlens.llm.url_filter import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def signals(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_quality_signals(documents, rows):
    got = judge_documents(documents).collect()
    assert {r[0]: tuple(r[1:7]) for r in got} == {r[0]: signals(r[1]) for r in rows}
    assert len(got) == len(rows) and not any(r.kept and r.base_failed for r in got)


def test_suspect_hosts_are_judged_strictly(spark):
    # Made up: symbols in every text of one host, and in one text of the other.
    plain = "river stone cloud paper light green seven under maple coast winter"
    odd = plain + " ## #"
    df = spark.createDataFrame([(i, odd if i < 40 or i == 99 else plain + f" {i}", "bad" if i < 45 else "good") for i in range(200)],
                               "doc_id long, text string, source string")
    got = {r.doc_id: r for r in judge_documents(df).collect()}
    assert got[0].host_suspect and not got[0].kept
    assert got[42].kept  # clean, though its host is suspect
    assert not got[99].host_suspect and got[99].kept


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.net", "/en/deep/", "block"), ("net", "/en/deep/er/and/longer", "allow")]


def judge(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    hosts = ["example.net", "b.A.Example.net", "xexample.net", "net", "example.com", "www.example.com", "a.org", "EXAMPLE.NET:80", ""]
    paths = ["", "/", "/en", "/en/", "/en/x?q=/de/", "/de/#a", "/fr/a://b", "/en/deep/er/and/longer/still", "?x=1", "/é\U0010ffff"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no url", "http:/x", "http://" + "a." * 3000 + "net/en/" + "x" * 9000]
    urls += urls[:20]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for rules in (RULES, RULES[:4]):
        got = filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), salts=3).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == {i: judge(u, rules) for i, u in enumerate(urls)}
        assert len(got) == len(urls)


def test_no_url_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert [tuple(r) for r in filter_urls(pages, rules).collect()] == [(1, "a.b", "/c", None, "allow")]
    assert filter_urls(pages.limit(0), rules).count() == 0


def shares(sizes, weights):
    """Share by weight, cap at three times the size, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_reaches_targets(documents, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    want, source = shares(sizes, (5, 2, 1)), {r[0]: r[3] for r in rows}
    got = mix_sources(documents).collect()
    longest, taken = max(r.size for r in got), Counter()
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        taken[s] += r.taken
    assert len(got) == len(rows) and sum(taken.values()) <= sum(sizes.values())
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)
    assert sorted(got, key=str) == sorted(mix_sources(documents.repartition(3)).collect(), key=str)


def test_nothing_to_select(nothing):
    assert judge_documents(nothing).count() == 0
    assert mix_sources(nothing).count() == 0
