"""Periodic runs, ranked search and URL rules against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from adpulse.llm import ranked_search
from adpulse.llm.periodic_runs import collapse_runs
from adpulse.llm.queries import run_digests
from adpulse.llm.ranked_search import best_documents
from adpulse.llm.url_rules import Rule, judge_urls

ODD = [None, "", " \n\t ", "one", "日本語 🎈 a" * 9, "ba " * 3000, "A a " * 30]


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic_text(r: random.Random) -> str:
    words = r.choices("abcdefgh", k=r.randrange(30))
    for _ in range(r.randrange(5)):
        part = r.choices("abcd", k=r.choice([1, 2, 3, 5, 9, 20]))
        words += (part * 20)[: r.randrange(10, 120)] + r.choices("abxyz", k=r.randrange(9))
    return "\t ".join(words * r.choice([1, 1, 1, 3]))


def test_runs_equal_those_of_all_periods(spark):
    r = random.Random(3)
    rows = list(enumerate([periodic_text(r) for _ in range(150)] + ODD))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").repartition(3)
    found = {row["doc_id"]: row for row in collapse_runs(docs).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words) if i != len(rows) - 2 else [(0, 3000, 1)]
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(run) for run in found[i]["runs"]] == expected
        assert found[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i]["n_words"] == len(words)


def test_digests_name_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 14 + ["y"] + ["f g"] * 14)
    best, none = run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(best)[1:6] == (3, 28, 28, 2, 14000)
    assert tuple(none)[1:6] == (0, None, None, None, None)


def scores_of(item: str | None, texts: list[str | None]) -> Counter:
    """The score of every text for an item, by the formula of `best_documents`."""

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counted = [terms(t) for t in texts]
    n, total = sum(map(bool, counted)), sum(c.total() for c in counted)
    scores: Counter = Counter()
    for term, times in terms(item).items():
        holding = [i for i, c in enumerate(counted) if term in c]
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
        for i in holding:
            m = 25 + 75 * counted[i].total() * n // total
            scores[i] += times * weight * (10**9 * counted[i][term] // (1000 * counted[i][term] + 8 * m))
    return scores


@pytest.mark.parametrize("small", [False, True])
def test_best_documents_equal_all_scores(spark, monkeypatch, small):
    if small:  # several segments, several blocks of items, and few of these at once
        for name in ("SEGMENT_TERMS", "BLOCK_TERMS", "SEARCHED"):
            monkeypatch.setattr(ranked_search, name, 60)
    r = random.Random(7)
    words = [f"w{int(r.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(r.choices(words, k=r.randrange(1, 60))) for _ in range(150)] + ["w1, W2? w9-w9"] * 30 + ODD
    items = [" ".join(r.choices(words, k=r.randrange(1, 12))) for _ in range(12)] + ["w2 w9 W9", "日本語", "nowhere", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, item int").repartition(2)
    asked = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    expected = []
    for i, item in [*enumerate(items), (0, items[0])]:
        ranked = sorted((-score, doc_id) for doc_id, score in scores_of(item, texts).items() if score)[:5]
        expected += [(i, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(ranked)]
    assert sorted(map(tuple, best_documents(docs, asked, 5).collect())) == sorted(expected)


def test_documents_without_id_come_first_among_equals(spark):
    docs = spark.createDataFrame([(5, "same text"), (None, "same text"), (3, "other")], "doc_id long, text string")
    found = best_documents(docs, spark.createDataFrame([(1, "text")], "item_id long, text string")).orderBy("rank")
    assert [row["doc_id"] for row in found.collect()] == [None, 5]


def test_the_longest_rule_decides(spark):
    rules = [
        Rule("com", "/", "allow"), Rule("shop.com", "", "block"), Rule("shop.com", "/en/", "allow"), Rule("shop.com", "/en/ol", "block"),
        Rule("Old.org", "/a", "allow"), Rule("old.org", "/a", "block"), Rule("com", "/en/old/long/path", "allow"),
    ]
    expected = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "shop.com/en/": ("", "", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"), "http://a.com/?x": ("a.com", "/", "com/", "allow"),
        "http://SHOP.com?/en/": ("shop.com", "", "shop.com", "block"), "x://my.shop.com/en": ("my.shop.com", "/en", "shop.com", "block"),
        "x://my.shop.com/en/new#y": ("my.shop.com", "/en/new", "shop.com/en/", "allow"),
        "x://shop.com/en/old/long/path": ("shop.com", "/en/old/long/path", "shop.com/en/ol", "block"),
        "x://myshop.com/EN/://y.org/": ("myshop.com", "/EN/://y.org/", "com/", "allow"), "x://old.org/abc": ("old.org", "/abc", "old.org/a", "block"),
        "x:///": ("", "/", None, "allow"), "a" * 200_000: ("", "", None, "allow"),
    }
    rows = [(i, url, 1) for i, url in enumerate([*expected, *expected])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host int"), rules).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == [*expected.values(), *expected.values()]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert run_digests(none).count() == best_documents(none, items).count() == 0
    assert best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
