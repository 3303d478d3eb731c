"""Periodic runs, filter interactions and address filters against plain computations on rows built here."""

from __future__ import annotations

import hashlib
import itertools
import random
import tempfile

import numpy as np
import pytest

from tests.llm.test_corpus_operators import ODD, docs, words
from vitrine.llm import filter_audit, repeats, url_filters
from vitrine.llm.url_filters import Rule
from vitrine.plans.lineage import run_dir


def plain_runs(codes: list[int]) -> list[tuple[int, int, int]]:
    """Every stretch of at least two periods, by comparing all words at all distances."""
    found: dict = {}
    for q in range(1, len(codes) // 2 + 1):
        i = 0
        while i + q < len(codes):
            j = i
            while j + q < len(codes) and codes[j] == codes[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(r: random.Random) -> list[int]:
    pattern = [r.randrange(r.choice([2, 3, 40])) for _ in range(r.randrange(1, 60))]
    kinds = [
        lambda: [r.randrange(2) for _ in range(200)],
        lambda: [3] * r.randrange(5) + pattern * r.randrange(2, 6) + pattern[:r.randrange(60)] + [4],
        lambda: ([0, 1] * r.randrange(8, 40) + [0] * r.randrange(2)) * r.randrange(2, 4),
        lambda: [int(r.random() < 0.03) for _ in range(250)],
        lambda: [x for _ in range(4) for x in ([r.randrange(2) for _ in range(r.randrange(1, 6))] * 60)[:r.randrange(60)]] * 2,
    ]
    return r.choice(kinds)()


def test_runs_are_those_of_an_all_distances_search():
    r = random.Random(7)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for codes in [fibonacci[-1], [], [1], *(repetitive(r) for _ in range(400))]:
        assert sorted(map(tuple, repeats.periodic_runs(np.array(codes, np.int64)).tolist())) == plain_runs(codes)


def test_runs_wrongly_joined_by_equal_hashes_are_searched_again(monkeypatch):
    codes = np.array([*range(40), *range(40), 7, *range(90)], np.int64)
    expected = repeats.periodic_runs(codes)
    monkeypatch.setattr(repeats._Hashes, "agreement", lambda self, a, b, backwards=False: np.minimum(a if backwards else self.n - b, 60))
    assert (repeats.periodic_runs(codes) == expected).all()


def test_documents_keep_one_period_of_each_run(spark):
    phrase = words(3, 40)
    rows = [*ODD, (10, f"start {phrase}\n{phrase} {phrase} end"), (11, "no " * 12), (12, "no " * 11), (13, words(5, 9) + " é" * 20)]
    got = {r.doc_id: r for r in repeats.find_runs(docs(spark, rows)).collect()}
    assert len(got) == len({r[0] for r in rows})
    assert [tuple(x) for x in got[10].runs] == [(1, 120, 40)] and got[10].collapsed == f"start {phrase} end"
    assert [tuple(x) for x in got[11].runs] == [(0, 12, 1)] and got[11].collapsed == "no"
    assert got[12].runs == [] and got[12].collapsed == " ".join(["no"] * 11)
    assert [tuple(x) for x in got[13].runs] == [(9, 20, 1)] and got[1].runs == [] and got[1].collapsed == ""
    best = {r.doc_id: r for r in repeats.summarised_runs(docs(spark, rows)).collect()}
    assert tuple(best[10])[1:6] == (1, 1, 120, 40, 3000)
    assert best[10].runs_sha256 == hashlib.sha256(b"1,120,40\n").hexdigest()
    assert tuple(best[1])[1:6] == (0, None, None, None, None) and best[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeats.summarised_runs(docs(spark, rows).limit(0)).count() == 0


def plain_audit(rows: list[tuple], good: set, toxic: set) -> dict:
    """Applies every order of the filters to every document, one after the other."""
    first: dict = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def fails(doc_id, text):
        text = text or ""
        split = text.encode().split()
        capitals = sum("A" <= c <= "Z" for c in text)
        return {"A": len(split) < 200, "B": 100 * len(set(split)) < 50 * len(split), "C": 100 * capitals > 2 * len(text),
                "D": any(c in text for c in "#$%&*|"), "E": first[text] < doc_id}

    failed = [(doc_id, source or "", fails(doc_id, text)) for doc_id, text, source in rows]
    orders, out, shapley = ["".join(p) for p in itertools.permutations("ABCDE")], {}, {}
    for part in {source for _, source, _ in failed}:
        for order in orders:
            left, gone = [f for f in failed if f[1] == part], []
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if f[2][letter]]
                redundant = sum(f[2][letter] for f in gone)
                left = [f for f in left if not f[2][letter]]
                gone += removed
                only = sum(f[2][letter] and sum(f[2].values()) == 1 for f in failed if f[1] == part)
                out[part, order, step] = [len(left), len(removed), redundant, only, sum(f[0] in good for f in removed),
                                          sum(f[0] in toxic for f in removed)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_interactions_follow_copies_that_arrive_out_of_order(spark):
    shared, plain = words(1, 250), [words(i, 210 + i) for i in range(6)]
    late = [(50, shared, "b"), (51, shared, "a"), (52, None, None), (53, "Short TEXT", "a"), (54, plain[0], "a"), (55, "a " * 300, "b")]
    early = [(20, shared, "a"), (21, shared, "b"), (22, "", "b"), (23, plain[1] + " #", "a"), (24, plain[0], "a")]
    first = [(3, shared, None), (4, plain[2], "b"), (5, "x$ " * 250, "b"), (60, "", "a")]
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = spark.createDataFrame([(20, 1, 0), (50, 1, 1), (53, 0, 1), (3, 0, 1), (None, 1, 1), (24, 1, None)],
                                   "doc_id long, quality int, toxic int")
    rows, folder = [], run_dir(spark, "audit-test")
    for part in (late, early, first):
        rows += part
        spark.createDataFrame([(*r, 7) for r in part], "doc_id long, text string, source string, failed int").coalesce(
            1).write.mode("append").parquet(f"{tables}/documents.parquet")
        got = filter_audit.interactions(filter_audit.count_failures(spark, tables, labels, folder, 1)).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(rows, {20, 50, 24}, {50, 53, 3})
    again = filter_audit.audit_filters(spark, tables, labels, run_dir(spark, "audit-test")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_filters_of_an_empty_table_and_of_rows_without_id(spark):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert filter_audit.audit_filters(spark, tables, labels, run_dir(spark, "audit-test")).count() == 0
    docs(spark, [(None, "same"), (1, "same"), (1, "same"), (None, None)]).write.mode("append").parquet(f"{tables}/documents.parquet")
    copies = filter_audit.audit_filters(spark, tables, labels, run_dir(spark, "audit-test")).where(
        "filter_order = 'EABCD' AND step = 1").first()
    assert (copies.kept, copies.removed) == (2, 2)


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/en/1"), Rule("block", "b.org", "/"), Rule("allow", "a.b.org", "")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTP://WWW.Example.ORG/en/12?q=/x", "www.example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    ("http://x.org?a://b/", "x.org", "", None, "allow"),
    ("http://a.b.org/", "a.b.org", "/", "a.b.org", "allow"),
    ("//x.org/en", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("x\n://É.org/\n/é", "É.org", "/\n/é", "org/", "allow"),
])
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None, "x")], "page_id long, url string, bad boolean, host string")
    assert tuple(url_filters.judge_pages(pages, RULES).first()) == (1, host, path, rule, verdict)


def test_hosts_are_judged_by_their_pages_and_their_domain(spark):
    r = random.Random(2)
    share = {"good.com": 0.05, "bad.com": 0.95, "fair.co.uk": 0.1}
    rows = [(f"h{h}.{domain}", r.random() < bad) for domain, bad in share.items() for h in range(12) for _ in range(60)]
    rows += [("new.bad.com", None), ("new.good.com", None), ("unlucky.good.com", True), ("lone.net", True), ("worst.good.com", None)]
    rows += [("worst.good.com", True)] * 300
    pages = spark.createDataFrame([(i, f"http://{h}/p", b) for i, (h, b) in enumerate(rows)], "page_id long, url string, bad boolean")
    verdicts = {(x.host, x.verdict) for x in url_filters.judge_pages(pages).collect()}
    assert len(verdicts) == len({h for h, _ in rows})
    blocked = {h for h, v in verdicts if v == "block"}
    assert {f"h{h}.bad.com" for h in range(12)} | {"worst.good.com"} <= blocked
    assert not blocked & {"unlucky.good.com", "new.good.com", "lone.net"} and not any(h.endswith("fair.co.uk") for h in blocked)
    few = {x.host: x for x in url_filters.host_reputation(pages.selectExpr("substring_index(substring(url, 8), '/', 1) host", "bad")).collect()}
    assert few["new.good.com"].bad_share < few["unlucky.good.com"].bad_share < few["new.bad.com"].bad_share < few["h1.bad.com"].bad_share + 0.2
    assert all(x.at_least < x.bad_share for x in few.values())
    assert url_filters.judge_pages(pages.limit(0), RULES).count() == 0
