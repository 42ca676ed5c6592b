"""Corpus operators against plain versions that compare or search everything, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re

import pytest

from tidesync.llm import quality
from tidesync.llm.decontamination import decontaminate
from tidesync.llm.near_duplicates import near_duplicates
from tidesync.llm.personal_data import find_spans, luhn, personal_data
from tidesync.llm.url_rules import URL_RULE, judge_urls

LOWER = {i: i + 32 for i in range(65, 91)}
SPACE = re.compile("[ \t-\r]+")


def split(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, each third one an edited copy of an earlier one, with odd ones among them."""
    rng = random.Random(5)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one\ttwo", 5: "É é # $"}
    for i in range(6, 260):
        if i % 3 or i < 12:
            own = [f"w{rng.randrange(300)}" for _ in range(rng.choice([4, 5, 9, 40, 90]))]
        else:
            own = split(found[rng.randrange(6, i)])
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(["NEW", "w7", "#"])
        found[i] = "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in own)
    found[260] = " ".join(f"w{i % 400}" for i in range(30_000))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)


def test_groups_equal_those_of_all_comparisons(docs, texts):
    sets = {}
    for i, text in texts.items():
        own = split((text or "").translate(LOWER))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert len(set(group.values())) < len(group) - 20
    assert {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()} == {
        i: (g, g == i) for i, g in group.items()}


def test_text_counts_equal_plain_ones(docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own, windows = split(text), {}
        for k in range(len(own) - 7):
            windows.setdefault(tuple(own[k:k + 8]), []).append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
        lines = [line for line in (text or "").split("\n") if split(line)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want


def test_passages_equal_those_of_a_plain_search(spark, docs, texts):
    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = {1: " ".join(split(texts[260])[5:30]), 2: texts[7], 3: "two", 4: None, 5: "#", 6: texts[100], 7: texts[100]}
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in decontaminate(
        docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), block_words=40).collect()}
    windows: dict[tuple[str, ...], set[str]] = {}
    for i, text in items.items():
        own = words_of(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(i))
    for i, text in texts.items():
        own, hit, of = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    of |= found
        assert got[i] == (len(own), len(hit), of)


def test_spans_equal_those_of_the_plain_patterns(spark):
    """The texts are random pieces of made-up addresses and numbers."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
    rng = random.Random(6)
    parts = ["a", "@", ".", "-", " ", "+", "(", "é", "😀", "7", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "b@c.example", "+1 (555)"]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(1, 25))) for i in range(3_000)}
    found = personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in patterns] for r in found.collect()}
    assert got == {i: [(kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
                       if holds(kind, m[0])] for i, text in texts.items()}


@pytest.mark.parametrize("text, masked", [
    ("at 97.51.17.173 today", True), ("0" * 5_000 + "97.51.17.173", True), ("at 2.0.1.14 today", False), ("server 2.0.1.14", True), ("a trip to 2.0.1.14", False),
    ("version 97.51.17.173", False), ("IP of version 97.51.17.173", True), ("subversion 97.51.17.173", True),
    ("isbn 4111 1111 1111 1111", False), ("card, not isbn: 4111 1111 1111 1111", True), ("+1 (555) 010-0100", True),
    ("+1 555 0100 votes", False), ("hotel +1 555 0100 votes", False), ("tel. +1 555 0100 votes", True),
])
def test_nearby_words_decide(text, masked):
    """The addresses and numbers are made up for this test."""
    assert [score >= 0.5 for _, _, _, score in find_spans(text)] == [masked]


def test_verdicts_equal_those_of_trying_every_rule(spark):
    rng = random.Random(7)
    hosts = ["com", "a.com", "b.a.com", "aa.com", "net", "x.net"]
    rules = sorted({(rng.choice(hosts), rng.choice(["/", "/a", "/a/", "/a/b", "/b"])): rng.choice(["allow", "block"])
                    for _ in range(20)}.items())
    urls = {i: f"http://{rng.choice(['', 'c.', 'A.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/a', '/a/b?c', '/ab', '/b#/a'])}"
            for i in range(400)} | {400: None, 401: "", 402: "com/a"}
    rows = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules], URL_RULE)
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(list(urls.items()), "page_id long, url string"), rows, keep=("page_id",)).collect()}
    for i, url in urls.items():
        found = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [(len(h + p), h + p, v) for (h, p), v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fitting, default=None)
        if best:
            assert got[i] == best[1:]
        else:
            assert got[i][0] is None
