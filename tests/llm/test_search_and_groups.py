"""Ranked search, vector groups and spelling variants against plain brute-force versions, with odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidesync.llm.embedding_groups import group_embeddings
from tidesync.llm.ranked_search import build_index, pack_numbers, search, unpack_numbers
from tidesync.llm.spelling import group_variants

SYLLABLES = "ka lo mi re tu sa né vo di pa".split()


def vocabulary(n: int, seed: int, parts: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=parts)) for _ in range(n)]


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 1 << 21, (1 << 35) - 1])
    packed, size = pack_numbers(values)
    assert unpack_numbers(packed).tolist() == values.tolist() and size.tolist() == [1, 1, 1, 2, 2, 3, 4, 5]


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter((t or "").lower().split())) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in queries:
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set((text or "").lower().split()) if c[w])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 300, "block": 4}])
def test_search_finds_the_best_documents(spark, sizes):
    words, rng = vocabulary(80, 1), random.Random(2)
    docs = [(i, " ".join(rng.choices(words[: 5 + i % 75], k=1 + i % 40))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "  "), (None, docs[7][1]), (2003, " ".join(words * 50)), (7, docs[7][1])]
    queries = [(i, " ".join(rng.sample(words, 12))) for i in range(20)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (None, words[0])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = brute_force_search(docs, queries, 10)
    index = build_index(table, **sizes)
    for block_terms in (200_000, 30):
        assert {tuple(r) for r in search(index, asked, block_terms=block_terms).collect()} == want
    assert search(build_index(table.limit(0)), asked).count() == search(index, asked.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 20, "block_rows": 30}])
def test_vector_groups_equal_all_comparisons(spark, sizes):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 6))
    near = np.repeat(base[:40], 5, axis=0) + rng.normal(scale=0.12, size=(200, 6))
    rows = [(i, [float(x) for x in v], i % 3 if i % 7 else 0) for i, v in enumerate([*base, *near, *[base[0]] * 20, *(3 * base[:5])])]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 6, 1), (903, [1.0, None] * 3, 1), (904, [math.nan] * 6, 1),
           (905, [math.inf] * 6, 1), (906, rows[0][1], None), (None, rows[0][1], 0), (907, [1.0, 2.0], 1), (908, [2.0, 4.0], 1)]
    group = {i: i for i, _, _ in rows + odd}
    links = Counter()
    usable = [r for r in rows + odd if r[0] is not None and r[2] is not None and r[0] not in range(900, 906)]
    for a, va, la in usable:
        for b, vb, lb in usable:
            if a < b and la == lb and len(va) == len(vb) and np.dot(va, vb) >= 0.98 * math.sqrt(np.dot(va, va) * np.dot(vb, vb)):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, home int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_embeddings(table, **sizes).collect()}
    assert got == {i: (links[i], g, i == g) for i, g in group.items()} and sum(links.values()) > 300
    assert group_embeddings(table.limit(0), **sizes).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_variants_equal_all_comparisons(spark):
    rng = random.Random(4)
    counts = Counter({w: 30 for w in vocabulary(60, 5, 4)})
    for word in rng.choices(sorted(counts), k=300):
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice(["", "x", word[at] + "é"]) + word[at + 1:]] += rng.choice([1, 2, 3])
    counts["long" * 5000] = counts["long" * 5000 + "s"] = 2
    counts["short"] = 50
    tokens = sorted(counts.elements())
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i::7]).upper() if i == 3 else "-".join(tokens[i::7]) for i in range(7)]
    texts[3] = texts[3].replace("É", "é")  # only A to Z are lower-cased
    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in known if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in known}
    form = {w: min(x, key=lambda y: (-known[y], y)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if known[f] >= 10 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    table = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "12 – 中文"]], "text string, n int").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(table).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()} and len(form) > 50
    assert group_variants(table.limit(0)).count() == 0
