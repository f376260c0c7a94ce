"""Dual-tree search against scoring every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spindle.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def every_pair(documents, items, k=10):
    """Plain ranking of ``(id, text)`` documents for ``(id, text)`` items."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    total, df = sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, n in counts:
            m, score = 10 + 90 * n * len(counts) // total, 0
            for t in set(TERM.findall((text or "").translate(LOWER))) & c.keys():
                score += math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, documents, items, **options):
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()))


def made_up(seed, n, words=60):
    rng = random.Random(seed)
    return [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % words}" for _ in range(rng.randint(0, 40)))) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scoring_every_pair(spark, seed):
    documents, items = made_up(seed, 700), made_up(seed + 10, 23)
    assert found(spark, documents, items) == every_pair(documents, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 5)
    documents, items = made_up(3, 120), made_up(4, 17)
    assert found(spark, documents, items, k=3) == every_pair(documents, items, 3)


def test_odd_rows(spark):
    documents = [(5, "Straße_eins x1\x7fy"), (4, "Straße eins X1 y"), (3, None), (2, ""), (9, "... --"), (8, "eins " * 300_000), (7, "EINS É")]
    documents += [(20 + i, "same text") for i in range(30)]
    items = [(1, "eins x1"), (1, "eins x1"), (2, None), (3, ""), (4, "SAME"), (5, "é É"), (6, "nothing")]
    assert found(spark, documents, items) == every_pair(documents, items)


def test_null_ids_and_empty_tables(spark):
    assert found(spark, [(None, "a b"), (1, "a b"), (2, "c d"), (3, "e")], [(None, "a")]) == [
        (None, 1, None, s := every_pair([(0, "a b"), (1, "a b"), (2, "c d"), (3, "e")], [(0, "a")])[0][3]), (None, 2, 1, s)
    ]
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a")], []) == []


def test_most_pairs_of_unlike_texts_are_skipped():
    rng = np.random.default_rng(0)
    values = np.zeros((2048, 640), np.int32)
    for i in range(2048):  # 64 subjects with ten terms each
        values[i, i // 32 * 10 + rng.integers(0, 10, 6)] = rng.integers(1000, 9000, 6)
    items = [(np.arange(s * 10, s * 10 + 10), np.full(10, 5000)) for s in range(64)]
    best = lexical_search.Best(np.zeros(64, np.int64), 10)
    scored = lexical_search.search_batch(np.arange(2048), values, lexical_search.item_tree(items, 0, 64), best)
    assert scored < 0.05 * 2048 * 64
    for s, (terms, weights) in enumerate(items):
        scores = values[:, terms].astype(np.int64) @ weights
        assert best.found[s][0].tolist() == np.lexsort((np.arange(2048), -scores))[:10].tolist()


def test_benchmark_items(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents, items = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    out = sorted(map(tuple, lexical_search.ranked_documents_query(spark, folder).collect()))
    assert out == every_pair([(d.doc_id, d.text) for d in documents], [(i.item_id, i.text) for i in items])
