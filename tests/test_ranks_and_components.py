"""Page rank against a dense solution and strong components against plain reachability."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spindle.operators.page_rank import page_rank
from spindle.operators.rounds import RoundLimitExceeded, RoundStore
from spindle.operators.strong_components import strongly_connected_components
from tests.conftest import rows


def graph(seed, n, m):
    draw = random.Random(seed)
    pairs = [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]
    return pairs + [(0, i) for i in range(1, n // 3)] + [(n + i, n + i + 1) for i in range(5)] + pairs[:5]


def dense_ranks(pairs, d=0.85):
    ids = sorted({v for p in pairs for v in p})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    flow = np.zeros((n, n))
    for s, t in set(pairs):
        flow[at[t], at[s]] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - d * flow, np.full(n, (1 - d) / n))))


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_equal_the_dense_solution(spark, seed):
    pairs = graph(seed, 60, 150)
    found = dict(rows(page_rank(spark.createDataFrame(pairs, "src long, dst long"))))
    exact = dense_ranks(pairs)
    assert found.keys() == exact.keys() and all(abs(found[v] / exact[v] - 1) < 1e-3 for v in exact)


def test_ranks_continue_after_a_stop(spark, tmp_path):
    pairs = graph(3, 20, 40)
    edges, folder = spark.createDataFrame(pairs, "src long, dst long"), str(tmp_path / "ranks")
    with pytest.raises(RoundLimitExceeded):
        page_rank(edges, store=RoundStore.at(spark, folder), max_rounds=9)
    found, exact = dict(rows(page_rank(edges, store=RoundStore.at(spark, folder)))), dense_ranks(pairs)
    assert all(abs(found[v] / exact[v] - 1) < 1e-3 for v in exact)
    assert page_rank(spark.createDataFrame([], "src long, dst long")).isEmpty()


def plain_components(pairs, more=()):
    after = {v: set() for p in pairs for v in p} | {v: set() for v in more}
    for s, t in pairs:
        after[s].add(t)

    def reached(v):
        seen, todo = {v}, [v]
        while todo:
            for w in after[todo.pop()] - seen:
                seen.add(w)
                todo.append(w)
        return seen

    reach = {v: reached(v) for v in after}
    return {v: min(w for w in reach[v] if v in reach[w]) for v in after}


@pytest.mark.parametrize("seed, n, m", [(1, 40, 50), (2, 40, 75), (3, 60, 60)])
def test_components_equal_plain_reachability(spark, seed, n, m):
    draw = random.Random(seed)
    pairs = [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]
    found = strongly_connected_components(spark.createDataFrame(pairs, "src long, dst long"), spark.createDataFrame([(5,), (999,)], "vertex_id long"))
    assert dict(rows(found)) == plain_components(pairs, (5, 999))


def test_a_long_chain_with_a_cycle_needs_few_steps(spark, monkeypatch):
    steps = []
    from spindle.operators import strong_components as module

    plain = module.contracted
    monkeypatch.setattr(module, "contracted", lambda edges, draw: steps.append(draw) or plain(edges, draw))
    pairs = [(i, i + 1) for i in range(400)] + [(300, 200)]
    found = dict(rows(strongly_connected_components(spark.createDataFrame(pairs, "src long, dst long"))))
    assert found == {i: 200 if 200 <= i <= 300 else i for i in range(401)}
    assert len(steps) < 40
