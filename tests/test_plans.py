"""Physical-plan properties: pushed filters, pruned scans, no Cartesian joins, no Python rows."""

from __future__ import annotations

import os

import pytest

from spindle.plans import index, sets, text, votes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


QUERIES = [
    text.word_count_query, text.relative_frequency_query, text.ranked_relative_frequency_query,
    text.cooccurrence_stripes_query, index.tfidf_index_query, index.top_terms_per_document_query,
    index.search_documents_query, votes.voters_by_post_query, votes.top_vote_types_query,
    votes.similar_posts_by_voters_query, sets.set_similarity_join_query, sets.approx_set_similarity_join_query,
    
]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_cartesian_or_python(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(votes.voters_by_post_query(spark, small))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(vote_type_id)", "IsNotNull(user_id)", "EqualTo(vote_type_id,5)"} <= set(pushed.split(", "))
    assert "ReadSchema: struct<post_id:bigint,vote_type_id:int,user_id:bigint>" in plan
