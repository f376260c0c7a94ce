"""Vote analytics on small votes built for the edge cases."""

from __future__ import annotations

from spindle.operators import votes
from tests.conftest import rows

SCHEMA = "id long, post_id long, vote_type_id int, user_id long, creation_time string"


def _votes(spark):
    data = []
    vid = 0
    for post, n in ((100, 10), (101, 11)):
        for u in range(n):
            data.append((vid, post, 5, 9 + u, "2021-01-01T00:00:00.000"))
            vid += 1
    data.append(data[-1])  # a repeated delivery
    data.append((vid, 101, 5, 9, None))  # a repeated voter
    data.append((vid + 1, 101, 5, None, ""))  # an unidentified voter
    for t, posts in ((1, 3), (2, 3), (3, 2), (4, 2), (6, 2), (7, 1)):
        for p in range(posts):
            data.append((1000 + t * 10 + p, 200 + p, t, None, None))
    return spark.createDataFrame(data, SCHEMA)


def test_load_votes_collapses_deliveries(spark):
    df = _votes(spark)
    assert votes.load_votes(df).count() == df.distinct().count()


def test_voters_by_post_strictly_more(spark):
    got = rows(votes.voters_by_post(_votes(spark)))
    assert got == [(101, list(range(9, 20)))]


def test_top_vote_types_ties_by_type(spark):
    got = [tuple(r) for r in votes.top_vote_types(_votes(spark)).collect()]
    assert got == [(1, 3), (2, 3), (3, 2), (4, 2), (5, 2)]


def test_similar_posts(spark):
    df = _votes(spark)
    assert rows(votes.similar_posts_by_voters(df)) == [(100, 101, round(10 / 11, 6))]
    approx = rows(votes.approx_distinct_voters_by_post(df))
    assert approx == [(100, 10), (101, 11)]
