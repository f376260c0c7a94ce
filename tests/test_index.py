"""Document parsing, postings, TF-IDF and search on hand-worked documents."""

from __future__ import annotations

import math

import pytest

from spindle.operators import index
from tests.conftest import rows


@pytest.fixture()
def doc_lines(spark):
    lines = [
        (0, "0 Construct Inverted Index"),
        (1, "1 using MapReduce\r"),
        (2, "  2\tinverted index code"),
        (3, "3 index index file"),
        (4, ""),
        (5, "   \t"),
        (6, "doc7 not an id"),
        (7, "99999999999999999999 too big"),
        (8, "4"),
    ]
    return spark.createDataFrame(lines, "line_key long, raw string")


def test_parse_and_quarantine(doc_lines):
    docs, bad = index.split_document_lines(doc_lines)
    assert rows(docs) == [
        (0, 0, "Construct Inverted Index"), (1, 1, "using MapReduce"), (2, 2, "inverted index code"),
        (3, 3, "index index file"), (8, 4, ""),
    ]
    assert rows(bad, "line_key") == [(6,), (7,)]


def test_tfidf_weights(doc_lines):
    docs = index.parse_documents(doc_lines)
    got = {(r.term, r.doc_id): r.weight for r in index.tfidf(docs).collect()}
    n = 5
    assert got[("construct", 0)] == pytest.approx(math.log10(n / 1))
    assert got[("inverted", 2)] == pytest.approx(math.log10(n / 2))
    assert got[("index", 3)] == pytest.approx(2 * math.log10(n / 3))
    assert len(got) == 10


def test_repeated_id_is_one_document(spark):
    lines = spark.createDataFrame([(0, "7 a b"), (1, "7 b c"), (2, "8 a")], "line_key long, raw string")
    docs = index.parse_documents(lines)
    assert rows(index.term_postings(docs)) == [("a", 7, 1), ("a", 8, 1), ("b", 7, 2), ("c", 7, 1)]
    assert rows(index.document_frequency(index.term_postings(docs))) == [("a", 2), ("b", 1), ("c", 1)]
    w = {(r.term, r.doc_id): r.weight for r in index.tfidf(docs).collect()}
    assert w[("a", 7)] == 0.0


def test_top_terms_and_search(doc_lines):
    docs = index.parse_documents(doc_lines)
    top = [tuple(r) for r in index.top_terms_per_document(index.tfidf(docs), 2).where("doc_id = 3").collect()]
    assert [t[2] for t in sorted(top, key=lambda x: x[1])] == ["file", "index"]
    res = [tuple(r) for r in index.search_documents(docs, "INDEX code", 10).collect()]
    assert [r[1] for r in res] == [2, 3, 0]
    assert [r[0] for r in res] == [1, 2, 3]


def test_search_scores_that_differ_only_in_the_last_digit_tie(spark):
    docs = spark.createDataFrame([(1, "x x y y y"), (2, "x y y y y"), (3, "z"), (4, "z")], "doc_id long, text string")
    assert [r["doc_id"] for r in index.search_documents(docs, "x y").orderBy("rank").collect()] == [1, 2]
