"""Reports as written: lines equal the files', are numbered without gaps and stand in the promised order."""

from __future__ import annotations

import os

import pytest

from spindle.plans import index, sets, text


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("report, plain, key, value", [
    (index.tfidf_index_report_query, index.tfidf_index_query, ("term", "doc_id"), "weight"),
    (text.relative_frequency_report_query, text.relative_frequency_query, ("term1", "term2"), "rel_freq"),
])
def test_sharded_reports_hold_the_table_in_order(spark, folder, report, plain, key, value):
    found = report(spark, folder).orderBy("file", "line_no").collect()
    assert {tuple(r[k] for k in key): r[value] for r in found} == {tuple(r[k] for k in key): r[value] for r in plain(spark, folder).collect()}
    assert len(found) == len({tuple(r[k] for k in key) for r in found})
    files = {f: [r for r in found if r.file == f] for f in {r.file for r in found}}
    assert len(files) <= 2 and sum(len({r[key[0]] for r in rows}) for rows in files.values()) == len({r[key[0]] for r in found})
    for rows in files.values():
        assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
        places = [tuple(x.encode() if isinstance(x, str) else x for x in (r[k] for k in key)) for r in rows]
        assert places == sorted(places)


def test_the_join_report_is_in_numeric_order(spark, folder):
    pairs = sets.set_similarity_join_query(spark, folder).orderBy("r_id", "s_id").collect()
    found = sets.set_similarity_join_report_query(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in found] == [(i, f"({p.r_id},{p.s_id})\t{p.similarity}") for i, p in enumerate(pairs, 1)]
