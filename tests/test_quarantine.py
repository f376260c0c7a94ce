"""The quarantines that loading jobs write. All rows are made up for the test."""

from __future__ import annotations
from spindle.plans.index import parse_documents_query, quarantined_document_lines_query


def test_malformed_lines_are_set_aside(spark, tmp_path):
    lines = ["7 fine", "doc12 a\r", "+5 b", " \t", "", "-3", "1.0 c", "-", "99999999999999999999 d", "doc12 a\r"]
    spark.createDataFrame(list(enumerate(lines)), "line_key long, raw string").selectExpr("*", "'f' as file_name").write.parquet(f"{tmp_path}/doc_lines.parquet")
    bad = {r["line_key"]: r for r in quarantined_document_lines_query(spark, str(tmp_path)).collect()}
    assert {k: r["raw"] for k, r in bad.items()} == {k: lines[k] for k in (1, 2, 6, 7, 8, 9)}
    assert all(r["reason"] for r in bad.values())
    assert {r["line_key"] for r in parse_documents_query(spark, str(tmp_path)).collect()} == {0, 5}
