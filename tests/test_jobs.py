"""Report-writing entry points on the small tables: line formats, order, sharding and quarantine."""

from __future__ import annotations

import glob
import os

import pytest

from spindle.plans import index, sets, text, votes


def _lines(folder):
    return [ln for f in sorted(glob.glob(folder + "/part-*")) for ln in open(f, encoding="utf-8").read().split("\n") if ln]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_text_reports(spark, small, tmp_path):
    out = str(tmp_path / "wc")
    text.run_word_count(spark, f"{small}/corpus_lines.parquet", out)
    lines = _lines(out)
    terms = [ln.split("\t")[0] for ln in lines]
    assert terms == sorted(terms, key=lambda s: s.encode()) and len(terms) == len(set(terms))
    out = str(tmp_path / "rf")
    text.run_relative_frequency(spark, f"{small}/corpus_lines.parquet", out, 4)
    files = glob.glob(out + "/part-*")
    assert 1 <= len(files) <= 4
    owner = {}
    for f in files:
        for ln in open(f, encoding="utf-8").read().split("\n"):
            if ln:
                owner.setdefault(ln.split(" ")[0], set()).add(f)
    assert all(len(v) == 1 for v in owner.values())
    out = str(tmp_path / "ranked")
    text.run_ranked_relative_frequency(spark, f"{small}/corpus_lines.parquet", out)
    rows = [ln.split(" ") for ln in _lines(out)]
    keys = [(a, -float(f), b) for a, b, f in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2].encode()))


def test_index_report_and_quarantine(spark, small, tmp_path):
    out, bad = str(tmp_path / "idx"), str(tmp_path / "bad")
    index.run_tfidf_index(spark, f"{small}/doc_lines.parquet", out, 3, bad)
    assert len(glob.glob(out + "/part-*")) <= 3
    first = _lines(out)[0]
    term, rest = first.split("\t")
    doc_id, weight = rest.split(",")
    int(doc_id), float(weight)
    expected = 0
    for r in spark.read.parquet(f"{small}/doc_lines.parquet").collect():
        first = r.raw.removesuffix("\r").split()
        if first and not (first[0].lstrip("-").isdigit() and first[0].count("-") <= 1 and first[0][0] in "-0123456789"
                          and -(2**63) <= int(first[0]) < 2**63):
            expected += 1
    assert spark.read.parquet(bad).count() == expected


def test_vote_and_set_reports(spark, small, tmp_path):
    out = str(tmp_path / "vbp")
    votes.run_voters_by_post(spark, f"{small}/post_votes.parquet", out)
    for ln in _lines(out):
        post, users = ln.split("#")
        ids = [int(u) for u in users.split(",")]
        assert ids == sorted(ids) and len(ids) > 10
    out = str(tmp_path / "top")
    votes.run_top_vote_types(spark, f"{small}/post_votes.parquet", out)
    counts = [int(ln.split("\t")[1]) for ln in _lines(out)]
    assert counts == sorted(counts, reverse=True) and len(counts) == 5
    out = str(tmp_path / "ssj")
    sets.run_set_similarity_join(spark, f"{small}/r_sets.parquet", f"{small}/s_sets.parquet", out, 0.5)
    pairs = [tuple(int(x) for x in ln.split("\t")[0][1:-1].split(",")) for ln in _lines(out)]
    assert pairs == sorted(pairs)
