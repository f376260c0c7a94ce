"""Tokenizers, word statistics and co-occurrence on small hand-checked corpora."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spindle.operators import text
from tests.conftest import rows


@pytest.fixture()
def small(spark):
    # Three lines and an empty one; the counts below were worked out by hand.
    return spark.createDataFrame([(0, "A b, a 3c"), (1, ""), (2, "Bee\r")], "line_id long, line string")


def test_word_count(small):
    assert rows(text.word_count(small)) == [("3c", 1), ("a", 2), ("b", 1), ("bee", 1)]


def test_raw_word_count_keeps_case_and_punctuation(small):
    assert rows(text.raw_word_count(small)) == [("", 1), ("3c", 1), ("A", 1), ("Bee", 1), ("a", 1), ("b,", 1)]


def test_letters(small):
    assert rows(text.letter_count(small)) == [("a", 2), ("b", 2)]
    assert rows(text.avg_word_length(small)) == [("a", 1.0), ("b", 2.0)]


def test_pairs_and_stripes(small):
    pairs = rows(text.cooccurrence_pairs(small))
    assert pairs == [("a", "3c", 2), ("a", "a", 1), ("a", "b", 1), ("b", "3c", 1), ("b", "a", 1)]
    flat = rows(text.flatten_stripes(text.cooccurrence_stripes(small)))
    assert flat == pairs


def test_relative_frequency(small):
    got = rows(text.relative_frequency(small))
    assert got == [("a", "3c", 0.5), ("a", "a", 0.25), ("a", "b", 0.25), ("b", "3c", 0.5), ("b", "a", 0.5)]


def test_ranked_relative_frequency_order(small):
    got = [tuple(r) for r in text.ranked_relative_frequency(small).collect()]
    assert got == [("a", "a", 0.5), ("a", "b", 0.5), ("b", "a", 1.0)]


def test_tokenizer_rules(spark):
    df = spark.createDataFrame([(0, "Don't a\\b 3rd %x e-mail")], "line_id long, line string")

    def terms(mode):
        return [r.term for r in text.tokenize(df, mode).orderBy("pos").collect()]

    assert terms("delimiters") == ["don", "t", "a", "b", "3rd", "%x", "e", "mail"]
    assert terms("regex") == ["don", "t", "a\\b", "3rd", "%x", "e", "mail"]
    assert terms("whitespace") == ["don't", "a\\b", "3rd", "%x", "e-mail"]
    assert [r.term for r in text.alphabetic_terms(df).orderBy("pos").collect()] == ["don", "t", "a\\b", "e", "mail"]


def test_space_rule_edge_cases(spark):
    df = spark.createDataFrame(
        [(0, "a  b "), (1, ""), (2, "   "), (3, " x\r"), (4, "in\rner")], "line_id long, line string"
    )
    got = {}
    for r in text.tokenize(df, "space").collect():
        got.setdefault(r.line_id, []).append((r.pos, r.term))
    assert sorted(got[0]) == [(0, "a"), (1, ""), (2, "b")]
    assert got[1] == [(0, "")]
    assert 2 not in got
    assert sorted(got[3]) == [(0, ""), (1, "x")]
    assert got[4] == [(0, "in\rner")]


def test_unicode_lowercase_per_token(spark):
    df = spark.createDataFrame([(0, "ΟΔΟΣ ΑΣ.Β İx")], "line_id long, line string")
    assert [r.term for r in text.tokenize(df, "delimiters").orderBy("pos").collect()] == [
        "οδος", "ας", "β", "i̇x"
    ]


def test_long_lines_give_every_pair(spark):
    rng = random.Random(7)
    vocab = ["w%d" % i for i in range(40)]
    lines = [(i, " ".join(rng.choice(vocab) for _ in range(n))) for i, n in enumerate([0, 1, 2, 5, 130, 300, 301])]
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = rows(text.term_pairs(df, block=64))
    want = sorted(
        (i, p, q, t[p], t[q]) for i, s in lines for t in [s.split()] for p in range(len(t)) for q in range(p + 1, len(t))
    )
    assert got == want
    totals = text.relative_frequency(df, block=64).groupBy("term1").agg(F.sum("rel_freq").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in totals)


def test_top_words_ties_by_term(spark):
    df = spark.createDataFrame([(0, "b a c b a d")], "line_id long, line string")
    assert [tuple(r) for r in text.top_words(df, 3).collect()] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_pairs_of_a_line_longer_than_a_block(spark):
    words = [f"w{i}" for i in range(23)]
    lines = spark.createDataFrame([(1, " ".join(words)), (2, "a b"), (3, "a"), (4, "")], "line_id long, line string")
    found = sorted(tuple(r) for r in text.term_pairs(lines, block=5).collect())
    expected = [(1, i, j, words[i], words[j]) for i in range(23) for j in range(i + 1, 23)]
    assert found == [*expected, (2, 0, 1, "a", "b")]


def test_pairs_of_a_small_table_are_made_in_several_tasks(spark):
    lines = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(40)], "line_id long, line string")
    pairs = text.term_pairs(lines).select(F.spark_partition_id().alias("task"))
    assert pairs.distinct().count() > 1
