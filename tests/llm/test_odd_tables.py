"""Every corpus operator on an empty table and on one with clashing names, nulls and repeated rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spindle.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from spindle.llm.fingerprints import fingerprints
from spindle.llm.language import identify_languages
from spindle.llm.lexical_search import best_documents
from spindle.llm.mixing import mix_sources
from spindle.llm.near_duplicates import drop_near_duplicates, near_duplicates
from spindle.llm.packing import pack, sequences
from spindle.llm.passages import repeated_passages
from spindle.llm.quality import keep_good, score_quality
from spindle.llm.secret_scan import scan_secrets
from spindle.llm.sharding import shard_rows
from spindle.llm.toxicity import score_toxicity

CLASHING = ["h", "gone_id", "good", "id", "row", "key", "rep", "range", "score"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
NONE = (None,) * len(CLASHING)
ROWS = [
    (1, "A small text about the weather in spring.", "en", "web", *CLASHING),
    (1, "A small text about the weather in spring.", "en", "web", *CLASHING),
    (2, "Ein kurzer Text über das Wetter im Frühling.", "de", None, *NONE),
    (3, None, None, "web", *NONE),
    (4, "", "en", "", *CLASHING),
    (None, "no id at all", None, None, *NONE),
]


def _packed(docs, labels):
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


#: Operators with the number of rows that they return for ROWS (None: any).
OPERATORS = {
    "packing": (_packed, 6),
    "sequences": (lambda d, _: sequences(_packed(d, _)), 1),
    "fingerprints": (lambda d, _: fingerprints(d), 6),
    "quality": (lambda d, labels: score_quality(d, labels, d["source"], d["lang"]), 6),
    "good documents": (lambda d, labels: keep_good(d, labels, d["source"], d["lang"]), None),
    "mixing": (lambda d, _: mix_sources(d, (5, 2, 1)), 6),
    "language": (lambda d, _: identify_languages(d, F.lit(True)), 6),
    "toxicity": (lambda d, labels: score_toxicity(d, labels, F.lit(True)), 6),
    "secrets": (lambda d, _: scan_secrets(d), 6),
    "exact duplicates": (lambda d, _: exact_duplicates(d), 6),
    "without exact duplicates": (lambda d, _: drop_exact_duplicates(d), None),
    "passages": (lambda d, _: repeated_passages(d), 0),
    "near duplicates": (lambda d, _: near_duplicates(d), 6),
    "without near duplicates": (lambda d, _: drop_near_duplicates(d), 6),
    "search": (lambda d, _: best_documents(d, d.withColumn("item_id", F.col("doc_id"))), None),
    "shards": (lambda d, _: shard_rows(d, 3), 6),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables(spark, name):
    run, count = OPERATORS[name]
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    found = run(spark.createDataFrame(ROWS, SCHEMA), labels).collect()
    assert count is None or len(found) == count
    assert run(spark.createDataFrame([], SCHEMA), labels).collect() == []
