"""Documents, inverted-index postings and TF-IDF weights.

A document line is ``<id> <text>``: the first whitespace-separated token is a signed 64-bit decimal id
and the text follows the whitespace after it. All lines that share an id form one document. Terms are
the whitespace-separated tokens of the text, lower-cased, with punctuation kept.

Weights are ``tf * log10(N / df)`` with raw term frequency, a base-10 logarithm, no smoothing and no
normalisation; N counts every valid document id, including ids whose text has no terms.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.text import strip_trailing_cr, tokens
from spindle.operators.text import explode_tokens
from spindle.operators.similarity import approx_self_join_occurrences, self_join_occurrences

_WS = "[ \\t\\n\\r\\f]"
_NON_WS = "[^ \\t\\n\\r\\f]"
_ID_AND_TEXT = f"(?s)^{_WS}*({_NON_WS}+){_WS}*(.*)$"


def split_document_lines(doc_lines: DataFrame, key: str = "line_key", raw: str = "raw") -> tuple[DataFrame, DataFrame]:
    """Parse ``<id> <text>`` lines into ``(documents, malformed)``.

    ``documents`` has ``line_key, doc_id, text`` for each well-formed line; blank lines are skipped;
    ``malformed`` has ``line_key, raw, reason`` for lines whose first token is not a 64-bit integer.
    """
    line = strip_trailing_cr(F.col(raw))
    parsed = doc_lines.select(
        F.col(key).alias("line_key"),
        F.col(raw).alias("raw"),
        F.regexp_extract(line, _ID_AND_TEXT, 1).alias("id_text"),
        F.regexp_extract(line, _ID_AND_TEXT, 2).alias("text"),
    ).where(F.col("id_text") != "")
    well_formed = F.col("id_text").rlike("^-?[0-9]+$")
    parsed = parsed.withColumn("doc_id", F.when(well_formed, F.expr("try_cast(id_text AS BIGINT)")))
    docs = parsed.where(F.col("doc_id").isNotNull()).select("line_key", "doc_id", "text")
    bad = parsed.where(F.col("doc_id").isNull()).select(
        "line_key",
        "raw",
        F.when(well_formed, F.lit("id out of 64-bit range")).otherwise(F.lit("id is not an integer")).alias("reason"),
    )
    return docs, bad


def parse_documents(doc_lines: DataFrame, key: str = "line_key", raw: str = "raw") -> DataFrame:
    """``line_key, doc_id, text`` for every well-formed document line."""
    return split_document_lines(doc_lines, key, raw)[0]


def document_terms(docs: DataFrame) -> DataFrame:
    """``doc_id, term``: one row per term occurrence (whitespace tokens, lower-cased)."""
    docs = docs.select("doc_id", "text")
    return explode_tokens(docs.select("doc_id", tokens(F.col("text"), "whitespace").alias("toks")), ["doc_id"], "toks")


def term_postings(docs: DataFrame) -> DataFrame:
    """``term, doc_id, tf``: occurrences of each term in each document, over all its lines."""
    return document_terms(docs).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(postings: DataFrame) -> DataFrame:
    """``term, df``: the number of distinct documents containing each term."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def document_count(docs: DataFrame):
    """N, the number of distinct valid document ids, as a scalar-subquery column."""
    return docs.select(F.count_distinct("doc_id")).scalar()


def tfidf(docs: DataFrame) -> DataFrame:
    """``term, doc_id, weight``: ``tf * log10(N / df)`` for every posting.

    df is joined on term rather than computed by a window, so a term found in every document is
    split across tasks by adaptive skew handling instead of landing in one window partition.
    """
    postings = term_postings(docs)
    dfreq = document_frequency(postings)
    n_docs = document_count(docs)
    return postings.join(dfreq, "term").select(
        "term", "doc_id", (F.col("tf") * F.log10(n_docs / F.col("df"))).alias("weight")
    )


def top_terms_per_document(weights: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, rank, term, weight``: each document's k heaviest terms, ties by term."""
    w = Window.partitionBy("doc_id").orderBy(F.desc("weight"), F.asc("term"))
    return (
        weights.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("doc_id", "rank", "term", "weight")
    )


def query_terms(query: str) -> list[str]:
    """Distinct lower-cased whitespace tokens of a keyword query, in first-seen order."""
    return list(dict.fromkeys(t.lower() for t in re.split("[ \t\n\r\f]+", query) if t))


def search_documents(docs: DataFrame, query: str, k: int = 10) -> DataFrame:
    """``rank, doc_id, score``: the k documents with the greatest summed TF-IDF weight of the query terms.

    Only the postings of the query terms are aggregated; N still counts every document.
    """
    terms = query_terms(query)
    if not terms:
        return docs.sparkSession.createDataFrame([], "rank int, doc_id bigint, score double")
    hits = document_terms(docs).where(F.col("term").isin(terms))
    postings = hits.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = document_frequency(postings)
    n_docs = document_count(docs)
    scores = (
        postings.join(dfreq, "term")
        .select("doc_id", (F.col("tf") * F.log10(n_docs / F.col("df"))).alias("weight"))
        .groupBy("doc_id")
        # Sum each document's few weights in sorted order, so equal weight sets give equal scores.
        .agg(F.aggregate(F.array_sort(F.collect_list("weight")), F.lit(0.0), lambda acc, x: acc + x).alias("score"))
    )
    # Scores that differ only in their last digits tie.
    order = [F.desc(F.round("score", 9)), F.asc("doc_id")]
    top = scores.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score")


def document_term_occurrences(docs: DataFrame) -> DataFrame:
    """``set_id, token``: each document (as set_id) with each of its distinct terms."""
    return document_terms(docs).select(F.col("doc_id").alias("set_id"), F.col("term").alias("token")).distinct()


def near_duplicate_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id1, doc_id2, similarity``: document pairs whose term sets have Jaccard >= threshold."""
    return self_join_occurrences(document_term_occurrences(docs), threshold, "doc_id1", "doc_id2")


def approx_near_duplicate_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate pairs found by MinHash LSH and verified exactly (no wrong pair, few missed)."""
    return approx_self_join_occurrences(document_term_occurrences(docs), threshold, "doc_id1", "doc_id2")
