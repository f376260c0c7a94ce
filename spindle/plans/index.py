"""Inverted-index jobs over the ``doc_lines`` table, and DuckDB SQL that states what each one returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import index
from spindle.plans.text import _lower
from spindle.session import fresh_work_path
from spindle.sources.sinks import write_quarantine, write_sharded
from spindle.sources.tables import read_table, table_path
from spindle.sources.text_files import read_numbered_lines

# Keyword query of the standard search run: one rare, one uncommon and one common term.
STANDARD_QUERY = "mimabnopa velka lir"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return index.parse_documents(read_table(spark, folder, "doc_lines", ["line_key", "raw"]))


def parse_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    return _docs(spark, folder)


def term_postings_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.term_postings(_docs(spark, folder))


def document_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.document_frequency(index.term_postings(_docs(spark, folder)))


def tfidf_index_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.tfidf(_docs(spark, folder))


def top_terms_per_document_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.top_terms_per_document(index.tfidf(_docs(spark, folder)), 10)


def search_documents_query(spark: SparkSession, folder: str, query: str = STANDARD_QUERY, k: int = 10) -> DataFrame:
    return index.search_documents(_docs(spark, folder), query, k)


def near_duplicate_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.near_duplicate_documents(_docs(spark, folder), 0.8)


def approx_near_duplicate_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    return index.approx_near_duplicate_documents(_docs(spark, folder), 0.8)


def run_parse_documents(spark: SparkSession, input_path: str, output: str, quarantine: str) -> None:
    """Write the parsed documents as a table and the malformed lines to ``quarantine``."""
    docs, bad = index.split_document_lines(spark.read.parquet(input_path).select("line_key", "raw"))
    docs.write.mode("overwrite").parquet(output)
    write_quarantine(bad, quarantine)


def quarantined_document_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """The malformed lines that the parsing job sets aside, each with the reason."""
    out = fresh_work_path(spark, "parse-documents")
    run_parse_documents(spark, table_path(folder, "doc_lines"), f"{out}/documents", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("line_key", "raw", "reason")


def run_tfidf_index(spark: SparkSession, input_path: str, output: str, n_files: int, quarantine: str) -> None:
    """Write ``term<TAB>doc_id,weight`` lines into at most ``n_files`` files.

    All postings of one term share a file; each file is ordered by term, then numeric doc_id.
    Malformed lines go to ``quarantine``.
    """
    docs, bad = index.split_document_lines(spark.read.parquet(input_path).select("line_key", "raw"))
    write_quarantine(bad, quarantine)
    weights = index.tfidf(docs)
    line = F.concat(F.col("term"), F.lit("\t"), F.col("doc_id").cast("string"), F.lit(","), F.col("weight").cast("string"))
    write_sharded(weights, output, line, ["term"], ["term", "doc_id"], n_files)


def tfidf_index_report_query(spark: SparkSession, folder: str, n_files: int = 2) -> DataFrame:
    """The index written as a sharded text report, as read back: each line with its place and what it holds."""
    out = fresh_work_path(spark, "tfidf-report")
    run_tfidf_index(spark, table_path(folder, "doc_lines"), f"{out}/report", n_files, f"{out}/quarantine")
    posting = F.split(F.substring_index("line", "\t", -1), ",")
    return read_numbered_lines(spark, f"{out}/report").select(
        "file", "line_no", "line", F.substring_index("line", "\t", 1).alias("term"),
        posting[0].cast("bigint").alias("doc_id"), posting[1].cast("double").alias("weight"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

_WS = "[ \\t\\n\\r\\f]"
_LINE = "regexp_replace(raw, '\\r$', '')"
_DOCS_CTE = (
    f"p AS (SELECT line_key, regexp_extract({_LINE}, '^{_WS}*([^ \\t\\n\\r\\f]+)', 1) AS id_text, "
    f"regexp_extract({_LINE}, '(?s)^{_WS}*[^ \\t\\n\\r\\f]+{_WS}*(.*)$', 1) AS text FROM doc_lines), "
    "docs AS (SELECT line_key, TRY_CAST(id_text AS BIGINT) AS doc_id, text FROM p "
    "WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)"
)
_TERMS_CTE = (
    f"{_DOCS_CTE}, terms AS (SELECT doc_id, unnest(list_transform(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+'), "
    f"lambda x: {_lower('x')})) AS term FROM docs)"
)
_POSTINGS_CTE = f"{_TERMS_CTE}, postings AS (SELECT term, doc_id, count(*)::BIGINT AS tf FROM terms GROUP BY 1, 2)"
_WEIGHTS_CTE = (
    f"{_POSTINGS_CTE}, dfs AS (SELECT term, count(*) AS df FROM postings GROUP BY 1), "
    "n AS (SELECT count(DISTINCT doc_id) AS n FROM docs), "
    "weights AS (SELECT term, doc_id, tf * log10(n.n::DOUBLE / df) AS weight FROM postings JOIN dfs USING (term), n)"
)
_SETS_CTE = (
    f"{_TERMS_CTE}, sets AS (SELECT doc_id, count(DISTINCT term) AS len FROM terms GROUP BY 1), "
    "dt AS (SELECT DISTINCT doc_id, term FROM terms)"
)

PARSE_DOCUMENTS_SQL = f"WITH {_DOCS_CTE} SELECT line_key, doc_id, text FROM docs"
TERM_POSTINGS_SQL = f"WITH {_POSTINGS_CTE} SELECT term, doc_id, tf FROM postings"
DOCUMENT_FREQUENCY_SQL = f"WITH {_POSTINGS_CTE} SELECT term, count(*)::BIGINT AS df FROM postings GROUP BY 1"
TFIDF_INDEX_SQL = f"WITH {_WEIGHTS_CTE} SELECT term, doc_id, weight FROM weights"
TOP_TERMS_PER_DOCUMENT_SQL = (
    f"WITH {_WEIGHTS_CTE}, r AS (SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term))::INT "
    "AS rank, term, weight FROM weights) SELECT doc_id, rank, term, weight FROM r WHERE rank <= 10"
)
SEARCH_DOCUMENTS_SQL = (
    f"WITH {_WEIGHTS_CTE}, s AS (SELECT doc_id, sum(weight) AS score FROM weights "
    f"WHERE term IN ({', '.join(repr(t) for t in index.query_terms(STANDARD_QUERY))}) GROUP BY 1), "
    "r AS (SELECT (row_number() OVER (ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score FROM s) "
    "SELECT rank, doc_id, score FROM r WHERE rank <= 10"
)
NEAR_DUPLICATE_DOCUMENTS_SQL = (
    f"WITH {_SETS_CTE}, i AS (SELECT a.doc_id AS d1, b.doc_id AS d2, count(*) AS inter FROM dt a JOIN dt b "
    "ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY 1, 2), "
    "j AS (SELECT d1, d2, round(inter::DOUBLE / (s1.len + s2.len - inter), 6) AS similarity FROM i "
    "JOIN sets s1 ON s1.doc_id = d1 JOIN sets s2 ON s2.doc_id = d2) "
    "SELECT d1 AS doc_id1, d2 AS doc_id2, similarity FROM j WHERE similarity >= 0.8"
)
