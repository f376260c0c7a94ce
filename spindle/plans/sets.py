"""Set-collection jobs over the ``r_sets`` and ``s_sets`` tables, and DuckDB SQL for their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import similarity
from spindle.session import fresh_work_path
from spindle.sources.sinks import write_report
from spindle.sources.tables import read_table, table_path
from spindle.sources.text_files import read_numbered_lines

STANDARD_THRESHOLD = 0.5
SELF_JOIN_THRESHOLD = 0.8
APPROX_THRESHOLD = 0.8


def _r(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "r_sets", ["set_id", "tokens"])


def _s(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "s_sets", ["set_id", "tokens"])


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.tagged_set_union(_r(spark, folder), _s(spark, folder))


def tagged_set_union_query(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder)


def normalize_sets_query(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.normalize_sets(_tagged(spark, folder))


def token_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.token_frequency(_tagged(spark, folder))


def sets_by_rarity_query(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.sets_by_rarity(_tagged(spark, folder))


def set_similarity_join_query(spark: SparkSession, folder: str, threshold: float = STANDARD_THRESHOLD) -> DataFrame:
    return similarity.set_similarity_join(_r(spark, folder), _s(spark, folder), threshold)


def set_self_join_query(spark: SparkSession, folder: str, threshold: float = SELF_JOIN_THRESHOLD) -> DataFrame:
    return similarity.set_self_join(_r(spark, folder), threshold)


def approx_set_similarity_join_query(spark: SparkSession, folder: str, threshold: float = APPROX_THRESHOLD) -> DataFrame:
    return similarity.approx_set_similarity_join(_r(spark, folder), _s(spark, folder), threshold)


def run_set_similarity_join(spark: SparkSession, r_path: str, s_path: str, output: str, threshold: float) -> None:
    """Write ``(r_id,s_id)<TAB>similarity`` lines ordered by numeric r_id, then s_id."""
    pairs = similarity.set_similarity_join(spark.read.parquet(r_path), spark.read.parquet(s_path), threshold)
    line = F.concat(
        F.lit("("), F.col("r_id").cast("string"), F.lit(","), F.col("s_id").cast("string"), F.lit(")\t"),
        F.col("similarity").cast("string"),
    )
    write_report(pairs, output, line, order_by=["r_id", "s_id"])


def set_similarity_join_report_query(spark: SparkSession, folder: str, threshold: float = STANDARD_THRESHOLD) -> DataFrame:
    """The join written as one text report in numeric order, as read back line by line."""
    out = fresh_work_path(spark, "set-join-report")
    run_set_similarity_join(spark, table_path(folder, "r_sets"), table_path(folder, "s_sets"), out, threshold)
    return read_numbered_lines(spark, out, across_files=True).select("line_no", "line")


# ---------------------------------------------------------------- DuckDB statements of the results

_TAGGED = (
    "tagged AS (SELECT 'R' AS side, set_id, tokens FROM r_sets UNION ALL SELECT 'S', set_id, tokens FROM s_sets)"
)
_NORM = (
    f"{_TAGGED}, norm AS (SELECT side, set_id, list_sort(list_distinct(coalesce(tokens, []::VARCHAR[]))) AS tokens "
    "FROM tagged)"
)
_OCC = f"{_NORM}, occ AS (SELECT side, set_id, unnest(tokens) AS token FROM norm)"
_FREQ = f"{_OCC}, freq AS (SELECT token, count(*)::BIGINT AS n FROM occ GROUP BY 1)"

TAGGED_SET_UNION_SQL = f"WITH {_TAGGED} SELECT side, set_id, tokens FROM tagged"
NORMALIZE_SETS_SQL = f"WITH {_NORM} SELECT side, set_id, tokens FROM norm"
TOKEN_FREQUENCY_SQL = f"WITH {_FREQ} SELECT token, n FROM freq"
SETS_BY_RARITY_SQL = (
    f"WITH {_FREQ}, o AS (SELECT side, set_id, list(token ORDER BY n, token) AS tokens FROM occ JOIN freq USING (token) "
    "GROUP BY 1, 2) SELECT n.side, n.set_id, coalesce(o.tokens, []::VARCHAR[]) AS tokens FROM norm n "
    "LEFT JOIN o ON o.side = n.side AND o.set_id = n.set_id"
)


def _pairs_sql(left: str, right: str, cond: str, threshold: float, c1: str, c2: str) -> str:
    return (
        f"WITH {_OCC}, sz AS (SELECT side, set_id, len(tokens) AS len FROM norm), "
        f"i AS (SELECT a.set_id AS i1, b.set_id AS i2, count(*) AS inter FROM occ a JOIN occ b ON a.token = b.token "
        f"AND a.side = '{left}' AND b.side = '{right}' {cond} GROUP BY 1, 2), "
        "j AS (SELECT i1, i2, round(inter::DOUBLE / (s1.len + s2.len - inter), 6) AS similarity FROM i "
        f"JOIN sz s1 ON s1.side = '{left}' AND s1.set_id = i1 JOIN sz s2 ON s2.side = '{right}' AND s2.set_id = i2) "
        f"SELECT i1 AS {c1}, i2 AS {c2}, similarity FROM j WHERE similarity >= {threshold}"
    )


SET_SIMILARITY_JOIN_SQL = _pairs_sql("R", "S", "", STANDARD_THRESHOLD, "r_id", "s_id")
SET_SELF_JOIN_SQL = _pairs_sql("R", "R", "AND a.set_id < b.set_id", SELF_JOIN_THRESHOLD, "id1", "id2")
