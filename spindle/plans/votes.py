"""Vote analytics over the ``post_votes`` table, and DuckDB SQL that states what each one returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import votes
from spindle.session import fresh_work_path
from spindle.sources.sinks import tab_line, write_nested_table, write_report, write_table
from spindle.sources.tables import read_table, table_path
from spindle.sources.text_files import read_nested_table

#: The record of a post's votes.
VOTE_RECORD = "post_id bigint, voters array<bigint>, votes_by_type map<int,bigint>, totals struct<votes:bigint,voters:bigint>"


def _votes(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return read_table(spark, folder, "post_votes", columns)


def load_votes_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.load_votes(_votes(spark, folder, votes.VOTE_COLUMNS))


def voters_by_post_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.voters_by_post(_votes(spark, folder, ["post_id", "vote_type_id", "user_id"]))


def top_vote_types_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.top_vote_types(_votes(spark, folder, ["post_id", "vote_type_id"]))


def monthly_votes_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.monthly_votes(_votes(spark, folder, votes.VOTE_COLUMNS))


def similar_posts_by_voters_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.similar_posts_by_voters(_votes(spark, folder, ["post_id", "vote_type_id", "user_id"]))


def approx_similar_posts_by_voters_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.approx_similar_posts_by_voters(_votes(spark, folder, ["post_id", "vote_type_id", "user_id"]))


def approx_distinct_voters_by_post_query(spark: SparkSession, folder: str) -> DataFrame:
    return votes.approx_distinct_voters_by_post(_votes(spark, folder, ["post_id", "user_id"]))


def nested_vote_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's votes as one nested record, stored as delimited text and loaded back."""
    path = fresh_work_path(spark, "vote-records")
    run_vote_records(spark, table_path(folder, "post_votes"), path)
    return read_nested_table(spark, path, VOTE_RECORD)[0]


def run_vote_records(spark: SparkSession, input_path: str, output: str) -> None:
    """Write one line of delimited text per post, which :func:`read_nested_table` loads as ``VOTE_RECORD``."""
    write_nested_table(votes.vote_records(spark.read.parquet(input_path)), output)


def run_load_votes(spark: SparkSession, input_path: str, output: str) -> None:
    """Write one row per vote id as a table."""
    write_table(votes.load_votes(spark.read.parquet(input_path)), output)


def run_voters_by_post(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``post_id#u1,u2,...`` lines ordered by numeric post id."""
    res = votes.voters_by_post(spark.read.parquet(input_path))
    line = F.concat(F.col("post_id").cast("string"), F.lit("#"), F.array_join(F.col("user_ids").cast("array<string>"), ","))
    write_report(res, output, line, order_by=["post_id"])


def run_top_vote_types(spark: SparkSession, input_path: str, output: str, k: int = 5) -> None:
    """Write ``vote_type_id<TAB>n_posts`` lines, most posts first."""
    res = votes.top_vote_types(spark.read.parquet(input_path), k)
    write_report(res, output, tab_line(F.col("vote_type_id"), F.col("n_posts")), order_by=[F.desc("n_posts"), "vote_type_id"])


# ---------------------------------------------------------------- DuckDB statements of the results

LOAD_VOTES_SQL = (
    "SELECT DISTINCT id, post_id, vote_type_id, user_id, creation_time FROM post_votes"
)
NESTED_VOTE_RECORDS_SQL = (
    "WITH v AS (SELECT DISTINCT id, post_id, vote_type_id, user_id FROM post_votes), "
    "t AS (SELECT post_id, vote_type_id, count(*)::BIGINT AS n FROM v GROUP BY 1, 2), "
    "m AS (SELECT post_id, map_from_entries(list({'k': vote_type_id, 'v': n})) AS votes_by_type, sum(n)::BIGINT AS votes "
    "FROM t GROUP BY 1), "
    "u AS (SELECT post_id, coalesce(list_sort(list(DISTINCT user_id) FILTER (user_id IS NOT NULL)), []) AS voters FROM v GROUP BY 1) "
    "SELECT post_id, voters, votes_by_type, {'votes': votes, 'voters': len(voters)} AS totals FROM m JOIN u USING (post_id)"
)
MONTHLY_VOTES_SQL = (
    "WITH v AS (SELECT DISTINCT id, post_id, vote_type_id, "
    "try_cast(regexp_extract(creation_time::VARCHAR, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day FROM post_votes) "
    "SELECT date_trunc('month', day)::DATE AS month, vote_type_id, count(*)::BIGINT AS n_votes, "
    "count(DISTINCT post_id)::BIGINT AS n_posts FROM v GROUP BY 1, 2"
)
UPSERT_VOTES_SQL = (
    "SELECT DISTINCT id, post_id, vote_type_id, user_id, creation_time, loaded_at FROM post_votes"
)
VOTERS_BY_POST_SQL = (
    "SELECT post_id, list_sort(list(DISTINCT user_id)) AS user_ids FROM post_votes "
    "WHERE vote_type_id = 5 AND user_id IS NOT NULL GROUP BY post_id HAVING count(DISTINCT user_id) > 10"
)
TOP_VOTE_TYPES_SQL = (
    "SELECT vote_type_id, count(DISTINCT post_id)::BIGINT AS n_posts FROM post_votes GROUP BY 1 "
    "ORDER BY n_posts DESC, vote_type_id LIMIT 5"
)
SIMILAR_POSTS_BY_VOTERS_SQL = (
    "WITH v AS (SELECT DISTINCT post_id, user_id FROM post_votes WHERE vote_type_id = 5 AND user_id IS NOT NULL), "
    "s AS (SELECT post_id, count(*) AS len FROM v GROUP BY 1), "
    "i AS (SELECT a.post_id AS p1, b.post_id AS p2, count(*) AS inter FROM v a JOIN v b "
    "ON a.user_id = b.user_id AND a.post_id < b.post_id GROUP BY 1, 2), "
    "j AS (SELECT p1, p2, round(inter::DOUBLE / (s1.len + s2.len - inter), 6) AS similarity FROM i "
    "JOIN s s1 ON s1.post_id = p1 JOIN s s2 ON s2.post_id = p2) "
    "SELECT p1 AS post_id1, p2 AS post_id2, similarity FROM j WHERE similarity >= 0.5"
)
