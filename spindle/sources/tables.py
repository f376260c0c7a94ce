"""Loaders for the named parquet tables that the jobs read.

A table folder holds one ``<name>.parquet`` per table. Loaders select only the columns a job needs,
so the parquet scan reads just those (the plan shows them in ``ReadSchema``), and filters written
after them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the tables, in storage order.
TABLE_COLUMNS = {
    "corpus_lines": ["line_id", "file_name", "line_no", "line", "ingested_at"],
    "doc_lines": ["line_key", "file_name", "raw"],
    "post_votes": ["id", "post_id", "vote_type_id", "user_id", "creation_time", "loaded_at"],
    "graph_edges": ["edge_id", "src", "dst", "weight"],
    "vertex_values": ["vertex_id", "value"],
    "r_sets": ["set_id", "tokens"],
    "s_sets": ["set_id", "tokens"],
    "staff_lines": ["line_id", "raw"],
}

# Schemas as DDL, for streaming reads (which need a schema up front).
TABLE_SCHEMAS = {
    "corpus_lines": "line_id bigint, file_name string, line_no int, line string, ingested_at timestamp",
    "doc_lines": "line_key bigint, file_name string, raw string",
    "post_votes": (
        "id bigint, post_id bigint, vote_type_id int, user_id bigint, creation_time string, loaded_at timestamp"
    ),
    "graph_edges": "edge_id bigint, src bigint, dst bigint, weight double",
    "vertex_values": "vertex_id bigint, value bigint",
    "r_sets": "set_id bigint, tokens array<string>",
    "s_sets": "set_id bigint, tokens array<string>",
    "staff_lines": "line_id bigint, raw string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` (all when None)."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
