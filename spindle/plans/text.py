"""Text jobs over the ``corpus_lines`` table, and DuckDB SQL that states what each one returns.

Each ``*_query(spark, folder)`` reads the tables in ``folder`` and returns the result as a DataFrame.
Each ``run_*`` entry point reads an input table path and writes the job's report into an output folder.
The ``*_SQL`` constants compute the same results in DuckDB over views named after the tables; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.operators import sketches, text
from spindle.session import fresh_work_path
from spindle.sources.sinks import tab_line, write_report, write_sharded, write_table
from spindle.sources.tables import read_table, table_path
from spindle.sources.text_files import read_numbered_lines

CORPUS_COLUMNS = ["line_id", "line"]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines", CORPUS_COLUMNS)


def load_corpus_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.load_corpus_lines(read_table(spark, folder, "corpus_lines"))


def tokenize_delimiters_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_lines(spark, folder), "delimiters")


def tokenize_regex_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_lines(spark, folder), "regex")


def tokenize_whitespace_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_lines(spark, folder), "whitespace")


def tokenize_space_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize(_lines(spark, folder), "space")


def alphabetic_terms_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.alphabetic_terms(_lines(spark, folder))


def line_term_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.term_pairs(_lines(spark, folder), "delimiters")


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_lines(spark, folder))


def raw_word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.raw_word_count(_lines(spark, folder))


def letter_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.letter_count(_lines(spark, folder))


def avg_word_length_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.avg_word_length(_lines(spark, folder))


def cooccurrence_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.cooccurrence_pairs(_lines(spark, folder))


def cooccurrence_stripes_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.cooccurrence_stripes(_lines(spark, folder))


def relative_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.relative_frequency(_lines(spark, folder))


def ranked_relative_frequency_query(spark: SparkSession, folder: str) -> DataFrame:
    return text.ranked_relative_frequency(_lines(spark, folder))


def top_words_query(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return text.top_words(_lines(spark, folder), k)


def approx_top_words_query(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return sketches.approx_top_words(_lines(spark, folder), k)


def approx_vocabulary_size_query(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_vocabulary_size(_lines(spark, folder))


def approx_word_length_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_word_length_quantiles(_lines(spark, folder))


# ---------------------------------------------------------------- entry points writing reports


def run_load_corpus_lines(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the cleaned lines as a parquet table."""
    write_table(text.load_corpus_lines(spark.read.parquet(input_path)), output)


def run_word_count(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``term<TAB>n`` lines ordered by term."""
    counts = text.word_count(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    write_report(counts, output, tab_line(F.col("term"), F.col("n")), order_by=["term"])


def run_raw_word_count(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``(term,n)`` lines in any order."""
    counts = text.raw_word_count(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    line = F.concat(F.lit("("), F.col("term"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    write_report(counts, output, line)


def run_letter_count(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``(letter,n)`` lines ordered by letter."""
    counts = text.letter_count(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    line = F.concat(F.lit("("), F.col("letter"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    write_report(counts, output, line, order_by=["letter"])


def run_avg_word_length(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``letter,avg_length`` lines ordered by letter."""
    avgs = text.avg_word_length(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    write_report(avgs, output, F.concat_ws(",", "letter", F.col("avg_length").cast("string")), order_by=["letter"])


def _pair_line(value: str):
    return F.concat(F.col("term1"), F.lit(" "), F.col("term2"), F.lit("\t"), F.col(value).cast("string"))


def run_cooccurrence_pairs(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``term1 term2<TAB>n`` lines ordered by term1, term2."""
    pairs = text.cooccurrence_pairs(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    write_report(pairs, output, _pair_line("n"), order_by=["term1", "term2"])


def run_cooccurrence_stripes(spark: SparkSession, input_path: str, output: str) -> None:
    """Write the flattened stripes as ``term1 term2<TAB>n`` lines ordered by term1, term2."""
    stripes = text.cooccurrence_stripes(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    write_report(text.flatten_stripes(stripes), output, _pair_line("n"), order_by=["term1", "term2"])


def run_relative_frequency(spark: SparkSession, input_path: str, output: str, n_files: int) -> None:
    """Write at most ``n_files`` files; one term1's rows share a file, each file sorted by term1, term2."""
    rel = text.relative_frequency(spark.read.parquet(input_path).select(*CORPUS_COLUMNS))
    write_sharded(rel, output, _pair_line("rel_freq"), ["term1"], ["term1", "term2"], n_files)


def relative_frequency_report_query(spark: SparkSession, folder: str, n_files: int = 2) -> DataFrame:
    """The relative frequencies written as a sharded text report, as read back: each line with its place and what it holds."""
    out = fresh_work_path(spark, "relative-frequency-report")
    run_relative_frequency(spark, table_path(folder, "corpus_lines"), out, n_files)
    pair = F.split(F.substring_index("line", "\t", 1), " ")
    return read_numbered_lines(spark, out).select(
        "file", "line_no", "line", pair[0].alias("term1"), pair[1].alias("term2"),
        F.substring_index("line", "\t", -1).cast("double").alias("rel_freq"),
    )


def run_ranked_relative_frequency(spark: SparkSession, input_path: str, output: str) -> None:
    """Write ``term1 term2 rel_freq`` lines in global order: term1, rel_freq descending, term2."""
    rel = text.relative_frequency(spark.read.parquet(input_path).select(*CORPUS_COLUMNS), "regex", alphabetic=True)
    line = F.concat_ws(" ", "term1", "term2", F.col("rel_freq").cast("string"))
    write_report(rel, output, line, order_by=["term1", F.desc("rel_freq"), "term2"])


def run_top_words(spark: SparkSession, input_path: str, output: str, k: int = 100) -> None:
    """Write ``term<TAB>n`` lines in rank order."""
    top = text.top_words(spark.read.parquet(input_path).select(*CORPUS_COLUMNS), k)
    write_report(top, output, tab_line(F.col("term"), F.col("n")), order_by=["rank"])


# ---------------------------------------------------------------- DuckDB statements of the results
#
# DuckDB lower-cases with simple case mappings; Spark (like Python) maps a capital I with dot above to
# 'i' plus a combining dot and a word-final capital sigma to the final form. The SQL below applies
# those two rules before DuckDB's lower, so both engines agree.

_CR = "regexp_replace(line, '\\r$', '')"
_DELIMITERS_RE = "[^ \\t\\n\\f*$&#/\"''\\\\,.:;?!\\[\\](){}<>~_-]+"
_REGEX_RE = "[^ \\t\\n\\x0B\\f\\r*$&#/\"'',.:;?!\\[\\](){}<>~_-]+"
_WHITESPACE_RE = "[^ \\t\\n\\r\\f]+"


def _lower(x: str) -> str:
    dotted = f"replace({x}, chr(304), chr(105) || chr(775))"
    final_sigma = (
        f"regexp_replace({dotted}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])Σ([^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]|$)', "
        "'\\1ς\\2', 'g')"
    )
    return f"lower({final_sigma})"


def _token_lists(pattern: str) -> str:
    return f"list_transform(regexp_extract_all({_CR}, '{pattern}'), lambda x: {_lower('x')})"


def _tokens_cte(pattern: str, name: str = "toks") -> str:
    return (
        f"{name}_arr AS (SELECT line_id, {_token_lists(pattern)} AS t FROM corpus_lines), "
        f"{name} AS (SELECT line_id, unnest(t) AS term, generate_subscripts(t, 1) - 1 AS pos FROM {name}_arr)"
    )


_ALPHA_CTE = (
    f"alpha_arr AS (SELECT line_id, list_filter({_token_lists(_REGEX_RE)}, lambda x: regexp_matches(x, '^[a-z]')) AS t "
    "FROM corpus_lines), "
    "alpha AS (SELECT line_id, unnest(t) AS term, generate_subscripts(t, 1) - 1 AS pos FROM alpha_arr)"
)

LOAD_CORPUS_LINES_SQL = f"SELECT line_id, file_name, line_no, {_CR} AS line FROM corpus_lines"

TOKENIZE_DELIMITERS_SQL = f"WITH {_tokens_cte(_DELIMITERS_RE)} SELECT line_id, pos::INT AS pos, term FROM toks"
TOKENIZE_REGEX_SQL = f"WITH {_tokens_cte(_REGEX_RE)} SELECT line_id, pos::INT AS pos, term FROM toks"
TOKENIZE_WHITESPACE_SQL = f"WITH {_tokens_cte(_WHITESPACE_RE)} SELECT line_id, pos::INT AS pos, term FROM toks"

_SPACE_TOKENS = (
    f"CASE WHEN {_CR} = '' THEN [''] "
    f"WHEN regexp_replace({_CR}, ' +$', '') = '' THEN []::VARCHAR[] "
    f"ELSE string_split(regexp_replace({_CR}, ' +$', ''), ' ') END"
)
TOKENIZE_SPACE_SQL = (
    f"WITH a AS (SELECT line_id, {_SPACE_TOKENS} AS t FROM corpus_lines) "
    "SELECT line_id, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS term FROM a"
)
RAW_WORD_COUNT_SQL = (
    f"WITH a AS (SELECT {_SPACE_TOKENS} AS t FROM corpus_lines), b AS (SELECT unnest(t) AS term FROM a) "
    "SELECT term, count(*)::BIGINT AS n FROM b GROUP BY term"
)
ALPHABETIC_TERMS_SQL = f"WITH {_ALPHA_CTE} SELECT line_id, pos::INT AS pos, term FROM alpha"
WORD_COUNT_SQL = f"WITH {_tokens_cte(_DELIMITERS_RE)} SELECT term, count(*)::BIGINT AS n FROM toks GROUP BY term"
LETTER_COUNT_SQL = (
    f"WITH {_ALPHA_CTE} SELECT substr(term, 1, 1) AS letter, count(*)::BIGINT AS n FROM alpha GROUP BY 1"
)
AVG_WORD_LENGTH_SQL = (
    f"WITH {_ALPHA_CTE} SELECT substr(term, 1, 1) AS letter, avg(length(term))::DOUBLE AS avg_length "
    "FROM alpha GROUP BY 1"
)
LINE_TERM_PAIRS_SQL = (
    f"WITH {_tokens_cte(_DELIMITERS_RE)} SELECT a.line_id, a.pos::INT AS pos1, b.pos::INT AS pos2, "
    "a.term AS term1, b.term AS term2 FROM toks a JOIN toks b ON a.line_id = b.line_id AND a.pos < b.pos"
)
COOCCURRENCE_PAIRS_SQL = (
    f"WITH {_tokens_cte(_DELIMITERS_RE)} SELECT a.term AS term1, b.term AS term2, count(*)::BIGINT AS n "
    "FROM toks a JOIN toks b ON a.line_id = b.line_id AND a.pos < b.pos GROUP BY 1, 2"
)
RELATIVE_FREQUENCY_SQL = (
    f"WITH {_tokens_cte(_DELIMITERS_RE)}, c AS (SELECT a.term AS term1, b.term AS term2, count(*) AS n "
    "FROM toks a JOIN toks b ON a.line_id = b.line_id AND a.pos < b.pos GROUP BY 1, 2) "
    "SELECT term1, term2, n::DOUBLE / (sum(n) OVER (PARTITION BY term1))::DOUBLE AS rel_freq FROM c"
)
RANKED_RELATIVE_FREQUENCY_SQL = (
    f"WITH {_ALPHA_CTE}, c AS (SELECT a.term AS term1, b.term AS term2, count(*) AS n "
    "FROM alpha a JOIN alpha b ON a.line_id = b.line_id AND a.pos < b.pos GROUP BY 1, 2) "
    "SELECT term1, term2, n::DOUBLE / (sum(n) OVER (PARTITION BY term1))::DOUBLE AS rel_freq FROM c"
)
TOP_WORDS_SQL = (
    f"WITH {_tokens_cte(_DELIMITERS_RE)}, c AS (SELECT term, count(*)::BIGINT AS n FROM toks GROUP BY term) "
    "SELECT (row_number() OVER (ORDER BY n DESC, term))::INT AS rank, term, n FROM c "
    "QUALIFY rank <= 100"
)
COOCCURRENCE_STRIPES_SQL = (
    f"WITH {_tokens_cte(_DELIMITERS_RE)}, c AS (SELECT a.term AS term1, b.term AS term2, count(*)::BIGINT AS n "
    "FROM toks a JOIN toks b ON a.line_id = b.line_id AND a.pos < b.pos GROUP BY 1, 2) "
    "SELECT term1, map_from_entries(list({'k': term2, 'v': n})) AS stripe FROM c GROUP BY term1"
)
