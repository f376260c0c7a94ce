"""Text statistics over a corpus of lines: tokens, word counts, letters, co-occurrence, relative frequency.

Input is a DataFrame of lines with a unique key column (``line_id`` by default) and a ``line`` column.
Every operator is a narrow tokenizing step followed by Spark aggregations, so partial aggregation
happens map-side and only per-term partial counts cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindle.functions.text import alphabetic_only, first_letter, strip_trailing_cr, tokens

# Tokens per block when a line is expanded into pairs. A row holds at most two blocks, so one generator
# call yields at most PAIR_BLOCK squared pairs however long the line is.
PAIR_BLOCK = 128


def explode_tokens(df: DataFrame, keep: list[str], arr: str, out: str = "term", pos: str | None = None) -> DataFrame:
    """One row per element of the array column ``arr`` (with its 0-based position as ``pos``).

    A plain ``explode`` makes Catalyst infer a non-empty filter on its input and evaluate the whole
    tokenizer twice (once in the filter, once in the projection); the outer form gets no such filter,
    and the single placeholder row of an empty array is dropped instead.
    """
    gen = F.posexplode_outer(arr).alias(pos, out) if pos else F.explode_outer(arr).alias(out)
    df = df.select(*keep, gen).where(F.col(out).isNotNull())
    return df.withColumn(pos, F.col(pos).cast("int")) if pos else df


def clean_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The same rows with one trailing carriage return removed from each line."""
    return lines.withColumn(line, strip_trailing_cr(F.col(line)))


def load_corpus_lines(corpus: DataFrame) -> DataFrame:
    """One clean row per input line: ``line_id, file_name, line_no, line`` with CRLF endings accepted."""
    return corpus.select("line_id", "file_name", "line_no", strip_trailing_cr(F.col("line")).alias("line"))


def _token_arrays(lines: DataFrame, mode: str, key: str, line: str, alphabetic: bool = False) -> DataFrame:
    toks = tokens(strip_trailing_cr(F.col(line)), mode)
    if alphabetic:
        toks = alphabetic_only(toks)
    return lines.select(key, toks.alias("toks"))


def tokenize(lines: DataFrame, mode: str = "delimiters", key: str = "line_id", line: str = "line") -> DataFrame:
    """One row per token occurrence: ``key, pos, term`` with ``pos`` 0-based within the line."""
    return explode_tokens(_token_arrays(lines, mode, key, line), [key], "toks", "term", "pos")


def alphabetic_terms(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """Tokens (``regex`` rule) that start with a letter a to z, positions renumbered after dropping."""
    return explode_tokens(_token_arrays(lines, "regex", key, line, alphabetic=True), [key], "toks", "term", "pos")


def _blocks(arrays: DataFrame, key: str, block: int) -> DataFrame:
    """``key, blk, part``: each token array in consecutive parts of up to ``block`` tokens."""
    n = F.size("toks")
    numbers = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / block).cast("int")))
    parts = F.transform(numbers, lambda b: F.slice("toks", b * block + 1, F.lit(block)))
    return explode_tokens(arrays.select(key, parts.alias("parts")), [key], "parts", "part", "blk")


def _pairs(arrays: DataFrame, key: str, block: int, positions: bool) -> DataFrame:
    """All pairs of positions of a line: those within a block, and those between two blocks of a long line.

    Both kinds of rows are always spread by line and block before they are expanded, so a long line
    occupies many tasks whatever the size of the table. Their number of partitions is given, as adaptive
    execution would merge them by their bytes, which say little about the pairs to come.
    """
    spread = int(arrays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inside = _blocks(arrays, key, block).repartition(spread, key, "blk")
    firsts = inside.select(key, F.col("blk").alias("blk1"), F.col("blk").alias("blk2"), "part", F.posexplode("part").alias("i", "term1"))
    later = F.slice("part", F.col("i") + 2, F.greatest(F.size("part") - F.col("i") - 1, F.lit(0)))
    within = firsts.select(key, "blk1", "blk2", "i", "term1", (F.col("i") + 1).alias("skipped"), later.alias("others"))
    long = _blocks(arrays.where(F.size("toks") > block), key, block)
    after = long.select(F.col(key).alias("key2"), F.col("blk").alias("blk2"), F.col("part").alias("others"))
    both = long.withColumnRenamed("blk", "blk1").join(after, (F.col(key) == F.col("key2")) & (F.col("blk1") < F.col("blk2")))
    across = both.repartition(spread, key, "blk1", "blk2").select(
        key, "blk1", "blk2", F.posexplode("part").alias("i", "term1"), F.lit(0).alias("skipped"), "others"
    )
    pairs = within.unionByName(across)
    if not positions:
        return pairs.select("term1", F.explode("others").alias("term2"))
    pos1 = (F.col("blk1") * block + F.col("i")).cast("int")
    pos2 = (F.col("blk2") * block + F.col("skipped") + F.col("j")).cast("int")
    return pairs.select(
        key, pos1.alias("pos1"), "blk2", "skipped", "term1", F.posexplode("others").alias("j", "term2")
    ).select(key, "pos1", pos2.alias("pos2"), "term1", "term2")


def term_pairs(
    lines: DataFrame,
    mode: str = "delimiters",
    key: str = "line_id",
    line: str = "line",
    alphabetic: bool = False,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """Every ordered pair of token positions ``pos1 < pos2`` of a line: ``key, pos1, pos2, term1, term2``."""
    return _pairs(_token_arrays(lines, mode, key, line, alphabetic), key, block, positions=True)


def word_count(lines: DataFrame, mode: str = "delimiters", key: str = "line_id", line: str = "line") -> DataFrame:
    """``term, n``: occurrences of every token over all lines."""
    arrays = _token_arrays(lines, mode, key, line)
    return explode_tokens(arrays, [], "toks").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def raw_word_count(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``term, n`` for tokens split at single spaces, case, punctuation and empty tokens kept."""
    return word_count(lines, "space", key, line)


def _letter_terms(lines: DataFrame, key: str, line: str) -> DataFrame:
    arrays = _token_arrays(lines, "regex", key, line, alphabetic=True)
    return explode_tokens(arrays, [], "toks").select(first_letter(F.col("term")).alias("letter"), "term")


def letter_count(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``letter, n``: word occurrences by first letter a to z."""
    return _letter_terms(lines, key, line).groupBy("letter").agg(F.count(F.lit(1)).alias("n"))


def avg_word_length(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``letter, avg_length``: mean length in code points of word occurrences by first letter a to z."""
    return (
        _letter_terms(lines, key, line)
        .groupBy("letter")
        .agg(F.avg(F.char_length("term").cast("double")).alias("avg_length"))
    )


def word_length_stats(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``letter, length``: one row per alphabetic word occurrence, for distribution queries."""
    return _letter_terms(lines, key, line).select("letter", F.char_length("term").cast("int").alias("length"))


def _pair_counts(arrays: DataFrame, key: str, block: int) -> DataFrame:
    """``code1, code2, n``: how often each pair of terms occurs, by the terms' codes (see :func:`_vocabulary`).

    There are many more pairs than different ones, and numbers are counted several times faster than words.
    """
    codes = arrays.select(key, F.transform("toks", lambda t: F.xxhash64(t)).alias("toks"))
    pairs = _pairs(codes, key, block, positions=False)
    return pairs.groupBy(F.col("term1").alias("code1"), F.col("term2").alias("code2")).agg(F.count(F.lit(1)).alias("n"))


def _vocabulary(arrays: DataFrame) -> DataFrame:
    """``code, term, total``: each term with its 64-bit hash and the number of pairs that start with it.

    A token at position i of an m-token line starts m - 1 - i pairs, so the totals need one pass over
    the tokens and never touch the (much larger) pair counts. Should two terms ever have the same hash, the
    job fails instead of mixing their counts.
    """
    occ = explode_tokens(arrays.withColumn("m", F.size("toks")), ["m"], "toks", "term", "pos")
    totals = occ.groupBy("term").agg(F.sum(F.col("m") - 1 - F.col("pos")).alias("total"))
    coded = totals.groupBy(F.xxhash64("term").alias("code")).agg(F.min("term").alias("term"), F.max("term").alias("last"), F.sum("total").alias("total"))
    alone = F.when(F.col("term") == F.col("last"), F.col("term")).otherwise(F.raise_error(F.concat_ws(" ", F.lit("terms with one hash:"), "term", "last")))
    return coded.select("code", alone.alias("term"), "total")


def _named_pairs(arrays: DataFrame, key: str, block: int) -> DataFrame:
    """``term1, term2, n, total``: the pair counts with their terms and the number of pairs that start with term1."""
    words = _vocabulary(arrays)
    first = words.select(F.col("code").alias("code1"), F.col("term").alias("term1"), "total").hint("shuffle_hash")
    second = words.select(F.col("code").alias("code2"), F.col("term").alias("term2")).hint("shuffle_hash")
    return _pair_counts(arrays, key, block).join(second, "code2").join(first, "code1").select("term1", "term2", "n", "total")


def cooccurrence_pairs(
    lines: DataFrame,
    mode: str = "delimiters",
    key: str = "line_id",
    line: str = "line",
    alphabetic: bool = False,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """``term1, term2, n``: how often term2 appears anywhere after term1 in the same line."""
    arrays = _token_arrays(lines, mode, key, line, alphabetic)
    return _named_pairs(arrays, key, block).select("term1", "term2", "n")


def cooccurrence_stripes(lines: DataFrame, mode: str = "delimiters", key: str = "line_id", line: str = "line") -> DataFrame:
    """``term1, stripe``: the co-occurrence counts of each first term as one map term2 -> n.

    Keys are unique once the pairs are counted; entries keep no order (reports sort when written).
    """
    pairs = cooccurrence_pairs(lines, mode, key, line)
    return pairs.groupBy("term1").agg(F.map_from_entries(F.collect_list(F.struct("term2", "n"))).alias("stripe"))


def flatten_stripes(stripes: DataFrame) -> DataFrame:
    """``term1, term2, n`` rows of a stripes table."""
    return stripes.select("term1", F.explode("stripe").alias("term2", "n"))


def relative_frequency(
    lines: DataFrame,
    mode: str = "delimiters",
    key: str = "line_id",
    line: str = "line",
    alphabetic: bool = False,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """``term1, term2, rel_freq``: n(term1, term2) divided by the number of pairs that start with term1."""
    arrays = _token_arrays(lines, mode, key, line, alphabetic)
    return _named_pairs(arrays, key, block).select("term1", "term2", (F.col("n") / F.col("total")).alias("rel_freq"))


def ranked_relative_frequency(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """Relative frequency over alphabetic ``regex`` tokens, ordered by term1, rel_freq descending, term2."""
    rel = relative_frequency(lines, "regex", key, line, alphabetic=True)
    return rel.orderBy("term1", F.desc("rel_freq"), "term2")


def top_words(lines: DataFrame, k: int = 100, key: str = "line_id", line: str = "line") -> DataFrame:
    """``rank, term, n``: the k most frequent words, ties broken by term in binary order."""
    counts = word_count(lines, "delimiters", key, line)
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n")
