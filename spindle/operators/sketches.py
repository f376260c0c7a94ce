"""Approximate text and vote statistics with stated error bounds.

- Heavy hitters: each partition counts its own tokens and forwards only the terms above a fraction
  ``epsilon`` of its token count, so the shuffle carries at most 1/epsilon rows per partition whatever
  the vocabulary. A term loses at most epsilon * N_p of its count in each partition, so every
  estimate undercounts by at most epsilon * N over the corpus.
- Distinct counts: HyperLogLog sketches (``hll_sketch_agg``, compact binary sketches that merge
  cheaply across partitions; ``lg_k`` sets the precision, relative error about 1.04 / 2^(lg_k / 2)).
- Quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators import text

HEAVY_HITTER_EPSILON = 1e-4


def _partition_heavy_hitters(epsilon: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            total += len(batch)
            vc = batch["term"].value_counts(sort=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or total == 0:
            return
        kept = counts[counts > epsilon * total]
        yield pd.DataFrame({"term": kept.index.astype(object), "n_part": kept.to_numpy().astype("int64")})

    return run


def heavy_hitters(terms: DataFrame, epsilon: float = HEAVY_HITTER_EPSILON) -> DataFrame:
    """``term, n_est`` for the terms of a one-column ``term`` table, undercounting by at most epsilon * N."""
    partial = terms.select("term").mapInPandas(_partition_heavy_hitters(epsilon), "term string, n_part bigint")
    return partial.groupBy("term").agg(F.sum("n_part").alias("n_est"))


def approx_top_words(lines: DataFrame, k: int = 100, epsilon: float = HEAVY_HITTER_EPSILON) -> DataFrame:
    """``term, n_est``: the k most frequent words, each count within epsilon * N of the truth."""
    arrays = text._token_arrays(lines, "delimiters", "line_id", "line")
    terms = text.explode_tokens(arrays, [], "toks")
    return heavy_hitters(terms, epsilon).orderBy(F.desc("n_est"), "term").limit(k)


def approx_vocabulary_size(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """``n_terms_est``: HyperLogLog estimate of the number of distinct words (about 0.4% error at lg_k 16)."""
    arrays = text._token_arrays(lines, "delimiters", "line_id", "line")
    return text.explode_tokens(arrays, [], "toks").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).cast("bigint").alias("n_terms_est")
    )


def approx_word_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``letter, p50, p90``: approximate median and 90th percentile of word length per first letter."""
    lengths = text.word_length_stats(lines)
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return lengths.groupBy("letter").agg(q.alias("q")).select(
        "letter", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_distinct_by_key(df: DataFrame, key: str, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """``key, out``: HyperLogLog distinct count of ``value`` per ``key`` over non-null values.

    Small groups stay exact (the sketch lists its values until it fills); large ones carry about
    0.8% relative error at lg_k 14.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias(out))
    )

