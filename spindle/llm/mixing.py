"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a fixed hash. A source whose budget is q whole passes and a rest takes all its
documents q times, and once more those whose hash lies below a threshold. The threshold is found
without sorting: sizes are summed by source and by the leading bits of the hash, the running sums of
these few buckets show in which one the budget ends, and only that bucket's documents are summed
again by their next bits. A larger budget has a higher threshold, so the mix for a small budget is
contained in the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored

#: Bits of the hash that one histogram resolves, and bits in all.
STEP_BITS, HASH_BITS = 12, 60
#: Runs of characters that are not ASCII white space.
WORD = r"[^ \t-\r]+"


def word_total(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` rows, one per source.

    Sources in order of code points, null last, get the ``weights`` in turn and divide ``share`` times
    the total size in proportion to them. No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight. Sorted by the multiple at which each source is full, the
    full ones are a leading part, so running sums find the common multiple at once. These windows
    hold one narrow row per source, not per document.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    rows = rows.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("w"))
    order = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    open_weight = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / open_weight
    # The first source that is not full at its level sets the level for itself and all after it.
    rows = rows.withColumn("level", F.when(level < F.col("full_at"), level))
    rows = rows.withColumn("level", F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("w")), "cap").alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, passes, threshold``: one row per source.

    ``rows`` holds ``source, h, size``. Documents below the threshold are taken once more; the one at
    which the budget ends is taken if that brings the sum nearer to the target.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    state = stored(state.withColumn("threshold", F.lit(0).cast("long")).withColumn("more", F.lit(True)), "mixing-budgets")
    inside = rows
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        bucket = F.shiftright("h", shift)
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        sums = sums.withColumn("below", upto - F.col("size")).withColumnRenamed("source", "s")
        # The bucket in which the budget ends; none where it holds all that is left.
        ends = sums.join(state, F.col("s").eqNullSafe(F.col("source")) & F.col("more")).where("below <= rest and rest < below + size")
        ends = ends.select("s", "bucket", "below", F.col("size").alias("bucket_size"), "n")
        joined = state.join(ends, F.col("s").eqNullSafe(F.col("source")), "left")
        single = F.col("more") & ((F.col("n") == 1) | F.lit(shift == 0))
        take = single & (2 * (F.col("rest") - F.col("below")) >= F.col("bucket_size"))
        start = F.shiftleft("bucket", shift)
        state = stored(
            joined.select(
                "source", "source_size", "target", "passes",
                F.coalesce(F.col("rest") - F.col("below"), "rest").alias("rest"),
                F.when(~F.col("more"), F.col("threshold"))
                .when(F.col("bucket").isNull(), F.lit(1 << HASH_BITS))
                .otherwise(start + F.when(take, F.lit(1 << shift)).otherwise(0)).alias("threshold"),
                (F.col("more") & F.col("bucket").isNotNull() & ~single).alias("more"),
            ),
            "mixing-budgets",
        )
        if state.where("more").isEmpty():
            break
        edge = state.where("more").select(F.col("source").alias("s"), F.shiftright("threshold", shift).alias("b"))
        inside = stored(
            inside.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("h", shift) == F.col("b"))).select("source", "h", "size"),
            "mixing-edge",
        )
    return state


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    keep_row: bool = False,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Sizes are words; a null or empty text has none. ``most`` bounds both a source's target and the
    times that one document is taken. The choice depends only on ids, texts and sizes, so a rerun
    agrees; rows that repeat both id and text are taken or left together. With ``keep_row`` the whole
    input row comes along as the struct ``row``, whatever its columns are called.
    """
    size = word_total(docs[text])
    mixed = F.pmod(F.xxhash64(docs[doc_id], docs[text]), F.lit(1 << HASH_BITS))
    whole = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if keep_row else []
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), size.alias("size"), mixed.alias("h"), *whole)
    narrow = stored(rows.select("doc_id", "source", "size", "h"), "mixing-sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _thresholds(narrow.select("source", "h", "size"), source_targets(sizes, weights, share, most))
    limits = limits.select(F.col("source").alias("s"), "source_size", "target", "passes", "threshold")
    copies = F.col("passes") + F.when(F.col("h") < F.col("threshold"), 1).otherwise(0)
    return (rows if keep_row else narrow).join(limits, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", F.least(copies, F.lit(int(most))).alias("copies"), *(["row"] if keep_row else [])
    )


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share one and a half times the corpus."""
    mix = mix_sources(read(spark, folder, "documents"), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
