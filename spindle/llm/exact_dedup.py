"""Exact duplicates by progressive refinement, in Spark's own expressions only.

Texts are compared after lower-casing A-Z; null counts as the empty text. Three levels narrow the
search, and each reads more of a text than the one before:

1. the length: a text whose length no other text has is unique;
2. a hash of the length and the first characters, for texts that passed level 1;
3. SHA-256 of the whole text, for texts that passed level 2.

What repeats at levels 1 and 2 is kept as a bitmap over hashed keys. Its size is fixed (8 MB at
most), so it can be broadcast however large the corpus is, and no text is ever shuffled to find out
whether it needs its full hash. Two keys that share a bit only cause a full hash too many, never a
wrong group. Only ids and hashes are shuffled; groups are counted with partial aggregation, and the
counts come back through a join that adaptive execution splits when one text has very many copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored

#: Bits of the bitmap of repeated keys: 8 MB, in blocks of 4 KB.
REPEATED_BITS = 1 << 26
#: Characters that the second level reads.
PREFIX_CHARS = 128

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(REPEATED_BITS)) + 1


def _repeated(keys: DataFrame) -> DataFrame:
    """``block, bits``: the bitmap of the values of column ``key`` that occur more than once."""
    slots = keys.groupBy("key").count().where("count > 1").select(_slot(F.col("key")).alias("slot"))
    return stored(
        slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
        ),
        "repeated-keys",
    )


def _where_repeated(rows: DataFrame, key: Column, repeated: DataFrame) -> DataFrame:
    """``rows`` with the boolean column ``again``: whether ``key`` may occur more than once."""
    slot = _slot(key)
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.coalesce(F.getbit(byte, (place % 8).cast("int")), F.lit(0))
    marked = rows.withColumn("block", F.bitmap_bucket_number(slot)).join(F.broadcast(repeated), "block", "left")
    return marked.withColumn("again", bit == 1).drop("block", "bits")


def _refined(docs: DataFrame, text: str) -> DataFrame:
    """``row, full_hash``: every row as a struct; the hash is null for texts found unique earlier."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    content = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))
    length = F.xxhash64(F.length(content))
    start = F.xxhash64(F.length(content), normalised(F.substring(content, 1, PREFIX_CHARS)))
    same_length = _where_repeated(rows, length, _repeated(rows.select(length.alias("key"))))
    same_start = _repeated(same_length.where("again").select(start.alias("key")))
    return _where_repeated(rows, start, same_start).select(
        "row", F.when(F.col("again"), F.sha2(normalised(content), 256)).alias("full_hash")
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **digests: Column) -> DataFrame:
    """One row per input row: ``<doc_id>, keep_id, group_size, kept`` and the columns of ``digests``.

    Of equal texts the row with the largest id stays (``kept``); ``keep_id`` names it and
    ``group_size`` counts the rows with that text. A null id only stays where no other row has the
    text. Rows that repeat both id and text share one fate. ``digests`` are columns computed from
    the input row in the same scan. Other columns of the input are ignored, whatever their names.
    """
    extra = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), F.struct(F.lit(0), *[c.alias(n) for n, c in digests.items()]).alias("d"))
    found = _refined(extra, "text").select(
        F.col("row.id").alias("id"),
        F.col("row.d").alias("d"),
        # Unique texts get a key of their own, so that they spread evenly over the join.
        F.coalesce("full_hash", F.concat(F.lit("-"), F.xxhash64("row.id").cast("string"))).alias("key"),
        F.col("full_hash").isNotNull().alias("hashed"),
    )
    groups = found.where("hashed").groupBy("key").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return found.join(groups, "key", "left").select(
        F.col("id").alias(doc_id),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        *[F.col(f"d.{n}") for n in digests],
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, one row for each different text.

    The row with the largest id stays; rows that repeat an id and a text count as one. Copies are
    combined before the shuffle, so a text with very many copies moves once per task.
    """
    found = _refined(docs, text)
    order = F.struct(F.col("row")[doc_id], F.col("row")[text])
    best = found.where("full_hash is not null").groupBy("full_hash").agg(F.max_by("row", order).alias("row"))
    return found.where("full_hash is null").select("row.*").unionByName(best.select("row.*"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays and the SHA-256 of its normalised text."""
    docs = read(spark, folder, "documents")
    return exact_duplicates(docs, text_sha256=F.sha2(normalised(docs["text"]), 256))
