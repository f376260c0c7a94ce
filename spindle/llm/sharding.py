"""A reproducible shuffle of a table into equal shards, in Spark's own expressions only.

Every row has a global row number, which depends on the rows alone: not on files, partitions or the
cluster. A Feistel network permutes the numbers 0 to n - 1, and the permuted number gives the row's
shard and its slot there. So nothing is sorted to shuffle the table, shards differ by one row at most,
slots have no gaps, and :func:`place` and :func:`number_at` compute the place of a row number, and the
row number at a place, without reading any table.

The network works on pairs (x div b, x mod b) with a * b just above n. A number that lands at n or
above is permuted again until it falls below (cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from spindle.llm.tables import read, stored

#: Row numbers are dealt within this many hash ranges of rows; each range is one window group.
NUMBER_RANGES = 1 << 12
#: Copies of one row that are written out together.
COPIES_AT_ONCE = 1 << 12
#: Rounds of the network; each changes both halves.
ROUNDS = 4
#: Rows of one file of a written shard.
ROWS_PER_FILE = 1 << 20


def _sides(n: int) -> tuple[int, int]:
    a = isqrt(max(n, 1) - 1) + 1
    return a, -(-max(n, 1) // a)


def _once(x: str, n: int, seed: int, back: bool = False) -> str:
    """SQL of one pass of the network over the number ``x``, or of its inverse."""
    a, b = _sides(n)
    keys = [seed * ROUNDS + i for i in range(ROUNDS)]
    start = f"named_struct('l', {x} div {b}L, 'r', {x} % {b}L)"
    if back:
        right = f"pmod(s.r - xxhash64(s.l, k, 'r') % {b}L, {b}L)"
        new = f"named_struct('l', pmod(s.l - xxhash64({right}, k, 'l') % {a}L, {a}L), 'r', {right})"
        keys.reverse()
    else:
        left = f"pmod(s.l + xxhash64(s.r, k, 'l') % {a}L, {a}L)"
        new = f"named_struct('l', {left}, 'r', pmod(s.r + xxhash64({left}, k, 'r') % {b}L, {b}L))"
    rounds = ", ".join(f"{k}L" for k in keys)
    return f"aggregate(array({rounds}), {start}, (s, k) -> {new}, s -> s.l * {b}L + s.r)"


def walks_needed(spark: SparkSession, n: int, seed: int) -> int:
    """How often a number may have to be permuted again before it falls below ``n``.

    Only the numbers from n to a * b lead there, about the square root of n at most.
    """
    a, b = _sides(n)
    outside = spark.range(max(n, 1), a * b).select("id")  # an empty table is permuted like one row
    walks = 1
    while True:
        outside = outside.selectExpr(f"{_once('id', n, seed)} AS id").where(F.col("id") >= n)
        if outside.isEmpty():
            return walks
        walks += 1


def _walked(x: str, n: int, seed: int, walks: int, back: bool) -> Column:
    again = f"if(v < {n}L, v, {_once('v', n, seed, back)})"
    return F.expr(f"aggregate(sequence(1, {walks}), {_once(x, n, seed, back)}, (v, i) -> {again})")


def place(number: str, n: int, shards: int, seed: int, walks: int) -> tuple[Column, Column]:
    """``(shard, slot)`` of the row number in column ``number`` of a table of ``n`` rows.

    ``walks`` comes from :func:`walks_needed`.
    """
    to = _walked(number, n, seed, walks, back=False)
    return F.pmod(to, F.lit(shards)).cast("int"), F.floor(to / F.lit(shards)).cast("long")


def number_at(shard: str, slot: str, n: int, shards: int, seed: int, walks: int) -> Column:
    """The row number at a shard and slot: the inverse of :func:`place`."""
    return _walked(f"({slot} * {shards}L + {shard})", n, seed, walks, back=True)


def row_numbers(rows: DataFrame) -> tuple[DataFrame, int]:
    """``(row, number)`` and the number of rows: each row as a struct, numbered from 0 without gaps.

    Rows are numbered by their hash. Equal rows are counted before they are shuffled and written out
    again in blocks over many tasks, so a row that makes up a third of the table is no hot spot.
    """
    packed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"))
    counted = packed.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    hashed = counted.withColumn("h", F.xxhash64("row")).withColumn("range", F.shiftrightunsigned("h", 52))
    groups = stored(hashed, "numbered-rows")
    totals = groups.groupBy("range").agg(F.sum("copies").alias("total"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # NUMBER_RANGES rows
    offsets = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"), "total")
    n = offsets.agg(F.sum("total")).first()[0] or 0
    within = Window.partitionBy("range").orderBy("h", "row").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("offset") + F.coalesce(F.sum("copies").over(within), F.lit(0))
    blocks = (
        groups.join(F.broadcast(offsets.drop("total")), "range")
        .withColumn("first", first)
        .select("row", "first", "copies", F.explode(F.expr(f"sequence(0L, copies - 1, {COPIES_AT_ONCE}L)")).alias("done"))
        .repartition(F.col("first") + F.col("done"))
    )
    copies = F.expr(f"sequence(done, least(done + {COPIES_AT_ONCE}L, copies) - 1)")
    return blocks.select("row", "first", F.explode(copies).alias("i")).select("row", (F.col("first") + F.col("i")).alias("number")), n


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``row, number, shard, slot``: every row of a table, as a struct, with its place in the shuffle.

    Nulls in any column, empty and very long texts and columns of any name are kept as they are; columns
    must be comparable (no maps). Equal rows each get a place of their own. The same rows, shard count
    and seed give the same result whatever the files and partitions. An empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, n = row_numbers(rows)
    shard, slot = place("number", n, shards, seed, walks_needed(rows.sparkSession, n, seed))
    return numbered.select("row", "number", shard.alias("shard"), slot.alias("slot"))


def write_shards(rows: DataFrame, shards: int, path: str, seed: int = 0) -> None:
    """Write a table in shuffled order: one folder per shard, its files sorted by slot."""
    (
        shard_rows(rows, shards, seed)
        .repartition("shard", F.floor(F.col("slot") / ROWS_PER_FILE))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def sharded_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts; a null text has no bytes.

    ``size`` is the text's UTF-8 bytes plus 16 for the row; ``grown_shard`` stays null, as rows move
    when the number of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(rows, 40).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "number"
    )
