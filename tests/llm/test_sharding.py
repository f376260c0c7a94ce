"""Reproducible shuffles into shards."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindle.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 1000, 4097])
def test_places_are_one_to_one_and_can_be_inverted(spark, n):
    walks = sharding.walks_needed(spark, n, 5)
    shard, slot = sharding.place("id", n, 4, 5, walks)
    placed = spark.range(n).select("id", shard.alias("shard"), slot.alias("slot"))
    back = placed.withColumn("back", sharding.number_at("shard", "slot", n, 4, 5, walks)).collect()
    assert sorted(r.slot * 4 + r.shard for r in back) == list(range(n))
    assert all(r.back == r.id for r in back)


def test_shuffle_moves_neighbours_apart(spark):
    shard, slot = sharding.place("id", 4000, 10, 0, sharding.walks_needed(spark, 4000, 0))
    rows = spark.range(4000).select("id", shard.alias("s"), slot.alias("t")).orderBy("id").collect()
    same = sum(a.s == b.s for a, b in zip(rows, rows[1:]))
    assert 300 < same < 500
    inverted = sum(a.t > b.t for a, b in zip(rows, rows[1:]))
    assert 1800 < inverted < 2200


ODD = "doc_id long, text string, row string, copies long, number long, shard int"


def odd_rows():
    rows = [(i, f"text {i}", None, 1, 7, 9) for i in range(60)]
    rows += [(None, None, "a", None, None, None), (3, "", "", 0, 0, 0), (4, "long " * 200_000, "b", 2, 2, 2)]
    return rows + [(9, "same", "same", 1, 1, 1)] * 9000  # most of the table is one row


def test_odd_rows_keep_their_values_and_fill_equal_shards(spark):
    table = spark.createDataFrame(odd_rows(), ODD)
    out = sharding.shard_rows(table, 7, seed=3)
    found = out.select("row.*", F.col("shard").alias("to"), "slot").collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter(odd_rows())
    slots = {}
    for r in found:
        slots.setdefault(r.to, []).append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_partitions_do_not_change_the_shuffle(spark):
    table = spark.range(500).select("id", (F.col("id") % 3).alias("text"))
    first = sharding.shard_rows(table.repartition(2), 5).collect()
    again = sharding.shard_rows(table.orderBy(F.desc("id")).repartition(9), 5).collect()
    assert sorted(first) == sorted(again)


def test_empty_table(spark):
    assert sharding.shard_rows(spark.createDataFrame([], ODD), 3).collect() == []


def test_written_shards_hold_every_row_in_slot_order(spark, tmp_path):
    sharding.write_shards(spark.range(300), 4, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.id for r in back.select("row.id").collect()) == list(range(300))
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == [f"shard={i}" for i in range(4)]


def test_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = sharding.sharded_documents_query(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in out} == {
        i: (len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    assert len(out) == len(texts) and set(Counter(r.shard for r in out).values()) == {len(texts) // 40}
