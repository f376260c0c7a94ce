"""The best documents for every item of a query table, by exact dual-tree search.

Documents are ranked by whole-number term weights: a term counts more the fewer documents hold it and
the oftener it occurs in a document for the document's length. Each task arranges its documents in a tree
whose nodes hold, per term, the greatest value of any document below; the items form a tree of greatest
term weights likewise. The product of two nodes bounds every score between their items and documents, so
where it stays below the weakest kth score that the node's items have reached, the whole batch of pairs
is skipped. Nothing that could still enter a list is: the result equals that of scoring every pair.

A first wave over a part of the documents finds scores that each item reaches at least; the second wave
starts from them over all others, so every task skips early however many tasks there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored
from spindle.llm.words import TERM_BYTES, hashed_words

#: Items searched in one pass over the documents, and characters of their texts; more take more passes.
ITEMS_AT_ONCE = 1 << 9
ITEM_CHARS_AT_ONCE = 1 << 22
#: Documents below one lowest node, and cells of one dense table of documents and terms.
LEAF = 16
CELLS = 1 << 23
#: One document in so many belongs to the first wave.
FIRST_WAVE = 16

_NO_ID = np.iinfo(np.int64).min


@dataclass
class ItemNode:
    """Items ``first`` to ``last``, with the greatest weight that any of them gives each of their terms."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    parts: list[ItemNode]


def item_tree(items: list[tuple[np.ndarray, np.ndarray]], first: int, last: int) -> ItemNode:
    """A binary tree over items, each given as its terms and their weights."""
    if last - first == 1:
        return ItemNode(first, last, *items[first], [])
    middle = (first + last) // 2
    parts = [item_tree(items, first, middle), item_tree(items, middle, last)]
    terms = np.concatenate([p.terms for p in parts])
    weights = np.concatenate([p.weights for p in parts])
    order = np.lexsort((-weights, terms))
    terms, at = np.unique(terms[order], return_index=True)
    return ItemNode(first, last, terms, weights[order][at], parts)


class Best:
    """The ``k`` best documents of each item so far; equal scores go by ascending id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.bars = k, np.maximum(floors, 1)  #: scores below an item's bar cannot enter its list
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in floors]

    def offer(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bars[item]
        if good.any():
            ids = np.concatenate([self.found[item][0], ids[good]])
            scores = np.concatenate([self.found[item][1], scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.found[item] = ids[order], scores[order]
            if len(order) == self.k:
                self.bars[item] = max(self.bars[item], scores[order[-1]])


def search_batch(ids: np.ndarray, values: np.ndarray, tree: ItemNode, best: Best) -> int:
    """Offer every document that can enter an item's list; returns the number of pairs scored.

    ``values`` holds a row per document and a column per term; like documents should be neighbours.
    """
    levels = [np.maximum.reduceat(values, np.arange(0, len(ids), LEAF), axis=0)]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
    scored = 0
    open_pairs = [(tree, len(levels) - 1, np.zeros(1, np.int64))]
    while open_pairs:
        node, level, active = open_pairs.pop()
        bounds = levels[level][np.ix_(active, node.terms)].astype(np.float64) @ node.weights.astype(np.float64)
        active = active[bounds * (1 + 1e-9) >= best.bars[node.first : node.last].min()]
        if not len(active):
            continue
        if level:
            below = (active[:, None] * 2 + np.arange(2)).ravel()
            below = below[below < len(levels[level - 1])]
            open_pairs += [(part, level - 1, below) for part in node.parts or [node]]
        elif node.parts:
            open_pairs += [(part, 0, active) for part in node.parts]
        else:
            rows = (active[:, None] * LEAF + np.arange(LEAF)).ravel()
            rows = rows[rows < len(ids)]
            scored += len(rows)
            best.offer(node.first, ids[rows], values[np.ix_(rows, node.terms)].astype(np.int64) @ node.weights)
    return scored


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id, n, terms, counts`` of an ``id, text`` table: all terms of each text, and how often those of
    the sorted ``vocabulary`` of term hashes occur, as places there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), TERM_BYTES):
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes) if len(vocabulary) else np.zeros(0, np.int64)
                n = np.diff(words.offsets)
                row = np.repeat(np.arange(words.rows), n)[known]
                keys, counts = np.unique(row * max(len(vocabulary), 1) + at[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(words.rows + 1) * max(len(vocabulary), 1)).astype(np.int32)
                terms = pa.array((keys % max(len(vocabulary), 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, x) for x in (terms, pa.array(counts.astype(np.int32)))]
                ids = batch.column(0).slice(words.first, words.rows)
                yield pa.record_batch([ids, pa.array(n.astype(np.int64)), *lists], names=["id", "n", "terms", "counts"])

    return documents.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def _searched(
    counted: DataFrame, tree: ItemNode, floors: np.ndarray, k: int, n_documents: int, n_terms: int, rarity: np.ndarray
) -> DataFrame:
    """``item, id, score``: the best documents of every item within each task.

    ``rarity`` ranks the terms from common to rare; documents with the same rarest term become neighbours.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(floors, k)
        width = len(rarity)
        at_once = int(np.clip(CELLS // width, LEAF, 1 << 12))
        for whole in batches:
            for batch in (whole.slice(i, at_once) for i in range(0, whole.num_rows, at_once)):
                ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                counts = batch.column(3).flatten().to_numpy().astype(np.int64)
                terms = batch.column(2).flatten().to_numpy()
                sizes = batch.column(2).value_lengths().to_numpy()
                length = 10 + 90 * batch.column(1).to_numpy() * n_documents // n_terms
                row = np.repeat(np.arange(len(ids)), sizes)
                rarest = np.zeros(len(ids), np.int64)
                np.maximum.at(rarest, row, rarity[terms])
                order = np.argsort(rarest, kind="stable")
                place = np.empty(len(ids), np.int64)
                place[order] = np.arange(len(ids))
                values = np.zeros((len(ids), width), np.int32)
                values[place[row], terms] = 10**9 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                search_batch(ids[order], values, tree, best)
        for item, (ids, scores) in enumerate(best.found):
            if len(ids):
                columns = [pa.array(np.full(len(ids), item)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
                yield pa.record_batch(columns, names=["item", "id", "score"])

    return counted.mapInArrow(search, "item long, id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_items(documents: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    """``item_id, rank, doc_id, score`` for one bounded block of items."""
    hashes: list[np.ndarray] = []
    for words in hashed_words(items.column("text").combine_chunks(), TERM_BYTES):
        hashes += [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
    vocabulary = np.unique(np.concatenate(hashes))
    counted = stored(term_counts(documents, vocabulary), "term-counts")
    n_documents, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not len(vocabulary) or not n_terms:
        return None
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()])
    terms = [np.searchsorted(vocabulary, h) for h in hashes]
    order = sorted(range(len(terms)), key=lambda i: sorted(-frequency[terms[i]])[:8])  # items alike are neighbours
    tree = item_tree([(terms[i], weight[terms[i]]) for i in order], 0, len(order))

    rarity = np.argsort(np.argsort(-frequency, kind="stable"))

    def search(part: DataFrame, floors: np.ndarray) -> DataFrame:
        return _searched(part, tree, floors, k, n_documents, n_terms, rarity)

    first = F.pmod(F.xxhash64("id"), F.lit(FIRST_WAVE)) == 0
    reached = stored(_top(search(counted.where(first), np.zeros(len(order), np.int64)), k).drop("rank"), "first-wave")
    floors = np.zeros(len(order), np.int64)
    for item, score in reached.groupBy("item").agg(F.min("score")).where(F.count(F.lit(1)) == k).collect():
        floors[item] = score
    found = _top(reached.unionByName(search(counted.where(~first), floors)), k)
    names = documents.sparkSession.createDataFrame(pa.table({"item": np.arange(len(order)), "item_id": items.column("item_id").take(order)}))
    return found.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of highest score above 0 for every item.

    ``documents`` has the columns ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and
    ``text``; others are ignored. Terms are runs of letters and digits, non-ASCII characters included, with
    A-Z as a-z. A null or empty text has no terms: such a document is never found, such an item finds
    nothing. Every row is a document or an item of its own, repeated rows too; a null id comes first among
    equal scores. Empty tables give no rows.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    items = items.select("item_id", "text")
    n, chars = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // ITEMS_AT_ONCE), -(-chars // ITEM_CHARS_AT_ONCE))
    result = None
    for block in range(blocks if n else 0):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _search_items(documents, part, k) if part.num_rows else None
        if found is not None:
            result = found if result is None else result.unionByName(found)
    kind = items.schema["item_id"].dataType.simpleString()
    return result if result is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def ranked_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
