"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Each text's signature is cut into bands, texts that agree on a whole band become candidates, and
every candidate is verified on the full n-gram sets of both texts, so no wrong link is reported. The
numbers of bands and rows follow from the threshold and the recall asked for. Texts with the same
words count once until the end; copies are never paired with each other.

A band value shared by a few texts gives all their pairs. One shared by very many gives a star: each
text against the most typical one, which meets the most others over all its bands, as copies edited each
in their own way resemble their original more than each other. Texts that the stars leave apart from the
rest of their band value are banded again by a longer signature and compared where they meet, so a large
group costs about as many comparisons as it has texts, yet similar texts do not end up in different
classes.

The links inside such classes are counted afterwards. Their texts are dealt into blocks, every two blocks
meet once, and only each text's number of similar texts leaves them, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored
from spindle.llm.words import Words, hashed_words, mix
from spindle.operators.components import star_labels

WORDS, THRESHOLD = 5, 0.8
#: Wanted probability that a pair at the threshold shares a band, and the longest signature allowed.
RECALL, SIGNATURE = 0.9999, 128
#: The longest signature allowed for the texts of large band values that stay in different classes.
LONG_SIGNATURE = 1024
#: An n-gram that so many of these texts have, or fewer, is rare: all texts that share it are paired.
FEW = 8
SIGNATURE_ROW = "id long, k1 long, k2 long, bands array<long>, grams long"
#: Texts that share a band value are all paired up to this many; beyond it they form a star.
ALL_PAIRS = 24
#: About so many n-grams make a block of texts whose links are counted together.
BLOCK_GRAMS = 50_000
#: Columns of the tables of texts by n-grams that are multiplied at once.
COLUMNS = 2048


def band_shape(threshold: float, recall: float = RECALL, signature: int = SIGNATURE) -> tuple[int, int]:
    """``(bands, rows)``: the most rows per band whose bands reach the recall within the signature."""
    best = None
    for rows in range(1, signature + 1):
        miss = 1 - threshold**rows
        bands = 1 if miss <= 0 else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands * rows > signature:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError("no signature of this length reaches the recall")
    return best


def _signatures(words: int, bands: int, rows: int):
    draw = np.random.default_rng(20_240_501)
    factors = draw.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    terms = draw.integers(0, 1 << 32, bands * rows, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column(1)):
                shingles, offsets = part.shingles(words)
                full = np.flatnonzero(np.diff(offsets))
                low, found = (shingles >> np.uint64(32)).astype(np.uint32), np.zeros((bands, len(full)), np.uint64)
                for i in range(bands * rows if len(full) else 0):
                    least = np.minimum.reduceat(low * factors[i] + terms[i], offsets[full])
                    found[i // rows] = mix(found[i // rows] ^ least.astype(np.uint64)) + np.uint64(i + 1)
                sizes = np.zeros(part.rows + 1, np.int32)
                sizes[full + 1] = bands
                values = pa.array(found.T.reshape(-1).view(np.int64))
                keys = part.sequence_keys().view(np.int64)
                # Different n-grams of each text: rows in the high bits, so one sort serves them all.
                sorted_runs = np.sort(np.repeat(np.arange(part.rows, dtype=np.uint64), np.diff(offsets)) << np.uint64(40) | shingles >> np.uint64(24))
                different = sorted_runs[np.append(True, sorted_runs[1:] != sorted_runs[:-1])[: len(sorted_runs)]]
                distinct = np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=part.rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.rows),
                        pa.array(keys[0]),
                        pa.array(keys[1]),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), values),
                        pa.array(distinct),
                    ],
                    ["id", "k1", "k2", "bands", "grams"],
                )

    return run


def _verified(words: int, threshold: float):
    def sets(column: pa.Array) -> Iterator[frozenset]:
        for part in hashed_words(column):
            values, offsets = part.shingles(words)
            values = values.tolist()
            for i in range(part.rows):
                yield frozenset(values[offsets[i] : offsets[i + 1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(x & y)
                keep.append(bool(both) and both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.bool_())], ["a", "b", "similar"])

    return run


def _similar(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """``a, b`` pairs of ids whose texts reach the threshold."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")
    kept = both.mapInArrow(_verified(words, threshold), "a long, b long, similar boolean").where("similar")
    return stored(kept.select("a", "b").distinct(), "similar-pairs")


def _may_reach(x: Column, y: Column, threshold: float) -> Column:
    """Whether two texts have numbers of n-grams close enough for the threshold."""
    few, many = F.least(x["grams"], y["grams"]), F.greatest(x["grams"], y["grams"])
    return few + 1 >= threshold * many


def _different(part: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, n-gram)`` of every different n-gram of each text."""
    grams, offsets = part.shingles(words)
    rows = np.repeat(np.arange(part.rows), np.diff(offsets))
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    first = np.append(True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1]))[: len(grams)]
    return rows[first], grams[first]


def _grams(words: int):
    """Every different n-gram of each text, as ``id, gram``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch.column(1)):
                rows, grams = _different(part, words)
                ids = batch.column(0).slice(part.first, part.rows).to_numpy()[rows]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(grams.view(np.int64))], ["id", "gram"])

    return run


def _enough(x: str, y: str, count: str, threshold: float) -> Column:
    """Whether two texts that share at most ``count`` n-grams each may reach the threshold."""
    most = F.least(f"{x}.{count}", f"{y}.{count}") + 1
    return most * (1 + threshold) >= threshold * (F.col(f"{x}.grams") + F.col(f"{y}.grams"))


def _apart(members: DataFrame, texts: DataFrame, links: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """Pairs still to compare: texts of large band values that the stars left in different classes.

    Two such texts either share an n-gram that at most ``FEW`` of them have, which gives few pairs, or
    all that they share is frequent. The number of a text's frequent n-grams bounds the similarity in
    the second case and rules out most texts that share only a passage or were edited too much. A longer
    signature with more rows per band finds the similar ones of the rest with the same recall.
    """
    labels = star_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    own = members.join(labels, F.col("t.id") == F.col("id"), "left").select("band", "value", "t.*", F.coalesce("component", "t.id").alias("label"))
    own = stored(own, "band-classes")
    mixed = own.groupBy("band", "value").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    left = stored(own.join(mixed, ["band", "value"]).groupBy("id").agg(F.first("label").alias("label")), "open-texts")
    held = stored(left.select("id").join(texts, "id").select("id", "text").mapInArrow(_grams(words), "id long, gram long"), "open-grams")
    rare = stored(held.join(held.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= FEW), "gram"), "rare-grams")
    counts = rare.groupBy("id").agg(F.count(F.lit(1)).alias("rare"), F.count_if(F.col("n") == 1).alias("lone"))
    sized = left.join(held.groupBy("id").agg(F.count(F.lit(1)).alias("grams")), "id").join(counts, "id", "left")
    common, frequent = F.col("grams") - F.coalesce("lone", F.lit(0)), F.col("grams") - F.coalesce("rare", F.lit(0))
    able = sized.select("id", F.struct("id", "label", "grams", common.alias("common"), frequent.alias("frequent")).alias("t"))
    able = stored(able.where(F.col("t.common") + 1 >= threshold * F.col("t.grams")), "able-texts")

    few = rare.where("n > 1").join(able, "id").groupBy("gram").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    few = few.select("ts", F.posexplode("ts").alias("i", "t")).select("t", F.explode(F.expr("slice(ts, i + 2, size(ts))")).alias("u"))
    few = few.where(F.expr("t.label != u.label") & _enough("t", "u", "common", threshold))

    bands, rows = band_shape(threshold, recall, LONG_SIGNATURE)
    likely = able.where(F.col("t.frequent") + 1 >= threshold * F.col("t.grams"))
    signed = likely.select("id").join(texts, "id").select("id", "text").mapInArrow(_signatures(words, bands, rows), SIGNATURE_ROW)
    met = stored(signed.select("id", "bands").join(likely, "id").select("t", F.posexplode("bands").alias("band", "value")), "long-bands")
    classes = met.groupBy("band", "value", "t.label").count().groupBy("band", "value")
    main = classes.agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count(F.lit(1)).alias("n")).where("n > 1")
    outside = met.join(main.drop("n"), ["band", "value"]).where("t.label != main")
    other = met.select(F.col("band").alias("band2"), F.col("value").alias("value2"), F.col("t").alias("u"))
    same = (F.col("band") == F.col("band2")) & (F.col("value") == F.col("value2")) & _enough("t", "u", "frequent", threshold)
    long = outside.join(other, same & F.expr("t.label != u.label and (u.label = main or t.id < u.id)")).select("t", "u")
    return few.unionByName(long).select(F.least("t.id", "u.id").alias("a"), F.greatest("t.id", "u.id").alias("b")).distinct()


def _partners(words: int, threshold: float):
    """For each text of two blocks, the documents of the other block that reach the threshold; for one block, those within it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])  # an id may have several rows
        parts = [(rows + part.first, grams) for part in hashed_words(table["text"].combine_chunks()) for rows, grams in [_different(part, words)]]
        rows, grams = (np.concatenate(x) for x in zip(*parts))
        sizes = np.bincount(rows, minlength=len(table))
        _, column, n = np.unique(grams, return_inverse=True, return_counts=True)
        shared = n > 1
        rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        low, high = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
        both = np.zeros((len(low), len(high)))
        for start in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, (start, start + COLUMNS))
            has = np.zeros((len(table), COLUMNS), np.float32)
            has[rows[a:b], column[a:b] - start] = 1
            both += has[low] @ has[high].T
        similar = (both > 0) & (both >= threshold * (sizes[low][:, None] + sizes[high] - both) - 1e-9) & (low[:, None] != high)
        found = np.zeros(len(table), np.int64)
        found[low] = similar @ copies[high]
        if table["low"][0] != table["high"][0]:
            found[high] = copies[low] @ similar
        return pa.table({"rep": table["id"], "partners": pa.array(found)})

    return run


def _all_partners(large: DataFrame, classes: DataFrame, groups: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """``rep, partners``: the similar documents of every text in the classes that large band values belong to."""
    starred = large.select(F.col("t.id").alias("rep"), F.lit(True).alias("starred")).distinct()
    members = stored(groups.groupBy("rep").agg(F.sum("copies").alias("copies"), F.max("grams").alias("grams")).join(classes, "rep").join(starred, "rep", "left"), "class-members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("grams") / BLOCK_GRAMS).alias("blocks"), F.max("starred").alias("starred"))
    dealt = members.drop("starred").join(stored(blocks.where("starred").drop("starred"), "class-blocks"), "component")
    dealt = dealt.withColumn("block", F.expr("pmod(xxhash64(rep), blocks)")).join(texts, F.col("rep") == F.col("id"))
    met = dealt.select("id", "copies", "block", "text", "component", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    met = met.select("id", "copies", "block", "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    counted = met.groupBy("component", "low", "high").applyInArrow(_partners(words, threshold), "rep long, partners long")
    return counted.groupBy("rep").agg(F.sum("partners").alias("partners"))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    count_links: bool = True,
) -> DataFrame:
    """``<doc_id>, class_id, links``: one row per input row.

    Documents linked directly or through others share ``class_id``, the least id among them. ``links``
    counts the documents that reach the threshold with this one, copies included; without
    ``count_links`` it may count fewer in large groups, which saves comparing all their texts. Texts of
    fewer than ``words`` words have one n-gram; texts without a word, and null texts, have no link. Rows
    that share an id share a class; a null id has the class null and no links. Ids are integers.
    """
    bands, rows = band_shape(threshold, recall)
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    found = stored(texts.mapInArrow(_signatures(words, bands, rows), SIGNATURE_ROW), "signatures")
    usable = found.where("id is not null and size(bands) > 0")
    groups = stored(
        usable.groupBy("k1", "k2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("grams").alias("grams")),
        "distinct-texts",
    )
    spread = groups.select(F.struct(F.col("rep").alias("id"), "grams").alias("t"), F.posexplode("bands").alias("band", "value"))
    shared = spread.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(spread.join(shared, ["band", "value"]), "band-members")
    small = members.where(F.col("n") <= ALL_PAIRS).groupBy("band", "value").agg(F.array_sort(F.collect_set("t")).alias("ts"))
    pairs = small.select("ts", F.posexplode("ts").alias("i", "x")).select("x", F.explode(F.expr("slice(ts, i + 2, size(ts))")).alias("y"))
    large = members.where(F.col("n") > ALL_PAIRS)
    typical = large.groupBy("t").agg(F.sum("n").alias("met"))
    centres = large.join(typical, "t").groupBy("band", "value").agg(F.max_by("t", F.struct("met", -F.col("t.id"))).alias("centre"))
    stars = large.join(centres, ["band", "value"]).where("t.id != centre.id").select(F.col("centre").alias("x"), F.col("t").alias("y"))
    near = pairs.unionByName(stars).where(_may_reach(F.col("x"), F.col("y"), threshold))
    pairs = stored(near.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct(), "candidate-pairs")
    links = _similar(pairs, texts, words, threshold)
    grouped = not large.isEmpty()
    if grouped:
        rest = stored(_apart(large, texts, links, words, threshold, recall).join(pairs, ["a", "b"], "left_anti"), "candidate-pairs")
        if not rest.isEmpty():
            links = links.unionByName(_similar(rest, texts, words, threshold))
    classes = star_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("id", "rep")
    sizes = groups.groupBy("rep").agg(F.sum("copies").alias("copies"))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = ends.join(sizes.withColumnRenamed("rep", "b"), "b").groupBy(F.col("a").alias("rep")).agg(F.sum("copies").alias("partners"))
    if grouped and count_links:
        counted = _all_partners(large, classes, groups, texts, words, threshold)
        partners = partners.withColumnRenamed("partners", "some").join(counted, "rep", "left").select("rep", F.coalesce("partners", "some").alias("partners"))
    labelled = groups.join(classes, "rep", "left").join(partners, "rep", "left").select(
        "k1", "k2", F.coalesce("component", "rep").alias("class_id"), (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")
    )
    rest = found.where("not (id is not null and size(bands) > 0)").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return usable.join(labelled, ["k1", "k2"]).select("id", "class_id", "links").unionByName(rest).withColumnRenamed("id", doc_id)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, without all but one document of each class.

    The document whose id names the class stays, as do rows with a null id. Rows that repeat that id
    stay together.
    """
    copies = near_duplicates(docs.select(doc_id, text), doc_id, text, count_links=False).where(F.col(doc_id) != F.col("class_id"))
    gone = copies.select(F.col(doc_id).alias("gone_id")).distinct()
    return docs.join(gone, docs[doc_id].cast("long") == gone["gone_id"], "left_anti")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate class (five-word n-grams, similarity 0.8 or more) and its links."""
    return near_duplicates(read(spark, folder, "documents"))
