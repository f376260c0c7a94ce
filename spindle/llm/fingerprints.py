"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed the way a dictionary compressor does it: each phrase is the longest one seen before
plus one more character. Texts that would compress well together share many phrases, so the overlap
of their phrase sets, estimated from minimum hashes, measures how alike they are: copies, edits,
shared passages and common vocabulary all count, without choosing a word or n-gram length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from spindle.llm.tables import read, stored
from spindle.llm.words import mix

#: Minimum hashes per fingerprint; the last byte of each is kept.
HASHES = 128
#: Characters hashed together; a longer text is hashed on its own.
CHUNK_CHARS = 1 << 20
#: Rows compared at once.
ROWS = 500
RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

_BASE = 0x9E3779B97F4A7C15
_draw = np.random.default_rng(1978)
_FACTORS = _draw.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_TERMS = _draw.integers(0, 1 << 32, HASHES, np.uint32)


def phrase_ends(text: str, known: Iterable[int] = ()) -> list[int]:
    """Where the phrases of ``text`` end. ``known`` holds the ends of its first phrases, if parsed before.

    Every start of a phrase is a phrase too, so the search may begin at a usual length and go either way.
    """
    ends, seen, at = list(known), set(), 0
    for end in ends:
        seen.add(text[at:end])
        at = end
    size = len(text)
    while at < size:
        end = at + 3
        if text[at:end] in seen:
            end += 1
            while end <= size and text[at:end] in seen:
                end += 1
        else:
            while end > at + 1 and text[at : end - 1] not in seen:
                end -= 1
        end = min(end, size)
        seen.add(text[at:end])
        ends.append(end)
        at = end
    return ends


def _signatures(texts: list[str], ends: list[list[int]]) -> np.ndarray:
    """One row of ``HASHES`` bytes per text, from its phrases; 255 throughout for a text without any."""
    out = np.full((len(texts), HASHES), 255, np.uint8)
    full = [i for i, e in enumerate(ends) if e]
    if not full:
        return out
    sizes = np.array([len(ends[i]) for i in full])
    lengths = np.array([len(texts[i]) for i in full])
    chars = np.frombuffer("".join(texts[i] for i in full).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    stops = np.fromiter((e for i in full for e in ends[i]), np.int64, sizes.sum()) + np.repeat(np.cumsum(lengths) - lengths, sizes)
    starts = np.concatenate([[0], stops[:-1]])
    powers = np.full(len(chars) + 1, np.uint64(_BASE))
    inverse = np.full(len(chars) + 1, np.uint64(pow(_BASE, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    running = np.concatenate([[np.uint64(0)], np.cumsum(chars * np.multiply.accumulate(powers)[:-1])])
    phrases = mix((running[stops] - running[starts]) * np.multiply.accumulate(inverse)[starts])
    low, first = (phrases >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes) - sizes
    for k in range(HASHES):
        out[full, k] = np.minimum.reduceat(low * _FACTORS[k] + _TERMS[k], first) >> np.uint32(7) & np.uint32(255)
    return out


def signatures(texts: list[str], ends: list[list[int]]) -> np.ndarray:
    """The fingerprints of texts whose phrases end at ``ends``, a bounded number of characters at a time."""
    parts, first, size = [np.zeros((0, HASHES), np.uint8)], 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            parts.append(_signatures(texts[first:i], ends[first:i]))
            first, size = i, 0
        size += len(text)
    return np.concatenate([*parts, _signatures(texts[first:], ends[first:])])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated shares of common phrases; bytes that agree by chance are taken off."""
    return np.clip(((a == b).mean(-1) - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def _edited(text: str, following: str) -> tuple[str, int]:
    """The text with its second half replaced by the start of the next one, and how much is unchanged."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half], len(text) - half


def _compared(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """Fingerprints of texts, of their edited versions and of the texts that follow them."""
    ends = [phrase_ends(t) for t in texts]
    own = signatures(texts, ends)
    chained = [i for i in range(len(texts) - 1) if following[i] is texts[i + 1]]
    after = np.zeros_like(own)
    after[chained] = own[np.array(chained, int) + 1]
    others = sorted(set(range(len(texts))) - set(chained))
    rest = [following[i] for i in others]
    after[others] = signatures(rest, [phrase_ends(t) for t in rest])
    edits = [_edited(t, n) for t, n in zip(texts, following)]
    changed = [t for t, _ in edits]
    kept = [e[: int(np.searchsorted(e, same, side="right"))] for e, (_, same) in zip(ends, edits)]
    # The last phrase of a text may be cut short by its end, so an edited text parses it again.
    new = signatures(changed, [phrase_ends(t, k[:-1]) for t, k in zip(changed, kept)])
    return {
        "id": ids,
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": [f.tobytes().hex() for f in own],
        "edited_fingerprint": [f.tobytes().hex() for f in new],
        "near_edited": likeness(own, new).tolist(),
        "near_next": likeness(own, after).tolist(),
    }




def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Compares the sorted rows of a partition. Its first and last text come back as they are: their
    neighbours may lie in other partitions."""
    waiting: tuple | None = None
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            part = batch.slice(low, ROWS).to_pydict()
            ids, texts, place = part["id"], part["text"], part["place"][0]
            if waiting is None:
                yield {"place": [place], "head": texts[:1]}
            else:
                ids, texts = [waiting[0], *ids], [waiting[1], *texts]
            if len(texts) > 1:
                yield _compared(ids[:-1], texts[:-1], texts[1:])
            waiting = (ids[-1], texts[-1], place)
    if waiting is not None:
        yield {"place": [waiting[2]], "id": [waiting[0]], "tail": [waiting[1]]}


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    for batch in batches:
        part = batch.to_pydict()
        yield _compared(part["id"], part["tail"], part["following"])


def _with_schema(run, schema: StructType):
    """Turns dicts of columns into record batches; columns that are missing are null."""
    arrow = to_arrow_schema(schema)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in run(rows):
            count = len(next(iter(found.values())))
            yield pa.RecordBatch.from_pydict({n: found.get(n, [None] * count) for n in arrow.names}, schema=arrow)

    return batches


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, compared with an edited version of each and with the next document's.

    ``<doc_id>, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``: one
    row per input row. Documents follow each other by descending id, null ids last, repeated ids by
    text, and the first follows the last. Null counts as the empty text; two empty texts are alike.
    The texts are shuffled once, by ranges of ids; only the texts at the ends of a range move again.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    order = [F.col("id").desc_nulls_last(), F.col("text")]
    ranged = rows.repartitionByRange(F.col("id").desc_nulls_last()).sortWithinPartitions(*order)
    result = StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(RESULT)])
    edge = StructType([*result, *StructType.fromDDL("place int, head string, tail string")])
    found = stored(ranged.withColumn("place", F.spark_partition_id()).mapInArrow(_with_schema(_in_order, edge), edge), "fingerprints")
    heads = found.where("head is not null").select("place", "head")
    tails = found.where("tail is not null").select("place", "id", "tail")
    # One row per range: the head of the next range that has rows, and of the first after the last.
    around = Window.orderBy("place")
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = heads.select("place", F.coalesce(F.lead("head").over(around), F.first("head").over(everything)).alias("following"))
    edges = tails.join(after, "place").select("id", "tail", "following").repartition(F.xxhash64("tail", "id"))
    rest = edges.mapInArrow(_with_schema(_at_edges, result), result)
    return found.where("fingerprint is not null").select(*result.names).unionByName(rest).withColumnRenamed("id", doc_id)


def document_fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how it changes when half of the text does."""
    return fingerprints(read(spark, folder, "documents"))
