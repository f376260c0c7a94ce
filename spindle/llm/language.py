"""Language identification as inference over mixtures of languages.

A document is taken as a mixture: each of its character n-grams comes from one of the known languages,
with that language's n-gram frequencies. Expectation-maximisation finds the proportions that make the
document likeliest. More languages always fit a little better, so a language only stays in the
document's set if it raises the log-likelihood by more than a penalty that grows with the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read

#: Bytes per n-gram, and the fixed number of hashed n-gram classes that a language's profile has.
GRAM, CLASSES = 4, 1 << 16
#: Steps of expectation-maximisation, and the weight of the penalty on each further language.
STEPS, PENALTY = 12, 3.0
UNKNOWN = "und"
CHUNK_BYTES = 1 << 21

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32  # digits, punctuation and white space all separate words


def grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, rows, row, gram)`` for parts of a text column: the n-gram classes of each row, in order."""
    column = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
        folded = _FOLD[data[bounds[first] : bounds[last]]]
        row = np.repeat(np.arange(last - first), np.diff(bounds[first : last + 1]))
        n = max(len(folded) - GRAM + 1, 0)
        packed = np.zeros(n, np.uint32)
        for j in range(GRAM):
            packed = (packed << np.uint32(8)) | folded[j : j + n]
        whole = (row[:n] == row[GRAM - 1 :]) & (packed != 0x20202020)
        gram = (packed[whole] * np.uint32(2654435761)) >> np.uint32(32 - CLASSES.bit_length() + 1)
        yield first, last - first, row[:n][whole], gram.astype(np.int64)
        first = last


def _profile_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums n-gram counts by language within a partition, so that few rows are shuffled."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        names, codes = languages.dictionary.to_pylist(), languages.indices.to_numpy(zero_copy_only=False)
        for first, rows, row, gram in grams(batch.column(1)):
            seen = np.bincount(codes[first : first + rows][row] * CLASSES + gram, minlength=len(names) * CLASSES)
            for name, count in zip(names, seen.reshape(-1, CLASSES)):
                totals[name] = totals.get(name, 0) + count
    for name, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * CLASSES), pa.array(np.arange(CLASSES)), pa.array(total)], ["lang", "gram", "count"]
        )


def language_profiles(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """``(languages, log_probabilities)`` from the columns ``lang, text``; one column per language.

    All rows count. The result has ``CLASSES`` numbers per language however large the corpus is.
    """
    counts = texts.mapInArrow(_profile_counts, "lang string, gram long, count long").where("count > 0")
    sums = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    names = sorted(sums["lang"].unique())
    table = np.full((CLASSES, len(names)), 0.1)
    table[sums["gram"], sums["lang"].map({n: i for i, n in enumerate(names)})] += sums["count"]
    return names, np.log(table / table.sum(0))


def _mixture(p: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each document, and the log-likelihoods they reach.

    ``p`` holds one row per language and one column per n-gram, document after document.
    """
    share = allowed / allowed.sum(0)
    for step in range(STEPS + 1):
        joint = [np.repeat(s, sizes) * q for s, q in zip(share, p)]
        total = np.maximum(sum(joint), np.float32(1e-30))
        if step == STEPS:
            return share, np.add.reduceat(np.log(total), starts, dtype=np.float64)
        share = np.array([np.add.reduceat(j / total, starts) for j in joint], np.float32) / sizes.astype(np.float32)


def infer_languages(log_p: np.ndarray, rows: int, row: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Shares of every language in each of ``rows`` documents: zero outside the selected set, or for no n-grams.

    A document whose best single language comes within the penalty of the full mixture is settled at
    once, as no other set can do better. Others try the two, three, ... most frequent languages.
    """
    out = np.zeros((rows, len(log_p)))
    sizes = np.bincount(row, minlength=rows)
    present = np.flatnonzero(sizes)
    if not len(present) or not len(log_p):
        return out
    sizes = sizes[present]
    starts = np.cumsum(sizes) - sizes
    scores = log_p[:, gram]
    single = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    chosen, best = np.eye(len(log_p))[single.argmax(0)], single.max(0)
    cost = PENALTY * np.log(sizes + 1)
    p = np.exp(scores)
    full, reached = _mixture(p, starts, sizes, np.ones((len(log_p), len(present)), np.float32))
    for size in range(2, len(log_p) + 1):
        left = np.flatnonzero(reached - best > cost)  # the full mixture bounds what any set can reach
        if not len(left):
            break
        ranks = np.argsort(np.argsort(-full[:, left], axis=0, kind="stable"), axis=0)
        mine = np.repeat(np.isin(np.arange(len(present)), left), sizes)
        share, value = _mixture(p[:, mine], np.cumsum(sizes[left]) - sizes[left], sizes[left], (ranks < size).astype(np.float32))
        value = value - (size - 1) * cost[left]
        better = value > best[left]
        chosen[left[better]], best[left[better]] = share.T[better], value[better]
    out[present] = chosen
    return out


def identify_languages(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``<doc_id>, learnt_from, lang_pred, score, languages``: one row per input row.

    Profiles are learnt from all rows where ``learn`` holds and ``lang`` is not null; predictions use
    the text alone. ``languages`` maps every language of the selected set to its share, ``lang_pred`` is
    the largest (the first by name on a tie) and ``score`` its share. A null text, one without a
    letter, or any text when there is nothing to learn from, is ``und`` with score 0.
    """
    letters = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(
        docs[doc_id].alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), letters.alias("letters"),
        docs[text].cast("string").alias("text"), docs[lang].cast("string").alias("lang"),
    )
    names, log_p = language_profiles(rows.where("learn and letters and lang is not null").select("lang", "text"))
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(log_p.T, np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [infer_languages(shared.value, rows, row, gram) for _, rows, row, gram in grams(batch.column(3))]
            share = np.concatenate([*shares, np.zeros((0, len(names)))])
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            top = share.argmax(1) if names else np.zeros(len(share), int)
            # Texts of fewer bytes than an n-gram have letters but no evidence: the first language.
            score = np.where(known, share.max(1, initial=0.0), 0.0)
            kept = share >= 0.005
            found = [{names[j]: float(s[j]) for j in np.flatnonzero(k)} if ok else {} for s, k, ok in zip(share, kept, known)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([names[t] if ok else UNKNOWN for t, ok in zip(top.tolist(), known)], pa.string()),
                    pa.array(np.clip(score, 0, 1)), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64())),
                ],
                ["id", "learnt_from", "lang_pred", "score", "languages"],
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    out = rows.select("id", "learn", "letters", "text").mapInArrow(run, f"id {id_type}, learnt_from boolean, lang_pred string, score double, languages map<string,double>")
    return out.withColumnRenamed("id", doc_id)


def document_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, by checksum of the id, is held out of learning."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 3 == 1
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "lang_pred", "score", "languages")
