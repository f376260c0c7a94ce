"""Packing tokenised documents into sequences of fixed length.

Documents are tokenised in Arrow batches and cut into full sequences and a rest. The pieces are dealt
into random groups, and each group is packed on its own by first-fit decreasing: the longest piece
first, into the first sequence with room. A tournament tree over the sequences' free space finds that
sequence in logarithmic time. Only piece lengths are shuffled, a group is of bounded size, and groups
of thousands of pieces leave almost no padding, so packing needs no view of the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read, stored

SEQUENCE, END_ID = 2048, 1
#: Pieces packed together, on average, and bytes of text tokenised at once.
GROUP_PIECES, CHUNK_BYTES = 16_384, 1 << 22
#: Bytes of the words whose ids a worker remembers before it starts afresh.
REMEMBERED_BYTES = 1 << 22

#: Combining marks, which may compose differently with small letters, and the start of special tokens.
_AS_WRITTEN = "[\u0300-\u036f]|<\\|"
#: Stops after a letter, where the vocabulary always begins a new token.
_STOPS = r"(\pL)([.,;:!?]+)"


def _words(texts: pa.Array) -> pa.ListArray:
    """The texts cut at spaces, line feeds and stops, A-Z in lower case where the vocabulary treats it alike."""
    small = pc.if_else(pc.match_substring_regex(texts, _AS_WRITTEN), texts, pc.ascii_lower(texts))
    apart = pc.replace_substring_regex(small, _STOPS, r"\1 \2")
    return pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across a space or a line feed.

    Each different word is encoded once and remembered; texts are then assembled with numpy. Only for
    vocabularies that drop white space and case, as ``word_bpe_49k.json`` does.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer, self._bytes = Tokenizer.from_file(path), 0
        self._code: dict[str | None, int] = {None: 0}  # None stands for the end of a document
        self._ids, self._bounds = np.array([end_id], np.uint32), np.array([0, 1])

    def _keep(self, words: list[str]) -> None:
        """Forget all words but these."""
        kept = [None, *(w for w in words if w in self._code)]
        codes = np.array([self._code[w] for w in kept])
        self._code, self._bytes = dict(zip(kept, range(len(kept)))), sum(map(len, kept[1:]))
        self._ids, self._bounds = self._joined(codes)

    def _joined(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words, and where each word's begin."""
        lengths = self._bounds[codes + 1] - self._bounds[codes]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[np.arange(upto[-1]) + np.repeat(self._bounds[codes] - upto[:-1], lengths)], upto

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of all texts in one array, each text closed by the end id."""
        words = _words(texts)
        ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        found = words.flatten().dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._bytes > REMEMBERED_BYTES:
            self._keep(different)
        new = [w for w in different if w not in self._code]
        if new:
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self._code.update(zip(new, range(len(self._code), len(self._code) + len(new))))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(list(map(len, ids)))])
            self._bytes += sum(map(len, new))
        code = np.fromiter(map(self._code.__getitem__, different), np.int64, len(different))
        codes = np.insert(code[found.indices.to_numpy()], ends[1:], 0)
        ids, upto = self._joined(codes)
        return ids, upto[ends + np.arange(len(ends))]


@lru_cache(maxsize=1)
def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One tokenizer per worker process, which keeps the words it knows from task to task."""
    return WordTokenizer(path, end_id)


def _pieces(path: str, end_id: int, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(path, end_id)
        draw = np.random.default_rng([7, TaskContext.get().partitionId()])
        for batch in batches:
            upto = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()])
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(upto, upto[first] + CHUNK_BYTES, side="right")) - 1)
                part = batch.slice(first, last - first)
                ids, offsets = encoder.encode(part.column(1).fill_null(""))
                totals = np.diff(offsets)
                count = -(-totals // size)
                doc = np.repeat(np.arange(len(totals)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(size, totals[doc] - start)
                at = offsets[doc] + start
                codes = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(at.tolist(), length.tolist())]
                columns = [
                    part.column(0).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(codes, pa.int64()),
                    pa.array(totals[doc]), pa.array(draw.integers(0, 1 << 62, len(doc))),
                ]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "deal"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, offsets[-1]).astype(np.int32)), pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                first = last

    return run


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of every item: longest first, into the first bin with room for it.

    Inner nodes of the tree hold the most free space below them, so the first bin with enough is
    found on one path from the root.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [size] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            node += free[node] < need
        bins[i], offsets[i] = node - leaves, size - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Where every token goes: one row per piece of a document.

    ``<doc_id>, start, length, ids_crc32, doc_tokens, sequence_id, offset``: tokens ``start`` to
    ``start + length`` of the document's ``doc_tokens`` lie at ``offset`` in the sequence; the
    checksum covers them as little-endian 32-bit integers. With ``with_ids`` the tokens come along as
    ``ids``, and ``group`` numbers the pieces that were packed together. ``tokenizer`` is the path of a vocabulary file that every executor has. Null and empty
    texts consist of the end id alone; a text longer than a sequence is cut; repeated rows are packed
    each for itself; an empty table gives no rows. Other input columns are ignored.
    """
    schema = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, deal long".format(docs.schema[doc_id].dataType.simpleString())
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    found = rows.mapInArrow(_pieces(tokenizer, end_id, size, with_ids), schema + ", ids array<int>" * with_ids)
    found = stored(found.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(found.count() / GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["deal"].iloc[0] % groups * (1 << 32) + bins, offset=offsets).drop(columns="deal")

    out = schema.replace("deal long", "piece long, sequence_id long, offset long")
    placed = found.drop("ids").groupBy(F.pmod("deal", F.lit(groups))).applyInPandas(place, out)
    if with_ids:  # the tokens cross the network once, to their group's task, and never pass through Python again
        tokens = found.select(F.pmod("deal", F.lit(groups)).alias("group"), "piece", "ids")
        places = placed.select(F.shiftright("sequence_id", 32).alias("group"), "piece", F.struct(*placed.columns).alias("place"))
        both = tokens.unionByName(places, allowMissingColumns=True).repartition(2 * groups, "group")
        met = both.groupBy("group", "piece").agg(*[F.any_value(c, F.lit(True)).alias(c) for c in ("place", "ids")])
        placed = met.select("place.*", "ids", "group")
    return placed.drop("piece").withColumnRenamed("doc_id", doc_id)


def sequences(pieces: DataFrame, size: int = SEQUENCE, pad_id: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """``sequence_id, input_ids, length, pieces``: the packed sequences from pieces with ``ids``.

    ``input_ids`` are padded to ``size``; ``pieces`` says which tokens of which documents lie where.
    Pieces that come with their ``group`` are gathered where they are, without another shuffle.
    """
    keys = [c for c in ("group", "sequence_id") if c in pieces.columns]
    piece = F.struct("offset", F.col(doc_id).alias("doc_id"), "start", "length", "ids")
    parts = pieces.groupBy(*keys).agg(F.array_sort(F.collect_list(piece)).alias("p"), F.sum("length").alias("length"))
    padding = F.array_repeat(F.lit(pad_id), (F.lit(size) - F.col("length")).cast("int"))
    return parts.select(
        "sequence_id",
        F.concat(F.flatten(F.col("p.ids")), padding).alias("input_ids"),
        "length",
        F.transform("p", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, tokenised with the vocabulary in ``TOKENIZER_DIR``."""
    return pack(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
