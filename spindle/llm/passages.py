"""Passages that repeat across documents, found by chaining shared word runs.

1. Seeds: of every few consecutive word runs the one with the least hash is taken, so two texts that
   share a stretch of words share seeds there, although only a fraction of all runs is kept.
2. Matches: every occurrence of a seed is joined to its first occurrence in the corpus. A passage in
   thousands of documents gives one match per seed and document, never all pairs. Two seeds close to
   each other that lead to different documents are also joined, as a pair, to the first document that
   has both, as earlier documents may each hold only a part of the passage.
3. Chains: the matches of a document with another one that continue each other form segments, and a
   Fenwick tree finds the best chain of segments in the same order in both texts, less a cost for the
   gaps between them. A chain bridges words that were changed, added or left out.
4. Alignment: chains are extended into both texts, gaps are aligned word by word, and what is long and
   similar enough is a repeated passage. A chain inside a longer one waits until that one is aligned,
   and follows unless a passage was found there.
5. Exact runs: a seed's first document may hold too little of a passage that two later ones share. Where
   recurring seeds lie outside every passage found, close enough together for a passage, all runs of the
   least length are compared. Equal runs lead to chains and alignments as seeds do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import Scratch, read
from spindle.llm.words import Words, hashed_words, mix

#: Words per seed, and consecutive seeds of which at least one is kept.
SEED, WINDOW = 6, 12
#: Least words of a passage, and least share of them that both texts have in common.
LEAST_WORDS, SIMILARITY = 50, 0.8
#: Words by which a chain may stand out from a passage that it only repeats.
MARGIN = SEED + WINDOW - 1
#: Cost of each word between two segments of a chain, in matched words.
GAP_COST = 0.25
#: Longest gap that is aligned word by word; a longer one counts as different.
ALIGNED_GAP = 64
#: In an extension, words that differ count so many times as much as words that agree, and it ends
#: where it has lost this much.
DIFFERENCE, DROP = 4, 16
#: Words on either side of a chain that are sent along for its extension; where they do not suffice, the
#: whole text is.
REACH = 256


def seed_positions(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, position, hash)`` of the seeds of some texts; texts of fewer than ``SEED + WINDOW - 1`` words have none."""
    hashes, offsets = part.shingles(SEED)
    n = len(hashes) - WINDOW + 1
    row = np.repeat(np.arange(part.rows), np.diff(offsets))
    if n <= 0:
        return row[:0], row[:0], hashes[:0]
    least = hashes[:n].copy()
    for j in range(1, WINDOW):
        np.minimum(least, hashes[j : j + n], out=least)
    least[row[:n] != row[WINDOW - 1 :]] = 0  # windows that reach into the next text choose nothing
    most = np.zeros(len(hashes), np.uint64)
    for j in range(WINDOW):
        np.maximum(most[j : j + n], least, out=most[j : j + n])
    at = np.flatnonzero(most == hashes)
    # A seed that a text repeats counts where it first occurs, or a text of one word would match everywhere.
    order = at[np.lexsort((at, hashes[at], row[at]))]
    new = np.append(True, (row[order[1:]] != row[order[:-1]]) | (hashes[order[1:]] != hashes[order[:-1]]))[: len(order)]
    at = np.sort(order[new])
    return row[at], at - offsets[row[at]], hashes[at]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in hashed_words(batch.column(1)):
            row, place, value = seed_positions(part)
            ids = batch.column(0).slice(part.first, part.rows).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), ids, pa.array(place.astype(np.int32))], ["seed", "id", "at"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of batches sorted by their first column, a document's rows always together."""
    rest = None
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.int64)
        rows = rows if rest is None else np.concatenate([rest, rows])
        if len(rows):
            cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if cut:
                yield rows[:cut]
            rest = rows[cut:]
    if rest is not None and len(rest):
        yield rest


def _seed_pairs(least_words: int):
    """Pairs of a document's seeds within the length of a passage that lead to different documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _documents(batches):
            seeds = np.ascontiguousarray(m[:, 3]).view(np.uint64)
            for lag in range(1, least_words + 1):
                near = (m[lag:, 0] == m[:-lag, 0]) & (m[lag:, 1] - m[:-lag, 1] <= least_words)
                if not near.any():
                    break
                at = np.flatnonzero(near & (m[lag:, 2] != m[:-lag, 2]))
                pair = mix(mix(seeds[at]) + seeds[at + lag]).view(np.int64)
                columns = [pa.array(pair), pa.array(m[at, 0]), pa.array(m[at, 1].astype(np.int32)), pa.array(m[at + lag, 1].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["pair", "id", "at", "next"])

    return run


def best_chains(segments: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Disjoint chains of ``(start, other start, length)`` segments, the best first.

    A segment may follow another that ends before it in both texts. With a cost per word of gap, the
    best predecessor is the one with the highest score plus the cost of its ends, so a Fenwick tree of
    such maxima over the ends in the other text answers each segment in logarithmic time.
    """
    if len(segments) == 1:
        return [segments]
    segments = sorted(segments)
    ranks = {end: i + 1 for i, end in enumerate(sorted({b + n for _, b, n in segments}))}
    ends = np.array(sorted(ranks))
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    waiting = sorted(range(len(segments)), key=lambda i: segments[i][0] + segments[i][2])
    score, before, done = [0.0] * len(segments), [-1] * len(segments), 0
    for i, (a, b, n) in enumerate(segments):
        while done < len(waiting) and segments[waiting[done]][0] + segments[waiting[done]][2] <= a:
            j = waiting[done]
            x, y, m = segments[j]
            value, node = (score[j] + GAP_COST * (x + y + 2 * m), j), ranks[y + m]
            while node < len(tree):
                tree[node] = max(tree[node], value)
                node += node & -node
            done += 1
        best, node = (0.0, -1), int(np.searchsorted(ends, b, side="right"))
        while node:
            best = max(best, tree[node])
            node -= node & -node
        gain = best[0] - GAP_COST * (a + b)
        score[i], before[i] = (n + gain, best[1]) if best[1] >= 0 and gain > 0 else (float(n), -1)
    chains, used = [], set()
    for i in sorted(range(len(segments)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(segments[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _by_turn(chains: list[tuple[int, list]], least_words: int) -> Iterator[tuple[int, list, bool]]:
    """The ``(other, chain, waits)`` of one document.

    A chain waits if it lies inside a longer one that may make a passage by itself. In a group of near
    copies most seeds lead to one document and the rest to many others, which would only repeat the same
    passage.
    """
    kept: list[tuple[int, int]] = []
    for other, chain in sorted(chains, key=lambda c: c[1][0][0] - c[1][-1][0] - c[1][-1][2]):
        start, end = chain[0][0], chain[-1][0] + chain[-1][2]
        waits = any(a - MARGIN <= start and end <= b + MARGIN for a, b in kept)
        yield other, chain, waits
        if not waits and end - start >= least_words:
            kept.append((start, end))


def _chained(least_words: int):
    """Chains of each document's sorted matches; a document that a batch cuts waits for the next batch.

    Even a single seed is kept: a third document may have come first for the rest of the passage.
    """

    def chains(m: np.ndarray) -> Iterator[tuple[int, int, list, bool]]:
        new_pair = np.append(True, (m[1:, 0] != m[:-1, 0]) | (m[1:, 1] != m[:-1, 1]))
        apart = np.append(True, (np.diff(m[:, 2]) != np.diff(m[:, 3])) | (np.diff(m[:, 2]) > SEED + WINDOW))
        first = np.flatnonzero(new_pair | apart)
        last = np.append(first[1:], len(m)) - 1
        segments = list(zip(m[first, 2].tolist(), m[first, 3].tolist(), (m[last, 2] - m[first, 2] + SEED).tolist()))
        bounds = np.append(np.flatnonzero(new_pair[first]), len(first)).tolist()
        document, found = None, []
        for low, high in zip(bounds[:-1], bounds[1:]):
            if m[first[low], 0] != document:
                yield from ((document, *c) for c in _by_turn(found, least_words))
                document, found = int(m[first[low], 0]), []
            found += [(int(m[first[low], 1]), chain) for chain in best_chains(segments[low:high])]
        yield from ((document, *c) for c in _by_turn(found, least_words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _documents(batches):
            together: dict[tuple, list] = {}
            for document, other, chain, waits in chains(rows):
                together.setdefault((document, other, waits), []).append(chain)
            ids, others, waits = zip(*together) if together else ((), (), ())
            kind = pa.list_(pa.list_(pa.list_(pa.int32())))
            columns = [pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(list(together.values()), kind), pa.array(waits, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "other", "chains", "waits"])

    return run


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def _extension(same: np.ndarray) -> tuple[int, int, bool]:
    """``(words, matches, at_edge)``: how far to extend along words that agree or not, and whether more words could matter."""
    gain = np.cumsum(np.where(same, 1, -DIFFERENCE))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(gain, 0)) - gain > DROP)
    gain = gain[: lost[0]] if len(lost) else gain
    best = int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0
    return best, int(same[:best].sum()), not len(lost)


def align(a: np.ndarray, b: np.ndarray, chain: list[list[int]]) -> tuple[tuple[int, int, int, int], int, tuple[bool, bool]]:
    """``((start, end, other start, other end), matches, edges)`` of the passage around a chain in word hashes ``a`` and ``b``.

    ``edges`` tells whether words before or after ``a`` could change it.
    """
    matches = sum(int((a[x : x + n] == b[y : y + n]).sum()) for x, y, n in chain)
    for (x, y, n), (v, w, _) in zip(chain[:-1], chain[1:]):
        if v - x - n <= ALIGNED_GAP and w - y - n <= ALIGNED_GAP:
            matches += _common(a[x + n : v].tolist(), b[y + n : w].tolist())
    (x, y, _), (v, w, n) = chain[0], chain[-1]
    v, w = v + n, w + n
    back, ahead = min(x, y), min(len(a) - v, len(b) - w)
    before, more, first = _extension(a[x - back : x][::-1] == b[y - back : y][::-1])
    after, again, last = _extension(a[v : v + ahead] == b[w : w + ahead])
    edges = first and back == x, last and ahead == len(a) - v
    return (x - before, v + after, y - before, w + after), matches + more + again, edges


class NeedsWholeText(Exception):
    """A passage may reach beyond the words that were sent along."""


def _passage(a: np.ndarray, b: np.ndarray, chain: list[list[int]], cut: tuple[bool, bool], least_words: int, similarity: float) -> tuple | None:
    """The aligned span of a chain and its similarity, if it is long and similar enough.

    ``cut`` tells whether words are missing before and after ``a``.
    """
    span, matches, edges = align(a, b, chain)
    if cut[0] and edges[0] or cut[1] and edges[1]:
        raise NeedsWholeText
    alike = matches / max(span[1] - span[0], span[3] - span[2])
    return (*span, alike) if span[1] - span[0] >= least_words and alike >= similarity else None


def _rows(column: pa.Array) -> Iterator[tuple[Words, int]]:
    for part in hashed_words(column):
        for i in range(part.rows):
            yield part, i


def _characters(part: Words, row: int, start: int, end: int) -> tuple[int, int]:
    """Where words ``start`` to ``end`` of a row begin and end, in code points."""
    begin = part.row_bytes[row]
    first, last = part.starts[part.offsets[row] + start], part.ends[part.offsets[row] + end - 1]
    lead = int(np.count_nonzero(part.data[begin:first] & 0xC0 != 0x80))
    return lead, lead + int(np.count_nonzero(part.data[first:last] & 0xC0 != 0x80))


_PASSAGE = "id long, other long, start_word long, end_word long, other_start long, other_end long, start_char long, end_char long, similarity double"


_EXCERPT = "id long, other long, chains array<array<array<int>>>, text string, word long, char long, cut_before boolean, cut_after boolean"


def _excerpts(reach: int | None):
    """The part of a text around its chains, with ``reach`` words on either side, or all of it.

    Places in the chains count from the start of the part, ``word`` and ``char`` tell where that is.
    """
    names = ["id", "other", "chains", "text", "word", "char", "cut_before", "cut_after"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.list_(pa.list_(pa.int32()))), pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for one, other, chains, (part, i) in zip(*(batch.column(c).to_pylist() for c in range(3)), _rows(batch.column(3))):
                words = int(part.offsets[i + 1] - part.offsets[i])
                low, high = 0, words
                if reach is not None:
                    low = max(min(c[0][0] for c in chains) - reach, 0)
                    high = min(max(c[-1][0] + c[-1][2] for c in chains) + reach, words)
                begin = part.starts[part.offsets[i] + low]
                text = part.data[begin : part.ends[part.offsets[i] + high - 1]].tobytes()
                chains = [[[x - low, y, n] for x, y, n in c] for c in chains]
                out.append((one, other, chains, text, low, _characters(part, i, low, high)[0], low > 0, high < words))
            columns = [pa.array(list(c), k) for c, k in zip(zip(*out) if out else [[]] * len(names), kinds)]
            columns[3] = columns[3].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _aligned(least_words: int, similarity: float):
    """The passages of pairs of texts; one row without a similarity if the whole text is needed."""
    names = [c.split()[0] for c in _PASSAGE.split(", ")]

    def spans_of(a: np.ndarray, b: np.ndarray, chains: list, cut: tuple[bool, bool]) -> list[tuple]:
        spans = set()
        for chain in chains:
            whole = _passage(a, b, chain, cut, least_words, similarity)
            # A chain that bridges too much to count as a whole may hold passages that do.
            parts = [whole] if whole or len(chain) == 1 else [_passage(a, b, [segment], cut, least_words, similarity) for segment in chain]
            spans.update(filter(None, parts))
        return sorted(spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            keys = zip(*(batch.column(c).to_pylist() for c in (0, 1, 2, 4, 5, 6, 7)))
            for (one, other, chains, word, char, *cut), (p, i), (q, j) in zip(keys, _rows(batch.column(3)), _rows(batch.column(8))):
                a, b = p.hashes[p.offsets[i] : p.offsets[i + 1]], q.hashes[q.offsets[j] : q.offsets[j + 1]]
                try:
                    for start, end, there, until, alike in spans_of(a, b, chains, tuple(cut)):
                        first, last = _characters(p, i, start, end)
                        found.append((one, other, word + start, word + end, there, until, char + first, char + last, alike))
                except NeedsWholeText:
                    found.append((one, other, *[None] * 7))
            columns = zip(*found) if found else [[]] * len(names)
            kinds = [pa.int64()] * (len(names) - 1) + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return run


def _stretches(least_words: int):
    """Where the given seeds of a document lie close enough together for a passage around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _documents(batches):
            first = np.flatnonzero(np.append(True, (np.diff(m[:, 0]) != 0) | (np.diff(m[:, 1]) > 2 * WINDOW)))
            last = np.append(first[1:], len(m)) - 1
            # The outermost seeds of a passage are at most a window away from its ends.
            wide = m[last, 1] - m[first, 1] >= least_words - SEED - 2 * (WINDOW - 1)
            first, last = first[wide], last[wide]
            low, high = np.maximum(m[first, 1] - WINDOW + 1, 0), m[last, 1] + SEED + WINDOW - 1
            yield pa.RecordBatch.from_arrays([pa.array(m[first, 0]), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["id", "low", "high"])

    return run


def _runs(least_words: int):
    """The hashes of all runs of ``least_words`` words in the stretches of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, stretches = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in hashed_words(batch.column(2)):
                hashes, offsets = part.shingles(least_words)
                words = np.diff(part.offsets)
                for i in range(part.rows):
                    spans = [np.arange(s["low"], min(s["high"], words[i]) - least_words + 1) for s in stretches[part.first + i]]
                    at = np.unique(np.concatenate(spans)).astype(np.int64)
                    columns = [pa.array(hashes[offsets[i] + at].view(np.int64)), pa.array(np.full(len(at), ids[part.first + i], np.int64)), pa.array(at.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["run", "id", "at"])

    return run


def _joined_runs(least_words: int):
    """Chains of a document's equal runs, sorted by the other document, the shift between the two and the place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for m in _documents(batches):
            apart = (np.diff(m[:, :3], axis=0) != 0).any(axis=1) | (np.diff(m[:, 3]) > least_words)
            first = np.flatnonzero(np.append(True, apart))
            last = np.append(first[1:], len(m)) - 1
            segments: dict[tuple[int, int], list] = {}
            for (one, other, shift, at), end in zip(m[first].tolist(), m[last, 3].tolist()):
                segments.setdefault((one, other), []).append((at, at - shift, end - at + least_words))
            ids, others = zip(*segments)
            chains = pa.array([best_chains(s) for s in segments.values()], pa.list_(pa.list_(pa.list_(pa.int32()))))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), chains], ["id", "other", "chains"])

    return run


def _chains(matches: DataFrame, least_words: int) -> DataFrame:
    """The chains of ``id, other, at, there`` matches, those of two texts together."""
    ordered = matches.select("id", "other", "at", "there").repartition("id").sortWithinPartitions("id", "other", "at", "there")
    return ordered.mapInArrow(_chained(least_words), "id long, other long, chains array<array<array<int>>>, waits boolean")


def _with_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the passages found in their document as ``spans``, null if there are none."""
    return rows.join(found.groupBy("id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans")), "id", "left")


def _still_open(chains: DataFrame, found: DataFrame) -> DataFrame:
    """The chains that do not lie inside a passage found in their document."""
    inside = f"exists(spans, s -> s.start_word - {MARGIN} <= c[0][0] and element_at(c, -1)[0] + element_at(c, -1)[2] <= s.end_word + {MARGIN})"
    left = F.expr(f"if(spans is null, chains, filter(chains, c -> not {inside}))")
    return _with_spans(chains, found).select("id", "other", left.alias("chains")).where("size(chains) > 0")


def _passages(scratch: Scratch, name: str, chains: DataFrame, texts: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """The passages around some chains: first those that do not wait, then what these leave open."""

    def around(part: DataFrame, turn: str, reach: int | None) -> DataFrame:
        own = part.join(texts.select("id", "text"), "id").select("id", "other", "chains", "text").mapInArrow(_excerpts(reach), _EXCERPT)
        both = own.join(texts.select(F.col("id").alias("other"), F.col("text").alias("other_text")), "other").select(*own.columns, "other_text")
        return scratch.save(both.mapInArrow(_aligned(least_words, similarity), _PASSAGE), f"{name}-{turn}")

    def aligned(part: DataFrame, turn: str) -> DataFrame:
        found = around(part, turn, REACH)
        cut = found.where("similarity is null").select("id", "other").distinct()
        complete = cut.isEmpty()
        scratch.drop()  # Spark keeps the last plan until another has run: only now do its shuffle files go
        if complete:
            return found
        return found.where("similarity is not null").unionByName(around(part.join(cut, ["id", "other"], "left_semi"), f"{turn}-whole", None))

    found = aligned(chains.where("not waits"), "first")
    late = scratch.save(_still_open(chains.where("waits"), found), f"{name}-open")
    complete = late.isEmpty()
    scratch.drop()
    if not complete:
        found = found.unionByName(aligned(late, "late"))
    scratch.drop(f"{name}-open")
    return found


def _seed_chains(scratch: Scratch, matches: DataFrame, least_words: int) -> DataFrame:
    """Chains of the seeds that lead to an earlier document, alone or in pairs."""
    later = matches.where("id != other")
    by_place = later.select("id", "at", "other", "seed").repartition("id").sortWithinPartitions("id", "at")
    pairs = scratch.save(by_place.mapInArrow(_seed_pairs(least_words), "pair long, id long, at int, next int"), "seed-pairs")
    both = pairs.groupBy("pair").agg(F.min(F.struct("id", "at", "next")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = pairs.join(both.select("pair", "first"), "pair").where("id != first.id")
    ends = joined.select("id", F.col("first.id").alias("other"), F.expr("inline(array(struct(at, first.at as there), struct(next as at, first.next as there)))"))
    return scratch.save(_chains(later.select("id", "other", "at", "there").unionByName(ends.distinct()), least_words), "chains")


def _run_chains(scratch: Scratch, matches: DataFrame, found: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Chains of equal runs around the seeds that recur outside the passages found."""
    outside = _with_spans(matches.where("id != other"), found).where(f"spans is null or not exists(spans, s -> s.start_word <= at and at + {SEED} <= s.end_word)")
    places = matches.join(outside.select("seed").distinct(), "seed", "left_semi").select("id", "at")
    stretches = places.repartition("id").sortWithinPartitions("id", "at").mapInArrow(_stretches(least_words), "id long, low int, high int")
    by_text = stretches.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("stretches")).join(texts, "id").select("id", "stretches", "text")
    runs = scratch.save(by_text.mapInArrow(_runs(least_words), "run long, id long, at int"), "runs")
    first = runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = runs.join(first.select("run", "first"), "run").where("id != first.id")
    ordered = equal.select("id", F.col("first.id").alias("other"), (F.col("at") - F.col("first.at")).alias("shift"), "at").repartition("id").sortWithinPartitions("id", "other", "shift", "at")
    chains = ordered.mapInArrow(_joined_runs(least_words), "id long, other long, chains array<array<array<int>>>")
    return scratch.save(_still_open(chains, found).withColumn("waits", F.lit(False)), "run-chains")


def repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each passage that a document shares with the first document that has it.

    ``<doc_id>, other_id``, the passage's words and characters in the document (``start_word, end_word,
    start_char, end_char``), its words in the other one (``other_start, other_end``) and the
    ``similarity``, the share of words in common. Ends are exclusive, characters are code points. The
    first document is the one with the least id; it appears as ``other_id``. Repeats within one
    document alone are not reported, nor are texts too short, empty or null. Rows that repeat an id
    should repeat its text too; rows with a null id are ignored. Ids are integers.

    Every run of ``least_words`` equal words that two documents share is reported or overlaps a reported
    passage of the later one. Edited passages are found if enough short runs in them are unchanged.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text")).where("id is not null and text is not null")
    scratch = Scratch(docs.sparkSession)
    seeds = scratch.save(texts.mapInArrow(_seeds, "seed long, id long, at int"), "seeds")
    first = seeds.groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    matches = seeds.join(first.select("seed", "first"), "seed").select("id", F.col("first.id").alias("other"), "at", F.col("first.at").alias("there"), "seed")
    matches = scratch.save(matches, "matches")
    del seeds, first
    scratch.drop("seeds")
    chains = _seed_chains(scratch, matches, least_words)
    scratch.drop("seed-pairs")
    found = _passages(scratch, "passages", chains, texts, least_words, similarity)
    more = _run_chains(scratch, matches, found, texts, least_words)
    scratch.drop("chains", "matches", "runs")
    found = found.unionByName(_passages(scratch, "run-passages", more, texts, least_words, similarity))
    scratch.drop("run-chains")
    return found.withColumnRenamed("other", "other_id").withColumnRenamed("id", doc_id)


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document repeats from another one."""
    return repeated_passages(read(spark, folder, "documents"))
