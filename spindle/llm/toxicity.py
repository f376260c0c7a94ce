"""Toxicity scores from a bidirectional recurrent network with attention pooling.

Every text is read through windows of a few dozen words that overlap by half, so a passage is seen
whole wherever it lies and a text of any length is scored to its end. A word enters as a learnt vector
of itself plus those of its character n-grams, so that unknown words are judged by their parts. Gated
recurrent units read a window in both directions, attention picks out the words that matter, and the
text's score is that of its worst window. The network is small and plain numpy; it is trained on the
driver with a bounded sample of labelled texts, and scoring is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.tables import read
from spindle.llm.words import Words, _power_tables, hashed_words, mix

#: Words per window and from one window to the next.
WINDOW, STRIDE = 24, 12
#: Sizes of word vectors and of the state of each direction; rows of the hashed tables of vectors.
VECTOR, STATE, ROWS = 8, 8, 1 << 15
#: Bytes per character n-gram. Words longer than PIECE bytes are read as several.
GRAM, PIECE = 5, 32
#: Most labelled texts of each class to train on, and their greatest length in characters.
TRAIN_TEXTS, TRAIN_CHARS = 1500, 20_000
#: Passes over the training windows; in the first ones they are drawn at random.
PASSES, RANDOM_PASSES, PER_TEXT, BATCH, RATE = 16, 4, 4, 256, 0.02
#: Few texts make smaller batches, down to this size, for about so many updates a pass.
LEAST_BATCH, UPDATES = 32, 24
#: Share of each parameter that a step takes back, relative to the rate.
DECAY = np.float32(0.02)
#: Windows scored at once.
BLOCK = 1 << 13


class Vocabulary:
    """The different words of some texts, and where each text's windows find them.

    Word 0 is padding. ``windows`` has one column per window, ``text`` names each window's text.
    """

    def __init__(self, part: Words):
        lengths = part.ends - part.starts
        pieces = -(-lengths // PIECE)
        of = np.repeat(np.arange(len(lengths)), pieces)
        start = part.starts[of] + (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        size = np.minimum(part.ends[of] - start, PIECE)
        counts = np.diff(np.concatenate([[0], np.cumsum(pieces)])[part.offsets])
        up, down = _power_tables(len(part.data) + 1)
        running = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[part.data] * up[: len(part.data)])])

        def hashed(a, n):
            return mix((running[a + n] - running[a]) * down[a])

        _, first, index = np.unique(hashed(start, size), return_index=True, return_inverse=True)
        start, size = start[first], size[first]
        self.size = len(first) + 1
        self.words = np.concatenate([[0], (hashed(start, size) % np.uint64(ROWS - 1)).astype(np.int64) + 1])
        owners, grams = [], []
        for at in range(0, int(size.max(initial=0))):
            mine = np.flatnonzero((size >= at + GRAM) | (at == 0))
            if not len(mine):
                break
            gram = hashed(start[mine] + at, np.minimum(size[mine] - at, GRAM)) + np.uint64(at == 0)
            owners.append(mine + 1)
            grams.append((gram % np.uint64(ROWS)).astype(np.int64))
        self.owner = np.concatenate([*owners, np.zeros(0, np.int64)])
        self.gram = np.concatenate([*grams, np.zeros(0, np.int64)])
        self.grams_of = np.maximum(np.bincount(self.owner, minlength=self.size), 1).astype(np.float32)[:, None]

        steps = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
        self.text = np.repeat(np.arange(part.rows), steps)
        begin = (np.arange(len(self.text)) - np.repeat(np.cumsum(steps) - steps, steps)) * STRIDE
        begin = np.minimum(begin, np.maximum(counts[self.text] - WINDOW, 0))  # the last window ends with the text
        place = begin + np.arange(WINDOW)[:, None]
        offset = (np.cumsum(counts) - counts)[self.text]
        padded = np.append(index + 1, 0)
        self.windows = padded[np.where(place < counts[self.text], place + offset, len(index))]


_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


def _by_row(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ``index``."""
    return np.stack([np.bincount(index, v, rows) for v in values.T], 1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class WindowNetwork:
    """The network's parameters, its forward pass and its gradients."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        sizes = {
            "word": (ROWS, VECTOR), "gram": (ROWS, VECTOR), "input": (VECTOR, 6 * STATE), "bias": (6 * STATE,),
            "ahead": (STATE, 3 * STATE), "back": (STATE, 3 * STATE), "attention": (2 * STATE,), "out": (2 * STATE,), "constant": (1,),
        }
        self.p = {n: (0.3 * draw.standard_normal(s)).astype(np.float32) for n, s in sizes.items()}
        for name in ("bias", "constant"):
            self.p[name][:] = 0
        self._moments = {n: (np.zeros_like(v), np.zeros_like(v)) for n, v in self.p.items()}
        self._updates = 0

    def vectors(self, v: Vocabulary) -> np.ndarray:
        out = self.p["word"][v.words] + _by_row(v.owner, self.p["gram"][v.gram], v.size) / v.grams_of
        out[0] = 0
        return out

    def _read(self, gates: np.ndarray, windows: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word of ``windows``, read from the first row to the last."""
        h, states = np.zeros((windows.shape[1], STATE), np.float32), []
        for words in windows:
            x, y = gates[words], h @ u
            zr = _sigmoid(x[:, : 2 * STATE] + y[:, : 2 * STATE])
            z, r = zr[:, :STATE], zr[:, STATE:]
            n = np.tanh(x[:, 2 * STATE :] + r * y[:, 2 * STATE :])
            if keep is not None:
                keep.append((h, z, r, n, y[:, 2 * STATE :]))
            h = n + z * (h - n)
            states.append(h)
        return np.array(states)

    def forward(self, vectors: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of every window; ``keep`` collects what the gradients need."""
        gates = vectors @ self.p["input"] + self.p["bias"]
        kept = ([], []) if keep is not None else (None, None)
        ahead = self._read(np.ascontiguousarray(gates[:, : 3 * STATE]), windows, self.p["ahead"], kept[0])
        back = self._read(np.ascontiguousarray(gates[:, 3 * STATE :]), windows[::-1], self.p["back"], kept[1])[::-1]
        states = np.concatenate([ahead, back], 2)
        focus = states @ self.p["attention"] - 1e4 * (windows == 0)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = (focus[:, :, None] * states).sum(0)
        if keep is not None:
            keep.update(steps=kept, states=states, focus=focus, pooled=pooled)
        return pooled @ self.p["out"] + self.p["constant"]

    def _unread(self, steps: list, d_states: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates' inputs and of ``u``, back through the steps."""
        d_h, d_u, d_x = np.zeros_like(d_states[0]), np.zeros_like(u), []
        for (h, z, r, n, y), d in zip(reversed(steps), d_states[::-1]):
            d_h = d_h + d
            d_n = d_h * (1 - z) * (1 - n * n)
            d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * y * r * (1 - r)
            d_y = np.concatenate([d_z, d_r, d_n * r], 1)
            d_x.append(np.concatenate([d_z, d_r, d_n], 1))
            d_u += h.T @ d_y
            d_h = d_h * z + d_y @ u.T
        return np.array(d_x[::-1]), d_u

    def train_on(self, v: Vocabulary, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """One step of Adam on a batch of windows."""
        used, at = np.unique(windows, return_inverse=True)
        at = at.reshape(windows.shape)
        mine = np.isin(v.owner, used)
        owner, gram = np.searchsorted(used, v.owner[mine]), v.gram[mine]
        vectors = self.p["word"][v.words[used]] + _by_row(owner, self.p["gram"][gram], len(used)) / v.grams_of[used]
        vectors[used == 0] = 0
        keep: dict = {}
        # Padding must stay word 0 in the batch; np.unique keeps it first if there is any.
        shift = 0 if used[0] == 0 else 1
        vectors = np.concatenate([np.zeros((shift, VECTOR), np.float32), vectors])
        odds = self.forward(vectors, at + shift, keep)
        d_odds = ((_sigmoid(odds) - labels) * weights / weights.sum()).astype(np.float32)
        g = {"out": keep["pooled"].T @ d_odds, "constant": d_odds.sum(keepdims=True)}
        d_pooled = d_odds[:, None] * self.p["out"]
        states, focus = keep["states"], keep["focus"]
        d_focus = (states * d_pooled).sum(2)
        d_focus = focus * (d_focus - (focus * d_focus).sum(0))
        g["attention"] = np.einsum("tn,tnk->k", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * self.p["attention"]
        d_ahead, g["ahead"] = self._unread(keep["steps"][0], d_states[:, :, :STATE], self.p["ahead"])
        d_back, g["back"] = self._unread(keep["steps"][1], d_states[::-1, :, STATE:], self.p["back"])
        d_gates = np.concatenate([d_ahead, d_back[::-1]], 2).reshape(-1, 6 * STATE)
        d_table = _by_row((at + shift).ravel(), d_gates, len(vectors))
        g["input"], g["bias"] = vectors.T @ d_table, d_table.sum(0)
        d_vectors = (d_table @ self.p["input"].T)[shift:]
        d_vectors[used == 0] = 0
        g["word"] = _by_row(v.words[used], d_vectors, ROWS)
        g["gram"] = _by_row(gram, (d_vectors / v.grams_of[used])[owner], ROWS)
        self._updates += 1
        for name, (m, s) in self._moments.items():
            m += 0.1 * (g[name] - m)
            s += 0.01 * (g[name] ** 2 - s)
            step = (m / (1 - 0.9**self._updates)) / (np.sqrt(s / (1 - 0.99**self._updates)) + 1e-7)
            self.p[name] -= np.float32(RATE) * (step + DECAY * self.p[name])

    def score(self, part: Words) -> np.ndarray:
        """The greatest log-odds among each text's windows; minus infinity for a text without words."""
        return self._worst(Vocabulary(part), part.rows)[0]

    def _worst(self, v: Vocabulary, rows: int) -> tuple[np.ndarray, np.ndarray]:
        vectors, odds = self.vectors(v), np.zeros(len(v.text), np.float32)
        for low in range(0, len(odds), BLOCK):
            odds[low : low + BLOCK] = self.forward(vectors, v.windows[:, low : low + BLOCK])
        out = np.full(rows, -np.inf, np.float32)
        np.maximum.at(out, v.text, odds)
        return out, odds


def train(texts: list[str], labels: np.ndarray, passes: int = PASSES) -> WindowNetwork:
    """Fits the network to texts of which only the whole is labelled.

    First with windows drawn at random, each under its text's label; then with every text's worst
    windows, which in a toxic text are those that make it so.
    """
    network, draw = WindowNetwork(), np.random.default_rng(5)
    parts = []
    for part in hashed_words(pa.array(texts, pa.large_string())):
        parts.append((Vocabulary(part), labels[part.first : part.first + part.rows].astype(np.float32)))
    balance = np.float32(min(3, (labels == 0).sum() / max((labels == 1).sum(), 1)))
    for step in range(passes):
        for v, y in parts:
            rank = draw.random(len(v.text)) if step < RANDOM_PASSES else -network._worst(v, len(y))[1]
            order = np.lexsort((rank, v.text))
            place = np.arange(len(order)) - np.searchsorted(v.text, v.text[order])
            chosen = draw.permutation(order[place < PER_TEXT])
            size = min(BATCH, max(LEAST_BATCH, len(chosen) // UPDATES))
            for low in range(0, len(chosen), size):
                batch = chosen[low : low + size]
                label = y[v.text[batch]]
                network.train_on(v, v.windows[:, batch], label, np.where(label > 0, balance if step < RANDOM_PASSES else np.float32(1), np.float32(1)))
    return network


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``<doc_id>, score``: how likely each text is toxic, from 0 to 1, one row per input row.

    ``labels`` holds ``<doc_id>`` and the 0/1 ``label`` of some documents; ``learn`` is a column of
    ``labels`` that tells which of them may be learnt from, and null labels are ignored. Up to
    ``TRAIN_TEXTS`` texts of each class are used, those with the least hashes of their ids, if no
    longer than ``TRAIN_CHARS``. Null texts, texts without words, and all texts when there are no
    labels of both classes, score 0. Other columns are ignored.
    """
    known = labels.where(learn).select(labels[doc_id].alias("id"), labels[label].cast("int").alias("y"))
    sides = [known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(TRAIN_TEXTS) for y in (0, 1)]
    sample = F.broadcast(sides[0].unionByName(sides[1]))  # at most two limits of narrow rows
    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    found = rows.where(F.length("text") <= TRAIN_CHARS).join(sample, "id").select("id", "text", "y").toPandas().sort_values(["id", "text"])
    trained = train(found["text"].tolist(), found["y"].to_numpy()) if found["y"].nunique() == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(trained and trained.p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork()
        network.p = shared.value or network.p
        for batch in batches:
            odds = [network.score(part) for part in hashed_words(batch.column(1))] if shared.value else [np.full(batch.num_rows, -np.inf)]
            scores = _sigmoid(np.concatenate([*odds, np.zeros(0)]).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return rows.mapInArrow(run, f"id {docs.schema[doc_id].dataType.simpleString()}, score double").withColumnRenamed("id", doc_id)


def document_toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of them, by checksum of the id, is held out of learning."""
    labels = read(spark, folder, "labels")
    found = score_toxicity(read(spark, folder, "documents"), labels, F.crc32(labels["doc_id"].cast("string")) % 5 != 0)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
