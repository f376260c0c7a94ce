"""Ranks of vertices by the rank that flows to them, with a proven error.

Each round sends every vertex's rank along its links once more. With d the damping and b = (1 - d) / N
what each vertex gets anyway, ranks x are within a share e of the exact ones everywhere as soon as no
rank moves by more than b * e / (1 + e) in a round: then (1 + e) x and (1 - e) x enclose the solution.
That holds for any x, so every few rounds the ranks are also moved ahead by what the last two steps
foretell, which about halves the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.rounds import RoundLimitExceeded, RoundStore

#: Rounds between two jumps ahead.
JUMP_EVERY = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, error: float = 1e-3, store: RoundStore | None = None, max_rounds: int | None = None
) -> DataFrame:
    """``id, rank`` of every vertex of ``src, dst`` edges; ranks sum to 1.

    Parallel edges count once, loops too. A vertex without outgoing edges passes its rank to all vertices
    alike. ``error`` bounds each rank's relative error. An empty edge list gives no rows.
    """
    store = store or RoundStore(edges.sparkSession, "page_rank")
    links = store.static("links", edges.select("src", "dst").distinct())
    ends = links.select(F.col("src").alias("id"), F.lit(1).alias("out")).unionByName(links.select(F.col("dst").alias("id"), F.lit(0).alias("out")))
    vertices = store.static("vertices", ends.groupBy("id").agg(F.sum("out").alias("out")))
    n = vertices.count()
    least = (1 - damping) / n if n else 0.0

    loose, moved, before = F.col("out") == 0, F.col("moved"), F.col("before")
    measures = [
        F.sum(F.when(loose, F.col("rank"))), F.sum(F.when(loose, moved)), F.max(F.abs(moved)), F.sum(moved * before), F.sum(before * before),
    ]
    done = store.latest(("ranks",))
    if done is None:
        start = vertices.select("id", "out", F.lit(1 / max(n, 1)).alias("rank"), F.lit(0.0).alias("moved"), F.lit(0.0).alias("before"))
        rnd, (ranks, seen) = 0, store.save_measuring(0, "ranks", start, *measures)
    else:
        rnd, ranks = done[0], done[1]["ranks"]
        seen = list(ranks.agg(*measures).first())
    while n and (rnd == 0 or seen[2] > least * error / (1 + error)):
        if max_rounds is not None and rnd >= max_rounds:
            raise RoundLimitExceeded(f"ranks are not within {error} after {max_rounds} rounds")
        on_loose, loose_moved, _, along, length = [v or 0.0 for v in seen]
        ahead = 0.0
        if rnd and rnd % JUMP_EVERY == 0 and 0 < along < 0.95 * length:
            ahead = (along / length) / (1 - along / length)
        current = F.col("rank") + F.col("moved") * ahead
        sent = ranks.join(links, ranks["id"] == links["src"]).select(
            links["dst"].alias("id"), (current / F.col("out")).alias("flow"), F.lit(None).cast("long").alias("out"), F.lit(None).cast("double").alias("old"), F.lit(None).cast("double").alias("before")
        )
        kept = ranks.select("id", F.lit(0.0).alias("flow"), "out", current.alias("old"), F.col("moved").alias("before"))
        rank = F.sum("flow") * damping + (least + damping * (on_loose + loose_moved * ahead) / n)
        stepped = kept.unionByName(sent).groupBy("id").agg(F.max("out").alias("out"), rank.alias("rank"), F.max("old").alias("old"), F.max("before").alias("before"))
        rnd += 1
        ranks, seen = store.save_measuring(
            rnd, "ranks", stepped.select("id", "out", "rank", (F.col("rank") - F.col("old")).alias("moved"), "before"), *measures
        )
    store.finish()
    return ranks.select("id", "rank")
