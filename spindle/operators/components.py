"""Connected components by star contraction.

Two alternating steps rewrite the edge list until every component is a star around its least vertex:

- the large-star step connects each vertex's larger neighbours to its least neighbour;
- the small-star step connects each vertex's smaller neighbours, and itself, to the least of them.

Neither step changes which vertices are connected, the number of edges never grows, and the number of
steps follows the logarithm of a component's diameter. A vertex with very many neighbours only meets
its own least neighbour in a join, which adaptive execution can split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spindle.operators.rounds import RoundStore


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Takes edges whose ``src`` is the larger end, as the large-star step returns them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(least.select("src", F.col("m").alias("dst")))


def contract_step(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over ``src, dst`` edges without loops."""
    return _small_star(_large_star(edges).distinct()).distinct()


def star_labels(edges: DataFrame, store: RoundStore | None = None) -> DataFrame:
    """``id, component`` for every vertex of ``src, dst`` edges: the least vertex of its component.

    Direction, repeated edges and loops do not matter; edges with a null end are ignored. Every step is
    written to the shared work folder and read back, so lineage stays short, a lost executor costs at
    most one step, and a run stopped with a ``store`` of its own continues from its last step. An empty
    edge list gives no rows.
    """
    store = store or RoundStore(edges.sparkSession, "components")
    ends = edges.where("src is not null and dst is not null").select("src", "dst")
    vertices = ends.select(F.col("src").alias("id")).unionByName(ends.select(F.col("dst").alias("id"))).distinct()
    done = store.latest(("edges",))
    step, current, seen = (done[0], done[1]["edges"], None) if done else (0, ends.where("src != dst"), None)
    while True:
        step += 1
        watch = Observation(f"edges-{uuid.uuid4().hex[:8]}")
        digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        watched = contract_step(current).observe(watch, F.count(F.lit(1)).alias("n"), digest.alias("h"))
        current = store.save(step, {"edges": watched})["edges"]
        now = (watch.get["n"], watch.get["h"])
        if now == seen or not now[0]:
            break
        seen = now
    store.finish()
    return vertices.join(current.select(F.col("src").alias("id"), F.col("dst").alias("m")), "id", "left").select(
        "id", F.coalesce("m", "id").alias("component")
    )
