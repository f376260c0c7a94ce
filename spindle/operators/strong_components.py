"""Strongly connected components: vertices that reach one another along directed edges.

Two kinds of steps alternate.

1. *Contraction.* A vertex without incoming links is a component of its own and goes. A vertex v whose only
   incoming link comes from u is merged into u: every way to v leads through u, so what the other vertices
   reach stays the same. Later, v belongs to u's component exactly if one of its links leads back into that
   component. Each step looks at the reversed links next, so a long chain shrinks by a constant share per
   step instead of by one vertex.
2. *Colouring.* Every vertex takes the least mark among those that reach it, and the vertices of one colour
   that reach the colour's origin are its component. Marks are drawn anew each time, except that the first
   ones favour vertices with many links, so that a giant component is found at once. Only links within a
   colour and outside the found components stay.

Every step is written to the shared work folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.operators.graph import links, sent_along
from spindle.operators.rounds import RoundStore, least_values

#: Contraction goes on while two steps take away at least this share of the links.
WORTHWHILE = 0.1


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def contracted(edges: DataFrame, draw: int) -> tuple[DataFrame, DataFrame]:
    """``(edges, merged)`` after one contraction step along links without loops.

    ``merged`` holds ``v, u, w``: v went into u and had a link to w.
    """
    reached = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("u"))

    def coin(vertex: str):
        return F.xxhash64(vertex, F.lit(draw)) % 2 == 0

    # Of two neighbours only one may move: the coin decides.
    moves = reached.where((F.col("n") == 1) & coin("dst") & ~coin("u")).select(F.col("dst").alias("v"), "u")
    alive = edges.join(reached.select(F.col("dst").alias("src")), "src", "left_semi")
    merged = alive.join(moves, alive["src"] == moves["v"]).select("v", "u", F.col("dst").alias("w"))
    kept = alive.join(moves.select(F.col("v").alias("dst")), "dst", "left_anti")
    moved = kept.join(moves, kept["src"] == moves["v"], "left").select(F.coalesce("u", "src").alias("src"), "dst")
    return moved.where("src != dst").distinct(), merged


def strongly_connected_components(edges: DataFrame, vertices: DataFrame | None = None, vid: str = "vertex_id") -> DataFrame:
    """``id, component``: the least vertex id of each vertex's strongly connected component.

    Vertices are the ends of the ``src, dst`` edges and those in ``vertices``. Parallel edges and loops do
    not matter; a vertex on no cycle is a component of its own.
    """
    spark = edges.sparkSession
    store = RoundStore(spark, "strong_components")
    everything = store.static("links", links(edges))
    ends = everything.select(F.col("src").alias("id")).union(everything.select(F.col("dst").alias("id")))
    if vertices is not None:
        ends = ends.union(vertices.select(F.col(vid).alias("id")))

    step, found, merges = 0, [], []  # found: (step, id, root) tables; merges: (step, v, u, w) tables
    left, n = store.save_measuring(0, "left", everything.where("src != dst"), F.count(F.lit(1)), needed_from=0)
    n = n[0]
    while n:
        shrinking = True
        while n and shrinking:
            before = n
            for _ in range(2):
                step += 1
                smaller, merged = contracted(left, step)
                merges.append((step, store.save(step, {"merged": merged}, needed_from=0)["merged"]))
                left, (n,) = store.save_measuring(step, "left", _reversed(smaller), F.count(F.lit(1)), needed_from=0)
            shrinking = n < before * (1 - WORTHWHILE)
        if not n:
            break
        step += 1
        colour, within = _coloured(store, left, step, favour_hubs=not found)
        found.append((step, colour))
        left, (n,) = store.save_measuring(step, "left", within, F.count(F.lit(1)), needed_from=0)

    roots = spark.createDataFrame([], "id long, root long")
    for at, table in sorted(found + merges, key=lambda x: -x[0]):
        if "v" not in table.columns:
            roots = roots.unionByName(table)
            continue
        # Vertices found so far have a root, all others are their own.
        of_u, of_w = (roots.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in ("u", "w"))
        back = table.join(of_u, "u", "left").join(of_w, "w", "left").where("coalesce(u_root, u) = coalesce(w_root, w)")
        joined = back.select(F.col("v").alias("id"), F.coalesce("u_root", "u").alias("root")).distinct()
        roots = store.static(f"roots{at}", roots.unionByName(joined))
    labelled = ends.distinct().join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    least = labelled.groupBy("root").agg(F.min("id").alias("component"))
    store.finish()
    return labelled.join(least, "root").select("id", "component")


def _coloured(store: RoundStore, edges: DataFrame, step: int, favour_hubs: bool) -> tuple[DataFrame, DataFrame]:
    """``(found, within)``: the component of each colour's origin as ``id, root``, and the links that stay."""
    out, into = (edges.groupBy(F.col(c).alias("id")).agg(F.count(F.lit(1)).alias(c)) for c in ("src", "dst"))
    ends = out.join(into, "id", "full")
    few = -F.least(F.coalesce("src", F.lit(0)), F.coalesce("dst", F.lit(0))) if favour_hubs else F.lit(0).cast("long")
    mark = F.struct(few.alias("few"), F.xxhash64("id", F.lit(step)).alias("h"), F.col("id").alias("origin"))
    colours = least_values(RoundStore(store.spark, "colours"), "colour", ends.select("id", mark.alias("v")), sent_along(edges))
    colours = store.static(f"colours{step}", colours.select("id", F.col("v.origin").alias("colour")))
    both = (
        edges.join(colours.select(F.col("id").alias("src"), "colour"), "src")
        .join(colours.select(F.col("id").alias("dst"), F.col("colour").alias("other")), "dst")
        .where("colour = other")
    )
    same = store.static(f"same{step}", both.select("src", "dst"))
    origins = colours.where("id = colour").select("id", F.col("colour").alias("v"))
    back = least_values(RoundStore(store.spark, "origins"), "origin", origins, sent_along(_reversed(same)))
    found = store.static(f"found{step}", back.select("id", F.col("v").alias("root")))
    within = same.join(found.select(F.col("id").alias("src")), "src", "left_anti").join(found.select(F.col("id").alias("dst")), "dst", "left_anti")
    return found, within
