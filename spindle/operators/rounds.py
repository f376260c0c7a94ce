"""Durable rounds for iterative (fixpoint) jobs.

Each completed round of an iterative job is written as a parquet table under the shared work folder
(``spark.checkpoint.dir``) and read back, which cuts the lineage that would otherwise grow with every
round. A job restarted with the same key finds the last completed round of the run before it and resumes
from there instead of starting over. A round counts as completed only once its ``_SUCCESS`` marker is
written. Every run writes to a folder of its own, so runs at the same time do not disturb each other.

:func:`least_values` is the round that most graph jobs share: it writes only what changed.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spindle.session import list_dirs, path_exists, work_path


#: Marks a run whose result was returned.
FINISHED = "_FINISHED"
#: Rounds of changes that are read together before they are merged.
MERGE_ROUNDS = 8


class RoundLimitExceeded(RuntimeError):
    """Raised when an iterative job has not converged within its round limit."""


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files behind ``paths`` (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in sorted(paths):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


class RoundStore:
    """Completed rounds of one run of an iterative job, stored as ``round=NNNNNN`` tables."""

    def __init__(self, spark: SparkSession, job: str, run_key: str | None = None):
        self._open(spark, work_path(spark, "rounds", job, run_key or uuid.uuid4().hex))

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> RoundStore:
        """A store in an explicit folder (for jobs that keep their own work folder)."""
        store = cls.__new__(cls)
        store._open(spark, root.rstrip("/"))
        return store

    def _open(self, spark: SparkSession, folder: str) -> None:
        """Begin an attempt in ``folder`` that continues the last one there, unless that one finished."""
        attempts = [d for d in list_dirs(spark, folder) if d.startswith("attempt=")]
        number = int(attempts[-1].split("=")[1].split("-")[0]) + 1 if attempts else 0
        self.spark, self.root, self._own = spark, f"{folder}/attempt={number:06d}-{uuid.uuid4().hex[:8]}", []
        self._before = None
        for old in reversed([f"{folder}/{a}" for a in attempts]):
            if path_exists(spark, f"{old}/{FINISHED}"):
                break
            if any(d.startswith("round=") for d in list_dirs(spark, old)):
                self._before = old
                break

    def finish(self) -> None:
        """Mark the run as finished, so that a later run with the same key computes its own answer."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{FINISHED}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()

    def drop_before(self, i: int) -> None:
        """Delete the rounds before ``i`` that this run has written."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for old in [r for r in self._own if r < i]:
            path = hadoop.Path(f"{self.root}/round={old:06d}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._own.remove(old)

    @classmethod
    def for_inputs(cls, spark: SparkSession, job: str, paths: list[str], **params) -> RoundStore:
        """A store keyed by the job's inputs and parameters, so a rerun resumes where it stopped."""
        key = hashlib.sha1(
            json.dumps([input_fingerprint(spark, paths), params], sort_keys=True, default=str).encode()
        ).hexdigest()[:20]
        return cls(spark, job, key)

    def _path(self, i: int, name: str) -> str:
        return f"{self.root}/round={i:06d}/{name}"

    def static(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table that every round reads (edges, say) once per run and return it read back."""
        path = f"{self.root}/static/{name}"
        if not path_exists(self.spark, path + "/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def latest(self, names: tuple[str, ...]) -> tuple[int, dict[str, DataFrame]] | None:
        """The last round whose tables are all complete, or None; of the attempt before if this has none."""
        for root in [r for r in (self.root, self._before) if r]:
            for d in reversed([d for d in list_dirs(self.spark, root) if d.startswith("round=")]):
                paths = {n: f"{root}/{d}/{n}" for n in names}
                if all(path_exists(self.spark, p + "/_SUCCESS") for p in paths.values()):
                    return int(d.split("=")[1]), {n: self.spark.read.parquet(p) for n, p in paths.items()}
        return None

    def since(self, i: int, name: str) -> list[DataFrame]:
        """The tables ``name`` of the rounds after round ``i``, from the attempt that :meth:`latest` reads."""
        for root in [r for r in (self.root, self._before) if r]:
            rounds = [d for d in list_dirs(self.spark, root) if d.startswith("round=")]
            if rounds:
                later = [f"{root}/{d}/{name}" for d in rounds if int(d.split("=")[1]) > i]
                return [self.spark.read.parquet(p) for p in later if path_exists(self.spark, p + "/_SUCCESS")]
        return []

    def save(self, i: int, tables: dict[str, DataFrame], needed_from: int | None = None) -> dict[str, DataFrame]:
        """Write round ``i``'s tables and return them read back (with no lineage).

        Rounds of this run before ``needed_from``, by default the round before, are deleted.
        """
        out = {}
        for n, df in tables.items():
            df.write.mode("overwrite").parquet(self._path(i, n))
            out[n] = self.spark.read.parquet(self._path(i, n))
        if i not in self._own:
            self._own.append(i)
        self.drop_before(i - 1 if needed_from is None else needed_from)
        return out

    def save_measuring(self, i: int, name: str, df: DataFrame, *measures: Column, needed_from: int | None = None) -> tuple[DataFrame, list]:
        """Write round ``i``'s table and aggregate ``measures`` over it during the same write.

        They come from an observation on the write itself, so checking for convergence needs no extra
        pass over the data.
        """
        obs = Observation(f"{name}-{i}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, *[m.alias(f"m{k}") for k, m in enumerate(measures)])
        out = self.save(i, {name: observed}, needed_from)[name]
        return out, [obs.get[f"m{k}"] for k in range(len(measures))]


def least_values(
    store: RoundStore, name: str, start: DataFrame, spread: Callable[[DataFrame], DataFrame], max_rounds: int | None = None
) -> DataFrame:
    """``id, v``: the least value that each id has in ``start`` or receives, until no value falls.

    ``spread`` takes the ``id, v`` rows that changed in the last round and returns the values that they
    send on. A round writes only what it changed; the values that a round is compared with are those of
    the changed ids. Now and then the changes are merged into one table, so that none is read too often.
    """
    merged_name = f"{name}_merged"
    done = store.latest((name,))
    if done is None:
        changes, (n,) = store.save_measuring(0, name, start.select("id", "v"), F.count(F.lit(1)))
        rnd, merged = 0, changes
    else:
        found = store.latest((merged_name,))
        parts = ([found[1][merged_name]] if found else []) + store.since(found[0] if found else -1, name)
        whole = reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.min("v").alias("v"))
        rnd = done[0] + 1  # begins with the whole state, so that this run needs no other one's files
        merged = store.save(rnd, {merged_name: whole})[merged_name]
        changes, (n,) = store.save_measuring(rnd, name, done[1][name], F.count(F.lit(1)))
    merged_at, log = rnd, []
    logged, size = 0, max(n, 1)
    while n:
        if max_rounds is not None and rnd >= max_rounds:
            raise RoundLimitExceeded(f"{name} did not settle within {max_rounds} rounds")
        sent = spread(changes).groupBy("id").agg(F.min("v").alias("new")).persist()
        known = reduce(DataFrame.unionByName, log, merged).join(sent, "id", "left_semi").groupBy("id").agg(F.min("v").alias("old"))
        better = sent.join(known, "id", "left").where("old IS NULL OR new < old").select("id", F.col("new").alias("v"))
        rnd += 1
        changes, (n,) = store.save_measuring(rnd, name, better, F.count(F.lit(1)), needed_from=merged_at)
        sent.unpersist()
        log.append(changes)
        logged += n
        if n and (len(log) == MERGE_ROUNDS or logged > 2 * size):
            whole = reduce(DataFrame.unionByName, log, merged).groupBy("id").agg(F.min("v").alias("v"))
            merged, (size,) = store.save_measuring(rnd, merged_name, whole, F.count(F.lit(1)), needed_from=rnd)
            merged_at, log, logged = rnd, [], 0
    return reduce(DataFrame.unionByName, log, merged).groupBy("id").agg(F.min("v").alias("v"))
