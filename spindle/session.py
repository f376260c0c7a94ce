"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Iterative and streaming jobs keep their intermediate state under the folder that the cluster names in
``spark.checkpoint.dir``, so that any executor (and a restarted application) can read it back. The
setting is read from the session; a private folder is only created when it is unset, as on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "spindle") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small but CPU-heavy shuffle outputs (join candidates) should still use every core.
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    This is the folder in the session's ``spark.checkpoint.dir`` itself, the same in every application,
    so that a restarted job finds its rounds; else the context's checkpoint folder. When neither is
    set, a local session gets a fresh private folder. On a cluster that is an error, as executors
    would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root or current.isDefined():
        if not current.isDefined():
            sc.setCheckpointDir(root)
        return (root or str(current.get())).rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spindle-ckpt-"))
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared work folder (for one run's state)."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a path (empty when the path is missing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
