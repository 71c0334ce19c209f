"""Session helpers: building a session and locating shared storage.

Jobs that cut lineage or keep streaming state need a folder every executor
can reach. On a cluster that folder is named by ``spark.checkpoint.dir``;
the helpers here read it from the session and only fall back to a private
temporary folder when the session runs in local mode without it.
"""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession, functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Layout version of everything written under the checkpoint folder; a change
# of any stored table or stream state gets a new number, so state written by
# an older layout is never resumed.
STATE_FORMAT = "8"


def build_session(master: str | None = None, app_name: str = "epiframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE stays on so that joins against small dimension tables become
    broadcast joins only after the engine has measured their size, and so
    skewed shuffle partitions are split at run time. Streaming state goes to
    RocksDB, off the JVM heap, since a job may keep a state row per input row.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package() -> None:
    """Send this package's code with functions that run in Python workers instead of relying on worker imports."""
    cloudpickle.register_pickle_by_value(sys.modules["epiframe"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and stream state.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a fresh private folder, which is then recorded
    in the session so every later call agrees. A cluster session without
    the setting is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="epiframe-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, kind: str, *key_parts: str) -> str:
    """A stable sub-folder of the checkpoint root for one job and input.

    The key parts (usually input paths and parameters) are hashed so that
    runs over different inputs never share state, while a rerun over the
    same input finds its own earlier state again.
    """
    parts = (STATE_FORMAT, kind, *key_parts)
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "epiframe", kind, digest)


def run_path(spark: SparkSession, kind: str, *key_parts: str) -> str:
    """A new folder under ``scratch_path`` for one run's output.

    Each run writes its results to a folder of its own, so no run ever
    replaces or removes what an earlier run wrote.
    """
    return f"{scratch_path(spark, kind, *key_parts)}/run-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def path_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A hash of the name, size and modification time of every file under the paths.

    It keys what is derived from them. Contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


def partition_values(spark: SparkSession, table: str, column: str, **fixed: object) -> list[str]:
    """Values of a partition column present in a table, from a directory listing.

    ``fixed`` names inner partition columns and their values, for example
    the values of ``report_month`` that have a ``batch_id=7`` directory. The
    listing touches directories only, never data files.
    """
    inner = "".join(f"/{k}={v}" for k, v in fixed.items())
    hpath, fs = _hadoop_path(spark, f"{table}/{column}=*{inner}")
    found = fs.globStatus(hpath) or []
    prefix = f"{column}="
    values = []
    for status in found:
        part = status.getPath()
        for _ in fixed:
            part = part.getParent()
        values.append(part.getName()[len(prefix):])
    return sorted(set(values))


def partition_parts(spark: SparkSession, table: str, *columns: str) -> list[tuple[str, ...]]:
    """The values of several partition columns, outermost first, for every partition, from one listing of folders."""
    pattern, fs = _hadoop_path(spark, "/".join([table, *(f"{c}=*" for c in columns)]))
    paths = [status.getPath().toString().split("/")[-len(columns):] for status in fs.globStatus(pattern) or []]
    return sorted(tuple(part.split("=", 1)[1] for part in path) for path in paths)


def stored_once(spark: SparkSession, kind: str, *key_parts: str, write: Callable[[str], object]) -> str:
    """The folder that holds what ``write(folder)`` stores for a key, written only the first time.

    Each attempt has a folder of its own, and an empty file beside it marks
    it as finished. An interrupted attempt has no mark and is never read.
    Nothing is moved, which on an object store would be a copy. If two jobs
    finish at once, both folders are whole and later readers agree on one.
    """
    base = scratch_path(spark, kind, *key_parts)
    finished = finished_runs(spark, base)
    return finished[0] if finished else write_run(spark, base, write)


def write_run(spark: SparkSession, base: str, write: Callable[[str], object], name: str = "run") -> str:
    """Write a new folder under ``base`` and mark it as finished; returns the folder."""
    path = f"{base}/{name}-{uuid.uuid4().hex}"
    write(path)
    mark, fs = _hadoop_path(spark, f"{path}.done")
    fs.create(mark, False).close()
    return path


def finished_runs(spark: SparkSession, base: str) -> list[str]:
    """Folders under ``base`` (which may be a pattern) that ``write_run`` finished, by name."""
    marks, fs = _hadoop_path(spark, f"{base}/*.done")
    return sorted(status.getPath().toString().removesuffix(".done") for status in fs.globStatus(marks) or [])
