"""Session settings and shared storage locations.

All timestamps are UTC instants, and several keys hash rendered time text, so
every job pins the session time zone to UTC before planning. Scratch output
(lakes, tables written by jobs, stream checkpoints) goes under the shared
folder named by ``spark.checkpoint.dir``; a local temporary folder is chosen
only when the session has none, which is the case in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on. Adaptive execution coalesces small shuffle
# partitions, turns joins whose measured side is small into broadcasts, and
# splits skewed join partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Strict timestamp parsing relies on ANSI mode raising on bad text; every
    # lenient path uses try_ functions and element access that yields NULL.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pruning a from_json schema down to the fields a query reads would also
    # drop the fields whose type mismatch sets the corrupt-record column, so
    # documents with such values would pass as clean. Keep the full schema.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; if it is unset there, this raises instead of guessing a folder the
    executors could not reach. Only in local mode with no setting is a new
    local folder created and registered with the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; on a cluster it must name shared storage "
                "that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="airgrain-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """Return a new, unique folder path under the checkpoint root for ``name``.

    The folder is not created here; writers create it. Each call gives a new
    path, so concurrent or repeated jobs never share output.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def finished_writes(spark: SparkSession, path: str) -> list[str]:
    """The folders right below ``path`` whose write was completed, as their success marker tells."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(markers) or ())


def delete_created_path(spark: SparkSession, path: str, created_by_this_run: bool) -> bool:
    """Recursively delete ``path``, but only when this run created it.

    Paths that arrived from arguments, settings or data are never removed;
    their expiry belongs to the store's own lifecycle rules.
    """
    if not created_by_this_run:
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hpath, True))
