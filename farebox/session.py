"""Session settings and shared working folders.

Jobs that write intermediate tables, checkpoints or lake copies put them under
the folder that the cluster names in ``spark.checkpoint.dir``, so that every
executor sees them and they survive executor loss. A fresh sub-folder is taken
for every run; nothing outside it is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for zoned timestamps, ANSI casts, adaptive
# execution with skew handling and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    """Whether all tasks run inside this process; an unknown master counts as a cluster."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``, else from the context. When neither
    names a folder and the session runs in local mode, a new temporary folder
    is registered; on a cluster that is an error, because a machine-local
    folder is not visible to other executors.
    """
    registered = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="farebox-ckpt-")
    if not registered:
        # DataFrame.checkpoint() writes under the context's checkpoint folder.
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """Path of a new, unique folder for one run of a job, under the checkpoint root; writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/farebox/{label}-{uuid.uuid4().hex[:12]}"


def finished_versions(spark: SparkSession, root: str, label: str) -> list[int]:
    """Numbers of the folders ``<root>/<label>=<number>`` whose write was committed, in order.

    Spark's writers leave a success file when they commit, so a version that a
    lost job left half-written is not among them.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def was_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` was committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
