"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tabclass",
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce and
    skewed joins are split at run time. The web UI is off: batch jobs need no
    server. ``checkpoint_dir`` must name a folder every executor can reach
    (a distributed file system on a cluster).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``), else from a folder inside the session's warehouse
    directory. Iterative jobs cut their lineage there and resumable jobs keep
    their progress there, so it must outlive any one executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not current and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if current:
        # setCheckpointDir appends a per-application folder; jobs that must
        # resume across applications need the stable parent.
        return posixpath.dirname(current.rstrip("/"))
    # Unset: use a folder inside the session's warehouse, the shared
    # location the cluster already writes its tables to.
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    fallback = posixpath.join(warehouse.rstrip("/"), "_tabclass_checkpoints")
    sc.setCheckpointDir(fallback)
    return fallback


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable state below the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), *parts)


def input_tag(*paths: str) -> str:
    """A short stable name for a set of input locations."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def run_folder(spark: SparkSession, job: str, table_dir: str) -> str:
    """A fresh folder for one run's outputs of ``job`` over ``table_dir``.

    Every run writes below its own new folder, so no run ever replaces or
    removes what another run wrote.
    """
    run_id = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    return job_folder(spark, job, input_tag(table_dir), run_id)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a table folder was fully written (Spark's ``_SUCCESS`` marker)."""
    return path_exists(spark, posixpath.join(folder, "_SUCCESS"))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of the file ``path`` or of the files in it."""
    fs, hpath = _fs_path(spark, path)
    return sorted(f"{st.getPath()} {st.getLen()} {st.getModificationTime()}" for st in fs.listStatus(hpath))
