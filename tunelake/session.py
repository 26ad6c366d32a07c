"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tunelake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session configured the way every job here expects.

    The session zone is pinned to UTC so that timestamp-without-zone columns hold UTC
    wall-clock time unambiguously; AQE re-plans joins, coalesces small partitions and
    splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their table versions, staging folders and streaming checkpoints below it,
    so every executor and a restarted application see the same files. When the setting is
    absent, only a local-mode session gets a fresh folder of its own; a cluster session
    must name one.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tunelake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tunelake/{label}/run-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark itself resolves ``path`` on, and the path there."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system holds it."""
    system, found = _file_system(spark, path)
    return system.exists(found)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, empty when it does not exist."""
    system, found = _file_system(spark, path)
    if not system.exists(found):
        return []
    return sorted(status.getPath().getName() for status in system.listStatus(found))


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file from whatever file system holds it."""
    system, found = _file_system(spark, path)
    stream = system.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that appears at its path whole or not at all."""
    unfinished = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    system, found = _file_system(spark, unfinished)
    stream = system.create(found, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not system.rename(found, _file_system(spark, path)[1]):
        raise RuntimeError(f"could not put {path} in place")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that the caller made in this run."""
    system, found = _file_system(spark, path)
    system.delete(found, True)
