"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a collocation job relies on: ANSI arithmetic so that malformed or
# overflowing counts fail instead of wrapping, and adaptive execution so that
# small sides are broadcast from their measured size and hot join keys split.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "colloscope", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share, as named by spark.checkpoint.dir.

    A local session without one gets a fresh temporary folder, which is safe
    because driver and executors share the machine.  A cluster session
    without one is an error: machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="colloscope-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path of a folder, for existence checks."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of a folder, by full path, in name order; empty when absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory())


@contextmanager
def default_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings that hold for a while, where the session sets nothing else."""
    unset = [key for key in conf if spark.conf.get(key, None) is None]
    try:
        for key in unset:
            spark.conf.set(key, conf[key])
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


@contextmanager
def held_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings that hold for a while, whatever the session sets."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_in_folders(df: DataFrame, path: str, column: str, folders: int, **options: int) -> None:
    """Write a table with a folder for each of a column's few values; options are those of the Parquet writer.

    Every task keeps one file open for each value, so that it need not hold and sort its rows first.
    """
    with default_conf(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(folders)}):
        df.write.mode("errorifexists").options(**options).partitionBy(column).parquet(path)
