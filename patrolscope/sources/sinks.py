"""Result tables: versioned Parquet folders that are added to and never rewritten.

A table is a folder holding one sub-folder per version, ``v<version>-<unique id>``.
Every write creates a new version folder and nothing is ever deleted or
overwritten, so a rerun after a lost executor or a failed job only adds a newer
complete version, and readers never see a partly written one: a version counts
once Spark's job commit has written its ``_SUCCESS`` marker. Readers take the
newest committed version.

Batch jobs version by write time. Streaming jobs give each micro-batch the next free
number and name the folder after the stream and the micro-batch, so a replayed one
yields another copy of the same version, and a new stream goes on counting.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "patrolscope"
VERSION_PREFIX = "v"


def default_output_root(spark: SparkSession) -> str:
    """The session's warehouse folder, which a cluster places on shared storage."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{OUTPUT_SUBDIR}"


def table_path(output_root: str, name: str) -> str:
    return f"{output_root.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def committed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(version, folder) of every complete version under ``table_dir``, oldest first."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        number = name[len(VERSION_PREFIX):].split("-", 1)[0]
        if number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(number), status.getPath().toString()))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version (below ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v[0] < before]
    return versions[-1][1] if versions else None


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a table."""
    path = latest_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def batch_version(spark: SparkSession, table_dir: str, batch: str) -> int:
    """The version that the micro-batch named ``batch`` has, or else the next free one."""
    versions = committed_versions(spark, table_dir)
    known = [number for number, path in versions if f"-{batch}-" in path.rsplit("/", 1)[-1]]
    return known[0] if known else versions[-1][0] + 1 if versions else 0


def write_version(df: DataFrame, table_dir: str, version: int | None = None, batch: str | None = None) -> str:
    """Writes ``df`` as a new version folder of ``table_dir`` and returns its path.

    ``version`` defaults to the current time in milliseconds; ``batch`` names the
    micro-batch that the rows come from.
    """
    number = int(time.time() * 1000) if version is None else version
    name = f"{batch}-{uuid.uuid4().hex[:12]}" if batch else uuid.uuid4().hex[:12]
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{number:015d}-{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Adds ``df`` as the newest version of ``table_dir`` and returns the written rows.

    The written rows are read back with the schema they were written with, which
    spares a pass over the file footers.
    """
    path = write_version(df, table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns the written rows, for plans that read them often."""
    spark = df.sparkSession
    root = checkpoint_root(spark) or default_output_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
