"""Append-only tables of named batches: each batch counts once, however often it is written.

Every attempt to write a batch has a folder of its own, ``<table>/<batch>/<attempt>``. It
counts once Spark has marked it as complete, so a job that died and ran again leaves no
partial and no double rows. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def complete_attempts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of one complete attempt for each batch of ``table``."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{table}/*/*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    folders = sorted(status.getPath().getParent().toString() for status in found or [])
    return {folder.split("/")[-2]: folder for folder in reversed(folders)}


def append_batch(rows: DataFrame, table: str, batch: str) -> None:
    """Adds ``rows`` to ``table`` as ``batch``, unless it has that batch."""
    name = quote(batch, safe=" ")
    if name not in complete_attempts(rows.sparkSession, table):
        rows.write.parquet(f"{table}/{name}/{uuid.uuid4().hex}")


def all_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches of ``table``; none before the first."""
    folders = complete_attempts(spark, table)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def one_batch(spark: SparkSession, table: str, batch: str) -> DataFrame:
    """The rows of one complete batch."""
    return spark.read.parquet(complete_attempts(spark, table)[quote(batch, safe=" ")])
