"""Intermediate tables on the storage that the whole cluster shares.

A written table cuts a long lineage and survives a lost executor. It goes to the
folder in ``spark.checkpoint.dir``, or to the warehouse where that is not set.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.operators.joins import MAX_BROADCAST_ROWS, salted_left_join

ROW_KEY = "_row_key"
#: A list of rows up to this length, some 40 bytes each, is sent to every task.
MOST_ROWS_SENT = 1_000_000


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to shared storage and returns the written rows."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> DataFrame:
    """Adds ``_row_key``, which tells rows apart even if they repeat and stays the same in every reading.

    It is the row's place in its Parquet file. Rows that do not come straight from
    Parquet files are written first, and rows that have the column keep it.
    """
    if ROW_KEY in df.columns:
        return df
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return df.select("*", place.alias(ROW_KEY))
    except AnalysisException:
        return stored(df, "rows").select("*", place.alias(ROW_KEY))


def _joined_by_row(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Joins on ``_row_key``. While few rows are chosen, the list of them moves, not ``rows``."""
    file, row = F.xxhash64(f"{ROW_KEY}.file"), F.col(f"{ROW_KEY}.row")
    places = stored(chosen.select(file.alias("_chosen_file"), row.alias("_chosen_row")), "chosen-rows")
    places = F.broadcast(places) if places.count() <= MOST_ROWS_SENT else places.hint("merge")
    return rows.join(places, (file == F.col("_chosen_file")) & (row == F.col("_chosen_row")), how)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose ``_row_key`` is in ``dropped``."""
    return _joined_by_row(rows, dropped, "left_anti")


def only_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose ``_row_key`` is in ``chosen``."""
    return _joined_by_row(rows, chosen, "left_semi")


def looked_up(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left join to a table of one row per key, which is sent to every task if it is small.

    Otherwise both are shuffled, and keys that many rows have are split over tasks.
    """
    table = stored(table, "lookup")
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), [*keys], "left")
    return salted_left_join(rows, table, [*keys])
