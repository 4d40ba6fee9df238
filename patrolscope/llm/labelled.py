"""Labelled documents to learn from: a bounded sample, without those held out for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are used to fit a model.
SAMPLE_DOCUMENTS = 20_000
HELD_OUT_SHARE = 5


def is_held_out(key: Column) -> Column:
    """One document in ``HELD_OUT_SHARE``, by the CRC-32 of its key as text; a null key isn't held out."""
    return F.coalesce(F.crc32(key.cast("string")) % HELD_OUT_SHARE == 0, F.lit(False))


def training_sample(labels: DataFrame, label: str, most: int = SAMPLE_DOCUMENTS, key: str = "doc_id") -> DataFrame:
    """(key, label as 0.0 or 1.0) of at most ``most`` labelled documents, evenly chosen by hash.

    Rows without a key or a label are left out, and so are keys with contradicting labels.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col(key)))
    once = usable.groupBy(F.col(key).alias("key")).agg(F.min(label).alias("least"), F.max(label).alias("label"))
    once = once.where("least = label").select("key", F.col("label").cast("double").alias("label"))
    return once.orderBy(F.xxhash64("key"), "key").limit(most)
