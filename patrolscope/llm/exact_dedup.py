"""Exact deduplication as a stream: keyed state remembers every text that ever arrived.

The state is kept per digest of the normalised text, on the executors' disks (RocksDB)
with a copy in the checkpoint folder, and never expires. It holds the number of copies
and, for the copy to keep, the stable identifier and the locator of its content: the
file and row to read it from. Texts themselves are not in the state. Where a digest has
arrived more than once, the texts are read again and compared byte by byte.

A stream that is started again on its state folder goes on with what it remembers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.storage import ROW_KEY, only_rows, stored, with_row_key, without_rows, work_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",  # of each executor, beside its heap
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition reserves disk ahead
}


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)


def arrivals(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What the state needs of each row: digest, key and locator (``_row_key``)."""
    return with_row_key(docs).select(F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"), F.col(key).alias("key"), ROW_KEY)


def remember(stream: DataFrame, state_dir: str) -> None:
    """Adds all that a stream of ``arrivals`` has to the state in ``state_dir``."""
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        keep = F.max(F.struct(F.col("key"), F.col(ROW_KEY)))
        (
            stream.groupBy("digest").agg(keep.alias("keep"), F.count("*").alias("copies"))
            .writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir)
            .trigger(availableNow=True).start().awaitTermination()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def remembered(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state as a table: digest, keep (key and locator of the copy that stays) and copies."""
    state = spark.read.format("statestore").load(state_dir)
    keep, copies = (F.col("value")[name] for name in state.schema["value"].dataType.names)
    return state.select(F.col("key.digest").alias("digest"), keep.alias("keep"), copies.alias("copies"))


def compared(docs: DataFrame, copies: DataFrame, text: str = "text") -> DataFrame:
    """The digests of ``copies`` after a look at their whole texts; different bytes stop the job.

    All copies are equal if the least and the greatest are, so tasks compare what
    they hold and pass on two texts per digest, however many copies there are.
    """
    texts = with_row_key(docs).select(ROW_KEY, normalised(F.col(text)).alias("text"))
    checked = only_rows(texts, copies).groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg((F.min("text") == F.max("text")).alias("same"))
    same = F.when(F.col("same"), True).otherwise(F.raise_error(F.lit("two different texts have one SHA-256 digest")))
    return checked.where(same).select("digest")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``_row_key``, key, digest, the copy that stays (``keep``: key and ``_row_key``) and number of copies.

    Of equal texts the row with the greatest key stays; of rows that repeat that key
    too, the last in the files. Null keys count as the least. Empty and null texts are equal.
    """
    spark, docs = docs.sparkSession, with_row_key(docs)
    folder, state_dir = work_folder(spark, "arrivals"), work_folder(spark, "seen-texts")
    arrivals(docs, key, text).write.parquet(folder)
    rows = spark.read.parquet(folder)
    remember(spark.readStream.schema(rows.schema).parquet(folder), state_dir)
    found = stored(rows.join(remembered(spark, state_dir), "digest"), "copies")
    copies = found.where("copies > 1")
    same = stored(compared(docs, copies, text), "compared")
    return found.where("copies = 1").unionByName(copies.join(same, "digest"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of equal texts, that with the greatest key; its columns stay as they are."""
    rows = with_row_key(docs)
    found = exact_duplicates(rows, key, text)
    return without_rows(rows, found.where(F.col(ROW_KEY) != F.col(f"keep.{ROW_KEY}"))).select(*docs.columns)


def exact_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: the one of its equals that stays, how many they are, and the digest they share."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return exact_duplicates(docs).select(
        F.col("key").alias("doc_id"),
        F.col("keep.key").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col(ROW_KEY) == F.col(f"keep.{ROW_KEY}")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
