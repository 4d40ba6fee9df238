"""Token totals that follow a changing corpus without counting it again.

A change has the state of a document before and after: an insert has no before, a
delete no after, a revised document both. Each state is a signed contribution to the
totals of its source, language and tokenizer version, so totals only ever add up.

A batch is committed as a small table of contributions under the batch's name. A batch
that is committed again, say by a job that was started anew, counts once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.ledger import all_batches, append_batch
from patrolscope.llm.tokens import ID_BYTES, word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "source string, lang string, tokenizer string, documents long, tokens long"
STATE = "struct<source: string, lang: string, tokenizer: string, tokens: bigint>"


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, state): each document's source, language, tokenizer version and number of tokens in its whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = word_tokenizer(tokenizer).encode
            tokens = [len(encode(value.as_py() or "")) // ID_BYTES for value in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], names=["key", "source", "lang", "tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, source string, lang string, tokens long")
    version = F.lit(os.path.splitext(os.path.basename(tokenizer))[0])
    return counted.select("key", F.struct("source", "lang", version.alias("tokenizer"), "tokens").cast(STATE).alias("state"))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """(before, after) of each document that was added, removed or changed; either table has a unique key and a state."""
    both = before.select("key", F.col("state").alias("before")).join(after.select("key", F.col("state").alias("after")), "key", "full")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select("before", "after")


def commit_batch(changes: DataFrame, ledger: str, batch: str) -> None:
    """Adds the contributions of ``changes(before, after)`` to the totals in the folder ``ledger``.

    A batch that is there already is left as it is.
    """
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("state")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("state")))
    states = changes.select(F.inline(signed)).where("state is not null").select("sign", "state.*")
    sums = states.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    append_batch(sums.select(*GROUP, "documents", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")), ledger, batch)


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after all committed batches; groups that are empty again are left out."""
    totals = all_batches(spark, ledger, LEDGER).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")

