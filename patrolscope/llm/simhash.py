"""Near duplicates by SimHash: fingerprints within a few bits of each other belong together.

A 64-bit fingerprint has eight positional bytes. Two fingerprints that differ in at
most four bits share at least four of them, so every such pair meets in an inverted
index whose keys are the contents of four byte positions. (Lists of single bytes
would each hold 1/256 of all fingerprints.) For each pair that meets, the bytes it
shares are tallied; pairs below the guaranteed four are dropped, the others verified
bit by bit. Only distinct fingerprints are indexed, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.components import component_roots
from patrolscope.llm.storage import ROW_KEY, looked_up, stored, with_row_key, without_rows

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
BYTES = 8
_SHINGLES_AT_ONCE = 100_000
#: The lowest bit of each byte.
_UNITS = 0x0101010101010101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are what ASCII white space separates, A-Z as a-z. Fewer words than a shingle
    has are one shingle. A bit is set if over half of the shingles' XXH64 have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        pairs = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in pairs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``docs`` but the text, and ``_fingerprint``, a long with the 64 bits."""
    names = [c for c in docs.columns if c != text]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(len(names))]
            found = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*names, "_fingerprint"])

    rows = docs.select(*names, F.col(text).cast("string").cast("binary").alias("_text"))
    schema = docs.select(*names, F.lit(0).cast("long").alias("_fingerprint")).schema
    return rows.mapInArrow(add, schema)


def _masks(shared: int) -> list[int]:
    """All choices of ``shared`` byte positions, as masks of a signed long."""
    masks = (sum(0xFF << 8 * at for at in places) for places in combinations(range(BYTES), shared))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _differing_bytes(bits: Column) -> Column:
    """The lowest bit of each byte of ``bits`` that isn't zero."""
    for shift in (4, 2, 1):
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseAND(F.lit(_UNITS))


def _skipped_positions(mask: Column) -> Column:
    """The lowest bit of each byte below the mask's highest byte that the mask leaves out."""
    chosen = mask.bitwiseAND(F.lit(_UNITS))
    upto = chosen
    for shift in (8, 16, 32):
        upto = upto.bitwiseOR(F.shiftrightunsigned(upto, shift))
    return upto.bitwiseAND(F.bitwise_not(chosen))


def near_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Each pair (a, b) of the distinct ``fingerprints`` with at most ``most_bits`` differing bits, once.

    ``most_bits`` may be up to 7: that many bits leave at least one byte untouched.
    """
    shared = BYTES - most_bits
    if not 0 < shared <= BYTES:
        raise ValueError(f"most_bits must be from 0 to {BYTES - 1}, not {most_bits}")
    fp = F.col(fingerprints.columns[0])
    index = fingerprints.select(fp.alias("fp"), F.explode(F.array(*map(F.lit, _masks(shared)))).alias("mask"))
    index = index.withColumn("bytes", F.col("fp").bitwiseAND(F.col("mask")))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    tally = F.lit(BYTES) - F.bit_count(_differing_bytes(differing))
    skipped = _skipped_positions(F.col("a.mask"))
    # A pair meets under every choice of its shared bytes; it counts where these are its lowest ones.
    first_meeting = _differing_bytes(differing).bitwiseAND(skipped) == skipped
    # The index is many times as large as the file that it is made from, by whose size a join would be chosen.
    return a.join(
        b.hint("merge"),
        (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bytes") == F.col("b.bytes")) & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(differing) <= most_bits) & (tally >= shared) & first_meeting,
    ).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, key: str, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """(key, fingerprint, component) of each row; the component is the least key that links lead to.

    Rows with equal fingerprints are linked, those without words (null, empty) too. Rows
    may repeat; a null key is never a component's name unless it has no other.
    """
    rows = with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle_words)
    rows = stored(rows.withColumnRenamed("_fingerprint", "fingerprint"), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "classes")
    roots = component_roots(near_fingerprints(classes.select("fingerprint"), most_bits))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    components = looked_up(rooted, rooted.groupBy("root").agg(F.min("least").alias("component")), "root")
    # Keys may be far wider than their files suggest, so the components are never sent to every task.
    components = components.select("fingerprint", "component").hint("merge")
    return rows.join(components, "fingerprint").select("key", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group, that with the least ``key``; its columns stay as they are."""
    rows = with_row_key(docs)
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(ROW_KEY).alias("row"))
    found = near_duplicates(rows.select(order.alias("_order"), F.col(text)), "_order", text)
    return without_rows(rows, found.where("key <> component").select(F.col("key.row").alias(ROW_KEY))).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near duplicates, itself included."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, "doc_id").select(
        F.col("key").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
