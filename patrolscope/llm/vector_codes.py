"""Compresses vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

Vectors become whole numbers, so every sum and distance is exact and the codebooks are
the same however the rows are spread. Each batch of vectors is stored as one row. In
it, every part of the vectors is sorted along a Hilbert curve and cut into flat blocks
of close neighbours, each with the box around them and their sum.

In each round, the distances between a block's box and the codebook entries leave a
short list of entries that can be the nearest to anything in the block. Only these are
measured against its vectors; where one entry is left, the block's sum is all it takes.
A round passes on one total per codebook number, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.storage import stored
from patrolscope.operators.joins import salted_left_join

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_VECTORS = 32
#: Whole numbers must stay below this for distances to fit into a long.
LARGEST = 1 << 29
_KEY_BITS = 63


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Where each point, a row of whole numbers of ``bits`` bits, lies on the Hilbert curve."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> level & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(turned, axes[0] ^ below, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    places = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | (axis ^ flips) >> level & 1
    return places


def _curve_order(values: np.ndarray) -> np.ndarray:
    """The order of the rows of ``values`` along a Hilbert curve through the box around them."""
    values = values[:, :_KEY_BITS]
    bits = min(8, _KEY_BITS // values.shape[1])
    low = values.min(axis=0)
    width = np.maximum(values.max(axis=0) - low + 1, 1)
    return np.argsort(hilbert_places((values - low) * (1 << bits) // width, bits), kind="stable")


@dataclass
class Blocks:
    """One part of a batch of vectors: sorted rows, and each block's box and sum."""

    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Blocks:
        starts = np.arange(0, len(values), BLOCK_VECTORS)
        low, high, sums = (f.reduceat(values, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
        return cls(values, low, high, sums)

    def shortlists(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each block the entries that may be nearest to one of its rows, in order, and their number."""
        centre = self.low[:, None] + self.high[:, None] - 2 * entries
        rival = entries[(centre**2).sum(axis=2).argmin(axis=1)][:, None]
        # How much farther the rival can be than an entry, over all of the box: the worst corner decides.
        towards = 2 * (entries - rival)
        lead = np.maximum(towards * self.low[:, None], towards * self.high[:, None]).sum(axis=2)
        possible = lead + (rival**2).sum(axis=2) - (entries**2).sum(axis=1) >= 0
        return np.argsort(~possible, axis=1, kind="stable"), possible.sum(axis=1)

    def rows_of(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows in ``blocks``, and for each of them the place of its block in ``blocks``."""
        rows = blocks[:, None] * BLOCK_VECTORS + np.arange(BLOCK_VECTORS)
        inside = rows < len(self.values)
        return rows[inside], np.nonzero(inside)[0]

    def assign(self, entries: np.ndarray, blocks: np.ndarray, listed: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, nearest entry, squared distance) of each row in ``blocks``; ties go to the lower entry."""
        rows, at = self.rows_of(blocks)
        values, listed, lengths = self.values[rows], listed[blocks][at], lengths[blocks][at]
        found, least = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for place in range(lengths.max(initial=0)):
            still = np.flatnonzero(lengths > place)
            entry = listed[still, place]
            apart = values[still] - entries[entry]
            distance = np.einsum("nd,nd->n", apart, apart)
            nearer = distance < least[still]
            found[still[nearer]], least[still[nearer]] = entry[nearer], distance[nearer]
        return rows, found, least

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of the rows nearest to it, and last their number."""
        totals = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        listed, lengths = self.shortlists(entries)
        sizes = np.minimum(BLOCK_VECTORS, len(self.values) - np.arange(len(self.low)) * BLOCK_VECTORS)
        whole = lengths == 1
        np.add.at(totals, listed[whole, 0], np.column_stack([self.sums, sizes])[whole])
        rows, found, _ = self.assign(entries, np.flatnonzero(~whole), listed, lengths)
        mine = (found == np.arange(len(entries))[:, None]).astype(np.int64)
        totals[:, :-1] += mine @ self.values[rows]
        totals[:, -1] += mine.sum(axis=1)
        return totals


_PACKED = ["order", "values", "low", "high", "sums"]


def vector_blocks(vectors: DataFrame, length: int) -> DataFrame:
    """One row per batch of ``vectors(key, label, vector)``: keys, labels, and the blocks of all parts as packed longs or ints."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column(2)
            if column.value_lengths().unique().to_pylist() != [length]:
                raise ValueError(f"all vectors must have {length} components")
            numbers = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            if np.abs(numbers).max() >= LARGEST:
                raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
            numbers = numbers.astype(np.int64).reshape(len(batch), PARTS, -1)
            order = [_curve_order(numbers[:, part]) for part in range(PARTS)]
            parts = [Blocks.of(numbers[order[part], part]) for part in range(PARTS)]
            packed = [np.array(order, "<i4")] + [np.array([getattr(p, name) for p in parts], "<i8" if name == "sums" else "<i4") for name in _PACKED[1:]]
            rows = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(rows, batch.column(i)) for i in (0, 1)), *(pa.array([p.tobytes()], pa.binary()) for p in packed)],
                names=["keys", "labels", *_PACKED],
            )

    key, label = (vectors.schema[name].dataType.simpleString() for name in ("key", "label"))
    schema = f"keys array<{key}>, labels array<{label}>, {', '.join(f'{name} binary' for name in _PACKED)}"
    return vectors.select("key", "label", "vector").mapInArrow(pack, schema)


def _unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, list[Blocks]]]:
    """(row, order of each part, blocks of each part) for the rows of a batch of ``vector_blocks``."""
    columns = {name: batch.column(name) for name in _PACKED}
    for row in range(len(batch)):
        order, *rest = (np.frombuffer(columns[name][row].as_py(), "<i8" if name == "sums" else "<i4") for name in _PACKED)
        values, low, high, sums = (numbers.reshape(PARTS, -1, width).astype(np.int64) for numbers in rest)
        yield row, order.reshape(PARTS, -1), [Blocks(*part) for part in zip(values, low, high, sums, strict=True)]


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of what is nearest to it; unused ones stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for _, _, parts in _unpacked(batch, codebooks.shape[2]):
                totals += [part.totals(entries) for part, entries in zip(parts, codebooks, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])

    sums = blocks.select(*_PACKED).mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for place, total in sums.collect():  # one row per number of the codebooks
        totals.flat[place] = total
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def encoded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(key, label, code, error) of every vector in ``blocks``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, order, parts in _unpacked(batch, codebooks.shape[2]):
                codes, errors = np.zeros((order.shape[1], PARTS), np.uint8), np.zeros(order.shape[1], np.int64)
                for at, (part, entries) in enumerate(zip(parts, codebooks, strict=True)):
                    rows, found, distance = part.assign(entries, np.arange(len(part.low)), *part.shortlists(entries))
                    codes[order[at][rows], at] = found
                    errors[order[at][rows]] += distance
                texts = [code.tobytes().hex() for code in codes]
                keys, labels = (batch.column(name).slice(row, 1).flatten() for name in ("keys", "labels"))
                yield pa.RecordBatch.from_arrays([keys, labels, pa.array(texts, pa.string()), pa.array(errors)], names=["key", "label", "code", "error"])

    key, label = (blocks.schema[name].dataType.elementType.simpleString() for name in ("keys", "labels"))
    return blocks.mapInArrow(encode, f"key {key}, label {label}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(key, label, code, error) of each vector, and the codebooks as numbers by part, entry and position.

    The codebooks start from the ``ENTRIES`` vectors with the smallest keys (null keys
    last, repeated keys by vector). Fewer vectors make smaller codebooks, none an empty
    table. Null and empty vectors and those with a null or non-finite component are left
    out; repeated rows all count. All vectors must be of one length, a multiple of ``PARTS``.
    """
    number = F.col(vector)
    usable = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), number.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    first = [row.vector for row in usable.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()]
    if not first:
        return usable.select("key", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), np.zeros((PARTS, 0, 0), np.int64)
    length = len(first[0])
    if length % PARTS or {len(v) for v in first} != {length}:
        raise ValueError(f"vectors must all have the same number of components, a multiple of {PARTS}")
    codebooks = np.floor(np.array(first, np.float64) * SCALE).astype(np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    blocks = stored(vector_blocks(usable, length), "vector-blocks")
    for _ in range(ROUNDS):
        before, codebooks = codebooks, refined(blocks, codebooks)
        if (before == codebooks).all():
            break  # further rounds change nothing
    return encoded(blocks, codebooks), codebooks


def vector_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's code and error, its label's total error, and the digest of the codebooks."""
    found, codebooks = compressed(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    found = stored(found, "vector-codes").withColumns({"named": F.col("label").isNotNull(), "name": F.coalesce(F.col("label").cast("string"), F.lit(""))})
    errors = found.groupBy("named", "name").agg(F.sum("error").alias("label_error"))
    return salted_left_join(found, errors, ["named", "name"]).select(
        F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
