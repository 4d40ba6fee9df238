"""Finds benchmark passages in training documents and removes them or the documents that hold them.

Every run of 13 benchmark words (a shorter item counts as a whole) goes into a hash
set that each task receives. Tasks slide the same windows over whole documents, look
the hashes up and compare the words of each hit, so a hash collision never counts.

The set has a bound: a benchmark with more windows than ``WINDOWS_PER_SET`` is cut into
several sets, and the documents pass through one after the other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolscope.llm.storage import stored
from patrolscope.llm.word_arrays import find_words, text_slices, window_hashes

WINDOW_WORDS = 13
WINDOWS_PER_SET = 500_000
#: A document is contaminated if at least one word in this many is a benchmark's.
CLEAN_SHARE = 20

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


class WindowSet:
    """Benchmark windows by length: sorted hashes, and the items of each window's text."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.items = windows
        hashes = defaultdict(list)
        for text in windows:
            length = text.count(b" ") + 1
            words = find_words(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
            hashes[length].append(window_hashes(words, length)[0][0])
        self.hashes = {length: np.unique(np.array(found, dtype=np.uint64)) for length, found in hashes.items()}

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
        """Words per text, and for each text with hits the spans (in words, sorted and joined) and items."""
        words = find_words(data, offsets)
        counts = np.bincount(words.rows, minlength=len(offsets) - 1)
        firsts = np.cumsum(counts) - counts
        found: dict[int, tuple[list, set]] = {}
        for length, known in sorted(self.hashes.items()):
            hashes, whole = window_hashes(words, length)
            near = np.searchsorted(known, hashes)
            near[near == len(known)] = 0
            for at in np.flatnonzero((known[near] == hashes) & whole).tolist():
                items = self.items.get(words.text(at, length))
                if items is not None:
                    row = int(words.rows[at])
                    spans, ids = found.setdefault(row, ([], set()))
                    spans.append((at - int(firsts[row]), at - int(firsts[row]) + length))
                    ids.update(items)
        return counts, {row: (joined(spans), ids) for row, (spans, ids) in found.items()}


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each item as (item, window)."""
    for batch in batches:
        items = batch.column("item").to_pylist()
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            counts = np.bincount(words.rows, minlength=len(offsets) - 1)
            firsts = np.cumsum(counts) - counts
            rows = set()
            for row, (count, start) in enumerate(zip(counts.tolist(), firsts.tolist(), strict=True)):
                length = min(count, WINDOW_WORDS)
                if length:
                    rows.update((items[first + row], words.text(at, length)) for at in range(start, start + count - length + 1))
            rows = list(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["item", "window"]
            )


def window_sets(benchmark: DataFrame, item: str = "item_id", text: str = "text",
                windows_per_set: int = WINDOWS_PER_SET) -> Iterator[WindowSet]:
    """The benchmark's windows in sets of about ``windows_per_set``, one at a time.

    Items without an id still count as passages; they have no name to report.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    windows = rows.mapInArrow(_item_windows, "item string, window binary").distinct()
    sets = max(1, math.ceil(windows.count() / windows_per_set))
    for part in range(sets):
        found: dict[bytes, list[str]] = defaultdict(list)
        for row in windows.where(F.pmod(F.xxhash64("window"), F.lit(sets)) == part).collect():
            found[bytes(row.window)] += [row.item] if row.item is not None else []
        yield WindowSet(dict(found))


def _scan(shared: Broadcast, text: str):
    """Adds a set's hits in column ``text`` to those in the last column.

    A batch may hold many long texts, so it goes back slice by slice.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(text)):
                part = batch.slice(first, len(offsets) - 1)
                before = part.column(part.num_columns - 1)
                counts, found = shared.value.hits(data, offsets)
                spans, items = [], []
                for row in range(len(part)):
                    new_spans, new_items = found.get(row, ((), set()))
                    old = before[row].as_py() if before.null_count < len(before) else None
                    if old and old["spans"]:
                        pairs = zip(old["spans"][::2], old["spans"][1::2], strict=True)
                        new_spans, new_items = joined([*pairs, *new_spans]), new_items | set(old["items"])
                    spans.append([place for span in new_spans for place in span])
                    items.append(sorted(new_items))
                out = pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                    fields=list(_FOUND_ARROW),
                )
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out], names=batch.schema.names)

    return scan


def _scanned_column(docs: DataFrame, text: str) -> str:
    """The column that is scanned: ``text`` itself, or ``_scanned`` for a copy as a string if it has another type."""
    return text if dict(docs.dtypes).get(text) == "string" else "_scanned"


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  benchmark_text: str = "text", found: str = "_passages",
                  windows_per_set: int = WINDOWS_PER_SET) -> DataFrame:
    """Adds the struct ``found``: n_words, spans (start and end word in turn) and items of each document.

    All rows and columns stay. A null or empty text has no words and no hits, and an
    empty benchmark has no passages. ``found`` is the last column. A text that isn't a
    string is scanned as one, in the column ``_scanned`` before it, which callers drop.
    """
    context = docs.sparkSession.sparkContext
    scanned = _scanned_column(docs, text)
    out = docs if scanned == text else docs.withColumn(scanned, F.col(text).cast("string"))
    out = out.withColumn(found, F.lit(None).cast(_FOUND))
    for at, windows in enumerate(window_sets(benchmark, item, benchmark_text, windows_per_set)):
        if at:
            out = stored(out, "scanned-documents")  # so that a task holds one set at a time
        out = out.mapInArrow(_scan(context.broadcast(windows), scanned), out.schema)
    return out


def hit_words(found: Column) -> Column:
    """How many of a document's words lie in benchmark passages."""
    return F.aggregate(
        found["spans"], F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).cast("long").alias("sign")),
        lambda at, place: F.struct((at["total"] + at["sign"] * place).alias("total"), (-at["sign"]).alias("sign")),
        lambda at: at["total"],
    )


def is_contaminated(found: Column) -> Column:
    """At least one word in ``CLEAN_SHARE`` is a benchmark's."""
    return (hit_words(found) > 0) & (hit_words(found) * CLEAN_SHARE >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    rows = find_passages(docs, benchmark, text)
    return rows.where(~is_contaminated(F.col("_passages"))).select(*docs.columns)


def _cut(text: str):
    """Replaces each ``text`` that has spans by what lies outside them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            kept = batch.column(at).to_pylist()
            for row, found in enumerate(batch.column("_passages").to_pylist()):
                if found["spans"]:
                    data = kept[row].encode()
                    words = find_words(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
                    cuts = [(int(words.starts[a]), int(words.ends[b - 1])) for a, b in zip(found["spans"][::2], found["spans"][1::2], strict=True)]
                    edges = [0, *(edge for cut in cuts for edge in cut), len(data)]
                    kept[row] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            yield batch.set_column(at, text, pa.array(kept, batch.column(at).type))

    return cut


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, their benchmark passages cut out of the text."""
    scanned = _scanned_column(docs, text)
    rows = find_passages(docs, benchmark, text)
    rows = rows.mapInArrow(_cut(scanned), rows.schema)
    return rows.select(*(F.col(scanned).alias(c) if c == text else F.col(c) for c in docs.columns))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document: its words, how many are a benchmark's, and which items they come from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    rows = find_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    found = F.col("_passages")
    return rows.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(found["items"])), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
