"""Finds what conversations share from their start: a prefix trie over any number of them.

A node is a distinct sequence of first turns; its members are the conversations that
begin with it. Turns are compared by digest, so texts never leave their rows. The
conversations are sorted by their turns, which puts the members of every node side by
side, and the length that each shares with the one before it (LCP) says where nodes end.

Blocks of sorted conversations are worked on apart. In a block, a sparse table answers
the least LCP of any range, and each candidate prefix searches its left and its right
end by halving steps, independent of all others. A node that crosses blocks leaves one
part in each, and parts are added up, so a node may hold any share of the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolscope.llm.storage import stored

_WORD = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 32
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_BLOCK = "block long, first array<binary>, last array<binary>, ids binary, lengths binary, shared binary, words binary"
_PART = (
    "block long, depth long, prefix binary, parent_prefix binary, parent_conv_id long, conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, first_end long, ends string"
)


def turn_digests(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table (conv_id, turn, role, text); turns are structs of a digest and a number of words.

    Turns are in the order of ``turn``, null first, and in a fixed order where it ties.
    A null role or text is empty; rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    grouped = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _shared_lengths(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; 0 for the first."""
    shared = np.zeros(len(lengths), np.int64)
    rows, depth = np.arange(1, len(lengths)), 0
    while len(rows):
        rows = rows[np.minimum(lengths[rows], lengths[rows - 1]) > depth]
        rows = rows[(digests[starts[rows] + depth] == digests[starts[rows - 1] + depth]).all(axis=1)]
        depth += 1
        shared[rows] = depth
    return shared


def sorted_blocks(conversations: DataFrame) -> DataFrame:
    """The conversations in order of their turns, an Arrow batch of them per row.

    A block is named after its first conversation. Equal conversations are in order of
    their ids, so that any number of them spreads over blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, digests, words = batch.columns
            lengths = digests.value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            flat = np.frombuffer(b"".join(digests.flatten().to_pylist()), "<u8").reshape(-1, _DIGEST_BYTES // 8)
            numbers = [ids.to_numpy(), lengths, _shared_lengths(flat, starts, lengths), words.flatten().to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(0, 1), digests.slice(0, 1), digests.slice(len(batch) - 1), *(pa.array([n.astype("<i8").tobytes()], pa.binary()) for n in numbers)],
                names=["block", "first", "last", "ids", "lengths", "shared", "words"],
            )

    rows = conversations.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return rows.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id").mapInArrow(pack, _BLOCK)


def _shared_length(a: Column, b: Column) -> Column:
    """The number of first elements that two arrays share; -1 where there is only one array."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.coalesce(F.when(differs == 0, F.least(F.size(a), F.size(b))).otherwise(differs - 1), F.lit(-1)).cast("long")


class RangeMinimum:
    """The least value of any range of an array, from the minima of all ranges as long as a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, step = [values], 1
        while 2 * step <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-step], below[step:]))
            step *= 2

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for at, minima in enumerate(self.levels):
            mine = np.flatnonzero(level == at)
            found[mine] = np.minimum(minima[first[mine]], minima[last[mine] - (1 << at) + 1])
        return found

    def right_end(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last row that can be reached from each row over values of at least ``least``."""
        rows = rows.copy()
        for at in range(len(self.levels) - 1, -1, -1):
            minima = self.levels[at]
            inside = rows + 1 < len(minima)
            rows += np.where(inside & (minima[np.where(inside, rows + 1, 0)] >= least), 1 << at, 0)
        return rows

    def left_end(self, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first row from which each row can be reached over values of at least ``least``."""
        rows = rows.copy()
        for at in range(len(self.levels) - 1, -1, -1):
            before = rows - (1 << at) + 1
            rows -= np.where((before > 0) & (self.levels[at][np.maximum(before, 0)] >= least), 1 << at, 0)
        return rows


def _prefix_names(digests: list[bytes]) -> list[bytes]:
    """A name for each sequence of first turns, the empty one included."""
    running, names = hashlib.sha256(), []
    for digest in digests:
        names.append(running.digest())
        running.update(digest)
    return [*names, running.digest()]


def _node_parts(first: list, last: list, ids: np.ndarray, lengths: np.ndarray, shared: np.ndarray, words: np.ndarray, before: int, after: int) -> dict:
    """The columns of ``_PART`` for one block; ``before`` and ``after`` are the LCPs with its neighbours."""
    count = len(ids)
    inner, shared = RangeMinimum(shared), np.concatenate([[before], shared[1:]])
    # A row's candidates: the prefix it shares with the row before it and all longer ones.
    shallowest = np.concatenate([[0], shared[1:]])
    sizes = lengths - shallowest + 1
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(count), sizes)
    depth = np.arange(len(row)) - starts[row] + shallowest[row]
    left, right = inner.left_end(row, depth), inner.right_end(row, depth)
    node = starts[left] + depth - shallowest[left]  # the candidate that stands for the whole interval
    mine = np.flatnonzero(node == np.arange(len(row)))
    parent = np.where(depth[mine] > 0, node[mine - 1], -1)
    row, depth, right = row[mine], depth[mine], right[mine]

    continued = (row == 0) & (depth <= before)
    crosses = continued | (right == count - 1) & (depth <= after)
    place = np.zeros(len(node), np.int64)
    place[mine] = np.arange(len(mine))
    parent = np.where(parent >= 0, place[parent], -1)
    children = np.bincount(parent[~continued & (parent >= 0)], minlength=len(mine))
    is_leaf_end = np.concatenate([[0], np.cumsum(np.append(shared[1:], after) < lengths)])

    words = np.concatenate([[0], np.cumsum(words)])
    begins = np.cumsum(lengths) - lengths
    repeated = np.concatenate([[0], np.cumsum(words[begins + np.maximum(shared, 0)] - words[begins])])
    above = words[begins[row] + np.maximum(depth - 1, 0)] - words[begins[row]]
    members = right - row + 1
    new = (~continued).astype(np.int64)  # the first member of a node saves nothing
    saved = repeated[right + 1] - repeated[row + new] - (members - new) * above

    breaks = np.append(np.flatnonzero((shared[1:] < lengths[1:]) | (lengths[:-1] < lengths[1:])), count - 1)
    last_end = breaks[np.searchsorted(breaks, row)]
    first_names, last_names = _prefix_names(first), _prefix_names(last)
    names = [(last_names if r == count - 1 else first_names)[d] if c else None for c, r, d in zip(crosses.tolist(), right.tolist(), depth.tolist(), strict=True)]
    ends = [
        ",".join(map(str, ids[a : b + 1].tolist())) if ended else ""
        for a, b, ended in zip(row.tolist(), last_end.tolist(), (lengths[row] == depth).tolist(), strict=True)
    ]
    least = RangeMinimum(ids).least(row, right)
    whole_parent = (parent >= 0) & ~crosses[parent]
    return {
        "depth": depth,
        "prefix": names,
        "parent_prefix": [names[p] if p >= 0 else None for p in parent.tolist()],
        "parent_conv_id": pa.array(least[parent], mask=~whole_parent),
        "conv_id": least,
        "n_convs": members,
        "n_children": children,
        "n_leaves": is_leaf_end[right + 1] - is_leaf_end[row],
        "saved_tokens": saved,
        "first_end": ids[row],
        "ends": [text if name else hashlib.sha256(text.encode()).hexdigest() for text, name in zip(ends, names, strict=True)],
    }


def node_parts(blocks: DataFrame) -> DataFrame:
    """What each of the ``sorted_blocks`` knows of its nodes.

    ``prefix`` names nodes that go on in a neighbouring block and is null for others.
    ``ends`` holds the ids of the conversations that end in the node, or their digest
    where the node is whole.
    """
    order = Window.orderBy("first", "block")  # over one row per block
    edges = blocks.select("block", "first", "last").select(
        "block",
        _shared_length(F.lag("last").over(order), F.col("first")).alias("before"),
        _shared_length(F.col("last"), F.lead("first").over(order)).alias("after"),
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                numbers = [np.frombuffer(block[name], "<i8") for name in ("ids", "lengths", "shared", "words")]
                found = _node_parts(block["first"], block["last"], *numbers, block["before"], block["after"])
                columns = [pa.array(column) if isinstance(column, np.ndarray) else column for column in found.values()]
                columns = [pa.array(c, pa.binary() if "prefix" in name else pa.string()) if isinstance(c, list) else c for name, c in zip(found, columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), block["block"])), *columns], names=["block", *found])

    return blocks.join(stored(edges, "block-edges"), "block").mapInArrow(find, _PART)


def _joined_digests(parts: DataFrame) -> DataFrame:
    """(prefix, ends_sha256) of the ids that the parts of each node hold, in order; a task holds one part at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, running = None, None
        for batch in batches:
            done = []
            for name, ends in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if name != prefix:
                    done += [(prefix, running.hexdigest())] if running else []
                    prefix, running = name, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ends.as_py().encode())
            yield pa.RecordBatch.from_pylist([{"prefix": a, "ends_sha256": b} for a, b in done], schema=schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"prefix": prefix, "ends_sha256": running.hexdigest()}], schema=schema)

    schema = pa.schema([("prefix", pa.binary()), ("ends_sha256", pa.string())])
    ordered = parts.where("ends <> ''").repartition("prefix").sortWithinPartitions("prefix", "first_end")
    return ordered.select("prefix", "ends").mapInArrow(digest, "prefix binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The trie over ``conversations(conv_id, turns)`` as ``turn_digests`` makes them; conv_id must not repeat.

    A row per node: conv_id (its smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes from it on), saved_tokens (words that need not be
    repeated if its subtree is stored once) and ends_sha256 (of the ids that end in it). The
    root has depth 0 and no parent. Without conversations there are no nodes.
    """
    parts = stored(node_parts(stored(sorted_blocks(conversations), "conversation-blocks")), "node-parts")
    whole, crossing = parts.where("prefix is null"), parts.where("prefix is not null")
    sums = crossing.groupBy("prefix").agg(
        F.first("depth").alias("depth"), F.first("parent_prefix").alias("parent_prefix"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUMS),
    )
    sums = stored(sums, "crossing-nodes")
    parents = sums.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("crossing_parent"))
    joined = sums.join(parents, "parent_prefix", "left").join(_joined_digests(crossing), "prefix", "left")
    # A node that many others hang from is looked up per block, so no key of this join is a hot one.
    by_block = crossing.select("block", F.col("prefix").alias("parent_prefix")).join(parents, "parent_prefix")
    found = whole.join(by_block, ["block", "parent_prefix"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    found = found.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "crossing_parent"), "ends_sha256": F.col("ends")})
    joined = joined.withColumns({"parent_conv_id": F.col("crossing_parent"), "ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_ENDS))})
    return found.select(columns).union(joined.select(columns))


def conversation_trie(rows: DataFrame) -> DataFrame:
    """The nodes of ``prefix_nodes`` for a table (conv_id, turn, role, text)."""
    return prefix_nodes(turn_digests(rows))
