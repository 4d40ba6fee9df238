"""Packs documents into as few training sequences of fixed length as it can.

A grouping genetic algorithm: a solution is a set of sequences, not an order of
documents. A child takes over whole well-filled sequences of one parent, drops those of
the other parent that hold the same documents, and best-fits what was displaced.

Documents are dealt to islands of bounded size, one task each. Islands pass the
contents of their best sequences, as lengths, on to their neighbour, which builds
them from documents of its own. Sequences that end up full are sealed; what the others
hold moves on to fewer islands, until one is left or nothing more can be sealed.
"""

from __future__ import annotations

import math
import random
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from patrolscope.llm.storage import stored
from patrolscope.llm.tokens import ID_BYTES, word_tokenizer, word_tokenizer_path

SEQUENCE_TOKENS = 4096
END_ID = 1
ISLAND_PIECES = 5_000
#: A sequence with at most this many free tokens counts as full.
FREE_WHEN_FULL = 2
POPULATION, GENERATIONS, ELITES = 4, 8, 64

Bins = list[list[int]]


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 most: int = SEQUENCE_TOKENS) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of each document's ids and end mark, cut every ``most`` tokens."""
    end = END_ID.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encode = word_tokenizer(tokenizer).encode
            rows, starts, lengths, sums = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "") + end
                for at in range(0, len(ids), most * ID_BYTES):
                    piece = ids[at : at + most * ID_BYTES]
                    rows.append(row)
                    starts.append(at // ID_BYTES)
                    lengths.append(len(piece) // ID_BYTES)
                    sums.append(zlib.crc32(piece))
            starts = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([s // most for s in starts.to_pylist()], pa.int32()),
                 starts, pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["key", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Sequences of one island under construction, found by their free room."""

    def __init__(self, lengths: list[int], room: int):
        self.lengths, self.room = lengths, room
        self.bins: Bins = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if a sequence has r tokens free

    def _offer(self, at: int, free: int) -> None:
        if free:
            self.by_room.setdefault(free, []).append(at)
            self.rooms |= 1 << free

    def add(self, members: list[int]) -> None:
        self.bins.append(list(members))
        self._offer(len(self.bins) - 1, self.room - sum(self.lengths[i] for i in members))

    def best_fit(self, pieces: list[int]) -> None:
        """Puts each piece, long ones first, where it leaves the least room."""
        for i in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[i]
            fitting = self.rooms >> length
            if not fitting:
                self.add([i])
                continue
            free = length + (fitting & -fitting).bit_length() - 1
            at = self.by_room[free].pop()
            if not self.by_room[free]:
                self.rooms ^= 1 << free
            self.bins[at].append(i)
            self._offer(at, free - length)


def packed(lengths: list[int], room: int, sealed: Bins, pieces: list[int]) -> Bins:
    packing = Packing(lengths, room)
    for members in sealed:
        packing.add(members)
    packing.best_fit(pieces)
    return packing.bins


def cross(lengths: list[int], room: int, mother: Bins, father: Bins, chance: random.Random) -> Bins:
    """A child with whole well-filled sequences of the father and what it can keep of the mother's."""
    good = [members for members in father if room - sum(lengths[i] for i in members) <= FREE_WHEN_FULL]
    given = chance.sample(good, (len(good) + 1) // 2)
    taken = {i for members in given for i in members}
    kept = [members for members in mother if taken.isdisjoint(members)]
    there = taken.union(*kept)
    return packed(lengths, room, given + kept, [i for i in range(len(lengths)) if i not in there])


def rebuilt(lengths: list[int], room: int, elites: list[list[int]]) -> Bins:
    """Sequences with the lengths of a neighbour's best, or slightly less, from this island's pieces."""
    order = sorted(range(len(lengths)), key=lengths.__getitem__)
    sizes = [lengths[i] for i in order]
    out = []
    for wanted in elites:
        members = []
        for length in wanted:
            at = bisect_right(sizes, length) - 1
            if at < 0:
                break
            members.append(order.pop(at))
            sizes.pop(at)
        if members:
            out.append(members)
    rest = {i for i in order}
    return packed(lengths, room, out, list(rest))


def evolved(lengths: list[int], room: int, start: list[Bins], seed: int) -> Bins:
    """The best solution found; the search ends where the tokens need as many sequences anyway."""
    chance = random.Random(seed)
    least = math.ceil(sum(lengths) / room)
    fitness = lambda bins: (len(bins), -sum(sum(lengths[i] for i in members) ** 2 for members in bins))
    everything = list(range(len(lengths)))
    population = start + [packed(lengths, room, [], everything)] * (not start)
    best = min(population, key=fitness)
    while len(best) > least and len(population) < POPULATION:
        early = set(chance.sample(everything, len(everything) // 8))
        first = packed(lengths, room, [], list(early))
        population.append(packed(lengths, room, first, [i for i in everything if i not in early]))
        best = min(population, key=fitness)
    for _ in range(GENERATIONS):
        if len(best) <= least:
            break
        mother, father = chance.sample(population, 2)
        population.append(cross(lengths, room, mother, father, chance))
        population.remove(max(population, key=fitness))
        best = min(population, key=fitness)
    return best


def _placed(pieces: pa.Table, room: int, bins: Bins) -> pa.Table:
    """The pieces with the number of their sequence, their place in it and its free room."""
    lengths = pieces.column("length").to_pylist()
    bin_of, offsets, free = [0] * len(lengths), [0] * len(lengths), [0] * len(lengths)
    for number, members in enumerate(bins):
        at, left = 0, room - sum(lengths[i] for i in members)
        for i in members:
            bin_of[i], offsets[i], free[i] = number, at, left
            at += lengths[i]
    for name, values in (("bin", bin_of), ("offset", offsets), ("free", free)):
        pieces = pieces.drop_columns(name) if name in pieces.column_names else pieces
        pieces = pieces.append_column(name, pa.array(values, pa.int64()))
    return pieces


def _settle(room: int) -> Callable[[pa.Table], pa.Table]:
    def settle(pieces: pa.Table) -> pa.Table:
        lengths = pieces.column("length").to_pylist()
        return _placed(pieces, room, evolved(lengths, room, [], pieces.column("island")[0].as_py()))

    return settle


def _welcome(room: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Goes on from an island's solution and one built after the neighbour's elite."""

    def welcome(pieces: pa.Table, guests: pa.Table) -> pa.Table:
        if len(pieces) == 0:
            return pieces
        lengths = pieces.column("length").to_pylist()
        own: dict[int, list[int]] = {}
        for i, number in enumerate(pieces.column("bin").to_pylist()):
            own.setdefault(number, []).append(i)
        start = [list(own.values())]
        if len(own) > math.ceil(sum(lengths) / room):
            start.append(rebuilt(lengths, room, guests.column("lengths").to_pylist()))
        return _placed(pieces, room, evolved(lengths, room, start, pieces.column("island")[0].as_py() + 1))

    return welcome


def _elites(placed: DataFrame, islands: int) -> DataFrame:
    """(island, lengths): the fullest sequences of each island, addressed to the next one."""
    bins = placed.where(F.col("free") <= FREE_WHEN_FULL).groupBy("island", "bin").agg(F.collect_list("length").alias("lengths"))
    order = Window.partitionBy("island").orderBy("bin")
    best = bins.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= ELITES)
    return best.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "lengths")


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``room``.

    No sequence holds more than ``room`` tokens, and its pieces follow each other
    without gaps. No pieces give no rows.
    """
    columns = pieces.columns
    pool = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    done = pool.where(F.col("length") == room).select(*columns, F.col("_piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pool = pool.where(F.col("length") < room)
    level, left = 1, pool.count()
    while left:
        islands = math.ceil(left / island_pieces)
        dealt = pool.withColumn("island", F.pmod(F.xxhash64("_piece"), F.lit(islands)))
        schema = dealt.select("*", *(F.lit(0).cast("long").alias(c) for c in ("bin", "offset", "free"))).schema
        placed = stored(dealt.groupBy("island").applyInArrow(_settle(room), schema), "islands")
        if islands > 1:
            guests = _elites(placed, islands).groupBy("island")
            placed = stored(placed.groupBy("island").cogroup(guests).applyInArrow(_welcome(room), schema), "islands")
        # A sequence's number holds the level, the island and the place there.
        number = F.lit(level << 56) + F.col("island") * (1 << 20) + F.col("bin")
        full = F.col("free") <= FREE_WHEN_FULL
        pool, before = placed.where(~full).select(*columns, "_piece"), left
        left = pool.count()
        last = islands == 1 or left > before / 2
        done = done.unionByName((placed if last else placed.where(full)).select(*columns, number.alias("sequence_id"), "offset"))
        if last:
            break
        level += 1
    return done


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document lies: sequence_id and offset.

    A null or empty text is a document of one token, its end mark. Rows may repeat,
    keys may be null; each row is a document of its own.
    """
    pieces = token_pieces(docs, tokenizer or word_tokenizer_path(), key, text)
    return pack_pieces(pieces).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
