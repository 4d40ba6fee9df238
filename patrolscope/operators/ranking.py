"""Ranking operators: top-n per group, arg-min per key, global top-k and bottom-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def ranked(df: DataFrame, by, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """Numbers rows from 1 within each group of ``by`` in ``order``; ties get distinct numbers."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(df: DataFrame, by, order: Sequence, n: int = 3, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group with their rank.

    The ``rank <= n`` filter lets Catalyst plan a per-group limit before and after
    the shuffle, so each task keeps at most ``n`` rows per group.
    """
    return ranked(df, by, order, rank_col).where(F.col(rank_col) <= n)


def argmin_per_group(df: DataFrame, by, order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One whole row per key: the one that is smallest on ``order`` (compared left to right).

    Built as ``min(struct(order..., keep...))``, which Spark aggregates partially on
    the map side; a hot key therefore costs one row per task before the shuffle, not
    all of its rows in one task. NULLs in ``order`` compare lowest, so filter them
    out first when they must not win.
    """
    by = _cols(by)
    fields = list(order) + [c for c in keep if c not in order and c not in by]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*by).agg(best).select(*by, *[F.col(f"_best.{c}").alias(c) for c in fields])


def top_k(df: DataFrame, order: Sequence, k: int = 3, position_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a bounded top-k per task."""
    top = df.orderBy(*order).limit(k)
    if position_col:
        top = top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return top


def highest_k(df: DataFrame, value: str, tiebreak: str, k: int = 3, position_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the greatest ``value`` (ties: smaller ``tiebreak``); NULL values skipped."""
    kept = df.where(F.col(value).isNotNull())
    return top_k(kept, [F.col(value).desc(), F.col(tiebreak).asc()], k, position_col)


def bottom_k(
    df: DataFrame, value: str, tiebreak: str, k: int = 3, position_col: str | None = None, keep_nulls: bool = False
) -> DataFrame:
    """The ``k`` rows with the smallest ``value``, in the exact reverse of ``highest_k``'s order.

    NULL values are skipped unless ``keep_nulls``, which ranks them lowest of all.
    """
    kept = df if keep_nulls else df.where(F.col(value).isNotNull())
    return top_k(kept, [F.col(value).asc_nulls_first(), F.col(tiebreak).desc()], k, position_col)


def extremes(df: DataFrame, value: str, tiebreak: str, k: int = 3) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``value``, tagged ``cohort`` and ``position``.

    Keeps duplicates: a row may be among both the highest and the lowest.
    """
    top = highest_k(df, value, tiebreak, k, "position").withColumn("cohort", F.lit("highest"))
    low = bottom_k(df, value, tiebreak, k, "position").withColumn("cohort", F.lit("lowest"))
    return top.unionByName(low)


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """A small report sorted in one partition, so that the one file it is written to keeps the order."""
    return df.repartition(1).sortWithinPartitions(*order)
