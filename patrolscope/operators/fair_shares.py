"""Divides weighted points among sites so that no site gets more than its fair share.

Each site has a price, and a point goes where distance and price together are least.
Prices rise at crowded sites until all loads are equal. They are first found for points
that spread over sites almost as near as the best one, then for ever stricter points.
Any prices also state a distance that no division can go below, so the result is known
to be close to the best one.

Distances stay on the executors, one array per point. The driver sees sums per pair of
sites, and the number of points for each set of sites that are equally good for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolscope.functions.geodesic import vincenty_metres
from patrolscope.sources.sinks import scratch_table

# The driver solves equations of this many unknowns at most.
MAX_SITES = 1_000
# The total distance may be this share above the least possible.
WITHIN = 0.005
STEPS_PER_SPREAD, UNEVEN, BUCKETS = 30, 0.01, 1024
_CELLS = 1_000_000


def _slices(rows: int, sites: int) -> Iterator[slice]:
    step = max(1, _CELLS // sites)
    return (slice(at, at + step) for at in range(0, rows, step))


def _measured(points: DataFrame, places: list[tuple[float, float]]) -> DataFrame:
    """Adds ``metres``: whole metres to each place, in order, or -1 where they can't be measured."""
    there = np.array(places, dtype=np.float64)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def metres(lat: pd.Series, lon: pd.Series) -> pd.Series:
        found = []
        for part in _slices(len(lat), len(there)):
            here = np.repeat(np.stack([lat[part], lon[part]], axis=1), len(there), axis=0)
            to = np.tile(there, (len(here) // len(there), 1))
            far = np.floor(vincenty_metres(here[:, 0], here[:, 1], to[:, 0], to[:, 1]) + 0.5)
            found += list(np.where(np.isfinite(far), far, -1).astype(np.int32).reshape(-1, len(there)))
        return pd.Series(found)

    return points.withColumn("metres", metres("lat", "lon"))


def _sums(metres: np.ndarray, weight: np.ndarray, prices: np.ndarray, spread: float) -> np.ndarray:
    """What the points pay at their best site, the same when they spread, each site's load, and the loads' overlap."""
    paid = np.maximum(metres, 0) + prices
    least = paid.min(axis=1)
    share = np.exp((least[:, None] - paid) / spread)
    whole = share.sum(axis=1)
    share /= whole[:, None]
    overlap = (share * weight[:, None]).T @ share
    return np.concatenate([[weight @ least, weight @ (least - spread * np.log(whole))], weight @ share, overlap.ravel()])


def _sums_of_all(points: DataFrame, trials: list[np.ndarray], spread: float) -> np.ndarray:
    """``_sums`` over all points, a row for each trial of prices."""
    sites = len(trials[0])
    width = 2 + sites + sites * sites

    def add(batches):
        total = np.zeros((len(trials), width))
        for batch in batches:
            weight = batch.column("weight").to_numpy().astype(np.float64)
            metres = batch.column("metres").flatten().to_numpy().reshape(-1, sites)
            for part in _slices(len(weight), sites):
                total += [_sums(metres[part], weight[part], prices, spread) for prices in trials]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    summed = np.zeros(len(trials) * width)
    for row in points.select("weight", "metres").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        summed[row[0]] = row[1]
    return summed.reshape(len(trials), width)


def _even_prices(points: DataFrame, share: int, unused: int, prices: np.ndarray, spread: float) -> tuple[np.ndarray, float]:
    """Prices at which spread points load all sites alike, and the distance that no division can go below.

    Every step tries Newton's step at several lengths and the step that scales each load
    by itself. The latter never makes things worse.
    """
    sites, trials = len(prices), [prices]
    for _ in range(STEPS_PER_SPREAD):
        sums = _sums_of_all(points, trials, spread)
        # Places that stay free are taken by points that are equally near to all sites.
        sums += [_sums(np.zeros((1, sites)), np.array([float(unused)]), trial, spread) for trial in trials]
        best = int(np.argmax([row[1] - share * trial.sum() for row, trial in zip(sums, trials)]))
        prices, (least, _), load, overlap = trials[best], *np.split(sums[best], [2, 2 + sites])
        if np.abs(load - share).max() <= UNEVEN * share:
            break
        newton = spread * np.linalg.lstsq(np.diag(load) - overlap.reshape(sites, sites), load - share, rcond=1e-12)[0]
        scaled = spread * np.log(np.maximum(load, 1e-12) / share)
        trials = [prices, *(prices + step for step in (newton, newton / 4, newton / 32, scaled))]
        trials = [trial - trial.min() for trial in trials]
    return prices, float(least - share * prices.sum())


def divide_groups(groups: list[tuple[list[int], int]], share: int, sites: int) -> list[dict[int, int]] | None:
    """How many members of each (choices, size) go to each of its choices, none getting over ``share``; None if impossible.

    A full site makes room by passing members on to another of their choices.
    """
    given = [dict.fromkeys(choices, 0) for choices, _ in groups]
    spare = [share] * sites
    for group in sorted(range(len(groups)), key=lambda g: len(groups[g][0])):
        left = groups[group][1]
        while left:
            came_by = {site: (group, None) for site in given[group]}
            waiting = list(came_by)
            for site in waiting:
                if spare[site]:
                    break
                for other, held in enumerate(given):
                    if held.get(site):
                        for onward in held.keys() - came_by.keys():
                            came_by[onward] = other, site
                            waiting.append(onward)
            else:
                return None
            path, at = [], site
            while at is not None:
                mover, before = came_by[at]
                path.append((mover, before, at))
                at = before
            moved = min([left, spare[site], *(given[mover][before] for mover, before, _ in path if before is not None)])
            for mover, before, after in path:
                given[mover][after] += moved
                if before is not None:
                    given[mover][before] -= moved
            spare[site] -= moved
            left -= moved
    return given


def _with_choices(points: DataFrame, prices: np.ndarray, reach: float) -> DataFrame:
    """Adds ``choices``: the numbers of the sites that cost at most ``reach`` more than the best."""

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def choices(metres: pd.Series) -> pd.Series:
        found = []
        for part in _slices(len(metres), len(prices)):
            paid = np.maximum(np.stack(metres[part]), 0) + prices
            found += [np.flatnonzero(row).astype(np.int32) for row in paid <= paid.min(axis=1)[:, None] + reach]
        return pd.Series(found)

    return points.withColumn("choices", choices("metres"))


def _divided(points: DataFrame, share: int, unused: int, prices: np.ndarray, reach: float) -> DataFrame | None:
    """(lat, lon, site, count, metres) with each point at sites within ``reach`` of its best; None if they are too few."""
    spark = points.sparkSession
    points = scratch_table(_with_choices(points, prices, reach), "choices")
    bucket = F.pmod(F.xxhash64("lat", "lon"), F.lit(BUCKETS))
    points = points.withColumn("bucket", bucket)
    sizes = points.groupBy("choices").agg(F.sum("weight")).collect()
    groups = [(list(choices), size) for choices, size in sizes]
    free = [int(site) for site in np.flatnonzero(prices <= prices.min() + reach)]
    given = divide_groups([*groups, (free, unused)], share, len(prices))
    if given is None:
        return None
    # Members of a group are numbered, and each site takes a run of numbers.
    runs = []
    for (choices, _), held in zip(groups, given):
        first = 0
        for site, count in held.items():
            if count:
                runs.append((choices, site, first, first + count))
                first += count
    runs = spark.createDataFrame(runs, "choices array<int>, site int, first long, last long")
    before = Window.partitionBy("choices").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = points.groupBy("choices", "bucket").agg(F.sum("weight").alias("held"))
    starts = starts.select("choices", "bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("choices", "bucket").orderBy("lat", "lon").rowsBetween(Window.unboundedPreceding, 0)
    numbered = points.withColumn("end", F.sum("weight").over(within)).join(starts, ["choices", "bucket"])
    end = F.col("start") + F.col("end")
    numbered = numbered.select("choices", "lat", "lon", "metres", (end - F.col("weight")).alias("start"), end.alias("end"))
    taken = numbered.join(F.broadcast(runs), "choices").withColumn("count", F.least("end", "last") - F.greatest("start", "first"))
    return taken.where(F.col("count") > 0).select("lat", "lon", "site", "count", F.col("metres")[F.col("site")].alias("metres"))


def fair_shares(points: DataFrame, places: list[tuple[float, float]], within: float = WITHIN) -> DataFrame:
    """(lat, lon, site, count, metres): how much of each point's weight goes to which place.

    ``points`` has distinct (lat, lon) with a whole ``weight``; ``site`` is the number of
    the place in ``places``, of which there are 1 to ``MAX_SITES``. No place gets more than
    its equal share of all weight, rounded up. The sum of count times metres is at most
    ``within`` above the least possible. A point that can't be measured goes anywhere, with
    ``metres`` null.
    """
    if not 0 < len(places) <= MAX_SITES:
        raise ValueError(f"points can be divided among 1 to {MAX_SITES} places, not {len(places)}")
    points = scratch_table(_measured(points, places), "measured")
    farthest = F.greatest(F.array_max("metres"), F.lit(1)).cast("double")
    total, far = points.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.sum(F.col("weight") * farthest)).first()
    share = -(-total // len(places))
    unused, prices = share * len(places) - total, np.zeros(len(places))
    # Prices differ by distances between sites, which the first spread has to be able to reach.
    spread, reach = far / total / 4 if total else 1.0, 8.0
    while total:
        prices, least = _even_prices(points, share, unused, prices, spread)
        if spread <= max(1.0, least / total / 50):
            found = _divided(points, share, unused, prices, reach * spread)
            if found is None:
                reach *= 2
            else:
                found = scratch_table(found, "shares")
                spent = found.agg(F.sum(F.col("count") * F.greatest("metres", F.lit(0)))).first()[0]
                if spent - least <= max(within * least, 0.5):
                    break
        spread /= 4
    else:
        found = points.select("lat", "lon", F.lit(0).alias("site"), F.col("weight").alias("count"), F.lit(0).alias("metres"))
    return found.withColumn("metres", F.when(F.col("metres") >= 0, F.col("metres")))
