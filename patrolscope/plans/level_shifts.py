"""Weeks in which an area's number of incidents moved to a new lasting level."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolscope.operators.aggregates import count_by

FIRST_WEEK, LAST_DAY = dt.date(2010, 1, 4), dt.date(2019, 12, 29)
SHORTEST_RUN = 8
CUT_WEIGHT = 3


def level_changes(counts: np.ndarray, penalty: float, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where to cut ``counts`` so that squared distances to each run's mean, plus ``penalty`` per cut, are least.

    Runs have at least ``shortest`` values. Ties go to fewer cuts, then to the earlier first
    differing one. The best cuts from each place on are found from the end backwards.
    """
    n = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(counts, dtype=float))])
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = -penalty  # the last run ends without a cut
    cuts[n] = -1
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = sums[ends] - sums[start]
        spent = squares[ends] - squares[start] - total * total / (ends - start) + penalty + cost[ends]
        least = spent.min()
        if not np.isfinite(least):
            continue
        tied = np.flatnonzero(spent <= least + 1e-9 * max(1.0, abs(least)))
        best = tied[np.argmin(cuts[ends[tied]])]
        cost[start], cuts[start], following[start] = spent[best], cuts[ends[best]] + 1, ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def area_level_shifts(incidents: DataFrame, first_week: dt.date = FIRST_WEEK, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Per area and lasting change: the first week of the new level, and the mean weekly count before and after.

    A change has to explain more than the chance that shows from one week to the next.
    """
    weeks = ((last_day - first_week).days + 1) // 7
    kept = incidents.where(F.col("area").isNotNull() & F.col("date_occ").between(F.lit(first_week), F.lit(last_day)))
    week = F.floor(F.datediff("date_occ", F.lit(first_week)) / 7).cast("int")
    counts = count_by(kept, "area", week.alias("week"), name="n")

    def shifts(area: pd.DataFrame) -> pd.DataFrame:  # at most one row per week
        series = np.zeros(weeks, np.int64)
        series[area["week"]] = area["n"]
        noise = float(np.square(np.diff(series)).sum()) / (2 * (weeks - 1))
        cuts = level_changes(series, CUT_WEIGHT * noise * math.log(weeks))
        levels = [float(run.mean()) for run in np.split(series, cuts)]
        return pd.DataFrame({
            "area": area["area"].iloc[0],
            "week_start": pd.Series([first_week + dt.timedelta(weeks=cut) for cut in cuts], dtype=object),
            "level_before": levels[:-1],
            "level_after": levels[1:],
        })

    return counts.groupBy("area").applyInPandas(shifts, "area int, week_start date, level_before double, level_after double")
