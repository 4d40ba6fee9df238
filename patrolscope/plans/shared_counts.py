"""Incident counts by any of a few dimensions, from the incidents or from counts made earlier.

Each count report alone scans the incidents once. When many run together,
``incident_count_sets`` computes all of their groupings in one pass with GROUPING
SETS: Spark expands each row once per set, aggregates partially on the map side and
shuffles only the distinct groups. The result has one row per group of each set.

The reports count through ``grouped``, which takes either table. So each is written
once, and gives the same rows from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.categories import day_part, decode_descent
from patrolscope.functions.predicates import has_known_age, is_arrest, is_firearm

LATE_REPORT_DAYS = 30

# The groupings computed in one pass, by name.
SETS = {
    "month": ["year", "month"],
    "area_month": ["area", "year", "month"],
    "premise_part": ["premis_desc", "year", "day_part"],
    "descent": ["descent"],
    "hour": ["hour"],
    "crime": ["year", "crm_cd"],
}
COUNT_SET = "count_set"

# Reports that ``all_reports`` builds from the count sets in place of the incidents.
FROM_COUNT_SETS = frozenset({
    "monthly_counts", "busiest_months", "busiest_months_by_area", "monthly_counts_by_division", "report_lag_by_year",
    "day_part_counts", "street_day_parts", "day_parts_by_premise", "street_day_parts_by_year", "approx_top_premises",
    "incidents_by_area", "firearm_share_by_area", "arrest_share_by_area", "descent_counts", "victim_age_by_descent",
    "hourly_counts", "top_crimes_per_year", "incidents_by_weapon_year",
})


def _dimensions() -> dict[str, Column]:
    t = F.col("time_occ")
    return {
        "year": F.year("date_occ"),
        "month": F.month("date_occ"),
        "area": F.col("area"),
        "premis_desc": F.col("premis_desc"),
        "day_part": day_part("time_occ"),
        "descent": decode_descent("vict_descent"),
        "hour": F.when((t >= 0) & (t < 2400) & (t % 100 < 60), (t / 100).cast("int")),
        "crm_cd": F.col("crm_cd"),
    }


def _measures() -> dict[str, Column]:
    lag = F.datediff("date_rptd", "date_occ")
    age = F.when(has_known_age("vict_age"), F.col("vict_age"))
    return {
        "incident_count": F.count(F.lit(1)),
        "firearm_count": F.count(F.when(is_firearm("weapon_used_cd"), 1)),
        "weapon_count": F.count("weapon_used_cd"),
        "arrest_count": F.count(F.when(is_arrest("status"), 1)),
        "known_count": F.count(age),
        "age_sum": F.sum(age),
        "min_age": F.min(age),
        "max_age": F.max(age),
        "lag_count": F.count(lag),
        "lag_sum": F.sum(lag),
        "max_lag_days": F.max(lag),
        "late_count": F.count(F.when(lag > LATE_REPORT_DAYS, 1)),
    }


def incident_count_sets(incidents: DataFrame) -> DataFrame:
    """Every measure for every grouping in ``SETS``, tagged by ``count_set``."""
    dimensions = _dimensions()
    names = list(dimensions)
    grouped_sets = incidents.withColumns(dimensions).groupingSets(list(SETS.values()), *names).agg(
        F.grouping_id(*names).alias("_gid"), *(measure.alias(name) for name, measure in _measures().items())
    )
    # In ``grouping_id()`` the bit of a dimension, the first one highest, is 1 where it is rolled up.
    ids = {name: int("".join("01"[d not in of] for d in names), 2) for name, of in SETS.items()}
    tag = F.coalesce(*(F.when(F.col("_gid") == number, name) for name, number in ids.items()))
    return grouped_sets.withColumn(COUNT_SET, tag).drop("_gid")


def grouped(source: DataFrame, dimensions: list[str], *measures: str) -> DataFrame:
    """``measures`` (by default the incident count) per group of ``dimensions``.

    ``source`` is the typed incident table or ``incident_count_sets`` of it; of those
    the first set with all the dimensions is rolled up.
    """
    measures = measures or ("incident_count",)
    if COUNT_SET not in source.columns:
        keys, known = _dimensions(), _measures()
        return source.groupBy(*(keys[d].alias(d) for d in dimensions)).agg(*(known[m].alias(m) for m in measures))
    name = next(name for name, of in SETS.items() if set(dimensions) <= set(of))
    roll_up = {"min": F.min, "max": F.max}
    return source.where(F.col(COUNT_SET) == name).groupBy(*dimensions).agg(
        *(roll_up.get(m[:3], F.sum)(m).alias(m) for m in measures)
    )
