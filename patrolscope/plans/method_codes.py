"""Method codes that go together in the same incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def method_code_pairs(incidents: DataFrame) -> DataFrame:
    """How often each two method codes occur in one incident, compared with chance.

    A lift of 1 means no more often than by chance. Incidents with the same codes are
    counted together first, so frequent combinations form their pairs once. Codes
    and pairs come from one aggregation: a code alone is a pair without a second code.
    """
    given = F.filter(F.split("mocodes", " +"), lambda code: code != "")
    combinations = incidents.select(F.array_sort(F.array_distinct(given)).alias("codes")).where(F.size("codes") > 0)
    combinations = combinations.groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    alone = F.transform("codes", lambda a: F.struct(a.alias("code_a"), F.lit(None).cast("string").alias("code_b")))
    together = F.flatten(F.transform("codes", lambda a: F.transform(
        F.filter("codes", lambda b: b > a), lambda b: F.struct(a.alias("code_a"), b.alias("code_b"))
    )))
    counts = combinations.select("n", F.inline(F.concat(alone, together))).groupBy("code_a", "code_b").agg(
        F.sum("n").alias("pair_count")
    )
    codes = counts.where(F.col("code_b").isNull()).select(F.col("code_a").alias("code"), F.col("pair_count").alias("rows"))
    total = combinations.agg(F.sum("n").alias("_total"))
    chance = F.col("count_a").cast("double") * F.col("count_b")
    return (
        counts.where(F.col("code_b").isNotNull())
        .join(codes.select(F.col("code").alias("code_a"), F.col("rows").alias("count_a")), "code_a")
        .join(codes.select(F.col("code").alias("code_b"), F.col("rows").alias("count_b")), "code_b")
        .crossJoin(F.broadcast(total))
        .select("code_a", "code_b", "count_a", "count_b", "pair_count",
                (F.col("pair_count").cast("double") * F.col("_total") / chance).alias("lift"))
    )


# DuckDB: pairs of method codes in one incident and their lift.
METHOD_CODE_PAIRS_SQL = """
WITH held AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS codes
  FROM incidents WHERE mocodes IS NOT NULL),
code AS (SELECT rid, unnest(codes) AS c FROM held),
single AS (SELECT c, COUNT(*) AS k FROM code GROUP BY 1),
pair AS (SELECT a.c AS code_a, b.c AS code_b, COUNT(*) AS k FROM code a JOIN code b ON a.rid = b.rid AND a.c < b.c GROUP BY 1, 2)
SELECT code_a, code_b, a.k AS count_a, b.k AS count_b, p.k AS pair_count,
       p.k::DOUBLE * (SELECT COUNT(DISTINCT rid) FROM code) / (a.k::DOUBLE * b.k) AS lift
FROM pair p JOIN single a ON a.c = code_a JOIN single b ON b.c = code_b
"""
