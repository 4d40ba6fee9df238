"""Spellings of one street that differ in a few letters.

Only words of four or more letters may differ: a direction, a kind of road or a number
tells streets apart. Two names within a few edits have a pair of letters in common even
among the rarest pairs of each, so only names that share one of those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolscope.operators.components import connected_components
from patrolscope.plans.places import plain_address
from patrolscope.sources.sinks import scratch_table

#: Names with this many letters or more may differ in two letters, shorter ones in one.
LONG_NAME = 8
#: A spelling is taken for a mistake if another one is this many times as common.
TIMES_AS_COMMON = 10
_FREE_WORD = "^[A-Z]{4,}$"


def _letter_pairs(letters: Column) -> Column:
    """Each two letters in a row; repeated pairs are numbered, so that all of them count."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(letters) - 1), lambda at: F.substring(letters, at, F.lit(2)))
    return F.transform(pairs, lambda pair, at: F.concat(pair, F.size(F.filter(F.slice(pairs, F.lit(1), at), lambda other: other == pair)).cast("string")))


def street_spellings(incidents: DataFrame) -> DataFrame:
    """(spelling, row_count) of the streets and cross streets, in upper case and without house numbers."""
    named = incidents.select(F.explode(F.array(plain_address("location"), plain_address("cross_street"))).alias("address"))
    return named.groupBy(F.regexp_replace("address", r"^\d+ ", "").alias("spelling")).agg(F.count(F.lit(1)).alias("row_count"))


def similar_spellings(spellings: DataFrame) -> DataFrame:
    """(a, b) of all names that differ in few letters, each pair in both directions.

    ``spellings`` has a unique number ``name`` and the text ``spelling``.
    """
    words = F.split("spelling", " ")
    letters = F.array_join(F.filter(words, lambda word: word.rlike(_FREE_WORD)), "")
    fixed = F.array_join(F.filter(words, lambda word: ~word.rlike(_FREE_WORD)), " ")
    names = spellings.select("name", fixed.alias("fixed"), letters.alias("letters")).where(F.length("letters") > 0)
    names = names.withColumn("edits", F.when(F.length("letters") >= LONG_NAME, 2).otherwise(1))
    pairs = names.withColumn("pair", F.explode(_letter_pairs(F.col("letters"))))
    common = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("names"))
    # An edit changes two pairs at most, so one of this many of the rarest stays.
    rarest = Window.partitionBy("name").orderBy("names", "pair")
    keys = pairs.join(common, "pair").withColumn("at", F.row_number().over(rarest)).where(F.col("at") <= 2 * F.col("edits") + 1)
    keys = scratch_table(keys.select("fixed", "pair", "name", "letters", "edits"), "letter-pairs")
    others = keys.select("fixed", "pair", F.col("name").alias("b"), F.col("letters").alias("letters2"), F.col("edits").alias("edits2"))
    met = keys.join(others, ["fixed", "pair"]).where(F.col("name") != F.col("b"))
    edits = F.least("edits", "edits2")
    near = (F.abs(F.length("letters") - F.length("letters2")) <= edits) & (F.levenshtein("letters", "letters2") <= edits)
    return met.where(near).select(F.col("name").alias("a"), "b").distinct()


def street_name_groups(incidents: DataFrame) -> DataFrame:
    """(street, spelling, row_count): the spellings of each street that has several, with the one to use for all.

    A spelling belongs to the most common one that differs in few letters, if that is
    ten times as common. Two common names that look alike stay two streets.
    """
    spellings = scratch_table(street_spellings(incidents).withColumn("name", F.monotonically_increasing_id()), "spellings")
    counts = spellings.select("name", "row_count")
    pairs = similar_spellings(spellings).join(counts.withColumnRenamed("name", "a"), "a")
    pairs = pairs.join(counts.select(F.col("name").alias("b"), F.col("row_count").alias("more")), "b")
    better = pairs.where(F.col("more") >= TIMES_AS_COMMON * F.col("row_count"))
    links = better.groupBy("a").agg(F.max(F.struct("more", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    grouped = spellings.join(connected_components(links).withColumnRenamed("node", "name"), "name")
    streets = grouped.groupBy("component").agg(F.max_by("spelling", F.struct("row_count", "spelling")).alias("street"))
    return grouped.join(streets, "component").select("street", "spelling", "row_count")


def with_usual_spelling(incidents: DataFrame, groups: DataFrame) -> DataFrame:
    """``incidents`` with the streets of ``location`` and ``cross_street`` spelt as in ``groups``; house numbers stay."""
    known = groups.where("spelling <> street")
    for column in ("location", "cross_street"):
        address = plain_address(column)
        number = F.regexp_extract(address, r"^\d+ ", 0)
        usual = known.select(F.col("spelling").alias("_spelling"), F.col("street").alias("_street"))
        rows = incidents.withColumns({"_number": number, "_spelling": F.regexp_replace(address, r"^\d+ ", "")})
        spelt = F.coalesce(F.concat("_number", "_street"), F.col(column))
        # Few spellings are mistakes, so adaptive execution sends their list to every task.
        incidents = rows.join(usual, "_spelling", "left").withColumn(column, spelt).select(incidents.columns)
    return incidents
