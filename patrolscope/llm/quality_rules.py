"""Scores the quality of texts with a sparse ensemble of rules that people can read.

Small decision trees over statistics of a text (how many symbols, capitals, repeated
lines and so on) propose rules: each path from a root is a conjunction of thresholds.
A lasso logistic regression gives most rules no weight. The rest are compiled into one
Spark column expression, so scoring needs nothing but the statistics.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.labelled import SAMPLE_DOCUMENTS, is_held_out, training_sample
from patrolscope.llm.storage import stored

TREES, DEPTH, PENALTY, SEED = 24, 3, 0.001, 7
GOOD_FROM = 0.3

_CONDITION = re.compile(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, all 0 for a null or empty one; no share exceeds 1."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.length(text)
    words, lines = F.split(text, " "), F.split(text, "\n")
    per = lambda count, of: F.coalesce(F.try_divide(count.cast("double"), of), F.lit(0.0))
    return {
        "chars": chars.cast("double"),
        "word_chars": per(chars, F.size(words)),
        "capitals": per(F.regexp_count(text, F.lit("[A-Z]")), chars),
        "digits": per(F.regexp_count(text, F.lit("[0-9]")), chars),
        "symbols": per(F.regexp_count(text, F.lit(r"[#$%&*|<>{}\[\]=_~^@\\/+]")), chars),
        "marks": per(F.regexp_count(text, F.lit("[!?;:]")), chars),
        "stops": per(F.regexp_count(text, F.lit("[.,]")), chars),
        "line_chars": per(chars, F.size(lines)),
        "repeated_words": 1 - per(F.size(F.array_distinct(words)), F.size(words)),
        "repeated_lines": 1 - per(F.size(F.array_distinct(lines)), F.size(lines)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds: (statistic, whether it must exceed the value, value)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        met = F.lit(True)
        for name, above, value in self.conditions:
            met = met & (F.col(name) > value if above else F.col(name) <= value)
        return met


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` turns them into one column expression."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of a good text, from columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path of a described tree as a rule; thresholds that a later one implies are left out."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := _CONDITION.match(line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, names[int(found[2])], found[3] == ">", float(found[4])))
            tightest: dict[tuple[str, bool], float] = {}
            for _, name, above, value in path:
                known = tightest.get((name, above), value)
                tightest[name, above] = max(known, value) if above else min(known, value)
            rules.add(Rule(tuple(sorted((name, above, value) for (name, above), value in tightest.items()))))
    return rules


def fit_rules(rows: DataFrame, names: list[str], penalty: float = PENALTY) -> RuleModel:
    """Learns from ``rows`` with the statistics and a ``label`` of 0.0 or 1.0.

    Without both labels there are no rules, only the smoothed share of good texts.
    """
    counts = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (counts[1] + 0.5) / (counts[0] + 1)
    constant = RuleModel(math.log(share / (1 - share)), ())
    if counts[1] in (0, counts[0]):
        return constant
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "label", *names)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.5, featureSubsetStrategy="0.5", seed=SEED)
    described = (tree.toDebugString for tree in forest.fit(vectors).trees)
    rules = sorted(set().union(*(tree_rules(text, names) for text in described)), key=lambda rule: rule.conditions)
    if not rules:
        return constant
    held = rows.select("label", *(rule.column().cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("features", "label")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    weights = zip(rules, fitted.coefficients.toArray().tolist(), strict=True)
    return RuleModel(fitted.intercept, tuple((rule, weight) for rule, weight in weights if weight))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(key, score) of every document; fitted on at most ``most`` labelled ones.

    Only the text enters a score. Empty and null texts have the score of their statistics, all 0.
    """
    statistics = text_statistics(F.col(text))
    rows = stored(docs.select(F.col(key).alias("key"), *(c.alias(name) for name, c in statistics.items())), "statistics")
    sample = rows.join(F.broadcast(training_sample(labels, "quality", most)), "key").drop("key").coalesce(4)
    model = fit_rules(stored(sample, "sample"), list(statistics))
    return rows.select("key", model.score().alias("score"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score, and whether it was held out from the training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_quality(docs, labels).select(
        F.col("key").alias("doc_id"),
        is_held_out(F.col("key")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
