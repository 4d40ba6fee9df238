"""Finds secrets in every version of every document, and scans no text twice.

A text is a blob, named by its SHA-256. The ledger, a folder, has a table of the versions
that each path ever had, and one of scans: which rules a blob was searched with, and what
they found. A new delivery is searched only where the ledger lacks a pair of blob and rule
version: new texts with all rules, known ones with new or revised rules. What was found
in a blob holds for all paths and versions that have it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.ledger import all_batches, append_batch, one_batch
from patrolscope.llm.storage import ROW_KEY, only_rows, stored, with_row_key, without_rows
from patrolscope.operators.joins import salted_left_join


@dataclass(frozen=True)
class Rule:
    """A pattern for secrets. A match counts if its ``group`` has at least ``least`` characters.

    Whoever changes a rule raises its version, so that known texts are searched again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: The kinds that ``base_sha256`` covers.
BASE_KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<rule: string, start: int, end: int>>"
_SCANS = f"blob binary, rules array<string>, spans {_SPANS}"


def spans_of(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches: an array of (rule, start, end) in characters, from left to right, without overlaps."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole, counted = (F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length) for group in (0, rule.group))
    matches = F.arrays_zip(between.alias("gap"), whole.alias("length"), counted.alias("counted"))
    none = F.array().cast(_SPANS)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["length"]  # null after the last match, which ends the row
        span = F.array(F.struct(F.lit(rule.name).alias("rule"), start.alias("start"), end.alias("end"))).cast(_SPANS)
        spans = F.when(match["counted"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(matches, first, add)["spans"]).otherwise(none)


def _scanned(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    names = F.array(*(F.lit(rule.name) for rule in rules))
    return rows.select("blob", names.alias("rules"), F.concat(*(spans_of(F.col("text"), rule) for rule in rules)).alias("spans"))


def scan_delivery(docs: DataFrame, ledger: str, delivery: str, rules: tuple[Rule, ...] = RULES, path: str = "doc_id", text: str = "text") -> None:
    """Records ``docs`` as versions under the name ``delivery`` and scans what the ledger lacks.

    A delivery that is repeated, say after a crash, goes on where it stopped. A null text is empty.
    """
    spark = docs.sparkSession
    texts = with_row_key(docs).select(F.col(path).alias("path"), ROW_KEY, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256)).alias("blob")
    append_batch(texts.select("path", blob, ROW_KEY), f"{ledger}/versions", delivery)
    versions = one_batch(spark, f"{ledger}/versions", delivery)

    names = {rule.name: rule for rule in rules}
    known = all_batches(spark, f"{ledger}/scans", _SCANS).select("blob", F.explode("rules").alias("rule")).where(F.col("rule").isin(list(names)))
    known = known.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("known", F.array().cast("array<string>")))
    blobs = versions.groupBy("blob").agg(F.min(ROW_KEY).alias(ROW_KEY)).join(known, "blob", "left")
    blobs = stored(blobs.select("blob", ROW_KEY, missing.alias("missing")).where(F.size("missing") > 0), "unseen-blobs")

    new = F.size("missing") == len(names)
    others = versions.select(ROW_KEY).join(blobs.where(new).select(ROW_KEY), ROW_KEY, "left_anti")
    scans = _scanned(without_rows(texts, others).select(blob, "text"), list(rules))
    # As many turns as there are different sets of rules that known texts lack.
    for (lacking,) in blobs.where(~new).select("missing").distinct().collect():
        again = blobs.where(F.col("missing") == F.array(*map(F.lit, lacking)))
        scans = scans.union(_scanned(only_rows(texts, again).select(blob, "text"), [names[name] for name in lacking]))
    append_batch(scans, f"{ledger}/scans", f"{delivery} {' '.join(sorted(names))}")


def secrets_by_path(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (with a column ``blob``) and ``found``: the spans of ``rules`` in it, by start, then by rule.

    A span is a struct of start, rank (the rule's place in ``rules``), kind and end.
    """
    spark = versions.sparkSession
    scans = all_batches(spark, f"{ledger}/scans", _SCANS).select("blob", F.explode("spans").alias("span"))
    ranked = F.array_position(F.array(*(F.lit(rule.name) for rule in rules)), F.col("span.rule"))
    kind = F.substring_index("span.rule", "@", 1)
    span = F.struct(F.col("span.start").alias("start"), ranked.alias("rank"), kind.alias("kind"), F.col("span.end").alias("end"))
    found = scans.where(ranked > 0).groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("found"))
    joined = salted_left_join(versions, found, ["blob"])
    return joined.withColumn("found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))


def secret_report(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each version: how many secrets of each base kind it has, and where all of them are.

    ``spans`` lists kind:start:end, comma-joined; ``base_sha256`` is the digest of the same
    list with the base kinds alone.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return secrets_by_path(versions, ledger, rules).select(
        F.col("path").alias("doc_id"), *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
