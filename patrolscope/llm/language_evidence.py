"""Identifies languages by fusing what a text, its markup and its address say.

For each language, Bayes' rule combines

- the likelihood of the text's letter triples, learned from texts that declare a language,
- how often texts in that language declare what this one declares (or nothing),
- how often they come from this address suffix,
- and how common the language is on this host, smoothed towards its domain and that
  towards all texts; a text without a host is judged by all texts.

All counts come from grouped aggregation over all rows. One more class, ``und``, finds
every triple equally likely; it wins where a text is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.storage import ROW_KEY, looked_up, stored, with_row_key, without_rows
from patrolscope.llm.word_arrays import WORD_BYTE, text_slices

UNKNOWN = "und"
TRIPLES = 1 << 12
#: A language can be learned from this many triples, however small its share of all texts is.
LEAST_TRIPLES = 1000
#: Neighbouring triples say much the same; a text counts as no more than this many.
TRIPLES_HEARD = 60
HOST_STRENGTH = 20.0
UNKNOWN_SHARE = 0.001
#: Any text may hold this share of odd triples, as in names, addresses and codes.
NOISE = 0.5
#: Texts whose triples are tallied at once.
_TALLIED = 64
_WEIGHTS = np.array([0x9E37, 0x79B9, 0x7F4B], dtype=np.uint32)

_SCRIPTS_AND_TAGS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>|&[#\w]+;"


def letter_triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed triple that begins at each byte, and whether it has letters and ends within its text."""
    letters = WORD_BYTE[data]
    letters[(letters >= 0x30) & (letters <= 0x39)] = 0
    padded = np.concatenate([letters, np.zeros(2, np.uint8)]).astype(np.uint32)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    codes = (a * _WEIGHTS[0] + b * _WEIGHTS[1] + c * _WEIGHTS[2]) >> np.uint32(3) & np.uint32(TRIPLES - 1)
    valid = (a | b | c) != 0
    for back in (1, 2):
        edges = offsets[1:] - back
        valid[edges[edges >= offsets[:-1]]] = False
    return codes, valid


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(declared, triple, times) of each batch of texts that declare a language."""
    for batch in batches:
        declared = batch.column("declared").dictionary_encode()
        number = declared.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.zeros(len(declared.dictionary) * TRIPLES, np.int64)
        for first, data, offsets in text_slices(batch.column("text")):
            codes, valid = letter_triples(data, offsets)
            spoken = np.repeat(number[first : first + len(offsets) - 1], np.diff(offsets))
            total += np.bincount(spoken[valid] * TRIPLES + codes[valid], minlength=len(total))
        at = np.flatnonzero(total)
        columns = [declared.dictionary.take(pa.array(at // TRIPLES)), pa.array(at % TRIPLES), pa.array(total[at])]
        yield pa.RecordBatch.from_arrays(columns, names=["declared", "triple", "times"])


def triple_likelihoods(rows: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages with enough text, the log likelihood of each triple by language and the log share of each language.

    ``und`` is last in both arrays. One cell per language and triple is collected.
    """
    declaring = rows.where("declared <> ''").select("text", "declared")
    cells = declaring.mapInArrow(_count_triples, "declared string, triple long, times long")
    cells = stored(cells.groupBy("declared", "triple").agg(F.sum("times").alias("times")), "triples")
    enough = cells.groupBy("declared").agg(F.sum("times").alias("all")).where(F.col("all") >= LEAST_TRIPLES).select("declared")
    learned = cells.join(F.broadcast(enough), "declared").select("declared", "triple", "times").toArrow()
    languages, number = np.unique(np.array(learned["declared"].to_pylist(), dtype=str), return_inverse=True)
    counts = np.zeros((len(languages) + 1, TRIPLES))
    counts[number, learned["triple"].to_numpy()] = learned["times"].to_numpy()
    shares = (1 - UNKNOWN_SHARE) * counts.sum(axis=1) / max(1, counts.sum())
    shares[-1] = UNKNOWN_SHARE
    counts += 1
    likelihoods = np.log((1 - NOISE) * counts / counts.sum(axis=1, keepdims=True) + NOISE / TRIPLES)
    return languages.tolist(), likelihoods, np.log(shares)


def _hear(likelihoods: np.ndarray, shares: np.ndarray, names: list[str]):
    """Replaces the text by its log likelihoods per language, the language it sounds like and its number of triples.

    Of languages that explain a text about equally well, it sounds like the more common
    one: a rare code for a common language doesn't draw that language's texts.
    """

    def hear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, heard = [np.zeros((0, len(likelihoods)))], [np.zeros(0, np.int64)]
            for _, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                codes, valid = letter_triples(data, offsets)
                bounds = np.concatenate([[0], np.cumsum(valid)])[offsets]
                codes = codes[valid]
                for first in range(0, len(bounds) - 1, _TALLIED):
                    part = bounds[first : first + _TALLIED + 1]
                    count = np.diff(part)
                    cells = np.repeat(np.arange(len(count)) * TRIPLES, count) + codes[part[0] : part[-1]]
                    tally = np.bincount(cells, minlength=len(count) * TRIPLES).reshape(-1, TRIPLES)
                    weight = np.minimum(1.0, TRIPLES_HEARD / np.maximum(count, 1))
                    found.append(tally.astype(np.float64) @ likelihoods.T * weight[:, None])
                    heard.append(count)
            sums, triples = np.concatenate(found), np.concatenate(heard)
            lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), pa.array(sums.ravel()))
            sounds = pa.array((sums + shares).argmax(axis=1).astype(np.int32), mask=triples == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, sounds, pa.array(triples)], names=names)

    return hear


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _votes(rows: DataFrame, classes: int, *group: str) -> DataFrame:
    """(group, votes): how many rows of each group sound like each language."""
    counts = rows.where("sounds is not null").groupBy(*group, "sounds").agg(F.count("*").cast("double").alias("rows"))
    found = counts.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("sounds", "rows"))).alias("found"))
    each = F.sequence(F.lit(0), F.lit(classes - 1))
    return found.select(*group, F.transform(each, lambda i: F.coalesce(F.col("found")[i], F.lit(0.0))).alias("votes"))


def _smoothed(own: Column, prior: Column, strength: float) -> Column:
    """Shares of a group, drawn towards ``prior`` as if ``strength`` more rows had it."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + strength
    return F.zip_with(own, prior, lambda x, p: (x + strength * p) / total)


def _share_of_value(rows: DataFrame, name: str, classes: int) -> DataFrame:
    """(name, log share): how likely each language's texts have this value of a column."""
    votes = _votes(rows, classes, name)
    values = rows.agg((F.count_distinct(F.coalesce(name, F.lit(""))) + 1.0).alias("values"))
    totals = _votes(rows, classes).withColumnRenamed("votes", "all").join(F.broadcast(values))
    share = F.zip_with("votes", "all", lambda x, total: F.log((x + 1) / (total + F.col("values"))))
    return votes.join(F.broadcast(totals)).select(name, share.alias(f"{name}_share"))


def identify_languages(rows: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` with language, probability and accepted, for rows with text, declared and host.

    Any of the three may be null. A text without letters, or one that is best
    explained by no language, has the language ``und``. It is accepted all the same if it may
    be in a language that could not be learned: one that declares none, or one of which there
    is too little text. Texts without letters, and those that declare a known language but
    don't look like any, are not accepted.
    """
    host = F.lower("host")
    rows = rows.select(
        *(F.col(c).alias(f"_kept{i}") for i, c in enumerate(kept)),
        F.coalesce(F.regexp_extract(F.lower("declared"), "^[a-z]{2,3}", 0), F.lit("")).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.when(host.contains("."), F.substring_index(host, ".", -1)).alias("suffix"),
        F.col("text").cast("string").alias("text"),
    )
    languages, likelihoods, shares = triple_likelihoods(rows)
    classes = len(languages) + 1
    narrow = rows.drop("text").withColumns({"heard": F.array(F.lit(0.0)), "sounds": F.lit(None).cast("int"), "triples": F.lit(0).cast("long")})
    rows = stored(rows.mapInArrow(_hear(likelihoods, shares, narrow.columns), narrow.schema), "evidence")
    rows = rows.withColumn("may_be_unlearned", (F.col("triples") > 0) & ~F.col("declared").isin(languages))
    known = F.lit(1 - UNKNOWN_SHARE) / max(1, len(languages))
    equal = F.array(*[known] * len(languages), F.lit(UNKNOWN_SHARE))
    overall = _votes(rows, classes).select(_smoothed(F.col("votes"), equal, HOST_STRENGTH).alias("shares")).first()
    everywhere = F.array(*map(F.lit, overall.shares))
    located = rows.where("host is not null")
    by_host, by_domain = _votes(located, classes, "host", "domain"), _votes(located, classes, "domain")
    by_domain = by_domain.select("domain", _smoothed(F.col("votes"), everywhere, HOST_STRENGTH).alias("of_domain"))
    priors = by_host.join(by_domain, "domain").select("host", _smoothed(F.col("votes"), F.col("of_domain"), HOST_STRENGTH).alias("prior"))
    suffixes = _share_of_value(rows.where("suffix is not null"), "suffix", classes)
    declarations = _share_of_value(rows, "declared", classes)
    fused = looked_up(looked_up(looked_up(rows, priors, "host"), suffixes, "suffix"), declarations, "declared")
    silent = F.array(*[F.lit(0.0)] * classes)
    log_prior = F.transform(F.coalesce("prior", everywhere), lambda p: F.log(p))
    evidence = reduce(_plus, [F.col("heard"), log_prior, F.coalesce("suffix_share", silent), F.coalesce("declared_share", silent)])
    fused = fused.withColumn("total", evidence).withColumn("most", F.array_max("total"))
    sum_of_all = F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    language = F.array(*map(F.lit, [*languages, UNKNOWN]))[(F.array_position("total", F.col("most")) - 1).cast("int")]
    language = F.when(F.col("triples") > 0, language).otherwise(UNKNOWN)
    return fused.select(
        *(F.col(f"_kept{i}").alias(c) for i, c in enumerate(kept)),
        language.alias("language"), (1 / sum_of_all).alias("probability"), ((language != UNKNOWN) | F.col("may_be_unlearned")).alias("accepted"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """page_id, visible text, language declared in the markup and host of web pages."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _SCRIPTS_AND_TAGS, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"://([^/?#:]*)", 1).alias("host"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Adds to documents what the fusion needs: their source stands for the host."""
    return docs.withColumns({"declared": F.col("lang"), "host": F.col("source")})


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents without those that are in no language, with their own columns.

    A document goes if it has no letters, or if it says that it is in a language that the
    others show and isn't like any of them. Where languages can't be learned, all with
    letters stay.
    """
    rows = with_row_key(docs)
    found = identify_languages(document_evidence(rows), [ROW_KEY])
    return without_rows(rows, found.where("not accepted")).select(*docs.columns)


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document and every web page; the other kind's id is null."""
    docs = document_evidence(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang", "source"))
    pages = page_evidence(spark.read.parquet(f"{source_dir}/pages.parquet"))
    both = docs.drop("lang", "source").unionByName(pages, allowMissingColumns=True)
    return identify_languages(both, ["doc_id", "page_id"])
