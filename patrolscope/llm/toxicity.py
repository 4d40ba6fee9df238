"""Finds toxic sentences although only whole documents are labelled.

A document is a bag of sentences and toxic if any of them is: the sentences'
probabilities are combined by noisy-or, and the weights of words are fitted so that the
combined probability meets the documents' labels. The fitted sentence scores then tell
which sentences are to blame.

Words are known by hashes. Those that may carry weight are chosen by how much more often
toxic documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolscope.llm.labelled import SAMPLE_DOCUMENTS, is_held_out, training_sample
from patrolscope.llm.storage import stored
from patrolscope.llm.word_arrays import Words, find_words, text_slices

VOCABULARY, LEAST_DOCUMENTS = 2_000, 3
STEPS, RATE, PENALTY = 400, 0.1, 0.02
#: The logit of a sentence without any known word, at the start of the fit.
CALM = -8.0
OFFENDING = TOXIC_FROM = 0.5
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", dtype=np.uint8))


@dataclass
class Sentences:
    """Sentences of a slice that have words: the row and first word of each, and each word's sentence."""

    rows: np.ndarray
    firsts: np.ndarray
    of_word: np.ndarray


def find_sentences(data: np.ndarray, words: Words) -> Sentences:
    """A sentence ends with its text, a line or one of ``.!?``."""
    if len(words.starts) == 0:
        return Sentences(words.rows, words.starts, words.starts)
    ends = np.cumsum(_ENDS[data], dtype=np.int64)[words.starts]
    new = np.ones(len(ends), dtype=bool)
    new[1:] = (np.diff(ends) != 0) | (np.diff(words.rows) != 0)
    firsts = np.flatnonzero(new)
    return Sentences(words.rows[firsts], firsts, np.cumsum(new) - 1)


def known_words(words: Words, sentences: Sentences, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sentence, place in the sorted vocabulary) of each known word, once a sentence."""
    if len(vocabulary) == 0 or len(words.hashes) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    near = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[near] == words.hashes)
    pairs = np.unique(sentences.of_word[at] * len(vocabulary) + near[at])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


@dataclass
class ToxicityModel:
    """Sorted word hashes with their weights, and the logit of a sentence without any."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple[int, int]]]]:
        """Each text's probability, and its offending sentences as spans of bytes."""
        words = find_words(data, offsets)
        sentences = find_sentences(data, words)
        logits = np.full(len(sentences.rows), self.bias)
        where, which = known_words(words, sentences, self.vocabulary)
        np.add.at(logits, where, self.weights[which])
        calm = np.bincount(sentences.rows, weights=_softplus(logits), minlength=len(offsets) - 1)
        lasts = np.append(sentences.firsts[1:], len(words.starts)) - 1
        spans: dict[int, list[tuple[int, int]]] = {}
        for at in np.flatnonzero(logits >= np.log(OFFENDING / (1 - OFFENDING))).tolist():
            row = int(sentences.rows[at])
            begin = offsets[row]
            spans.setdefault(row, []).append((int(words.starts[sentences.firsts[at]] - begin), int(words.ends[lasts[at]] - begin)))
        return -np.expm1(-calm), spans


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic, clean): how many documents of either kind in a slice have the word."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            pairs = np.unique(np.stack([words.hashes, words.rows.astype(np.uint64)]), axis=1)
            known, place = np.unique(pairs[0], return_inverse=True)
            toxic = labels[first + pairs[1].astype(np.int64)]
            of_toxic = np.bincount(place, weights=toxic, minlength=len(known)).astype(np.int64)
            total = np.bincount(place, minlength=len(known))
            yield pa.RecordBatch.from_arrays(
                [pa.array(known.view(np.int64)), pa.array(of_toxic), pa.array(total - of_toxic)], names=["word", "toxic", "clean"]
            )


def telling_words(docs: DataFrame, most: int = VOCABULARY) -> np.ndarray:
    """Sorted hashes of the words that set toxic documents apart, by the z-score of their log odds."""
    totals = docs.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    toxic, clean = totals[0], totals[1] - totals[0]
    counts = docs.mapInArrow(_count_words, "word long, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    score = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = counts.where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("score", score).where("score > 1")
    found = [row.word for row in chosen.orderBy(F.desc("score"), "word").limit(most).collect()]
    return np.sort(np.array(found, dtype=np.int64).view(np.uint64))


def _bags(vocabulary: np.ndarray):
    """(label, sentences, at, words): a document's number of sentences and its known words by sentence."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label")
            for first, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets)
                sentences = find_sentences(data, words)
                count = len(offsets) - 1
                where, which = known_words(words, sentences, vocabulary)
                cuts = np.searchsorted(sentences.rows[where], np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [labels.slice(first, count), pa.array(np.bincount(sentences.rows, minlength=count)),
                     pa.ListArray.from_arrays(cuts, pa.array(where)), pa.ListArray.from_arrays(cuts, pa.array(which))],
                    names=["label", "sentences", "at", "words"],
                )

    return bags


def fit_noisy_or(labels: np.ndarray, sentences: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], words: int) -> tuple[np.ndarray, float]:
    """Word weights and bias by gradient steps on the documents' likelihood.

    ``bags`` has each document's known words: the sentence they stand in, and which they are.
    """
    docs, places, which, seen = [], [], [], 0
    for doc, (at, word) in enumerate(bags):
        own, place = np.unique(np.asarray(at, dtype=np.int64), return_inverse=True)
        docs.append(np.full(len(own), doc))
        places.append(place + seen)
        which.append(np.asarray(word, dtype=np.int64))
        seen += len(own)
    docs, places, which = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (docs, places, which))
    plain = sentences - np.bincount(docs, minlength=len(labels))
    parameters, mean, square = np.append(np.full(words, 1.0), CALM), np.zeros(words + 1), np.zeros(words + 1)
    for step in range(1, STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        logits = bias + np.bincount(places, weights=weights[which], minlength=seen)
        total = np.bincount(docs, weights=_softplus(logits), minlength=len(labels)) + plain * _softplus(bias)
        pull = np.where(labels > 0, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        slopes = pull[docs] / (1 + np.exp(-logits))
        gradient = np.append(
            np.bincount(which, weights=slopes[places], minlength=words) + PENALTY * weights,
            slopes.sum() + (pull * plain).sum() / (1 + np.exp(-bias)),
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity(docs: DataFrame) -> ToxicityModel:
    """Learns from a bounded sample of documents with a ``text`` and a ``label`` of 0.0 or 1.0."""
    vocabulary = telling_words(docs)
    rows = docs.mapInArrow(_bags(vocabulary), "label double, sentences long, at array<long>, words array<long>").toPandas()
    bags = list(zip(rows["at"], rows["words"], strict=True))
    weights, bias = fit_noisy_or(rows["label"].to_numpy(), rows["sentences"].to_numpy(), bags, len(vocabulary))
    return ToxicityModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, offending) of every document; offending sentences are spans of UTF-8 bytes.

    A text without words, null or empty ones too, has the score 0.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [np.zeros(0)], []
            for _, data, offsets in text_slices(batch.column(1)):
                found, blamed = model.score(data, offsets)
                scores.append(found)
                offending += [[{"start": a, "end": b} for a, b in blamed.get(row, ())] for row in range(len(found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores)), pa.array(offending, spans)], names=["key", "score", "offending"]
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double, offending array<struct<start: long, end: long>>")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, label) of the training sample."""
    sample = F.broadcast(training_sample(labels, "toxic", most).withColumnRenamed("key", "doc_id"))
    return stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label"), "sample")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity score and offending sentences, and whether it was held out from the training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels))).select(
        F.col("key").alias("doc_id"),
        is_held_out(F.col("key")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "offending",
    )
