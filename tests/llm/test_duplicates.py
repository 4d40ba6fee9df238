from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from patrolscope.llm import exact_dedup, simhash
from patrolscope.llm.components import component_roots
from patrolscope.llm.storage import work_folder


def test_equal_texts_keep_the_greatest_key(odd_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    found = {(r.key, r.keep.key, r.copies) for r in rows}
    assert len(rows) == odd_docs.count()
    assert found == {(1, 2, 3), (2, 2, 3), (None, 2, 3), (3, 4, 2), (4, 4, 2), (5, 5, 1), (6, 6, 2), (None, None, 1), (9, 9, 1)}
    digest = next(bytes(r.digest) for r in rows if r.key == 3)
    assert digest == hashlib.sha256(b"").digest()


def test_dropping_copies_keeps_one_row_of_each_text(odd_docs):
    kept = exact_dedup.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {2: 1, 4: 1, 5: 1, 6: 1, None: 1, 9: 1}
    assert exact_dedup.drop_exact_duplicates(odd_docs.limit(0)).count() == 0


def test_state_outlives_the_stream(spark, odd_docs):
    state, landing = work_folder(spark, "state"), work_folder(spark, "landing")
    schema = exact_dedup.arrivals(odd_docs).schema
    for _ in range(2):
        exact_dedup.arrivals(odd_docs).write.mode("append").parquet(landing)
        exact_dedup.remember(spark.readStream.schema(schema).parquet(landing), state)
    copies = exact_dedup.remembered(spark, state).agg(F.sum("copies"), F.count("*")).first()
    assert tuple(copies) == (20, 6)


def test_different_texts_under_one_digest_stop_the_job(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: F.lit("00" * 32))
    with pytest.raises(PySparkException, match="two different texts"):
        exact_dedup.exact_duplicates(docs).collect()


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one two three", "a b c d", "A b c d e\tf\x0bg h", "ß ñ İ x y " * 9])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_fingerprints_finds_each_close_pair_once(spark):
    base = [0, 0x0123456789ABCDEF, 0x7FFFFFFFFFFFFFFF, -1, -(1 << 63)]
    near = [b ^ sum(1 << bit for bit in bits) for b in base[:3] for bits in ((0,), (1, 9), (3, 20, 37, 54), (0, 8, 16, 24, 32), (60, 61, 62))]
    values = sorted({*base, *near})
    wanted = {(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    pairs = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert len(pairs) == len(wanted)
    assert {tuple(sorted(p)) for p in pairs} == wanted


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 101), (7, 7), (200, 200), (None, 3)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 200}


def test_near_duplicates(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # 1 and 2 are equal, 3, 4 have no words; whether 6 is close to 1 is up to its fingerprint.
    fingerprints = {r.doc_id: plain_fingerprint(r.text or "") for r in odd_docs.collect() if r.doc_id}
    close = (fingerprints[1] ^ fingerprints[6]).bit_count() <= 4
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 5, 9, None] + [6] * (not close))
    assert simhash.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_the_fingerprint_index_is_never_sent_to_every_task(spark):
    pairs = simhash.near_fingerprints(spark.range(100).select("id"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_are_joined_by_shuffle(odd_docs):
    found = simhash.near_duplicates(odd_docs, "doc_id")
    assert "SortMergeJoin [fingerprint" in found._jdf.queryExecution().executedPlan().toString()
