"""The reports over a folder of small made-up tables, against plain versions of what they tell."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from patrolscope.llm import (
    decontamination,
    exact_dedup,
    language_evidence,
    quality_rules,
    sequence_packing,
    simhash,
    toxicity,
    url_reputation,
    web_archives,
)
from patrolscope.llm.storage import work_folder
from patrolscope.llm.tokens import word_tokenizer_path

WORDS = "the old house near river where children play under grey morning sky and birds sing while rain falls on green hills".split()
PASSAGE = "which of these planets has the most moons and the longest day of all planets"
A_TO_Z = {upper: upper + 32 for upper in range(65, 91)}


def documents():
    """Invented English prose with exact and near copies, a benchmark passage, and odd rows."""
    chance = random.Random(6)
    texts = [" ".join(chance.choices(WORDS, k=chance.randrange(30, 400))) for _ in range(40)]
    texts += [texts[0].upper(), texts[0], texts[1] + " again", PASSAGE + " " + " ".join(WORDS), None, "", "?!", "long " * 6000, "Ünï 漢字 text"]
    return [(i, text, "en" if i % 5 else None, f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]


def pages():
    long = "<p>" + "invented page " * 100
    urls = ["http://a.example.org/es/1", "https://B.com/fr/x?y", "http://c.com/de/1", "http://example.org/en/12", "no scheme", None, "http://x.net/a"]
    htmls = [long, long, "short", "short", None, long + "x", long]
    return [(i, urls[i % 7], htmls[i * 3 % 7]) for i in range(30)]


@pytest.fixture(scope="module")
def tables(spark):
    folder = work_folder(spark, "tables")
    benchmark = [(1, PASSAGE), (2, "Birds sing!"), (3, None), (4, "nothing of this kind is there at all")]
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(40)]
    for name, rows, schema in (
        ("documents", documents(), "doc_id long, text string, lang string, source string, n_chars long"),
        ("pages", pages(), "page_id long, url string, html string"),
        ("benchmark", benchmark, "item_id long, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folder}/empty/{name}.parquet")
    return folder


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))


def test_url_verdicts(spark, tables):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    for row in url_reputation.url_verdicts(spark, tables).collect():
        url = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages()[row.page_id][1] or "")
        host, path = (url[1].translate(A_TO_Z), url[2]) if url else ("", "")
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fitting, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


def test_long_suffixes_have_domains_of_their_own(spark):
    outcomes = [(f"h{i}.bad.co.uk", True) for i in range(30) for _ in range(5)] + [(f"h{i}.good.co.uk", False) for i in range(30) for _ in range(5)]
    outcomes += [("new.bad.co.uk", None), ("new.good.co.uk", None)]
    shares = {r.host: r.share for r in url_reputation.host_reputation(spark.createDataFrame(outcomes, "host string, blocked boolean")).collect()}
    assert shares["new.bad.co.uk"] > 0.8 > 0.2 > shares["new.good.co.uk"]


def test_packed_documents(spark, tables):
    encode = Tokenizer.from_file(word_tokenizer_path()).encode
    ids = {i: [*encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in documents()}
    sequences = defaultdict(list)
    for r in sequence_packing.packed_documents(spark, tables).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.start, r.length) == (4096 * r.piece, len(piece))
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert all(offset == sum(length for at, length in places if at < offset) for offset, _ in places)
        assert sum(length for _, length in places) <= 4096
    total = sum(map(len, ids.values()))
    assert sum(length for places in sequences.values() for _, length in places) == total
    assert len(sequences) == -(-total // 4096)


def test_archived_pages(spark, tables):
    payloads = {i: (html or "").encode() for i, _, html in pages()}
    wanted = set()
    for i, payload in payloads.items():
        keeper = max(j for j, other in payloads.items() if other == payload) if len(payload) >= 1000 else i
        wanted.add((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if keeper != i else "response", keeper if keeper != i else None))
    found = web_archives.archived_pages(spark, tables)
    assert {tuple(r)[:5] for r in found.collect()} == wanted


def test_short_pages_do_not_meet_in_one_task(spark):
    rows = spark.range(10_000).selectExpr("id", "cast(if(id % 20 = 0, repeat('long ', 300), concat('short ', id)) as binary) payload")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = web_archives.with_revisits(rows, "id", "payload").groupBy(spark_partition()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in sizes) == 10_000 and max(r["count"] for r in sizes) < 4_000


def spark_partition():
    from pyspark.sql import functions as F

    return F.spark_partition_id()


def test_exact_duplicate_report(spark, tables):
    texts = {i: (text or "").translate(A_TO_Z) for i, text, *_ in documents()}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    wanted = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    assert {tuple(r) for r in exact_dedup.exact_duplicate_report(spark, tables).collect()} == wanted


def test_contamination_report(spark, tables):
    benchmark = {"1": PASSAGE, "2": "Birds sing!", "4": "nothing of this kind is there at all"}
    for row in decontamination.contamination_report(spark, tables).collect():
        words = words_of(documents()[row.doc_id][1])
        hit, items = set(), []
        for item, text in benchmark.items():
            passage = words_of(text)
            length = min(13, len(passage))
            windows = {tuple(passage[i : i + length]) for i in range(len(passage) - length + 1)}
            at = [i for i in range(len(words) - length + 1) if tuple(words[i : i + length]) in windows]
            hit |= {i + j for i in at for j in range(length)}
            items += [item] if at else []
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_near_duplicate_report(spark, tables):
    prints = {}
    for i, text, *_ in documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
        runs = [" ".join(words[j : j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = {tuple(r) for r in simhash.near_duplicate_report(spark, tables).collect()}
    assert found == {(i, f"{prints[i]:016x}", component[i]) for i in prints}


@pytest.mark.parametrize(("report", "least"), [(quality_rules.quality_scores, 0.3), (toxicity.toxicity_scores, 0.5)])
def test_scores_cover_every_document(spark, tables, report, least):
    rows = report(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in documents()]
    for r in rows:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


@pytest.mark.parametrize("report", [
    url_reputation.url_verdicts, sequence_packing.packed_documents, web_archives.archived_pages, exact_dedup.exact_duplicate_report,
    decontamination.contamination_report, simhash.near_duplicate_report, language_evidence.text_languages, quality_rules.quality_scores,
    toxicity.toxicity_scores,
])
def test_empty_tables_give_empty_reports(spark, tables, report):
    assert report(spark, f"{tables}/empty").collect() == []


def test_documents_stay_where_no_language_can_be_learned(spark):
    rows = [(i, text, lang, "a") for i, text, lang, *_ in documents()[:20]]
    for language in ("en", None, "xx"):
        docs = spark.createDataFrame([(i, text[:60], language, source) for i, text, _, source in rows], "doc_id long, text string, lang string, source string")
        assert language_evidence.drop_unidentified(docs).count() == 20


def test_corpus_pipeline(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    gone = {0, 40, 43, 44, 45, 46}  # copies of 41, the benchmark's passage, no letters
    near = simhash.near_duplicate_report(spark, tables).where("component_id <> doc_id").collect()
    assert {i for i, *_ in documents()} - gone - {r.doc_id for r in near} <= packed
    assert not packed & gone and 41 in packed
    assert corpus_pipeline.run(spark, f"{tables}/empty").count() == 0
