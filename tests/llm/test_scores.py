from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from patrolscope.llm import quality_rules, toxicity
from patrolscope.llm.labelled import is_held_out, training_sample


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: some toxic for one made-up insult, some bad for their symbols."""
    chance, rows = random.Random(5), []
    for doc_id in range(600):
        sentences = [" ".join(chance.choices("river tree house cloud stone bread light paper".split(), k=8)) for _ in range(6)]
        toxic, good = chance.random() < 0.2, chance.random() < 0.7
        if toxic:
            sentences[chance.randrange(6)] += " " + chance.choice(["grumblehead", "nitwock"])
        text = ". ".join(sentences) if good else "$$ ".join(sentences).replace(" ", "## ")
        rows.append((doc_id, text, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def accuracy(scored, labels, label):
    joined = scored.join(labels, scored["key"] == labels["doc_id"]).where(is_held_out(F.col("key")))
    return joined.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]


def test_quality_of_held_out_documents(labelled, odd_docs):
    scored = quality_rules.score_quality(labelled.select("doc_id", "text"), labelled)
    assert accuracy(scored, labelled, "quality") > 0.98
    scores = quality_rules.score_quality(odd_docs, labelled).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 for r in scores)


def test_quality_without_labels_is_a_constant(labelled):
    scored = quality_rules.score_quality(labelled, labelled.limit(0)).agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert tuple(scored) == (0.5, 0.5, 600)


def test_tree_paths_become_rules():
    text = "Tree\n  If (feature 0 <= 0.5)\n   If (feature 0 <= 0.2)\n    Predict: 1.0\n   Else (feature 0 > 0.2)\n    Predict: 0.0\n  Else (feature 0 > 0.5)\n   Predict: 1.0\n"
    rules = {rule.conditions for rule in quality_rules.tree_rules(text, ["a"])}
    assert rules == {(("a", False, 0.5),), (("a", False, 0.2),), (("a", False, 0.5), ("a", True, 0.2)), (("a", True, 0.5),)}


def test_toxic_sentences_are_found_in_held_out_documents(labelled, odd_docs):
    model = toxicity.fit_toxicity(toxicity.labelled_texts(labelled, labelled.select("doc_id", "toxic")))
    scored = toxicity.score_toxicity(labelled, model)
    assert accuracy(scored, labelled, "toxic") > 0.98
    row = scored.join(labelled, scored["key"] == labelled["doc_id"]).where("toxic = 1 and quality = 1").first()
    blamed = [row.text.encode()[span.start : span.end].decode() for span in row.offending]
    assert len(blamed) == 1 and ("grumblehead" in blamed[0] or "nitwock" in blamed[0])
    scores = {r.key: r.score for r in toxicity.score_toxicity(odd_docs, model).collect()}
    assert scores[3] == scores[4] == 0 and len(scores) == 8


def test_toxicity_without_labels(labelled):
    model = toxicity.fit_toxicity(toxicity.labelled_texts(labelled, labelled.select("doc_id", "toxic").limit(0)))
    assert toxicity.score_toxicity(labelled, model).where("score > 0.5").count() == 0


def test_training_sample_leaves_out_what_it_must(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (7, None), (8, 1)], "doc_id long, toxic int")
    keys = {r.key for r in training_sample(labels, "toxic").collect()}
    held_out = {r.doc_id for r in labels.where(is_held_out(F.col("doc_id"))).collect()}
    assert keys == set(range(50)) - held_out - {8}
    assert training_sample(labels, "toxic", most=5).count() == 5
