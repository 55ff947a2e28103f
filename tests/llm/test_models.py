"""Learned scores: held-out accuracy, and odd rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm.quality_model import score_quality
from tillroll.llm.toxicity import drop_toxic, score_toxicity

PLAIN = "the house in the town was old and {} people went by it with {} dogs for a walk on that day of {}"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: every fifth shouts, every fourth insults."""
    rows, labels = [], []
    for i in range(600):
        text = PLAIN.format(*(f"w{i * k % 97}" for k in (1, 2, 3)))
        if i % 4 == 0:
            text += " you grobian" + "abcdefgh"[i // 4 % 8]
        rows.append((i, " ".join(f"{w.upper()}!!" for w in text.split()) if i % 5 == 0 else text, "x"))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None), (None, "a b", None), rows[0]],
                                 "doc_id long, text string, score string")
    return docs, spark.createDataFrame([*labels, (3, None, None), labels[1]], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, at", [(score_quality, 1), (score_toxicity, 2)])
def test_held_out_accuracy(corpus, score, at):
    docs, labels = corpus
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    truth = {r[0]: r[at] for r in labels.dropna().collect()}
    held_out = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert sum(held_out) > 0.95 * len(held_out)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_without_labels_or_documents(corpus, score):
    docs, labels = corpus
    assert score(docs, labels.limit(0)).count() == docs.count()
    assert score(docs.limit(0), labels).count() == 0


def test_toxic_documents_are_dropped(corpus):
    docs, labels = corpus
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {-1, -2, None} <= ids and sum(i % 4 == 0 for i in ids if i and i > 0) < 10 and len(ids) > 430


def test_toxicity_is_learned_from_all_labelled_documents(spark):
    """Made-up insults: one stands only in documents far down in any fixed order of the
    ids' hashes, one only in long texts."""
    ids = [r.id for r in spark.range(2500).orderBy(F.xxhash64("id")).collect()]
    plain = lambda i: PLAIN.format(*(f"w{i * k % 97}" for k in (1, 2, 3)))
    insults = {i: "grobian" if at < 2000 else "zankteufel" for at, i in enumerate(ids)}
    docs = spark.createDataFrame([(i, f"{plain(i)} you {insults.get(i, 'friend')}") for i in range(5000)], "doc_id long, text string")
    rows = score_toxicity(docs, docs.select("doc_id", (F.col("doc_id") < 2500).cast("int").alias("toxic"))).where("held_out").collect()
    late = [r.predicted for r in rows if insults.get(r.doc_id) == "zankteufel"]
    assert sum(late) > 0.95 * len(late) > 50 and sum(r.predicted for r in rows if r.doc_id >= 2500) < 10
    long = spark.createDataFrame([(i, "so " * 5100 + ("grobian" if i % 2 else "friend")) for i in range(60)], "doc_id long, text string")
    rows = score_toxicity(long, long.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))).collect()
    assert all(r.predicted == r.doc_id % 2 for r in rows)
