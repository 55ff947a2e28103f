"""Order MinHash fingerprints against a plain version of their parts, and of their purpose."""

import random

from pyspark.sql import functions as F

from tillroll.llm.order_minhash import PARTS, fingerprint, fingerprint_texts, likeness


def likenesses(spark, pairs):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").repartition(4)
    rows = frame.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()
    return [r.x for r in sorted(rows)]


def test_follows_edits_and_order(spark):
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base = [text(400) for _ in range(40)]
    join = " ".join

    def edits(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = "new"
        return words

    few = likenesses(spark, [(join(w), join(edits(w, 4))) for w in base])
    many = likenesses(spark, [(join(w), join(edits(w, 60))) for w in base])
    moved = likenesses(spark, [(join(w), join([x for i in range(0, 400, 8) for x in w[392 - i:400 - i]])) for w in base])
    other = likenesses(spark, list(zip(map(join, base), map(join, base[1:] + base[:1]))))
    mean = lambda x: sum(x) / len(x)
    # Two texts agree in a part if the two runs picked from all of theirs are in both.
    for found, changed in ((few, 4), (many, 60)):
        kept = (1 - changed / 400) ** 3
        assert abs(mean(found) - (kept / (2 - kept)) ** 2) < 0.05
    assert max(other) < 0.1
    # Blocks in reverse order share most runs of words, but few of them in their order.
    assert mean(moved) < 0.1


def test_repeated_runs_count_each(spark):
    line = "one line that stands here again and again "
    once, twice, many = likenesses(spark, [(line, line * 2), (line * 2, line * 2), (line * 50, line * 51)])
    assert once < 1 and twice == 1 and many > 0.8


def test_odd_texts(spark):
    texts = ["", None, " \n ", "one", "one two", "one two three", "é" * 100_000, "ha " * 300_000, "a b c d e f g", "x" * 5 + " \U0001f600"]
    rows = fingerprint_texts(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 2)], "id int, text string, words int")).collect()
    prints = {}
    for r in rows:
        assert len(r.fingerprint) == 8 * PARTS
        assert prints.setdefault(r.text, r.fingerprint) == r.fingerprint
    assert prints[""] == prints[None] == prints[" \n "] == "0" * 8 * PARTS
    assert len(set(prints.values())) == len(prints) - 2
