"""Benchmark passages against a comparison of every window with every item."""

import random
from collections import Counter

from tillroll.llm.decontamination import drop_contaminated, find_benchmark_passages


def expected(docs, items):
    found = set()
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            own = (item or "").lower().split()
            k = min(5, len(own))
            runs = lambda w: Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
            for at in range(max(len(words) - len(own), 0) + 1) if own else ():
                a, b = runs(words[at:at + len(own)]), runs(own)
                if sum((a & b).values()) >= 0.75 * sum((a | b).values()):
                    found.add((doc_id, item_id))
    return found


def made_up_tables():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefg", k=3))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 40)))) for i in range(20)]
    items += [(50, None), (51, ""), (52, "three short words"), (53, "x y " * 8)]
    docs = [(1000, None), (1001, ""), (1002, "Three SHORT words"), (1003, "x y " * 20)]
    for i in range(80):
        words = [word() for _ in range(rng.randint(0, 60))]
        if i % 2:
            leak = items[i % 20][1].upper().split()
            for _ in range(i % 5 == 0):
                leak[rng.randrange(len(leak))] = word()
            if i % 7 == 0:
                leak.insert(len(leak) // 2, word())
            at = rng.randint(0, len(words))
            words[at:at] = leak
        docs.append((i, " ".join(words)))
    for i in range(20):
        words = items[i][1].split()
        docs += [(100 + i, " ".join(words[:-1])), (200 + i, " ".join(words[i % 4:len(words) - i % 5]))]
    return docs, items


def test_matches_all_windows(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    assert len(want) > 20
    for at_once in (50_000, 7):
        assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(frame, benchmark, at_once).collect()} == want
    kept = drop_contaminated(frame, benchmark, 7)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_item_with_a_word_missing_at_its_end(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[20:]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = [tuple(r) for r in find_benchmark_passages(docs, benchmark).collect()]
    assert found == [(1, 7, 35 / 36, 0)]
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_passages(docs, benchmark).count() == 1
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
