"""Near-duplicate components against all pairs of small tables."""

import random

from tillroll.llm import similarity_join
from tillroll.llm.similarity_join import keep_one_of_each, link_documents, one_of_equal, still_apart, with_partner


def expected(rows):
    """Compare all pairs, then join what is linked."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    shared = [word() for _ in range(30)]
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Two words"), (5, "two  WORDS"), (6, "two words more")]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 120))]
        if rng.random() < 0.4:
            base += shared
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string")
    assert sorted(map(tuple, link_documents(docs).collect())) == expected(rows)


def test_lists_longer_than_a_block(spark, monkeypatch):
    """One family of near copies, most of them not similar enough to any other, so that
    the members left over are compared in several blocks."""
    monkeypatch.setattr(similarity_join, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(similarity_join, "NARROW_MEMBERS", 10)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for doc_id in range(60):
        copy = list(base)
        for _ in range(rng.choice((1, 2, 5, 6, 7))):
            copy[rng.randrange(len(copy))] = f"x{rng.random()}"
        rows.append((doc_id, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, link_documents(docs).collect())) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "x")],
                                 "doc_id long, text string")
    got = sorted(map(tuple, link_documents(docs).collect()), key=str)
    assert got == sorted([(7, 2, 7), (7, 2, 7), (None, 2, 7), (9, 1, 9)], key=str)
    assert sorted(str(r.doc_id) for r in keep_one_of_each(docs).collect()) == ["7", "9", "None"]
    assert link_documents(docs.limit(0)).count() == 0


def test_lists_with_equal_groups_are_kept_once(spark):
    lists = spark.createDataFrame(
        [(1, 7, 3), (1, 8, 4), (2, 7, 1), (2, 8, 2), (3, 7, 5), (3, 8, 5), (3, 9, 0),  # 2 stands before 1 in both groups
         (4, 5, 0), (4, 5, 0), (5, 6, 0), (5, 6, 0)], "token long, group_id long, before long")
    assert sorted({r.token for r in one_of_equal(lists).collect()}) == [2, 3, 4, 5]
    assert one_of_equal(lists).count() == 9


def test_only_groups_that_fit_another_stay_in_a_list(spark):
    """Sets of 100 shingles that first meet at their 20th share at most 80, of 120 in all."""
    rows = [(1, 1, 100, 19), (1, 2, 100, 19), (2, 3, 100, 0), (2, 4, 100, 14), (3, 5, 100, 0), (3, 6, 134, 0),
            (4, 7, 75, 0), (4, 8, 100, 25), (5, 9, 100, 15), (5, 10, 100, 0)]
    dealt = spark.createDataFrame([(t, g, (size << 32) + before) for t, g, size, before in rows],
                                  "token long, group_id long, place long")
    lists = one_of_equal(with_partner(dealt, 75))
    assert sorted(map(tuple, lists.collect())) == [(2, 3, 0), (2, 4, 14), (4, 7, 0), (4, 8, 25)]


def test_partners_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(150), group, size, rng.randrange(size // 4 + 1))
            for group in range(600) for size in [rng.randint(4, 60)]]
    dealt = spark.createDataFrame([(t, g, (size << 32) + before) for t, g, size, before in rows],
                                  "token long, group_id long, place long")
    needed = {(t, g) for t, g, size, before in rows for u, h, other, place in rows
              if t == u and g != h and 175 * min(size - before, other - place) >= 75 * (size + other)}
    kept = {(r.token, r.group_id) for r in with_partner(dealt, 75).collect()}
    assert needed and needed <= kept and len(kept) < len(rows) * 0.7


def test_joined_lists_are_left_out_of_later_rounds(spark):
    placed = spark.createDataFrame([(1, 7, 7), (1, 8, 7), (2, 7, 7), (2, 9, 9)], "token long, set_id long, root long")
    assert sorted(map(tuple, still_apart(placed).collect())) == [(2, 7, 7), (2, 9, 9)]
