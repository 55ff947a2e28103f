"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from tillroll.llm.spelling import Acceptor, count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def expected(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_acceptor_finds_every_pair_once():
    rng = random.Random(5)
    for letters, most in (("ab", 6), ("abcé", 4), ("a", 9)):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(0, most))) for _ in range(60)})
        found = Acceptor(words).one_edit_apart()
        assert len(found) == len({frozenset(x) for x in found})
        assert {frozenset(x) for x in found} == {frozenset((i, j)) for i, a in enumerate(words) for j, b in enumerate(words)
                                                 if one_edit(a, b)}


def test_variants_match_all_pairs(spark):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abÉé", k=rng.randint(5, 8))): rng.choice((3, 4, 6, 7, 12, 30, 61)) for _ in range(500)}
    counts |= {"x" * n: 3 * 2 ** (n - 5) for n in range(5, 20)}  # a chain of forms
    counts |= {"y" * 60_000: 3, "y" * 60_001: 6, "lonely": 3}
    vocabulary = spark.createDataFrame([(*r, 0) for r in counts.items()], "word string, n long, near int")
    got = [tuple(r) for r in group_variants(vocabulary).collect()]
    assert len(got) == len(counts) and set(got) == expected(counts)


def test_counts_words_of_whole_texts(spark):
    texts = ["The Übung übung ÜBUNG don't STRASSE Straße 4abcde_fghij", None, "", "· ×÷×÷×", "ÀÿÀÿÀ " * 300_000] * 3
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(2)
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {tuple(r) for r in count_words(frame).collect()} == {(w, n) for w, n in words.items() if len(w) >= 5 and n >= 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([("once upon",)], "text string")
    assert group_variants(count_words(docs)).count() == 0
    assert group_variants(count_words(docs.limit(0))).columns == ["word", "form", "root", "n", "n_near", "form_n"]
