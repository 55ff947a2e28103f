"""Ranked search against scores of every document, computed word by word."""

import math
import random
import re
from collections import Counter

import numpy as np

from tillroll.llm import ranked_search
from tillroll.llm.ranked_search import ImpactLists, rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item in {i for i, _ in queries}:
        own = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_reading_ends_with_the_best_of_all(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 1)
    rng = np.random.default_rng(4)
    for _ in range(200):
        n_docs, n_terms, k = rng.integers(1, 40), rng.integers(1, 9), rng.integers(1, 6)
        doc, term = np.nonzero(rng.random((n_docs, n_terms)) < 0.4)
        impact, ids = rng.integers(0, 5, len(doc)) ** 3, rng.permutation(100)[:n_docs]
        terms = np.flatnonzero(rng.random(n_terms) < 0.7)
        scores = np.bincount(doc[np.isin(term, terms)], impact[np.isin(term, terms)], n_docs)
        want = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if s > 0)[:k]
        found = ImpactLists(doc, term, impact, ids, n_terms).best(terms, int(k))
        assert list(zip(*(x.tolist() for x in found))) == [(i, -s) for s, i in want]


def test_matches_scores_of_every_document(spark):
    rng = random.Random(3)
    vocabulary = [a + b for a in "abcdÉéß" for b in "aeiou1"]
    text = lambda most: " ".join(rng.choices(vocabulary, [1 / i for i in range(1, 43)], k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(300)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?! --"), (2003, "AA-ba_CA\x00da" * 3000), (None, "aa ba")]
    queries = [(i, text(12)) for i in range(25)]
    queries += [(3, "ca \t DA"), (30, None), (31, ""), (32, "nowhere"), (33, docs[0][1])]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(3)
    asked = spark.createDataFrame([(*r, 1) for r in queries], "item_id long, text string, doc_id int")
    for k, characters in ((10, 1 << 20), (3, 100)):
        got = [tuple(r) for r in rank_documents(frame, asked, k, characters).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(docs, queries, k)


def test_a_term_of_every_document_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "all " * i) for i in range(1, 60)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "ALL")], "item_id long, text string")
    assert {tuple(r) for r in rank_documents(docs, queries).collect()} == expected([(i, "all " * i) for i in range(1, 60)], [(1, "ALL")], 10)
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
