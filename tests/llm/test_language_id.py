"""Language identification on small made-up corpora."""

import math

import numpy as np
import pyarrow as pa

from tillroll.llm.language_id import LanguageModel, hash_pieces, identify_languages

SENTENCES = {"en": "the quick brown fox jumps over the lazy dog and runs through that forest",
             "de": "der schnelle braune fuchs springt über den faulen hund und läuft durch einen wald",
             "es": "el rápido zorro marrón salta sobre el perro perezoso y corre por aquel bosque"}


def test_held_out_languages_and_odd_rows(spark):
    rows = [(i, " ".join(SENTENCES[lang].split()[i % 5:i % 5 + 6]), lang) for i in range(150)
            for lang in [list(SENTENCES)[i % 3]]]
    odd = [(-1, None, "en"), (-2, "", None), (-3, "123 !?", "de"), (-4, "x" * 1000 + " der hund", None)]
    docs = spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, text string, lang string")
    got = identify_languages(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    truth = {r[0]: r[2] for r in rows}
    assert all(r.lang_pred == truth[r.doc_id] for r in got if r.doc_id >= 0)
    assert {r.lang_pred for r in got if r.doc_id in (-1, -2, -3)} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs.selectExpr("doc_id", "text", "string(null) lang")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_words_and_pieces_of_any_length_take_part():
    pieces = {b"a", b"b", b"ab", b"abababab", b"b" * 30}
    tables = hash_pieces(pieces)
    chances = {size: 0.5 ** size for size in tables}
    logs = np.concatenate([np.full(len(t), math.log(chances[size])) for size, t in tables.items()])
    texts = ["ab", "abababab b", "ab" * 20 + "b" * 40, "a" * 3000]
    scores, bounds = LanguageModel(["xx"], tables, logs[:, None]).word_scores(pa.array(texts))
    words = [w for text in texts for w in text.encode().split()]
    assert bounds.tolist() == [0, 1, 3, 4, 5]
    for word, score in zip(words, scores[:, 0]):
        ways = [1]
        for end in range(1, len(word) + 1):
            ways.append(sum(ways[end - len(p)] for p in pieces if len(p) <= end and word[end - len(p):end] == p))
        assert math.isclose(score, math.log(ways[-1]) + len(word) * math.log(0.5), rel_tol=1e-5, abs_tol=1e-5)
