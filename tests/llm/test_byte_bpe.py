"""The byte-level encoder against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from tillroll.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, ByteBpe, encode_documents, read_ranks, token_digests

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(FOLDER, RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(ranks, library):
    rng = random.Random(5)
    texts = ["", " ", "  a \n\n b\t", "a" * 999, " " * 70 + "x", "don't WE'LL", "é漢字🎉🎉 <|endoftext|>", "a\x1c b\x85 c\xa0",
             "".join(rng.choice("abcdeth") for _ in range(30_000))]
    texts += ["".join(rng.choice("ab'st \n\t\x1c\x85²½é,.!") for _ in range(rng.randint(1, 40))) for _ in range(5_000)]
    bpe = ByteBpe(ranks)
    for text, ids in zip(texts, bpe.encode_texts(texts)):
        assert ids == " ".join(map(str, library.encode_ordinary(text)))
        assert bpe.decode_text(ids) == text.encode()


def test_memory_keeps_results_the_same(ranks):
    bpe = ByteBpe(ranks)
    assert bpe.encode_texts(["one two two"]) == bpe.encode_texts(["one two two"])


def test_documents(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "two words", "x"), (3, "two words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sorted(map(tuple, token_digests(docs).collect()))
    empty, ids = hashlib.sha256(b"").hexdigest(), library.encode_ordinary("two words")
    full = (3, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(b"two words").hexdigest())
    assert got == [(1, 0, empty, empty), (2, 0, empty, empty), full, full]
    assert sorted((r.doc_id, r.token_ids) for r in encode_documents(docs).collect()) == [(1, []), (2, []), (3, ids), (3, ids)]
    assert token_digests(docs.limit(0)).count() == 0
