"""Reply trees and transcripts. All chat turns are made up for the tests."""

import hashlib

from tillroll.llm.chat_format import (chain_turns, format_conversations, format_paths, read_transcripts,
                                      root_to_leaf_paths)

MESSAGES = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 2.0),
            (1, 4, 3, "user", "c", 0.0), (1, 5, 3, "user", "<turn>x<\\say>", 0.5), (2, 9, 8, "user", "z", None),
            (None, 1, None, None, None, None), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def said(spark, best):
    messages = spark.createDataFrame(MESSAGES, SCHEMA)
    read = read_transcripts(format_paths(messages, root_to_leaf_paths(messages, best)))
    return {(r.tree_id, r.leaf_id): ([t.text for t in r.turns], r.loss_text) for r in read.collect()}


def test_all_paths(spark):
    assert said(spark, None) == {
        (1, 2): (["q", "a"], "a"), (1, 4): (["q", "b", "c"], "b"), (1, 5): (["q", "b", "<turn>x<\\say>"], "b"),
        (2, 9): (["z"], ""), (None, 1): ([""], "")}


def test_best_path_by_mean_score(spark):
    assert set(said(spark, 1)) == {(1, 5), (2, 9), (None, 1)}


def test_long_chain(spark):
    turns = spark.range(300).selectExpr("1 as conv_id", "id as turn", "'user' as role", "string(id) as text")
    messages = chain_turns(turns)
    rows = read_transcripts(format_paths(messages, root_to_leaf_paths(messages))).collect()
    assert [t.text for t in rows[0].turns] == [str(i) for i in range(300)]


def test_conversations_round_trip(spark):
    odd = ["</turn>", "<\\/turn> \\ <turn>", "", None, "é\n<say>"]
    rows = [(1, i, "assistant" if i % 2 else "user", text, 0) for i, text in enumerate(odd)]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, m int"))
    row, texts = got.collect()[0], [text or "" for text in odd]
    turns = "".join(f"{r[2]}\n{text}\n" for r, text in zip(rows, texts))
    loss = texts[1] + texts[3]
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(turns.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
