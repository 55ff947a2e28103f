"""Formatting reply trees as chat transcripts for training.

Messages form trees through the message that each answers. Iterative self-joins
enumerate the paths from root to leaf: in each step a message learns its
ancestor twice as far up, together with the score of the way there, so a tree of
depth d takes about log2(d) joins over message ids, and no text moves. Branches
are ranked by score, and each chosen path becomes one transcript.

A transcript marks turns with ``<turn>role<say>text</turn>``. Where a text or a
role holds a mark, a backslash goes behind its ``<``; reading takes it out again.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARK = r"<(\\*(?:turn|say|/turn)>)"
ESCAPED_MARK = r"<\\(\\*(?:turn|say|/turn)>)"
ANSWERS = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1")


def chain_turns(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: every turn
    answers the one before it. Rows that share a turn follow each other by role
    and text; a missing turn comes first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", "role", "text", number.alias("message_id")).select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def root_to_leaf_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The ``best`` paths of each tree (all with None), a row per message on a path:
    tree_id, leaf_id, depth_left (0 at the leaf) and message_id.

    Paths rank by the mean score of their messages, then by the smaller leaf id.
    A message whose parent isn't in its tree is a root. A missing tree id is a
    tree of its own, a missing score counts 0. ``message_id`` must be unique in
    its tree; messages that answer each other in a circle have no path.
    """
    spark = messages.sparkSession
    ids = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = ids.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"))
    # up: the ancestor 2**step messages above; length and total: of the way up to it.
    step = ids.join(known, ids.tree_id.eqNullSafe(known.t) & (ids.parent_id == known.m), "left").select(
        "tree_id", "message_id", F.col("m").alias("up"), F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total")).checkpoint()
    steps = [step]
    size = step.count()
    while 2 ** (len(steps) - 1) <= size and not step.where("up is not null").isEmpty():
        above = step.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("up").alias("next_up"),
                            F.col("length").alias("more"), F.col("total").alias("further"))
        step = step.join(above, step.tree_id.eqNullSafe(above.t) & (step.up == above.m), "left").select(
            "tree_id", "message_id", F.col("next_up").alias("up"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("further", F.lit(0.0))).alias("total")).checkpoint()
        steps.append(step)

    answered = steps[0].where("up is not null").select(F.col("tree_id").alias("t"), F.col("up").alias("m")).distinct()
    leaves = step.where("up is null").join(
        answered, step.tree_id.eqNullSafe(answered.t) & (step.message_id == answered.m), "left_anti")
    if best is not None:
        order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), "message_id")
        leaves = leaves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), F.lit(0).cast("long").alias("depth_left"),
                          "message_id")
    # The way back: each step adds, for every message found, the one 2**k above it.
    for k, step in enumerate(steps):
        above = step.where("up is not null").select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "up")
        paths = paths.unionByName(paths.join(
            above, paths.tree_id.eqNullSafe(above.t) & (paths.message_id == above.m)).select(
            "tree_id", "leaf_id", (F.col("depth_left") + 2 ** k).alias("depth_left"), F.col("up").alias("message_id"))
        ).checkpoint()
    return paths


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """One transcript per path: tree_id, leaf_id, ``transcript`` and ``loss_spans``,
    the places (start and length in code points) of the assistant's texts, on
    which a model is trained. A missing role or text is empty."""
    texts = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), F.col("role"),
                            escape(F.coalesce("role", F.lit(""))).alias("safe_role"),
                            escape(F.coalesce("text", F.lit(""))).alias("safe_text"))
    rows = paths.join(texts, paths.tree_id.eqNullSafe(texts.t) & (paths.message_id == texts.m)).select(
        "tree_id", "leaf_id", "depth_left", "role", F.length("safe_text").alias("length"),
        F.length("safe_role").alias("role_length"),
        F.concat(F.lit("<turn>"), "safe_role", F.lit("<say>"), "safe_text", F.lit("</turn>")).alias("piece"))
    earlier = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("depth_left"))
    begins = F.sum(F.length("piece")).over(earlier) - F.length("piece")
    placed = rows.withColumn("start", begins + F.col("role_length") + len("<turn><say>"))
    turns = placed.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("depth_left")).alias("at"), "piece", "start", "length", (F.col("role") == ANSWERS).alias("loss")
    ))).alias("turns"))
    return turns.select(
        "tree_id", "leaf_id", F.array_join(F.transform("turns", lambda x: x["piece"]), "").alias("transcript"),
        F.transform(F.filter("turns", lambda x: x["loss"]), lambda x: F.struct(x["start"], x["length"]))
        .alias("loss_spans"))


def read_transcripts(transcripts: DataFrame) -> DataFrame:
    """Transcripts read back: ``turns`` (role and text of each) and ``loss_text``,
    all text under the loss spans, unescaped."""
    def turn(piece: Column) -> Column:
        said = F.split(F.substr(piece, F.lit(len("<turn>") + 1)), "<say>")
        return F.struct(unescape(said[0]).alias("role"), unescape(said[1]).alias("text"))

    pieces = F.split("transcript", "</turn>")
    return transcripts.select(
        "tree_id", "leaf_id", "transcript",
        F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda x: unescape(
            F.substr("transcript", (x["start"] + 1).cast("int"), x["length"]))), "").alias("loss_text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every linear conversation (conv_id, turn, role, text), and return per
    conversation what its transcript holds when read back: turns, characters, and
    SHA-256 digests of all turns and of the text that a model is trained on."""
    messages = chain_turns(turns).checkpoint()
    read = read_transcripts(format_paths(messages, root_to_leaf_paths(messages)))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("transcript").cast("long").alias("formatted_chars"))
