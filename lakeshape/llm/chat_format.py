"""Chat formatting by prefix-target expansion, with built-in SQL functions only.

Every reply of the assistant becomes an example of its own: all turns before it
are the context, and only the reply's text counts for the loss. Turns after the
last reply end up in one more example without a trainable part, so the examples
hold the whole conversation.

A turn is written as its role, a line break and its text, between ``[INST]`` and
``[/INST]``, or ``<s>`` and ``</s>`` for the assistant. Such strings inside a
role or text get a backslash before them, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(\[/?INST\]|</?s>)"
ASSISTANT = "assistant"
OPEN_REPLY, CLOSE_REPLY = "<s>", "\n</s>\n"
OPEN_TURN, CLOSE_TURN = "[INST]", "\n[/INST]\n"
TURN = r"(?s)(?:\[INST\]|<s>)(.*?)\n(?:\[/INST\]|</s>)\n"


def escape(text: Column) -> Column:
    """One more backslash before each control string, and so before those that have some already."""
    return F.regexp_replace(text, r"(\\*)" + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)" + CONTROL, "$1$2")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Training examples from turns ``conv_id, turn, role, text``: one row per reply, and one for turns after the last.

    ``conv_id``, ``example`` (its last turn's place from 1), ``text``, ``loss_start`` and ``loss_length`` (code points of the text
    that count for the loss; length 0 without a reply) and ``last``, true for the example that holds all turns.
    Turns are ordered by number, then role and text; null numbers come first, null roles and texts are empty, repeated
    rows are turns of their own, and rows without a conversation id form one conversation.
    """
    is_reply = F.col("role") == ASSISTANT
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    written = turns.select(
        "conv_id", "turn", "role", "text",
        F.concat(
            F.when(is_reply, OPEN_REPLY).otherwise(OPEN_TURN), escape(F.col("role")), F.lit("\n"), escape(F.col("text")),
            F.when(is_reply, CLOSE_REPLY).otherwise(CLOSE_TURN),
        ).alias("written"),
    )
    joined = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "written"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.get("turns", i - 1)["role"] == ASSISTANT) | (i == F.size("turns")))
    examples = joined.select("conv_id", F.transform("turns", lambda t: t["written"]).alias("written"), F.size("turns").alias("n"), F.explode(ends).alias("example"))
    examples = examples.select(
        "conv_id", "example", (F.col("example") == F.col("n")).alias("last"),
        F.array_join(F.slice("written", F.lit(1), F.col("example")), "").alias("text"),
        F.get("written", F.col("example") - 1).alias("target"),
    )
    head = len(OPEN_REPLY) + len(ASSISTANT) + 1
    trainable = F.startswith("target", F.lit(OPEN_REPLY))
    return examples.select(
        "conv_id", "example", "text",
        F.when(trainable, F.length("text") - F.length("target") + head).otherwise(F.length("text")).alias("loss_start"),
        F.when(trainable, F.length("target") - head - len(CLOSE_REPLY)).otherwise(0).alias("loss_length"),
        "last",
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read from their text and loss spans alone.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the number and digest of all turns, the
    size and digest of the text under the loss, and the size of all examples together.
    """
    read = examples.select(
        "conv_id", "example", F.length("text").cast("long").alias("chars"),
        F.when(F.col("last"), F.regexp_extract_all("text", F.lit(TURN), F.lit(1))).alias("turns"),
        unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("chars").alias("formatted_chars"),
        F.max("turns").alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda part: part["loss"]), "").alias("loss"),
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(unescape(t), F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
