"""Turning conversations into training examples, one for each assistant reply.

An example is the text of the conversation up to and including one reply, in
which only that reply is trained on.  A turn is written as

    <s>role|text</s>

Strings inside a text that a tokenizer could take for control tokens get a
backslash after their first character, and reading the text back takes one away,
so every text comes back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings that are escaped in texts: ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, each also with backslashes inside.
_PLAIN = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"
_TURN = r"(?s)<s>([^|]*)\|(.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns, text, loss_start, loss_chars)``, a row for each assistant turn.

    ``text`` holds the first ``turns`` turns.  The model trains on the
    ``loss_chars`` characters after the first ``loss_start``: the last reply.
    A conversation that does not end with an assistant turn gets one more row,
    with all its turns and nothing to train on, so that no turn is lost.

    Turns are ordered by ``turn``, then role and text; a null number comes first.
    A null role or text is empty.  Repeated rows are turns of their own.  Rows
    with a null ``conv_id`` are one conversation.  Other columns are not read.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("all"))
    opening = lambda t: F.concat(F.lit("<s>"), F.url_encode(t["role"]), F.lit("|"))
    parts = F.transform("all", lambda t: F.struct(t["role"].alias("role"), opening(t).alias("opening"), escape(t["text"]).alias("text")))
    placed = gathered.select("conv_id", parts.alias("parts")).select("conv_id", "parts", F.posexplode("parts").alias("place", "last"))
    trained = F.col("last.role") == "assistant"
    examples = placed.where(trained | (F.col("place") == F.size("parts") - 1))
    context = F.array_join(
        F.transform(F.slice("parts", F.lit(1), F.col("place")), lambda t: F.concat(t["opening"], t["text"], F.lit("</s>"))), ""
    )
    before = examples.select("conv_id", "place", "last", F.concat(context, "last.opening").alias("before"), trained.alias("trained"))
    return before.select(
        "conv_id",
        (F.col("place") + 1).cast("long").alias("turns"),
        F.concat("before", "last.text", F.lit("</s>")).alias("text"),
        F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("trained"), F.length("last.text")).otherwise(0).cast("long").alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as structs of ``role`` and ``text``."""
    turns = F.arrays_zip(F.regexp_extract_all(text, F.lit(_TURN), F.lit(1)).alias("role"), F.regexp_extract_all(text, F.lit(_TURN), F.lit(2)).alias("text"))
    return F.transform(turns, lambda t: F.struct(F.url_decode(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``n_turns`` and ``turns_sha256`` cover every turn (role, newline, text,
    newline), ``loss_chars`` and ``loss_sha256`` the text that is trained on, and
    ``formatted_chars`` the length of all examples.
    """
    reply = unescape(F.expr("substring(text, cast(loss_start as int) + 1, cast(loss_chars as int))"))
    joined = examples.groupBy("conv_id").agg(
        F.max_by("text", "turns").alias("whole"),
        F.sort_array(F.collect_list(F.struct("turns", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    read = joined.select("conv_id", read_turns(F.col("whole")).alias("all"), F.array_join("replies.reply", "").alias("loss"), "formatted_chars")
    lines = F.array_join(F.transform("all", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("all").cast("long").alias("n_turns"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
