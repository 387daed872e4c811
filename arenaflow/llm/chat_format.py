"""Chat transcripts from a table of turns, written with Spark expressions only.

A conversation's turns are collected as structs, sorted, merged where neighbours have the same role, and
concatenated. The template is::

    ### role: text </turn>

with a line feed after each turn. Texts that were merged into one turn stand side by side with `` </and> ``
between them, so the original turns can be read back. Control strings inside a text are escaped with a
backslash: a backslash itself, ``#`` before ``##``, and ``<`` before ``/turn>`` or ``/and>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, SEP, NEXT, CLOSE = "### ", ": ", " </and> ", " </turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape the control strings in a text; :func:`unescape` restores it exactly."""
    return F.regexp_replace(text, r"(\\|#(?=##)|<(?=/(?:turn|and)>))", r"\\$1")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(role, r"([\\:#<])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = LEARNED_ROLE,
) -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss_spans).

    ``loss_spans`` lists (start, length) in characters of each text of ``learned_role`` inside
    ``formatted``, without marks; a loss mask covers exactly these. Null texts and roles count as empty.
    Turns of equal number are ordered by role, then text, and repeated rows stay repeated turns. Rows with
    a null conversation id form one conversation. An empty table gives no rows. One conversation is one
    training example, so its turns are brought together in one row.
    """
    turns = df.select(
        F.col(conv).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    # Each turn opens a block when its role differs from the turn before it, else it joins that block.
    def written(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        after = F.get(F.col("turns"), i + 1)["role"]
        head = F.when(before == t["role"], F.lit("")).otherwise(
            F.concat(F.lit(OPEN), escape_role(t["role"]), F.lit(SEP))
        )
        tail = F.when(after == t["role"], F.lit(NEXT)).otherwise(F.lit(CLOSE))
        return F.struct(
            head.alias("head"), escape(t["text"]).alias("body"), tail.alias("tail"),
            (t["role"] == learned_role).alias("learned"),
        )

    parts = chats.select("conv_id", F.transform("turns", written).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["head"])
        span = F.struct(begin.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct(
            (begin + F.length(p["body"]) + F.length(p["tail"])).alias("at"),
            F.when(p["learned"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    text_of = F.transform("parts", lambda p: F.concat(p["head"], p["body"], p["tail"]))
    return parts.select(
        "conv_id",
        F.array_join(text_of, "").alias("formatted"),
        F.aggregate("parts", start, step, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of (role, text), merged ones apart again."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")
    pattern = r"(?s)^### ((?:\\.|[^\\:])*): (.*)$"

    def turns(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, pattern, 1))
        return F.transform(
            F.split(F.regexp_extract(block, pattern, 2), NEXT),
            lambda t: F.struct(role.alias("role"), unescape(t).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def chat_digests(df: DataFrame) -> DataFrame:
    """Format all conversations and read turns and learned text back from the result, as digests."""
    chats = format_chats(df)
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")
