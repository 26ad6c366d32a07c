"""Chat formatting of dialogues between several people, once from each one's side.

For every participant the dialogue is rendered with that speaker as the assistant and the
others as users under their names. The mask marks what the assistant says, which is what a
model should learn to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker stands: a space parts the signs that begin one."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render(speaker: Column, own: Column, narrators: Sequence[str], text: Column) -> tuple[Column, Column]:
    """The header of a turn, and the rest of it."""
    role = (F.when(speaker == own, F.lit("assistant")).when(speaker.isin(*narrators), speaker)
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain(speaker), r"\s", " "))))
    return F.concat(F.lit(START), role, F.lit("\n")), F.concat(_plain(text), F.lit(STOP + "\n"))


def rotate(turns: DataFrame, narrators: Sequence[str] = ("system",), part_turns: int = 64,
           conversation_column: str = "conv_id", turn_column: str = "turn", speaker_column: str = "role",
           text_column: str = "text") -> DataFrame:
    """Renderings of every conversation, one for each participant, in parts.

    A part holds the turns numbered from a multiple of ``part_turns`` to the next, so however
    long a dialogue is, no task gathers it whole; its parts in order of ``part`` make the
    rendering. Columns: the conversation, ``speaker`` (the assistant), ``part``, ``text``,
    ``mask`` (character spans of the text to learn from, stop mark included) and ``n_turns``.

    ``narrators`` speak as themselves and have no rendering of their own; a conversation with
    no one else has none. Repeated rows count once. Turns with the same number stand in order
    of speaker and text. A null speaker is called unknown, a null text is an empty turn, and
    turns without a number come first, in part -1. Markers inside texts and names are taken
    apart, so no one can write another's turn.
    """
    rows = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit("unknown")).alias("by"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).distinct()
    people = rows.where(~F.col("by").isin(*narrators)).select(F.col("conversation").alias("own"), F.col("by").alias("speaker")).distinct()
    head, body = _render(F.col("by"), F.col("speaker"), narrators, F.col("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    whole = F.expr("""aggregate(turns, (cast('' as string), cast(array() as array<struct<start: int, stop: int>>)),
        (done, t) -> (done.col1 || t.head || t.body,
                      if(t.learn, done.col2 || array(struct(length(done.col1) + length(t.head) as start,
                                                            length(done.col1) + length(t.head) + length(t.body) - 1 as stop)),
                         done.col2)))""")
    return (rows.join(people, F.col("conversation").eqNullSafe(F.col("own")))
            .select("conversation", "speaker", part.alias("part"), F.struct(
                "turn", "by", "text", head.alias("head"), body.alias("body"), (F.col("by") == F.col("speaker")).alias("learn")).alias("t"))
            .groupBy("conversation", "speaker", "part").agg(F.array_sort(F.collect_list("t")).alias("turns"))
            .select("conversation", "speaker", "part", whole.alias("done"), F.size("turns").alias("n_turns"))
            .select(F.col("conversation").alias(conversation_column), "speaker", "part", F.col("done.col1").alias("text"),
                    F.col("done.col2").alias("mask"), "n_turns"))
