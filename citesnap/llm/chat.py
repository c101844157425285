"""Conversations as training text: turn order, markers, escaping and loss flags from one template.

A template says how each role's turn opens and closes, which roles are trained
on, and which role may follow which. The role of the turn before is the state
of a finite-state machine; a turn whose role has no transition from that state
is marked, not dropped. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How the turns of one role are written."""

    open: str
    close: str
    loss: bool = False
    after: tuple[str, ...] = ()


START = "start"
TEMPLATE = {
    "system": Turn("<<SYS>>\n", "\n<</SYS>>\n\n", after=(START,)),
    "user": Turn("[INST] ", " [/INST]", after=(START, "system", "assistant")),
    "assistant": Turn(" ", "</s>", loss=True, after=("user",)),
}
# Turns of roles outside the template: the role's name stands in the marker.
OTHER_OPEN, OTHER_MIDDLE, OTHER_CLOSE = "<|", "|>", "<|end|>"

# The first character of any marker, where the rest of the marker follows it.
_MARKER = r"([<\[|])(?=/?s>|</?SYS>>|/?INST\]|\||>)"
_TURN = (
    r"(?s)<<SYS>>\n.*?\n<</SYS>>\n\n|\[INST\] .*? \[/INST\]|<\|.*?\|>.*?<\|end\|>| .*?</s>"
)


def escape(text: Column) -> Column:
    """Double every backslash and put one inside each marker, so no marker is left in the text."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, _MARKER, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that was given to ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``role``, ``segments`` and ``in_order``.

    ``segments`` are the pieces of text to write, each with its loss flag. The
    concatenation over a conversation, by ``position``, is the training text.
    ``in_order`` tells whether the template allows the role at this place.

    Null texts and roles count as empty. Turns with equal numbers are ordered by
    role and text, null numbers come first, and repeated rows are turns of their
    own. Rows with a null conversation id form one conversation.
    """
    rows = turns.select(
        F.col(f"`{conv_id}`").alias("conv_id"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    open_, close, loss = (
        F.concat(F.lit(OTHER_OPEN), escape(F.col("role")), F.lit(OTHER_MIDDLE)), F.lit(OTHER_CLOSE), F.lit(False))
    in_order = F.lit(False)
    for name, how in TEMPLATE.items():
        own = F.col("role") == name
        open_ = F.when(own, F.lit(how.open)).otherwise(open_)
        close = F.when(own, F.lit(how.close)).otherwise(close)
        loss = F.when(own, F.lit(how.loss)).otherwise(loss)
        in_order = in_order | (own & F.col("state").isin(*how.after))
    segment = lambda piece, flag: F.struct(piece.alias("text"), flag.alias("loss"))
    return (
        rows.withColumn("position", F.row_number().over(order))
        .withColumn("state", F.lag("role", 1, START).over(order))
        .select("conv_id", "position", "role",
                F.array(segment(open_, F.lit(False)), segment(escape(F.col("text")), loss), segment(close, F.lit(False))).alias("segments"),
                in_order.alias("in_order"))
    )


def conversation_texts(formatted: DataFrame) -> DataFrame:
    """Per conversation its training text, the segments in order, and whether all turns are in order.

    A conversation's text is one value, so one task must hold it.
    """
    return (
        formatted.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"), F.min("in_order").alias("in_order"))
        .select("conv_id", F.flatten("turns.segments").alias("segments"), "in_order")
        .withColumn("formatted", F.concat_ws("", "segments.text"))
    )


def parse_turns(formatted: Column) -> Column:
    """Role and text of every turn of a training text, as they were before formatting."""

    def read(turn: Column) -> Column:
        name = F.regexp_extract(turn, r"(?s)^<\|(.*?)\|>", 1)
        role, body = unescape(name), F.substr(
            turn, F.length(name) + 5, F.length(turn) - F.length(name) - 4 - len(OTHER_CLOSE))
        # The blank that opens an assistant's turn opens no other one.
        for known, how in TEMPLATE.items():
            own = F.startswith(turn, F.lit(how.open))
            inner = F.substr(turn, F.lit(len(how.open) + 1), F.length(turn) - len(how.open) - len(how.close))
            role, body = F.when(own, F.lit(known)).otherwise(role), F.when(own, inner).otherwise(body)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the training text, and sum up what was read."""
    texts = conversation_texts(format_turns(turns))
    read = texts.select(
        "conv_id", "formatted", "in_order", parse_turns(F.col("formatted")).alias("turns"),
        F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
