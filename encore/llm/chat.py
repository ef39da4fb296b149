"""Chats as training examples: one for each assistant reply, with all earlier turns as its context.

A turn reads `<turn role>text</turn>` and a line feed. Markers inside a text or role get
a backslash, so a text can say anything and still comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _header(role: Column) -> Column:
    plain = F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))
    return F.concat(F.lit(OPEN), plain, F.lit(">"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", reply_role: str = "assistant") -> DataFrame:
    """Examples (conv_col, example, text, loss_start, loss_length), numbered from 1 in each conversation.

    An example ends with a reply of `reply_role`, and the loss covers that reply's
    text alone (characters from `loss_start`, counted from 0). Turns after the
    last reply form one more example without loss. Turns are ordered by number,
    then role and text; null numbers come first, and null roles and texts are empty. Turns with
    a null conversation form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    grouped = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    shown = F.transform("turns", lambda t: F.struct(
        _header(t.role).alias("header"), escape(t.text).alias("text"), (t.role == reply_role).alias("reply")))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("turns", i).role.eqNullSafe(reply_role) | (i == n))
    last = F.element_at("shown", F.col("end"))
    context = F.array_join(F.transform(F.slice("shown", 1, F.col("end") - 1), lambda t: F.concat(t.header, t.text, F.lit(CLOSE))), "")
    return (grouped.select("conv", shown.alias("shown"), F.posexplode(ends).alias("example", "end"))
            .select("conv", (F.col("example") + 1).alias("example"), F.concat(context, last.header).alias("before"), last.alias("last"))
            .select(F.col("conv").alias(conv_col), "example", F.concat("before", "last.text", F.lit(CLOSE)).alias("text"),
                    F.length("before").alias("loss_start"), F.when(F.col("last.reply"), F.length("last.text")).otherwise(0).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The (role, text) structs that an example's text shows."""
    turns = F.slice(F.split(text, CLOSE), 1, F.size(F.split(text, CLOSE)) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, ">", 1)
        plain = F.replace(F.replace(F.substring(role, len(OPEN) + 1, 1 << 30), F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(plain).alias("role"), unescape(F.substring(turn, F.length(role) + 2, F.length(turn))).alias("text"))
    return F.transform(turns, read)


def loss_text(text: Column, start: Column, length: Column) -> Column:
    """The unescaped text under an example's loss mask."""
    return unescape(F.substring(text, start + 1, length))
