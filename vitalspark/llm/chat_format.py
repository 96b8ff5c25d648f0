"""Formatting conversations for training, with a loss flag on every segment.

A template declares how a turn is marked, which roles are trained on and which
role may follow which.  A finite-state machine over the roles checks the turn
order.  Control strings inside texts are escaped, so the formatted text can be
read back without loss.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


class ChatTemplate(NamedTuple):
    """``follows`` maps a state (``start`` or the last role) to the roles that may come next."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    final_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on one line of its own, so its line feeds are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def final_state(turns: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles; ``broken`` once a role comes out of turn."""
    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for last, roles in template.follows.items():
            allowed = allowed | ((state == last) & turn["role"].isin(*roles))
        return F.when(allowed, turn["role"]).otherwise(F.lit(BROKEN))

    return F.aggregate(turns, F.lit(START), step)


def format_conversations(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: its segments (text, loss), the formatted text and whether its order is valid.

    Turns are ordered by ``turn``, then role and text; repeated rows stay.  NULL roles
    and texts count as empty, and rows without a ``conv_id`` form one conversation.
    Conversations with an invalid order are formatted and marked, not dropped.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(template.turn_start), escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.trained_roles)),
            segment(F.lit(template.turn_end), F.lit(False)))

    return (turns.withColumn("segments", F.flatten(F.transform("turns", segments)))
            .select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    final_state(F.col("turns"), template).isin(*template.final_roles).alias("valid_order")))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.split(formatted, r"\Q" + template.turn_end + r"\E")

    def turn(block: Column) -> Column:
        body = F.substring(block, F.lit(len(template.turn_start) + 1), F.char_length(block))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape_role(role).alias("role"),
                        unescape(F.substring(body, F.char_length(role) + 2, F.char_length(body))).alias("text"))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations, read them back, and report sizes and digests of what was read."""
    read = format_conversations(rows, template).select(
        "conv_id", "valid_order", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        trained_text(F.col("segments")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid_order")
