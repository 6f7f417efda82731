"""Format conversations as training text whose turns and loss mask can be read back exactly.

A turn opens with its role on a line of its own and closes with an end mark; adjacent turns of the
same role share one opening and are divided by a mark of their own. Marks start with ``<|``. Where a text holds ``<``,
any backslashes and ``|``, one more backslash goes in between, so no text can look like a mark and
taking one backslash out restores it. Line breaks in a role are written as ``%0A``, and ``%`` as ``%25``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|turn|>", "<|next|>", "<|end|>"


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: the id and ``segments``, an array of ``text`` and ``loss``.

    The segments joined together are the training text; those with ``loss`` are the texts of
    ``learned_role``, one segment each. Turns are ordered by number (NULL first), then role, then
    text; repeated rows stay. A NULL role or text is empty; rows with a NULL id form one
    conversation. An empty table gives no rows; other columns are not read.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    collected = turns.groupBy(F.col(id_col)).agg(F.collect_list(turn).alias("turns"))
    ordered = collected.select(id_col, F.sort_array("turns").alias("turns"))

    def pieces(one: Column, i: Column) -> Column:
        turns = F.col("turns")
        joins_last = one.role.eqNullSafe(F.get(turns, i - 1).role)
        joins_next = one.role.eqNullSafe(F.get(turns, i + 1).role)
        head = F.when(joins_last, F.lit(NEXT)).otherwise(F.concat(F.lit(OPEN), on_one_line(escaped(one.role)), F.lit("\n")))
        tail = F.when(joins_next, F.lit("")).otherwise(F.lit(CLOSE))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(one.text).alias("text"), (one.role == learned_role).alias("loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("loss")),
        )

    return ordered.select(id_col, F.flatten(F.transform("turns", pieces)).alias("segments"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def on_one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def with_line_breaks(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def formatted(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a training text holds, in order."""
    blocks = F.filter(F.split(text, r"<\|end\|>"), lambda block: block != "")

    def of_block(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(OPEN) + 1)), "\n", 1)
        body = F.substr(block, F.char_length(role) + len(OPEN) + 2)
        return F.transform(
            F.split(body, r"<\|next\|>"), lambda t: F.struct(unescaped(with_line_breaks(role)).alias("role"), unescaped(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, of_block))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Per conversation, what reading the formatted text back gives: counts and SHA-256 digests."""
    read = format_conversations(turns).select(
        "conv_id", formatted(F.col("segments")).alias("output"), learned_text(F.col("segments")).alias("learned")
    )
    found = read.select("*", read_turns(F.col("output")).alias("found"))
    lines = F.transform("found", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("found").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("output").cast("bigint").alias("formatted_chars"),
    )
