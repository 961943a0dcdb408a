"""Formatting conversations for fine-tuning, with a loss mask, and reading the result back.

A declarative template names the control strings, the order in which roles may speak and the roles whose text is
trained on. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


def _turn_order() -> dict[str, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``<|role|>``, a line end, the text, ``<|end|>``, a line end.

    ``follows`` maps each role to those that may speak after it (the empty name stands for the start); ``last`` names
    the roles a conversation may end with. ``loss_roles`` are the roles whose text is trained on.
    """

    end: str = "end"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=_turn_order)
    last: tuple[str, ...] = ("user", "assistant")

    @property
    def closing(self) -> str:
        return f"<|{self.end}|>\n"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every ``<|`` and ``|>``, so that it holds no control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("<|"), F.lit("<\\|"))
    return F.replace(text, F.lit("|>"), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _first_break(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the turn order: the position (from 0) of the first turn out of order, else NULL."""
    steps = [F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after]
    allowed = F.array(*steps) if steps else F.array().cast("array<string>")
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken"))

    def step(seen: Column, role: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(seen["state"], F.lit("\n"), role))
        return F.struct(
            role.alias("state"),
            (seen["at"] + 1).alias("at"),
            F.coalesce(seen["broken"], F.when(~fits, seen["at"])).alias("broken"),
        )

    def finish(seen: Column) -> Column:
        ends_well = seen["state"].isin(*template.last)
        return F.coalesce(seen["broken"], F.when(~ends_well, seen["at"]))

    return F.aggregate(roles, begin, step, finish)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id; ``segments``, the pieces of the output in order, each with its loss flag; ``formatted``, the
    pieces joined; ``breaks_at``, the position of the first turn out of order (the number of turns when the
    conversation ends with the wrong role), NULL for a valid one. Conversations out of order are formatted as well.

    NULL roles and texts count as empty. Turns with equal numbers follow each other by role and text, NULL numbers come
    first. Rows without a conv_id form one conversation. A conversation is one string, so its turns meet in one row.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column) -> Column:
        trained = t["role"].isin(*template.loss_roles)
        return F.array(
            F.struct(F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), trained.alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        _first_break(F.col("turns.role"), template).alias("breaks_at"),
    ).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "breaks_at")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, as an array."""
    template = template or ChatTemplate()
    blocks = F.split(formatted, "\\Q" + template.closing + "\\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "|>\n", 1)
        return F.struct(
            unescaped(F.substr(head, F.lit(3))).alias("role"),
            unescaped(F.substr(block, F.length(head) + 4)).alias("text"),
        )

    return F.transform(blocks, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, joined and unescaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format ``turns`` and describe each conversation by what the formatted output holds when it is read back.

    Columns: conv_id, n_turns, turns_sha256 (role and text of every turn, a line end after each), loss_chars and
    loss_sha256 (the text under the loss mask), formatted_chars, breaks_at.
    """
    out = format_conversations(turns, template).select(
        "conv_id",
        "breaks_at",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("read"),
        trained_text(F.col("segments")).alias("trained"),
    )
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "breaks_at",
    )
