"""Conversations as training text: checked turn order, marked turns, loss flags.

A template declares how turns are marked, which roles carry loss and which
role may follow which.  The roles of a conversation run through that
finite-state machine; conversations out of order are formatted all the same
and marked, with the first turn that breaks the order.

Control characters inside texts and roles are written as named references,
so marks in the output are always the template's, and texts can be read back
unchanged.

A null text or role counts as empty.  Turns are ordered by number (null
first), then role and text; repeated rows are turns of their own.  Everything
runs as built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands for each control character inside a text; "&" comes first, so that reading back ends with it.
REFERENCES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


@dataclass(frozen=True)
class Template:
    """Marks around a turn (``{role}`` stands for its role), roles with loss, and the allowed order."""

    opening: str = "<{role}>"
    closing: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    first: tuple[str, ...] = ("system", "user")
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


def escaped(text: Column) -> Column:
    for plain, reference in REFERENCES.items():
        text = F.replace(text, F.lit(plain), F.lit(reference))
    return text


def unescaped(text: Column) -> Column:
    for plain, reference in reversed(REFERENCES.items()):
        text = F.replace(text, F.lit(reference), F.lit(plain))
    return text


def _order_break(turns: Column, template: Template) -> Column:
    """Index of the first turn whose role may not stand there; null if there is none."""
    steps = [f">{role}" for role in template.first] + [f"{a}>{b}" for a, after in template.follows.items() for b in after]
    allowed = F.array(*map(F.lit, steps))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken"))
    walked = F.aggregate(
        turns,
        start,
        lambda m, t: F.struct(
            t["role"].alias("state"),
            (m["at"] + 1).alias("at"),
            F.coalesce(m["broken"], F.when(~F.array_contains(allowed, F.concat(m["state"], F.lit(">"), t["role"])), m["at"])).alias("broken"),
        ),
    )
    return walked["broken"]


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, segments, order_break``: segments ``(text, loss)`` that joined give the formatted text."""
    turn = F.struct(
        "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    before, after = template.opening.split("{role}")

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(before), escaped(t["role"]), F.lit(after)), F.lit(False)),
            part(escaped(t["text"]), t["role"].isin(*template.loss_roles)),
            part(F.lit(template.closing), F.lit(False)),
        )

    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), _order_break(F.col("turns"), template).alias("order_break")
    )


def read_turns(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """``formatted`` with its joined ``text``, and the ``turns`` (role, text) read back from that text alone."""
    before, after = template.opening.split("{role}")

    def turn(marked: Column) -> Column:
        role = F.substring_index(F.substring(marked, F.lit(len(before) + 1), F.length(marked)), after, 1)
        text = F.substring(marked, F.length(role) + len(before + after) + 1, F.length(marked))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    marked = F.split("text", F.lit("\\Q" + template.closing + "\\E"))
    return formatted.withColumn("text", F.array_join("segments.text", "")).withColumn(
        "turns", F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), turn)
    )


def formatting_digest(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and SHA-256 digests of what was written per conversation, to compare runs and check the round trip."""
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        read_turns(formatted, template)
        .withColumn("loss_text", unescaped(F.array_join(masked, "")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("text").cast("bigint").alias("formatted_chars"),
            "order_break",
        )
    )
