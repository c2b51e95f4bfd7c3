"""Chat formatting: turns of a conversation as one training text with loss flags.

A template states the marks around a turn, the roles whose text bears loss and
the allowed order of roles as a finite-state machine. Texts that contain the
template's own marks are escaped, so the formatted text can be read back
without loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, functions as F

START = "start"
BROKEN = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``open`` + role + newline + text + ``close``.

    ``order`` maps a state to the roles that may follow and the state each
    leads to; ``final`` holds the states in which a conversation may end.
    Both marks need at least two characters, the first of which occurs in the
    mark only once.
    """

    open: str = "<turn>"
    close: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: tuple[str, ...] = ("answered",)


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` with a backslash inside each mark and before each backslash."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.open, template.close.rstrip("\n")):
        out = F.replace(out, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return out


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_state(roles: Column, template: ChatTemplate) -> Column:
    """The state after ``roles``, or ``broken`` once a role may not follow."""
    steps = {f"{state}>{role}": after for state, nexts in template.order.items() for role, after in nexts.items()}
    table = F.create_map(*(F.lit(x) for x in chain.from_iterable(steps.items())))
    return F.aggregate(roles, F.lit(START),
                       lambda state, role: F.coalesce(table[F.concat(state, F.lit(">"), role)], F.lit(BROKEN)))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (array of text and loss flag, whose texts joined
    give the formatted conversation) and valid (the roles follow the
    template's order). Turns are taken by ``turn``, NULL first, equal ones by
    role and text; repeated rows stay. A NULL role or text counts as empty,
    and a NULL ``conv_id`` is a conversation of its own. Conversations in a
    wrong order are formatted too, with ``valid`` false. Other columns are
    ignored. A conversation is one value, so it has to fit in one row.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        role = F.replace(escape(t["role"], template), F.lit("\n"), F.lit("\\\n"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(template.open), role, F.lit("\n")), F.lit(False)),
                       part(escape(t["text"], template), t["role"].isin(*template.loss_roles)),
                       part(F.lit(template.close), F.lit(False)))

    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        final_state(F.col("turns.role"), template).isin(*template.final).alias("valid"))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The array of (role, text) written in a formatted conversation."""
    template = template or ChatTemplate()
    parts = F.split(formatted, re.escape(template.close))
    head = rf"(?s)^{re.escape(template.open)}((?:[^\\\n]|\\.)*+)\n(.*)$"
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"),
        unescape(F.regexp_extract(p, head, 2)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` and reports what can be read back from the result.

    Per conversation: number and SHA-256 of its turns (role, newline, text,
    newline each), length and SHA-256 of the unescaped text under the loss
    mask, length of the formatted text, and whether the roles are in order.
    """
    texts = format_conversations(turns).select(
        "conv_id", "valid",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("loss"))
    read = texts.withColumn("turns", read_turns(F.col("formatted")))
    turn_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid")
