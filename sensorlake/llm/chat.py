"""Format conversations as training text with a loss mask, and read them back.

A declarative template names the marks around a turn, the roles the model
learns from, and the moves between roles that a well-formed conversation may
make.  Formatting walks the turns with that finite-state machine and emits one
text segment per mark and turn body, each with a loss flag.

Control strings inside texts are broken up by a backslash, so no text can pose
as a mark, and ``read_turns`` restores every text exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` maps a role (or ``start``) to the roles that may follow it."""

    open_mark: str = "<turn>"
    role_end: str = ": "
    close_mark: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        for mark in (self.open_mark, self.close_mark):
            if len(mark.strip()) < 2 or mark.count(mark[0]) != 1:
                raise ValueError(f"the first character of {mark!r} must occur in it once, and not alone")


DEFAULT_TEMPLATE = ChatTemplate()


def _broken(mark: str) -> str:
    return f"{mark[0]}\\{mark[1:]}"


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Double each backslash, then put one inside every control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (template.close_mark.strip(), template.open_mark.strip()):
        out = F.replace(out, F.lit(mark), F.lit(_broken(mark)))
    return out


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """State after reading all roles; a forbidden move leads to ``invalid`` for good."""

    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for source, targets in template.moves.items():
            allowed = allowed | ((state == source) & role.isin(*targets))
        return F.when(allowed, role).otherwise(INVALID)

    return F.aggregate(roles, F.lit(START), step)


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation from rows ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid_order`` (the roles follow the template's
    moves), ``segments`` (text and loss flag, in order) and ``formatted`` (all
    segments joined).  Turns are ordered by number; rows with equal numbers by
    role and text, repeats kept.  Null roles and texts count as empty, a null
    turn number sorts first, and other columns are ignored.  Conversations with
    a wrong turn order are formatted too, so the caller decides about them.
    A conversation is one output row, so its turns meet in one task.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("_turns")
    )
    mark = lambda s: F.struct(s.alias("text"), F.lit(False).alias("loss"))

    def segments(turn: Column) -> Column:
        # The role is delimited by the first ``role_end``, so its colons are broken up too.
        name = F.replace(escape(turn["role"], template), F.lit(":"), F.lit("\\:"))
        return F.array(
            mark(F.concat(F.lit(template.open_mark), name, F.lit(template.role_end))),
            F.struct(
                escape(turn["text"], template).alias("text"),
                turn["role"].isin(*template.trained_roles).alias("loss"),
            ),
            mark(F.lit(template.close_mark)),
        )

    return gathered.select(
        "conv_id",
        (_final_state(F.transform("_turns", lambda t: t["role"]), template) != INVALID).alias("valid_order"),
        F.flatten(F.transform("_turns", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The ``(role, text)`` turns that a formatted text holds, with their original texts."""
    head = rf"^{re.escape(template.open_mark)}([^\\:]*(?:\\.[^\\:]*)*){re.escape(template.role_end)}"
    pieces = F.filter(F.split(formatted, re.escape(template.close_mark)), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, f"(?s){head}", 1)).alias("role"),
            unescape(F.regexp_replace(p, f"(?s){head}", "")).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Digests of each conversation, read back from its formatted text and loss mask.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text the model is trained on.
    """
    turns = read_turns(F.col("formatted"), template)
    trained = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
    )
    return (
        conversations.withColumn("_read", turns)
        .withColumn("_trained", trained)
        .select(
            "conv_id",
            F.size("_read").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                256,
            ).alias("turns_sha256"),
            F.length("_trained").cast("long").alias("loss_chars"),
            F.sha2("_trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid_order",
        )
    )
