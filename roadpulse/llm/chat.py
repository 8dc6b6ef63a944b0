"""Chat formatting: conversations to training text with loss flags, from a declarative template.

A template names the control strings around each role's text and says which
roles are learned. Control strings inside texts are broken up by a backslash
after their first character, so a formatted conversation can be read back
exactly. A state machine over roles checks the order of turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """``start`` role ``middle`` text ``end`` for each turn; texts of ``learned`` roles count for the loss.

    ``order`` maps a state to the roles that may follow; the state after a turn
    is its role. A conversation is valid if each turn may follow and its last
    role is in ``final``.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def _inside(self, backslash: str) -> str:
        controls = (self.start, self.middle, self.end)
        first = "".join(sorted({re.escape(c[0]) for c in controls}))
        rest = "|".join(re.escape(c[1:]) for c in controls)
        return rf"([{first}]){backslash}(\\*)(?={rest})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "$1$2")


CHAT = Template()


def turn_order(roles: Column, template: Template = CHAT) -> Column:
    """Run the state machine over an array of roles: the final state, or null once a turn is out of order."""
    moves = F.array(*(F.concat(F.lit(state), F.lit("\n"), F.lit(role)) for state, following in template.order.items() for role in following))
    return F.aggregate(roles, F.lit(""), lambda state, role: F.when(F.array_contains(moves, F.concat(state, F.lit("\n"), role)), role))


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` (text, learn) in order, and ``valid``.

    The segments joined are the formatted conversation. Rows are taken by turn,
    rows of one turn by role and text, null turns first. A null role or text is
    empty. Conversations out of order are formatted too, with ``valid`` false;
    rows without conv_id form one conversation. Other columns are ignored.
    """
    turns = conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    quiet = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.start), template.escape(t["role"]), F.lit(template.middle)), quiet),
        piece(template.escape(t["text"]), t["role"].isin(*template.learned)),
        piece(F.lit(template.end), quiet))))
    state = turn_order(F.transform("turns", lambda t: t["role"]), template)
    return whole.select("conv_id", segments.alias("segments"), F.coalesce(state.isin(*template.final), quiet).alias("valid"))


def read_conversation(formatted: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    quoted = lambda control: re.escape(control)
    turns = F.slice(F.split(formatted, quoted(template.start)), 2, 1 << 30)
    parts = F.transform(turns, lambda t: F.split(F.split(t, quoted(template.end))[0], quoted(template.middle)))
    return F.transform(parts, lambda p: F.struct(template.unescape(p[0]).alias("role"), template.unescape(p[1]).alias("text")))
