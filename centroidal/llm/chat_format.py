"""One text per conversation, with marked turns, safe texts and a loss mask.

A turn is written ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Strings that chat templates use for control (these marks,
``<s>``, ``[INST]``, ``<<SYS>>`` ...) may stand in a turn's text: each gets one
backslash after its first character, also where some are there already, so
that no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# What may follow the first character of a control string.
_REST = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?SYS>|/?INST\])"
# Characters that a role must not hold as they are; the backslash comes first.
_ROLE_ESCAPES = {"\\": "\\s", "\n": "\\n", "<": "\\l", "[": "\\b"}


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _escape_role(role: Column) -> Column:
    for plain, written in _ROLE_ESCAPES.items():
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, written in reversed(_ROLE_ESCAPES.items()):
        role = F.replace(role, F.lit(written), F.lit(plain))
    return role


def turn_segments(role: Column, text: Column) -> Column:
    """A turn as ``array<struct<text, loss>>``; only an assistant's own words are trained on.

    A null role or text counts as empty.
    """
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    parts = [
        (F.concat(F.lit(START), _escape_role(role), F.lit("\n")), F.lit(False)),
        (escape_text(text), role == TRAINED_ROLE),
        (F.lit(END), F.lit(False)),
    ]
    return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])


def formatted_text(segments: Column) -> Column:
    """The conversation as the model reads it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape_text(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``."""
    written = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = head.substr(F.lit(len(START) + 1), F.length(head))
        text = turn.substr(F.length(head) + 2, F.length(turn))
        return F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(written, read)
