"""A chat template whose marks cannot be forged by the texts between them."""

from __future__ import annotations

import re

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Any other role stands in the text itself.
ROLE, TEXT, END = "[ROLE]", "[TEXT]", "[/ROLE]"

CONTROL = [*(x for pair in MARKS.values() for x in pair), ROLE, TEXT, END]
_forged = re.compile("|".join(f"{re.escape(x[0])}(?={re.escape(x[1:])})" for x in CONTROL))
_escape = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Breaks every control string: its first character is followed by ``\\e``.
    Backslashes are doubled."""
    return _forged.sub(lambda x: x[0] + r"\e", text.replace("\\", r"\\"))


def unescape(text: str) -> str:
    return _escape.sub(lambda x: "" if x[1] == "e" else x[1], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what stands after it."""
    before, after = MARKS.get(role) or (f"{ROLE}{escape(role)}{TEXT}", END)
    return before, escape(text), after


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of one formatted turn."""
    for role, (before, after) in MARKS.items():
        if formatted.startswith(before):
            return role, unescape(formatted[len(before) : -len(after)])
    role, text = formatted[len(ROLE) : -len(END)].split(TEXT, 1)
    return unescape(role), unescape(text)
