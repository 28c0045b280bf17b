"""Cutting a text where subword tokenizers always cut it too.

A unit begins at a space that follows a character other than white space, and
runs up to the next such space.  No token of the usual tokenizers spans that
place, so a text's tokens are those of its units, one after the other, and each
distinct unit needs encoding only once.  White space means Unicode's property of
that name, as in the tokenizers' own patterns.
"""

from __future__ import annotations

import re

_WHITE = r"[^\S\x1c-\x1f]"
_OTHER = r"[\S\x1c-\x1f]"
_UNIT = re.compile(rf" {_WHITE}*{_OTHER}*(?:(?! ){_WHITE}+{_OTHER}*)*")
_SPACE_AFTER_WHITE = re.compile(rf"{_WHITE} ")


def spaced_units(text: str) -> list[str]:
    """The units of a space and ``text``, without the first space of each; joined by spaces they are ``text``."""
    if text.startswith(" ") or _SPACE_AFTER_WHITE.search(text):
        return [unit[1:] for unit in _UNIT.findall(" " + text)]
    return text.split(" ")
