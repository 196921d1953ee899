"""Shared text conventions: what a word is, in Spark expressions and in Python."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are maximal runs of anything but the ASCII white space space, \t, \n, \v, \f, \r.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BREAK = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = {ord(c): c.lower() for c in _UPPER}


def words(text: Column | str) -> Column:
    """The words of a text as an array; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text) if isinstance(text, str) else text,
                                             F.lit("")), WORD_BREAK), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so results do not depend on a Unicode version."""
    return F.translate(text, _UPPER, _UPPER.lower())


def py_words(text: str | None, lower: bool = False) -> list[str]:
    """As :func:`words`, in Python."""
    if not text:
        return []
    if lower:
        text = text.lower() if text.isascii() else text.translate(_ASCII_LOWER)
    return WORD.findall(text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, wherever the optimiser moves it."""
    return F.transform(F.array(value), body)[0]
