"""File-name patterns, matched the way a shell glob matches one path segment."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_regex(pattern: str) -> str:
    """A Java/RE2 regular expression equal to a whole-name glob.

    ``*`` is any run of characters, ``?`` one character and ``[...]`` a
    class (``[!...]`` negated).  Matching is case-sensitive.
    """
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[" and _class_end(pattern, i) > 0:
            j = _class_end(pattern, i)
            body = pattern[i + 1:j]
            if body.startswith("!"):
                body = "^" + body[1:]
            out.append("[" + body.replace("\\", "\\\\") + "]")
            i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def _class_end(pattern: str, start: int) -> int:
    """Index of the ``]`` closing the class opened at ``start``, or -1."""
    j = start + 1
    if pattern[j:j + 1] == "!":
        j += 1
    if pattern[j:j + 1] == "]":   # a leading ] is a member, not the end
        j += 1
    return pattern.find("]", j)


def glob_match(col: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    Patterns with at most one ``*`` and no other wildcard become
    ``startswith``/``endswith`` tests, which Spark pushes into Parquet and
    ORC scans; others fall back to a regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not any(ch in pattern for ch in "?["):
        parts = pattern.split("*")
        if len(parts) == 1:
            return c == pattern
        if len(parts) == 2:
            head, tail = parts
            return (c.startswith(head) & c.endswith(tail)
                    & (F.length(c) >= len(head) + len(tail)))
    return c.rlike(glob_regex(pattern))
