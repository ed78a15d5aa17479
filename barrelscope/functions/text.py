"""Text keys and tokens of headlines as Column expressions (JVM-side, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelscope.functions.columns import col_

# Java regular expressions: (?U) makes \s match every Unicode white space character.
EDGE_SPACE = r"(?U)^\s+|\s+$"
SPACE_RUN = r"(?U)\s+"
NOT_TOKEN_CHAR = r"[^\p{L}\p{N}_-]"
KEY_CHARS = 60


def strip_space(c) -> Column:
    """Trim Unicode white space (tabs and non-breaking spaces included) at both ends."""
    return F.regexp_replace(col_(c), EDGE_SPACE, "")


def story_key(c, n: int = KEY_CHARS) -> Column:
    """Dedupe key: first n characters, lower-cased, trimmed of Unicode white space."""
    return strip_space(F.lower(F.substring(col_(c), 1, n)))


def log_key(c, n: int = KEY_CHARS) -> Column:
    """Headline-log key: first n characters lower-cased, not trimmed."""
    return F.lower(F.substring(col_(c), 1, n))


def tokens(c) -> Column:
    """Lower-case, split on white space runs, delete characters other than letters, digits,
    underscore and hyphen. A token emptied by cleaning keeps its position."""
    trimmed = strip_space(F.lower(col_(c)))
    parts = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))
    return F.transform(parts, lambda t: F.regexp_replace(t, NOT_TOKEN_CHAR, ""))
