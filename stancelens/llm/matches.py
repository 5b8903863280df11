"""Text cut at the matches of a pattern, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MARK stands at both ends of a match while a text is being cut. Where a text
# holds MARK or ESCAPE itself, a pair of control characters takes its place.
_MARK, _ESCAPE, _HELD_ESCAPE, _HELD_MARK = "\x01", "\x02", "\x02\x03", "\x02\x04"


def cut(text: Column, pattern: str) -> Column:
    """Pieces of a text, by turns outside (even) and inside (odd) a match.

    Matches are leftmost and don't overlap, as in a search from left to right.
    The pattern must not match an empty string or the control characters 1 to 4.
    """
    held = F.replace(F.replace(text, F.lit(_ESCAPE), F.lit(_HELD_ESCAPE)), F.lit(_MARK), F.lit(_HELD_MARK))
    return F.split(F.regexp_replace(held, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def restore(text: Column) -> Column:
    """A piece, or joined pieces, with the text's own control characters."""
    return F.replace(F.replace(text, F.lit(_HELD_MARK), F.lit(_MARK)), F.lit(_HELD_ESCAPE), F.lit(_ESCAPE))
