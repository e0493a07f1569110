"""Text comparison rules for typed station names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compare_form(text: Column) -> Column:
    """Lower-cased, each run of white space (no-break spaces too) made one space, ends trimmed.

    Accents and code points are kept as they are, so composed and decomposed
    forms of the same letter stay different.
    """
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
