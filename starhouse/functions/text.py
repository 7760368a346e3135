"""Text cleaning expressions.

``trim`` in Spark removes only U+0020 spaces, which is what the warehouse
means by trimming: tabs, line breaks and other white space are data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def blank_to_label(c: Column | str, label: str = "n/a") -> Column:
    """Trim; a NULL or empty result becomes ``label``."""
    return F.coalesce(F.nullif(strip_spaces(c), F.lit("")), F.lit(label))


def null_to_label(c: Column | str, label: str = "n/a") -> Column:
    """A NULL becomes ``label``, anything else is trimmed (so a blank value ends up '')."""
    col = F.col(c) if isinstance(c, str) else c
    return strip_spaces(F.coalesce(col, F.lit(label)))
