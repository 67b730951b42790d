"""Ticker symbol normalisation for hand-entered universes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII white space, every Unicode space
# separator (no-break space included) and the zero-width no-break space.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def clean_symbol(c: str | Column) -> Column:
    """Trim white space (no-break space too) from both ends and upper-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))
