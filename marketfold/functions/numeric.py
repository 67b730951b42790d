"""Numeric guards and conversions that stay inside Spark's code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights whose magnitude is below this are treated as zero when cleaning.
WEIGHT_CUTOFF = 1e-4
# Decimal places kept by weight cleaning.
WEIGHT_DECIMALS = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    x = _col(c)
    return F.when((x > F.lit(float("-inf"))) & (x < F.lit(float("inf"))), x)


def text_to_long(c: str | Column) -> Column:
    """Signed whole number from text (surrounding spaces allowed); NULL if unparsable."""
    return F.trim(_col(c)).try_cast("bigint")


def text_to_double(c: str | Column) -> Column:
    """Decimal text as a double; NULL when NULL or unparsable."""
    return F.trim(_col(c)).try_cast("double")


def clean_weight(c: str | Column) -> Column:
    """Zero weights below the cutoff and round the rest half-even, without renormalising."""
    w = _col(c)
    return F.when(F.abs(w) < F.lit(WEIGHT_CUTOFF), F.lit(0.0)).otherwise(
        F.bround(w, WEIGHT_DECIMALS)
    )
