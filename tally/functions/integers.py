"""Validation of integer tokens.

A valid token is an optional sign followed by one or more ASCII digits whose
value fits in 32 bits. ``try_cast`` gives null on overflow, so validity is the
pattern plus a successful cast; full-width or Arabic-Indic digits fail the
ASCII pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only, anchored at both ends of the token.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def integer_value(token: Column) -> Column:
    """The token's 32-bit value, or null if the token is not a valid integer."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))
