"""Tokens of whitespace-separated text.

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed. Vertical tab, no-break space and the
ideographic space belong to tokens, so ``\\s`` must not be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line``; null for a null line, empty for a blank one."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
