"""Hourly reading cells and field trimming.

Trimming removes characters U+0000 to U+0020 at both ends, as Java's
``String.trim`` does; Spark's ``trim`` removes only spaces. The cleaned form of
a cell is its last run of ASCII digits, so ``12#`` gives ``12``, ``-2`` gives
``2``, ``3.5`` gives ``5`` and ``007`` stays ``007``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 characters U+0000 through U+0020 that trimming removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def strip(c: Column) -> Column:
    """Remove characters U+0000 to U+0020 at both ends; null stays null."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def last_digit_run(c: Column) -> Column:
    """The last run of ASCII digits in ``c`` as text, or null if there is none."""
    return F.try_element_at(F.regexp_extract_all(c, F.lit("[0-9]+"), 0), F.lit(-1))


def clean_cell(c: Column) -> Column:
    """The last digit run of the cell, else the stripped cell; null stays null."""
    return F.coalesce(last_digit_run(c), strip(c))


def cell_value(c: Column) -> Column:
    """The last digit run as an integer, or null when the cell has no digit."""
    return last_digit_run(c).try_cast("int")


def clean_cells(cells: Column) -> Column:
    """``clean_cell`` applied to every element; a null array stays null."""
    return F.transform(cells, clean_cell)


def cell_values(cells: Column, width: int, fill: int | None = 0) -> Column:
    """Fixed-width integer vector: element i is ``cell_value(cells[i])``.

    Missing cells, cells without a digit and null cells become ``fill``; cells
    past ``width`` are ignored. The loop is unrolled so the expression stays in
    whole-stage code generation.
    """
    values = [cell_value(F.get(cells, i)) for i in range(width)]
    if fill is not None:
        values = [F.coalesce(v, F.lit(fill)) for v in values]
    return F.array(*values)
