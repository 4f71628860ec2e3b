"""Integer vector arithmetic for the k-means operators.

Vectors are fixed-width arrays; a blank element is a null or a position past
the end of the array and is skipped. All arithmetic is ``bigint``. Loops over
positions are unrolled at plan time into Spark SQL text, parsed once with
``expr``: the expression compiles into whole-stage generated code, and the
plan is built with one call instead of hundreds of small column objects.

A centroid is either literal values or the SQL text of an array expression
(a column name, or an element of a model column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CentroidRef = str | Sequence[int]


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _element(vec: CentroidRef, i: int) -> str:
    if isinstance(vec, str):
        return f"get({vec}, {i})"
    return f"{int(vec[i])}L" if i < len(vec) else "CAST(NULL AS BIGINT)"


def distance_sql(features: str, centroid: CentroidRef, width: int) -> str:
    """SQL for the sum of squared differences over non-blank positions ``0..width-1``."""
    terms = []
    for i in range(width):
        d = f"(CAST(get({features}, {i}) AS BIGINT) - {_element(centroid, i)})"
        terms.append(f"coalesce({d} * {d}, 0L)")
    return "(" + " + ".join(terms) + ")"


def squared_distance(features: str, centroid: CentroidRef, width: int) -> Column:
    """Column of the squared distance between a features column and a centroid.

    ``features`` is a column name; ``centroid`` is literal values or the
    column name (or SQL text) of an array.
    """
    c = quote(centroid) if isinstance(centroid, str) and centroid.isidentifier() else centroid
    return F.expr(distance_sql(quote(features), c, width))


def nearest(candidates: Sequence[tuple[Column, Column]], skip_zero: bool = True) -> Column:
    """Struct ``(distance, cluster)`` of the nearest candidate.

    ``candidates`` are ``(distance, cluster)`` pairs; a pair whose cluster is
    null is absent. With ``skip_zero`` a zero distance is not a candidate.
    Ties go to the lower cluster id because structs compare field by field.
    The result is null when no candidate remains.
    """
    options = []
    for dist, cluster in candidates:
        keep = cluster.isNotNull()
        if skip_zero:
            keep = keep & (dist != 0)
        options.append(F.when(keep, F.struct(dist.alias("distance"), cluster.alias("cluster"))))
    if len(options) == 1:
        return options[0]
    return F.least(*options)
