"""Text layouts of the saved files.

The writers use ``write.text`` with these expressions rather than the CSV
writer, which would quote empty strings. Null elements are written as
nothing, so ``,,`` marks a blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def terminated(values: Column, sep: str = ",") -> Column:
    """Each element as text followed by ``sep``; null elements as the empty string."""
    return F.array_join(F.transform(values, lambda v: F.concat(F.coalesce(v.cast("string"), F.lit("")), F.lit(sep))), "")


def model_text(model: Column) -> Column:
    """Centroids in ascending cluster order, each as ``t,`` + values + ``;``."""
    ordered = F.sort_array(model)  # structs compare by their first field, the cluster id
    return F.array_join(
        F.transform(ordered, lambda m: F.concat(F.lit("t,"), terminated(m["centroid"]), F.lit(";"))), ""
    )


def key_value(key: Column, value: Column) -> Column:
    """``key<TAB>value``; either side may be empty."""
    return F.concat(key.cast("string"), F.lit("\t"), value.cast("string"))
