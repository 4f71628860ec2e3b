"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.frames import checkpointed


def merged(labels: DataFrame, links: DataFrame, parts: int | None = None) -> DataFrame:
    """Join the groups that ``links`` (a, b: nodes) connect.

    ``labels`` has a row (node, label) for each node. Every group points to the smallest
    neighbouring label; the links are rewritten to the new labels and those within a group
    dropped, until none is left. Each step joins small rows only; its tables get ``parts`` files.
    """
    of_a = labels.select(F.col("node").alias("a"), F.col("label").alias("x"))
    of_b = labels.select(F.col("node").alias("b"), F.col("label").alias("y"))
    open_ = checkpointed(links.join(of_a, "a").join(of_b, "b").select("x", "y").filter("x != y").distinct(), parts)
    while not open_.isEmpty():
        both = open_.unionAll(open_.select("y", "x"))
        parents = checkpointed(both.groupBy("x").agg(F.least("x", F.min("y")).alias("parent")), parts)
        moved = labels.join(parents, labels["label"] == parents["x"], "left")
        labels = checkpointed(moved.select("node", F.coalesce("parent", "label").alias("label")), parts)
        of_y = parents.select(F.col("x").alias("y"), F.col("parent").alias("parent_y"))
        rewritten = open_.join(parents, "x").join(of_y, "y").select(F.col("parent").alias("x"), F.col("parent_y").alias("y"))
        # A parent may itself have moved to a smaller label; the link between the two stays open.
        chained = parents.filter("parent != x").select(F.col("parent").alias("x")).distinct().join(parents, "x").filter("parent != x")
        open_ = checkpointed(rewritten.unionAll(chained.select("x", F.col("parent").alias("y"))).filter("x != y").distinct(), parts)
    return labels
