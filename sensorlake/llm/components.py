"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(id, class_id)`` of every end of the links ``(a, b)``: the smallest id it is linked to.

    Each round takes over the smallest class among a vertex, its neighbours and
    the vertex that names its class, which shortens long chains quickly.  Only
    one row per vertex and link is shuffled, never a whole component together,
    and every round is cut off by a checkpoint.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    classes = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("class_id")).checkpoint()
    while True:
        near = both.join(classes.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        heads = classes.toDF("class_id", "head")
        following = (
            classes.join(near, "id")
            .join(heads, "class_id", "left")
            .select("id", F.least("class_id", "near", "head").alias("class_id"), F.col("class_id").alias("_before"))
            .checkpoint()
        )
        classes = following.select("id", "class_id")
        if following.where("class_id != _before").isEmpty():
            return classes
