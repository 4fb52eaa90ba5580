"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollsight.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Every pass gives a node the smallest label around it and then follows that label one step,
    so labels cross a component in far fewer passes than it has links in a row.  Each pass
    is written to the shared folder; nothing is gathered on the driver.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.least("component", "near").alias("step"), "component")
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        moved = written(lower.join(ahead, "step", "left").select("node", F.least("step", F.coalesce("jump", "step")).alias("component"), F.col("component").alias("old")), "components")
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
