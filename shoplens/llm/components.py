"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id reachable from it.

    ``links`` has columns ``a`` and ``b``; the result has ``id`` and
    ``component``. Each pass passes the smallest known label over every link
    and then follows labels once (``label of label``), so long chains shrink
    by half. Only tables move; nothing is gathered on the driver but whether
    a label changed. No links give an empty result.
    """
    both = settle(
        links.select("a", "b")
        .union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where("a <> b")
        .distinct()
    )
    labels = settle(
        both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    )
    while True:
        heard = (
            both.join(labels, both.a == labels.id)
            .select(F.col("b").alias("id"), "component", F.lit(None).cast("long").alias("was"))
            .union(labels.select("id", "component", F.col("component").alias("was")))
            .groupBy("id")
            .agg(F.min("component").alias("component"), F.max("was").alias("was"))
        )
        heard = settle(heard)
        target = labels.select(F.col("id").alias("t"), F.col("component").alias("further"))
        jumped = settle(
            heard.join(target, heard.component == F.col("t"), "left").select(
                "id", F.least("component", "further").alias("component"), "was"
            )
        )
        labels = jumped.select("id", "component")
        if jumped.where("component <> was").isEmpty():
            return labels
