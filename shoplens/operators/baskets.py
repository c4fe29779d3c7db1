"""Products that are paid for together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a basket that one row pairs with as many others.
CHUNK = 200


def bought_together(actions: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pairs of products in one payment, their number and their lift.

    Each row with products paid for is one payment; an id repeated in its list
    counts once. Lift is the number of payments with both products, divided by
    what it would be if they were bought independently.

    Equal baskets are counted first. A large one is cut into chunks of
    products, and pairs of chunks are dealt out over all tasks, so no task has
    to make all pairs of a basket.
    """
    products = F.array_sort(F.array_distinct("pay_product_ids"))
    baskets = actions.where("size(pay_product_ids) > 0").groupBy(products.alias("products")).agg(F.count("*").alias("n"))
    sold = baskets.select(F.explode("products").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("sold"))
    total = baskets.agg(F.sum("n").alias("total"))  # one row

    part = lambda i: F.slice("products", i * chunk + 1, F.lit(chunk))
    last = F.floor((F.size("products") - 1) / chunk).cast("int")
    several = baskets.where("size(products) > 1")
    small = several.where(F.size("products") <= chunk).select("n", F.col("products").alias("a"), F.col("products").alias("b"))
    large = (
        several.where(F.size("products") > chunk)
        .withColumn("i", F.explode(F.sequence(F.lit(0), last)))
        .select("n", part(F.col("i")).alias("a"), F.explode(F.transform(F.sequence("i", last), part)).alias("b"))
        .repartition(F.xxhash64("a", "b"))
    )
    pairs = (
        small.union(large)
        .select("n", F.explode("a").alias("product_id"), "b")
        .select("n", "product_id", F.explode("b").alias("other_product_id"))
        .where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("n").alias("payment_count"))
    )
    lift = F.col("payment_count").cast("double") * F.col("total") / (F.col("one.sold").cast("double") * F.col("other.sold"))
    return (
        pairs.join(sold.alias("one"), F.col("product_id") == F.col("one.id"))
        .join(sold.alias("other"), F.col("other_product_id") == F.col("other.id"))
        .join(F.broadcast(total))
        .select("product_id", "other_product_id", "payment_count", lift.alias("lift"))
    )
