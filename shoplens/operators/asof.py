"""As-of joins: what held last before a moment.

Events and facts of one key are ordered by time together. A window over the
key would put a busy key in one task, so the rows are range-partitioned by key
and time instead. A moment takes the latest fact of its own range; where the
range holds none yet, it takes the one carried over from earlier ranges, of
which only the last fact of each range is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.runtime import checkpoint_root


def latest_before(moments: DataFrame, facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``fact_at`` and ``fact``, the latest fact at or before each moment.

    ``moments`` has columns ``key``, ``at`` and others; ``facts`` has ``key``,
    ``at`` and ``fact``. Of facts with equal key and time the smallest counts.
    Both are NULL where there is none. Rows with a NULL key or time match nothing.
    """
    spark = moments.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    single = facts.where("key is not null and at is not null").groupBy("key", "at").agg(F.min("fact").alias("fact"))
    own = F.struct(*[c for c in moments.columns if c not in ("key", "at")])
    rows = moments.select("key", "at", F.lit(True).alias("moment"), own.alias("own")).unionByName(
        single.select("key", "at", F.lit(False).alias("moment"), F.struct(F.col("at").alias("fact_at"), "fact").alias("last")),
        allowMissingColumns=True,
    )
    # The hash spreads moments of one instant, which may be many.
    order = ["key", "at", "moment", F.xxhash64("own")]
    ranged = rows.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()).checkpoint()

    so_far = Window.partitionBy("part", "key").orderBy("at", "moment").rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("moment")

    # A key that goes on in a later range is the last of its range. One row for each range.
    edges = ranged.groupBy("part").agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
    ends = (
        ranged.join(F.broadcast(edges), "part")
        .where("key = last_key")
        .groupBy("part", "key")
        .agg(F.max("last").alias("last"))
    )
    begins = edges.select("part", F.col("first_key").alias("key"), F.lit(None).cast(ends.schema["last"].dataType).alias("last"))
    earlier = Window.partitionBy("key").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        begins.withColumn("begins", F.lit(True))
        .unionByName(ends.withColumn("begins", F.lit(False)))
        .withColumn("carried", F.last("last", ignorenulls=True).over(earlier))
        .where("begins and carried is not null")
        .select("part", "key", "carried")
    )
    latest = F.coalesce("last", "carried")
    return within.join(F.broadcast(carried), ["part", "key"], "left").select(
        "key", "at", "own.*", latest["fact_at"].alias("fact_at"), latest["fact"].alias("fact")
    )


def ad_attribution(payments: DataFrame, clicks: DataFrame, within_hours: int = 24, partitions: int | None = None) -> DataFrame:
    """Credit payments to the ad that their user clicked last before.

    Payments are clean actions; each row is one. A click counts for
    ``within_hours`` hours, both ends included. Returns for every clicked ad
    ``click_count``, ``credited_payments`` and the ``paying_users`` behind them.
    """
    moments = (
        payments.where("user_id is not null and action_time is not null and size(pay_category_ids) > 0")
        .groupBy(F.col("user_id").alias("key"), F.col("action_time").alias("at"))
        .agg(F.count("*").alias("payments"))
    )
    facts = clicks.select(F.col("user_id").alias("key"), F.col("event_time").alias("at"), F.col("ad_id").alias("fact"))
    credited = (
        latest_before(moments, facts, partitions)
        .where(F.col("fact_at") >= F.col("at") - F.make_dt_interval(hours=F.lit(within_hours)))
        .groupBy(F.col("fact").alias("ad_id"), "key")
        .agg(F.sum("payments").alias("payments"))
        .groupBy("ad_id")
        .agg(F.sum("payments").alias("credited_payments"), F.count("*").alias("paying_users"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        clicks.groupBy("ad_id")
        .agg(F.count("*").alias("click_count"))
        .join(credited, "ad_id", "left")
        .select("ad_id", "click_count", *(F.coalesce(c, zero).alias(c) for c in ("credited_payments", "paying_users")))
    )
