"""A semi-join that splits hot keys across tasks.

``big.join(keys, key, "left_semi")`` sends every row of one key to one task.
When the number of rows per key is known up front (the kept sessions carry
their action count), keys above a bound are split into salt buckets: each row
of a hot key goes to bucket ``hash(row) mod buckets``, and the key side lists
the key once per bucket. Normal keys keep bucket 0. The result is exactly the
plain semi-join, with no task receiving more than about ``rows_per_task``
rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most hot keys broadcast to the big side (one small row each).
MAX_HOT_KEYS = 100_000


def split_semi_join(
    big: DataFrame, keys: DataFrame, key: str, rows: str, rows_per_task: int = 2_000_000
) -> DataFrame:
    """Rows of ``big`` whose ``key`` appears in ``keys`` (unique keys), where
    ``keys.rows`` is the number of ``big`` rows each key has.

    The key table is checkpointed once. At most ``total / bound`` keys can hold
    more than ``bound`` rows, so raising the bound to ``total / MAX_HOT_KEYS``
    when needed keeps the broadcast hot-key table within ``MAX_HOT_KEYS``
    rows whatever the data size.
    """
    keys = keys.select(key, rows).checkpoint(eager=True)
    total = keys.agg(F.sum(rows)).first()[0] or 0
    bound = max(int(rows_per_task), -(-int(total) // MAX_HOT_KEYS))
    buckets = F.ceil(F.col(rows) / F.lit(bound)).cast("int")
    hot = keys.where(F.col(rows) > bound).select(key, buckets.alias("_buckets"))
    if hot.limit(1).count() == 0:
        return big.join(keys.select(key), key, "left_semi").select(*big.columns)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted = big.join(F.broadcast(hot), key, "left").withColumn(
        "_salt",
        F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_buckets"))).cast("int"),
    )
    key_side = keys.join(F.broadcast(hot), key, "left").select(
        key,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)).alias("_salt"),
    )
    return salted.join(key_side, [key, "_salt"], "left_semi").select(*big.columns)
