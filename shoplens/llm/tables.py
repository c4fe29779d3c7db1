"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.runtime import checkpoint_root
from shoplens.sources.tables import table_path

#: Entries that one task remembers at most before it starts forgetting.
MEMO_ENTRIES = 400_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps read the stored rows, so a lost executor costs no more than
    its own tasks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all ids are."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def hash_share(key: Column, share: Column | float) -> Column:
    """A repeatable choice of about ``share`` of the keys."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1 << 30)) < F.lit(1 << 30) * share


class Memo(dict):
    """A function of text that remembers its recent results.

    Looking up a key computes its value on first use. At most two generations
    of ``MEMO_ENTRIES`` keys are held, so memory stays bounded however many
    distinct words a partition has; forgotten keys are computed again.
    """

    def __init__(self, compute: Callable[[str], object], entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute, self.entries, self.older = compute, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
