"""Outputs that later runs replace without deleting anything.

A replaceable output is a folder of versions, ``<base>/version=<id>``, whose
ids sort by creation time. Writing adds a version; reading takes the newest
complete version (one whose write committed, shown by its ``_SUCCESS``
marker). A failed or repeated run therefore never destroys current content,
and no job removes files it did not create; old versions are left for a
retention policy to purge.

For a date-partitioned output, each date resolves to the newest complete
version holding that date, so reloading some dates replaces just those.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION = "version"
#: Partitions that one task writes side by side, each row as it comes. Rows of
#: further partitions are sorted first, which takes memory for all of them.
OPEN_PARTITIONS = 64
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def new_version_id() -> str:
    """A time-ordered id; the leading letter keeps it a text partition value."""
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the committed versions of ``base``, oldest first."""
    base = base.rstrip("/")
    out = []
    for name in _children(spark, base, f"{VERSION}="):
        path = f"{base}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            out.append(path)
    return out


def write_version(
    df: DataFrame, base: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> str:
    """Write ``df`` as a new version of ``base``; returns its path."""
    path = f"{base.rstrip('/')}/{VERSION}={new_version_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if not partition_by:
        writer.save(path)
        return path
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, max(int(before), OPEN_PARTITIONS))
    try:
        writer.partitionBy(*partition_by).save(path)
    finally:
        conf.set(_OPEN_FILES, before)
    return path


def append_to_latest(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Add rows to the newest version (a new version when there is none)."""
    current = complete_versions(df.sparkSession, base)
    if not current:
        return write_version(df, base, fmt=fmt)
    df.write.mode("append").format(fmt).save(current[-1])
    return current[-1]


def read_latest(spark: SparkSession, base: str, schema: StructType | str | None = None, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of ``base`` (empty with ``schema`` if none)."""
    current = complete_versions(spark, base)
    if not current:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {base}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "text":
        reader = reader.schema(schema)
    return reader.load(current[-1])


def read_latest_partitions(
    spark: SparkSession, base: str, column: str, schema: StructType
) -> DataFrame:
    """Each ``column=value`` partition from the newest version holding it."""
    newest: dict[str, str] = {}
    for version in complete_versions(spark, base):
        for name in _children(spark, version, f"{column}="):
            newest[name] = f"{version}/{name}"
    if not newest:
        return spark.createDataFrame([], schema)
    paths = [newest[name] for name in sorted(newest)]
    # One scan over the chosen partition folders; ``version`` becomes a
    # partition column of the read and is dropped.
    df = spark.read.schema(schema).option("basePath", base.rstrip("/")).parquet(*paths)
    return df.select(*schema.fieldNames())
