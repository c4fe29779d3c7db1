"""Catalog tables: appends that create the table when it is absent."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_catalog_table(
    df: DataFrame, table: str, partition_by: list[str] | None = None, path: str | None = None
) -> None:
    """Append ``df`` to catalog table ``table``, creating it when absent.

    ``partition_by`` names the partition columns (``date`` for actions);
    ``path`` places the data of a newly created table. Existing rows are
    never removed or rewritten, and a second run appends again.
    """
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
