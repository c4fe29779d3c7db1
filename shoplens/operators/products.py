"""Product dimension and product-level counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.categories import explode_category_events, full_counts
from shoplens.operators.dimensions import conflicting_rows, single_version_rows

STATUS_SCHEMA = "array<struct<product_status: int>>"
FIELD_SCHEMA = "item struct<product_status: int>, end int"


def status_of(extend_info):
    """The JSON integer under ``product_status``; NULL for anything else
    (non-objects, missing key, JSON null, quoted or fractional numbers).

    The parser stops after one complete value and ignores what follows. So the
    text must be readable in two places: as the only item of a list, and as a
    field with another one behind it. No text with a tail fits into both.
    """
    strict = {"allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), extend_info, F.lit("]")), STATUS_SCHEMA, strict)
    field = F.from_json(F.concat(F.lit('{"item":'), extend_info, F.lit(',"end":1}')), FIELD_SCHEMA, strict)
    one_object = extend_info.rlike(r"\}\s*\z") & (F.size(items) == 1) & (field["end"] == 1)
    return F.when(one_object, F.get(items, 0)["product_status"])


def product_status(products: DataFrame) -> DataFrame:
    return products.select("product_id", status_of(F.col("extend_info")).alias("product_status"))


def loadable_products(products: DataFrame) -> DataFrame:
    """One row per product id with a single distinct row, status expanded."""
    return single_version_rows(products, "product_id").withColumn(
        "product_status", status_of(F.col("extend_info"))
    )


def conflicting_products(products: DataFrame) -> DataFrame:
    return conflicting_rows(products, "product_id")


def product_full_counts(actions: DataFrame, loaded_products: DataFrame) -> DataFrame:
    """Click, order and pay counts per product with its name and status.

    Counts are aggregated first; the (fixed-size) product table is then
    left-joined, so products that are absent or ambiguous get NULLs.
    """
    events = explode_category_events(
        actions,
        click="click_product_id",
        orders="order_product_ids",
        pays="pay_product_ids",
        id_name="product_id",
    )
    counts = full_counts(events, "product_id")
    names = loaded_products.select("product_id", "product_name", "product_status")
    return counts.join(names, "product_id", "left")
