"""Product sales, built by joining order items to bonus lines and the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.model.orders import IS_CLOSED, order_items
from tiffin.operators.as_of import join_as_of
from tiffin.operators.rules import not_null

# Dependencies an ordered product needs to count as a sale. Each rule is named after its dependency.
SALE_DEPENDENCY_RULES = (
    not_null("product", "product_active_from"),
    not_null("bonus_line", "bonus_payment"),
)


def build_product_sales(
    orders: DataFrame, bonus_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per closed order and product, with bonus amounts and product version if any.

    Items and bonus lines are aggregated before the join to avoid fan-out. The product version is
    resolved as of the order's ``update_ts``, and ``restaurant_id`` comes from that version rather
    than from the order. Prices come from the order.
    """
    item_totals = (
        order_items(orders.filter(IS_CLOSED))
        .groupBy("order_key", "product_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.max("update_ts").alias("update_ts"),
            F.sum("quantity").alias("count"),
            F.max("price").alias("price"),
            F.sum(col("price") * col("quantity")).alias("total_sum"),
        )
    )
    bonus_totals = bonus_lines.groupBy("order_key", "product_id").agg(
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
    )
    # Both sides are already partitioned by the join key, so a broadcast would only waste memory.
    return join_as_of(
        item_totals.join(
            bonus_totals.hint("merge"), ["order_key", "product_id"], "left"
        ),
        products.select("product_id", "active_from", "restaurant_id"),
        "product_id",
        "update_ts",
    ).withColumnRenamed("active_from", "product_active_from")


def product_sales(
    orders: DataFrame, bonus_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the ordered products that have both a bonus line and a product version."""
    sales = build_product_sales(orders, bonus_lines, products)
    return sales.filter("product_active_from IS NOT NULL AND bonus_payment IS NOT NULL")
