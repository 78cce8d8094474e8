"""Delivery examples for model training, and encodings for high-cardinality categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from tiffin.model.deliveries import get_current_deliveries
from tiffin.model.orders import DOCUMENT_VERSION_COLUMNS, get_order_states
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import DELIVERIES, ORDERS

# Default training cutoff: models are trained on data from before this time.
TRAINING_END = datetime(2024, 3, 1)


def delivery_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return current deliveries of known orders with restaurant, item count and ``minutes``."""
    states = get_order_states(ORDERS.read(spark, source))
    with_item_count = states.withColumn(
        "item_count", coalesce(array_size("items"), lit(0))
    )
    orders = latest_per_key(with_item_count, ["order_key"], DOCUMENT_VERSION_COLUMNS)
    deliveries = get_current_deliveries(DELIVERIES.read(spark, source))
    seconds = (
        (col("delivery_ts") - col("order_ts")).cast("decimal(20,6)").cast("double")
    )
    examples = lookup(
        deliveries,
        orders.select("order_key", "restaurant_id", "item_count"),
        "order_key",
    )
    return examples.withColumn("minutes", seconds / 60)


def with_target_encoding(
    examples: DataFrame,
    categorical_columns: Sequence[str],
    global_mean: float,
    prior_rows: float,
) -> DataFrame:
    """Add ``<column>_effect``: the deviation of a category's mean ``label`` from ``global_mean``.

    Only training rows have a label, and they are encoded leave-one-out to prevent target leakage.
    Rare categories are smoothed towards 0 as if they had ``prior_rows`` extra rows at the global
    mean, and unseen categories get 0. The encodings are joined rather than collected to the
    driver, so this scales to any number of couriers and restaurants.
    """
    encoded = examples
    residual = coalesce(col("label") - global_mean, lit(0.0))
    is_labeled = col("label").isNotNull().cast("int")
    for column in categorical_columns:
        category_stats = examples.groupBy(column).agg(
            F.sum(residual).alias("_gap"), count("label").alias("_count")
        )
        effect = (col("_gap") - residual) / (col("_count") - is_labeled + prior_rows)
        encoded = lookup(encoded, category_stats, column).withColumn(
            f"{column}_effect", effect
        )
        encoded = encoded.drop("_gap", "_count")
    return encoded
