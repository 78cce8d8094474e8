"""Version history of restaurants and their products.

Each restaurant document contains the full menu, so it starts a new version of the restaurant and
of every listed product. A product removed from a later menu keeps its last version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tiffin.operators.dedupe import latest_per_key
from tiffin.sources.feeds import RESTAURANTS


def flatten_restaurants(documents: DataFrame) -> DataFrame:
    """Map valid restaurant documents to the column names used by the history tables."""
    return documents.selectExpr(
        "restaurant_id",
        "name AS restaurant_name",
        "update_ts AS active_from",
        "seq AS source_seq",
        "menu",
    )


def get_restaurant_documents(restaurant_feed: DataFrame) -> DataFrame:
    """Return all valid restaurant documents, flattened."""
    return flatten_restaurants(RESTAURANTS.sound(restaurant_feed))


def get_restaurant_versions(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by restaurant and ``active_from``, keeping the last one ingested."""
    return latest_per_key(documents, ["restaurant_id", "active_from"], ["source_seq"])


def get_latest_restaurants(restaurant_feed: DataFrame) -> DataFrame:
    """Return the latest version of each restaurant."""
    documents = get_restaurant_documents(restaurant_feed)
    return latest_per_key(documents, ["restaurant_id"], ["active_from", "source_seq"])


def explode_menu_entries(documents: DataFrame) -> DataFrame:
    """Return one row per menu entry, with its position ``entry_no`` and the document's columns."""
    entries = documents.select("*", posexplode("menu").alias("entry_no", "entry"))
    return entries.selectExpr(
        "* EXCEPT (menu, entry)",
        "entry._id AS product_id",
        "entry.name AS product_name",
        "entry.price AS product_price",
    )


def get_product_versions(restaurant_versions: DataFrame) -> DataFrame:
    """Return one row per product and ``active_from``: the last by ingestion, then menu order."""
    return latest_per_key(
        explode_menu_entries(restaurant_versions.drop("restaurant_name")),
        ["product_id", "active_from"],
        ["source_seq", "entry_no"],
    ).select(
        "product_id", "active_from", "restaurant_id", "product_name", "product_price"
    )


def build_product_catalog(restaurant_feed: DataFrame) -> DataFrame:
    """Build the catalog of all product versions from the restaurant feed."""
    return get_product_versions(
        get_restaurant_versions(get_restaurant_documents(restaurant_feed))
    )
