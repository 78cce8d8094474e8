"""Identity resolution: cluster accounts that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    format_string,
    inline,
    lit,
    lower,
    size,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from tiffin.functions.similarity import (
    normalize_words,
    typo_signatures,
    words_signature,
)
from tiffin.model.deliveries import get_current_deliveries
from tiffin.model.orders import current_orders, current_users, valid_user_ids
from tiffin.operators.graph import build_edges_by_token, with_clusters
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import DELIVERIES, DELIVERY_CUSTOMERS, ORDERS, USERS
from tiffin.storage.folders import materialize


def user_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts that have ever shared a login, directly or transitively.

    Logins are trimmed and lowercased (ASCII only) before comparison. Empty logins are ignored.
    """
    user_feed = USERS.read(spark, source)
    normalized_login = translate(trim("login"), ascii_uppercase, ascii_lowercase)
    logins = (
        USERS.sound(user_feed)
        .withColumn("login", normalized_login)
        .filter("login <> ''")
    )
    return with_clusters(
        valid_user_ids(user_feed),
        "user_id",
        build_edges_by_token(logins, "user_id", "login"),
    )


def _build_blocking_keys(
    df: DataFrame, min_letters: int, *field_pairs: tuple[str, str]
) -> DataFrame:
    """Build hashed blocking keys per user for each (exact match, fuzzy match) pair of fields."""
    normalized_fields = {
        field: normalize_words(col(field)) for pair in field_pairs for field in pair
    }
    key_structs = (
        when(
            (size(exact) > 0) & (size(fuzzy) > 0),
            struct(
                xxhash64(lit([exact, fuzzy]), words_signature(col(exact))).alias(
                    "equal"
                ),
                typo_signatures(col(fuzzy), min_letters).alias("signatures"),
            ),
        )
        for exact, fuzzy in field_pairs
    )
    signatures = df.withColumns(normalized_fields).select(
        "user_id", inline(array(*key_structs))
    )
    return signatures.select("user_id", "equal", explode("signatures").alias("similar"))


def find_duplicate_customers(
    accounts: DataFrame,
    account_history: DataFrame,
    addresses: DataFrame,
    min_letters: int = 4,
) -> DataFrame:
    """Return likely duplicate accounts with their cluster.

    ``accounts`` holds the current ``user_name`` and ``user_login`` of each ``user_id``, and
    ``account_history`` holds all their versions. Two accounts match if two of name, login and
    address agree; one of the two may differ by a typo in a word of at least ``min_letters``
    letters. A single field is not enough, so people who share only a name or an address are not
    merged. Matches are found through shared blocking keys and clustered transitively, without
    enumerating candidate pairs.
    """
    name, login = "user_name", "user_login"
    account_addresses = lookup(addresses, accounts, "user_id")
    blocking_keys = _build_blocking_keys(
        account_history.distinct(), min_letters, (login, name), (name, login)
    )
    blocking_keys = blocking_keys.union(
        _build_blocking_keys(
            account_addresses, min_letters, ("address", name), ("address", login)
        )
    )
    edges = build_edges_by_token(
        materialize(blocking_keys), "user_id", "equal", "similar"
    )
    return with_clusters(accounts, "user_id", edges).filter("cluster_size > 1")


def _load_order_system_accounts(spark: SparkSession, source: str) -> list[DataFrame]:
    """Return the current users, their name and login history, and their delivery addresses."""
    user_feed = USERS.read(spark, source)
    orders = current_orders(ORDERS.read(spark, source)).select("order_key", "user_id")
    deliveries = get_current_deliveries(DELIVERIES.read(spark, source))
    addresses = (
        lookup(deliveries, orders, "order_key").select("user_id", "address").distinct()
    )
    return [
        current_users(user_feed),
        USERS.sound(user_feed).selectExpr(
            "user_id", "name AS user_name", "login AS user_login"
        ),
        materialize(addresses),
    ]


def user_fuzzy_match(
    spark: SparkSession, source: str, min_letters: int = 4
) -> DataFrame:
    """Find duplicate customers by fuzzy matching on name, login and delivery address."""
    return find_duplicate_customers(
        *_load_order_system_accounts(spark, source), min_letters
    )


def customer_cross_system_match(
    spark: SparkSession,
    source: str,
    min_letters: int = 4,
    placeholders: Sequence[str] = ("guest",),
) -> DataFrame:
    """Match manually entered delivery-system customers to each other and to order-system users.

    Account ids are prefixed with ``orders:`` or ``deliveries:``. ``placeholders`` lists generic
    customer names, in lowercase, that are treated as null.
    """
    customers = DELIVERY_CUSTOMERS.read(spark, source).select(
        format_string("deliveries:%d", "id").alias("user_id"),
        when(~lower(trim("name")).isin(*placeholders), col("name")).alias("user_name"),
        col("login").alias("user_login"),
        "addresses",
    )
    accounts = customers.drop("addresses")
    addresses = customers.select(
        "user_id", explode(array_distinct("addresses")).alias("address")
    )
    combined_inputs = (
        order_df.withColumn("user_id", concat(lit("orders:"), "user_id")).unionByName(
            delivery_df
        )
        for order_df, delivery_df in zip(
            _load_order_system_accounts(spark, source), [accounts, accounts, addresses]
        )
    )
    return find_duplicate_customers(*combined_inputs, min_letters).withColumnRenamed(
        "user_id", "account_id"
    )
