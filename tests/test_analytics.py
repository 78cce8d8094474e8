"""Test reports with no single-query SQL equivalent against exact results or handcrafted cases."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tests.sample_data import Sources
from tests.support import assert_same_rows, run_reference_sql
from tiffin.analytics import couriers, identity, sales
from tiffin.sources.feeds import DELIVERY_CUSTOMERS


def test_flags_injected_anomalies_and_ignores_small_samples(spark, tmp_path):
    rng = random.Random(7)
    sources = Sources().parties()

    def add_deliveries(
        courier: str, num_orders: int, ratings=(2, 3, 4, 5, 5, 5), tips=(0, 20, 40)
    ) -> None:
        sources.courier(courier)
        for order_id in (f"{courier}/{i}" for i in range(num_orders)):
            fields = {"rate": rng.choice(ratings), "tip_sum": rng.choice(tips)}
            sources.order(order_id).delivery(order_id, courier_id=courier, **fields)

    for i in range(60):
        add_deliveries(f"usual {i}", rng.randint(3, 20))
    add_deliveries("unlucky", 3, ratings=[2])
    add_deliveries("rude", 20, ratings=[1, 2])
    add_deliveries("lavish", 15, tips=[200])
    add_deliveries("shared account", 400)
    anomalies_df = couriers.courier_payout_anomalies(spark, sources.write(tmp_path))
    assert_same_rows(
        anomalies_df.selectExpr("courier_id", "measure", "score > 0"),
        [
            ("rude", "rating", False),
            ("lavish", "tip", True),
            ("shared account", "volume", True),
        ],
    )


def test_approx_customer_counts_are_within_tolerance(spark, large_tables):
    exact = {
        row[:2]: row[2:]
        for row in run_reference_sql("exact_restaurant_customers", large_tables)
    }
    estimates = sales.approx_restaurant_customers(spark, large_tables).collect()
    assert len(estimates) == len(exact)
    for restaurant, period, order_count, user_count in estimates:
        exact_order_count, exact_user_count = exact[restaurant, period]
        assert order_count == exact_order_count
        assert abs(user_count - exact_user_count) <= max(2, 0.05 * exact_user_count)


def test_approx_quantile_rank_error_is_within_one_percent(spark, large_tables):
    exact = {
        row[:3]: row[3]
        for row in run_reference_sql("sorted_delivery_times", large_tables)
    }
    estimates = couriers.approx_delivery_time_quantiles(spark, large_tables).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        durations, count = exact[row[:3]], row.deliveries
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def test_fuzzy_match_requires_two_matching_fields(spark, tmp_path):
    # All names and addresses are synthetic.
    accounts = {
        "a1": ("Renée Vantor", "renee_1", "Mill Lane, 4"),
        "a2": (" VANTOR, renee ", "other", "mill lane 4"),
        "a3": ("Renee Vatnor", "third", "Mill Lane, 4"),
        "a4": ("Renee Vatnors", " Third ", None),
        "b1": ("Пётр Зимарин", "zimarin_77", "Elm Row, 1"),
        "b2": ("Петр Зимарин", "zimarim77", "Oak Row, 2"),
        "neighbour": ("Ilo Brandel", "ilo", "Mill Lane, 4"),
        "namesake": ("Renée Vantor", "renee_2", "Mill Lane, 5"),
        "swapped 1": ("Noa Pellin", "lark", "Mill Lane 4, flat 12"),
        "swapped 2": ("Noa Pellin", "wren", "Mill Lane 12, flat 4"),
        "c1": ("Abcde" * 20, "shared", None),
        "c2": ("Abcde" * 10 + "x" + "Abcde" * 10, "shared", None),
        "blank 1": ("Sam Tollow", "", None),
        "blank 2": ("Sam Tollow", " ", None),
        "long 1": ("word " * 2000 + "Abelone", "long", None),
        "long 2": ("word " * 2000 + "Zofirah", "long", None),
    }
    sources = Sources()
    for user_id, (name, login, address) in accounts.items():
        sources.user(user_id, name=name, login=login).order(user_id, user=user_id)
        sources.delivery(user_id, address=address)
    clusters = defaultdict(set)
    for row in identity.user_fuzzy_match(spark, sources.write(tmp_path)).collect():
        clusters[row.cluster_id].add(row.user_id)
    assert clusters == {
        "a1": {"a1", "a2", "a3", "a4"},
        "b1": {"b1", "b2"},
        "c1": {"c1", "c2"},
    }


def test_cross_system_match_tolerates_typos_and_excludes_guests(spark, tmp_path):
    # All names and addresses are synthetic.
    sources = Sources().user(name="Renée Vantor").order().delivery(address="Elm Row 4")
    customers = [
        (1, "Vatnor Renee", None, ["ELM ROW, 4", None, "Oak Row 9"]),
        (2, "Renee Vatnor", "rv", ["Oak Row 9"]),
        (3, "Guest", "", ["Elm Row 4"]),
        (4, "GUEST ", "", ["Elm Row 4"]),
        (5, None, None, None),
    ]
    for customer in customers:
        sources.add(
            DELIVERY_CUSTOMERS, **dict(zip(DELIVERY_CUSTOMERS.schema.names, customer))
        )
    source_dir = sources.write(tmp_path)
    assert_same_rows(
        identity.customer_cross_system_match(spark, source_dir).select(
            "account_id", "cluster_id"
        ),
        [
            (account, "deliveries:1")
            for account in ("deliveries:1", "deliveries:2", "orders:u")
        ],
    )
