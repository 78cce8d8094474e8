"""One small, hand-computed test case per report and quality check, focused on ties and nulls.

All rows and malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.sample_data import APRIL, DECEMBER, FEBRUARY, JANUARY, Sources
from tests.support import assert_same_rows, run_ahead
from tiffin.jobs import JOBS
from tiffin.sources.feeds import DELIVERIES, DELIVERY_RESTAURANTS, MEMBERS, RANKS

OPEN = datetime(2099, 12, 31)
PREMATURELY_CLOSED_JSON = [
    '{"_id":"a","name":"x"}],"k":[1',
    '{"_id":"b","name":"x"}],"end":1} junk',
]

# Maps each job name to a function that populates the source tables and returns the expected rows.
EXAMPLES: dict[str, Callable[[Sources], list[tuple]]] = {}


def example(fill: Callable[[Sources], list[tuple]]) -> None:
    EXAMPLES[fill.__name__] = fill


def rank(sources: Sources, rank_id: int, name: str, threshold: int | None) -> None:
    min_payment = None if threshold is None else Decimal(threshold)
    sources.add(
        RANKS,
        id=rank_id,
        name=name,
        bonus_percent=Decimal(5),
        min_payment_threshold=min_payment,
    )


def add_balance_event(
    sources: Sources, member_id: int, balance: object, event_ts: datetime = JANUARY
) -> None:
    sources.event("user_balance", event_ts, user_id=member_id, balance=balance)


def build_menu(*entries: tuple) -> list[dict]:
    return [
        {"_id": product_id, "name": name, "price": Decimal(price)}
        for product_id, name, price in entries
    ]


@example
def validate_order_documents(sources):
    sources.order("fine", (), final_status="").order("null list", order_items=None)
    for _ in range(2):
        sources.order(
            "a", [("p", -1, None), (None, 1, -1)], user=None, order_date=None, seq=1
        )
    sources.order("b", order_date=datetime(2021, 12, 31), order_items=[None], seq=2)
    reasons = ("no_date", "no_user", "item_incomplete", "item_negative")
    return [
        *((1, reason, "a") for reason in reasons),
        (2, "date_range", "b"),
        (2, "item_incomplete", "b"),
    ]


@example
def validate_reference_documents(sources):
    sources.user(name="", login=None, seq=1).restaurant("no menu", menu=None)
    sources.restaurant(prices={"p": -1, "q": -2, "x": None}, update_ts=OPEN, seq=1)
    reasons = ("time_range", "entry_incomplete", "negative_price")
    return [
        ("user_feed", 1, "no_login", "u"),
        *(("restaurant_feed", 1, r, "r") for r in reasons),
    ]


@example
def validate_delivery_records(sources):
    sources.delivery(rate="5", extra=1).delivery(
        rate=4.5, tip_sum=-1, address=None, sum=...
    )
    seq = sources.rows[DELIVERIES][1]["seq"]
    for index, payload in enumerate([None, *PREMATURELY_CLOSED_JSON]):
        sources.add(DELIVERIES, payload=payload, seq=index)
    field_errors = {
        "rate": "unreadable",
        "tip_sum": "out_of_range",
        "address": "missing",
        "sum": "missing",
    }
    malformed = [(index, "payload", "malformed") for index in range(3)]
    return [(seq, *error) for error in field_errors.items()] + malformed


@example
def delivery_strict_load(sources):
    sources.delivery("a").delivery("b").delivery("a", FEBRUARY).delivery("b", APRIL)
    for seq in (3, 3, 2):
        sources.add(DELIVERIES, APRIL, seq=seq)
    return [
        (JANUARY, 2, 0, None, True, 1),
        (FEBRUARY, 1, 0, None, True, 1),
        (APRIL, 3, 2, 2, False, 0),
    ]


@example
def delivery_apply_defaults(sources):
    for seq, tip in enumerate(
        [{}, {"tip_sum": None}, {"tip_sum": "1.005"}, {"tip_sum": -1}]
    ):
        sources.add(
            DELIVERIES, payload=json.dumps({"delivery_id": "d", **tip}), seq=seq
        )
    sources.delivery(delivery_id=None)
    outcomes = [
        (0, "defaulted"),
        (None, "violation"),
        (Decimal("1.01"), "given"),
        (None, "violation"),
    ]
    return [(seq, "d", *outcome) for seq, outcome in enumerate(outcomes)]


@example
def payload_key_profile(sources):
    for payload in [*PREMATURELY_CLOSED_JSON, '{"\\u0061": "1", "b": 1, "b": null}']:
        sources.add(DELIVERIES, payload=payload)
    sources.event("x", None, a=[]).event("x", None, a=[])
    return [
        ("delivery", "a", "string", 1, JANUARY, JANUARY),
        ("delivery", "b", "null", 1, JANUARY, JANUARY),
        ("outbox:x", "a", "array", 2, None, None),
    ]


@example
def check_unique_keys(sources):
    sources.delivery().delivery().delivery(delivery_id="again").order(
        items=[("p", 1, 1)] * 3
    )
    for user_id in ("u", "u", "U", None, None):
        sources.add(MEMBERS, order_user_id=user_id)
    sources.restaurant(menu=build_menu(*[("p", "Tea", 1)] * 2)).restaurant(
        update_ts=JANUARY
    )
    return [
        ("delivery_order", "o", 2),
        ("order_product", "o/p", 3),
        ("bonus_user", "u", 2),
    ]


@example
def check_references(sources):
    sources.restaurant().user(name=None).order(
        items=[("x", 1, 1)] * 2, final_status="OPEN"
    )
    sources.delivery().delivery().transaction("lost").transaction("lost")
    return [
        ("order_user", "u", 1),
        ("item_product", "x", 2),
        ("delivery_courier", "c", 1),
        ("bonus_order", "lost", 1),
    ]


@example
def settlement_rule_violations(sources):
    sources.user().restaurant().restaurant("r" * 25, {"q": 1})
    sources.order(items=[("p", 100, 1), ("q", 100, 1)])
    sources.transaction(lines=[("p", "75.01", 0), ("q", 75, 0)])
    return [("r", date(2024, 1, 10), "negative_reward", 100, Decimal("-0.01"))]


@example
def restaurant_cross_source_dedupe(sources):
    sources.restaurant("b", name="Inn").restaurant("C", name="Inn")
    for key, name in [("A", "Inn"), ("z", "Inn"), ("z", "inn")]:
        sources.add(
            DELIVERY_RESTAURANTS, payload=json.dumps({"_id": key, "name": name})
        )
    return [("Inn", "C", 2, 1), ("inn", "z", 0, 1)]


@example
def settlement_table_diff(sources):
    sources.parties().order().transaction(lines=[("p", 10, 5)]).transaction(
        lines=[("p", 10, 5)]
    )
    shared_values = ("r", "Place r", 2024, 1, 1, 100)
    return [
        ("actual", *shared_values, 20, 10, 25, 55),
        ("expected", *shared_values, 10, 5, 25, 65),
    ]


@example
def order_amount_reconciliation(sources):
    sources.order().delivery(delivery_id="b", sum=99).delivery(delivery_id="a")
    sources.order("empty", (), cost=Decimal(0)).order("open", final_status="OPEN")
    return [
        ("o", 100, None, 99, None, "mismatch"),
        ("empty", 0, 0, None, None, "missing"),
    ]


@example
def bonus_balance_audit(sources):
    for balance in (1, 4, 1, "many"):
        add_balance_event(sources, 1, balance)
    add_balance_event(sources, 2, -3)
    sources.transaction(lines=[("p", 2, 5)]).transaction("later", event_ts=FEBRUARY)
    return [(1, 4, 5, 2, 1), (2, -3, 0, 0, -3)]


@example
def unsettled_sales(sources):
    sources.parties().order(items=[("p", 10, 2), ("p", 5, 1), ("x", 7, 1)])
    sources.order("b", user="nobody", restaurant="nowhere").order(
        "settled"
    ).transaction("settled")
    return [
        ("r", 2024, 1, "no_bonus_line", 1, 2, 25),
        ("r", 2024, 1, "no_product", 1, 1, 7),
        ("nowhere", 2024, 1, "no_user", 1, 1, 100),
    ]


@example
def catalog_as_of(sources):
    as_of = datetime(2024, 2, 15)
    sources.restaurant().restaurant(
        prices={"q": 2}, name="New", update_ts=as_of, fetched_at=APRIL
    )
    sources.restaurant(prices={"p": 3, "later": 3}, update_ts=FEBRUARY)
    return [
        ("p", "Dish p", 100, "r", "New", DECEMBER, False),
        ("q", "Dish q", 2, "r", "New", as_of, True),
    ]


@example
def item_price_audit(sources):
    sources.restaurant().restaurant(prices={"p": 90}, update_ts=JANUARY)
    sources.restaurant(prices={"q": 1}, update_ts=FEBRUARY)
    sources.order(
        items=[("p", 90, 1), ("p", 100, 1), ("q", 1, 1), ("x", 1, 1)], update_ts=APRIL
    )
    return [
        ("o", 1, "p", 100, 90, "above_menu"),
        ("o", 2, "q", 1, None, "not_yet_listed"),
        ("o", 3, "x", 1, None, "unknown_product"),
    ]


@example
def menu_change_log(sources):
    sources.restaurant(menu=build_menu(("p", "Tea", 9), ("p", "Tea", 1)))
    sources.restaurant(menu=None, update_ts=FEBRUARY).restaurant(update_ts=APRIL)
    sources.restaurant(menu=build_menu(("p", "tea", 1)), update_ts=JANUARY)
    return [
        ("r", DECEMBER, "p", "added", None, 1),
        ("r", JANUARY, "p", "renamed", 1, 1),
        ("r", FEBRUARY, "p", "removed", 1, None),
        ("r", APRIL, "p", "added", None, 100),
    ]


@example
def product_history_compaction(sources):
    days = [DECEMBER + timedelta(offset) for offset in range(5)]
    for day, prices in zip(days, [{"p": 1}, {}, {"p": 1}, {"p": 2}, {"p": 1}]):
        sources.restaurant(prices=prices, update_ts=day)
    intervals = [
        (days[0], days[3], 1, 2),
        (days[3], days[4], 2, 1),
        (days[4], OPEN, 1, 1),
    ]
    return [
        ("p", start, end, "r", "Dish p", price, merged)
        for start, end, price, merged in intervals
    ]


@example
def courier_roster_changes(sources):
    sources.courier(name="Typo").courier().courier("d").courier(
        name="rider", fetched_at=APRIL
    )
    sources.courier(name=None, fetched_at=FEBRUARY)
    return [
        (JANUARY, "c", "joined", None, "Rider"),
        (JANUARY, "d", "joined", None, "Rider"),
        (APRIL, "c", "renamed", "Rider", "rider"),
        (APRIL, "d", "left", "Rider", None),
    ]


@example
def courier_payout_adjustments(sources):
    sources.parties().courier("d").order().delivery()
    sources.delivery(fetched_at=datetime(2024, 2, 10), courier_id="d", rate=4)
    return [("c", 2024, 1, 1, 0, 200, 0, -200), ("d", 2024, 1, 0, 1, 0, 150, 150)]


@example
def restaurant_delivery_margin(sources):
    sources.parties().restaurant("s").courier("d")
    sources.order("a").delivery("a", tip_sum="0.10").order(
        "b", [("p", 300, 1)], restaurant="s"
    )
    sources.delivery("b")
    for restaurant_id in "rs":
        sources.order(restaurant_id, [("p", 0, 1)], restaurant=restaurant_id)
        sources.delivery(restaurant_id, courier_id="d", rate=1)
    return [
        ("r", 2024, 1, 2, 100, 25, Decimal("0.01"), 100, -74.99),
        ("s", 2024, 1, 2, 300, 75, 0, 200, -125),
    ]


@example
def user_rank_history(sources):
    events = [
        (JANUARY, 1),
        (JANUARY, 2),
        (JANUARY, 1),
        (APRIL, 2),
        (DECEMBER, 0),
        (OPEN, 3),
    ]
    for event_ts, rank_id in events:
        sources.event("user_rank", event_ts, user_id="1", rank_id=rank_id)
    return [(1, DECEMBER, JANUARY, 0, None), (1, JANUARY, OPEN, 2, None)]


@example
def bonus_balance_month_end(sources):
    march = datetime(2024, 3, 1)
    for balance, event_ts in [
        (7, march),
        (1, JANUARY),
        (-2, JANUARY),
        (1, JANUARY),
        (9, APRIL),
    ]:
        add_balance_event(sources, 1, balance, event_ts)
    return [
        (1, 2024, 1, -2, JANUARY),
        (1, 2024, 2, -2, JANUARY),
        (1, 2024, 3, 7, march),
    ]


@example
def user_rank_from_payments(sources):
    for row in [(3, "Again", 50), (2, "Silver", 50), (1, "Unsound", None)]:
        rank(sources, *row)
    sources.order("c").order("b", payment=Decimal(50)).order("a")
    return [
        ("a", "u", 0, None, None, None),
        ("b", "u", 0, None, None, None),
        ("c", "u", 50, 2, "Silver", 5),
    ]


@example
def user_loyalty_profile(sources):
    sources.user().user("v")
    for member_id in (1, 2):
        sources.add(MEMBERS, id=member_id, order_user_id="u")
        sources.event("user_rank", user_id=member_id, rank_id=member_id)
        add_balance_event(sources, member_id, 10 * member_id)
    add_balance_event(sources, 2, None, APRIL)
    rank(sources, 1, "Bronze", 0)
    return [("u", "u", 2, 30, 2, None), ("v", "v", 0, None, None, None)]


@example
def top_products_by_restaurant(sources):
    sources.user().restaurant(prices=dict.fromkeys("abcdeZ", 1))
    sources.order(items=[(product_id, 1, 1) for product_id in "abcdeZe"])
    sources.transaction(lines=[(product_id, 0, 0) for product_id in "abcdeZa"])
    tied_rows = [
        ("r", 2024, 1, position, product_id, 1, 1)
        for position, product_id in enumerate("Zabc", 2)
    ]
    return [("r", 2024, 1, 1, "e", 2, 2), *tied_rows]


@example
def order_status_durations(sources):
    histories = {
        "a": [(2, 10.9), (1, 0), (2, 50), (None, 3)],
        "b": [(3, 30), (2, 30), (1, 0)],
    }
    for order_key, events in histories.items():
        statuses = [
            {"status_id": n, "dttm": JANUARY + timedelta(seconds=s)} for n, s in events
        ]
        sources.order(order_key, statuses=statuses)
    return [("r", 1, 2, 2, 40, 10, 30), ("r", 2, 3, 1, 0, 0, 0)]


@example
def user_cohort_retention(sources):
    sources.order("a", order_date=DECEMBER).order("b", user="v", order_date=DECEMBER)
    sources.order("c", (), order_date=FEBRUARY).order("d", final_status="CANCELLED")
    return [(DECEMBER.date(), 0, 2, 2, 2, 200), (DECEMBER.date(), 2, 2, 1, 1, 0)]


@example
def user_identity_clusters(sources):
    logins = [
        ("a", " X"),
        ("B", "x"),
        ("B", "é"),
        ("c", "é"),
        ("d", "É"),
        ("d", " "),
        ("e", ""),
    ]
    for user_id, login in logins:
        sources.user(user_id, login=login)
    return [("a", "B", 3), ("B", "B", 3), ("c", "B", 3), ("d", "d", 1), ("e", "e", 1)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        sources = Sources()
        expected = EXAMPLES[name](sources)
        assert_same_rows(JOBS[name](spark, sources.write(root / name)), expected)

    with run_ahead(request, check_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()
