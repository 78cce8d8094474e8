"""Builders for test source tables. All names, logins, addresses and payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tiffin.sources import feeds
from tiffin.sources.feeds import Source

DECEMBER = datetime(2023, 12, 1)
JANUARY = datetime(2024, 1, 10, 12)
FEBRUARY = datetime(2024, 2, 20, 12)
APRIL = datetime(2024, 4, 2, 12)


def _to_decimal(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


class Sources:
    """Builds source rows with default values and an auto-incrementing ``seq`` or ``id``."""

    def __init__(self) -> None:
        self.rows: dict[Source, list[dict]] = defaultdict(list)

    def add(
        self, source: Source, fetched_at: datetime = JANUARY, **columns: object
    ) -> Sources:
        metadata = {
            source.position: 2**33 + 7 * len(self.rows[source]),
            "fetched_at": fetched_at,
        }
        self.rows[source].append({**metadata, **columns})
        return self

    def user(self, user_id: str = "u", **columns: object) -> Sources:
        defaults = {
            "name": f"Name of {user_id}",
            "login": user_id,
            "update_ts": DECEMBER,
        }
        return self.add(feeds.USERS, user_id=user_id, **{**defaults, **columns})

    def restaurant(
        self, restaurant_id: str = "r", prices: dict | None = None, **columns: object
    ) -> Sources:
        prices = {"p": 100} if prices is None else prices
        menu = [
            {
                "_id": product,
                "id": index,
                "name": f"Dish {product}",
                "price": _to_decimal(price),
            }
            for index, (product, price) in enumerate(prices.items())
        ]
        defaults = {
            "name": f"Place {restaurant_id}",
            "menu": menu,
            "update_ts": DECEMBER,
        }
        return self.add(
            feeds.RESTAURANTS, restaurant_id=restaurant_id, **{**defaults, **columns}
        )

    def courier(
        self, courier_id: str = "c", name: str = "Rider", **columns: object
    ) -> Sources:
        payload = json.dumps({"_id": courier_id, "name": name})
        return self.add(feeds.COURIERS, payload=payload, **columns)

    def order(
        self,
        order_id: str = "o",
        items: tuple = (("p", 100, 1),),
        user: str | None = "u",
        restaurant: str | None = "r",
        **columns: object,
    ) -> Sources:
        defaults = {
            "order_date": JANUARY,
            "update_ts": JANUARY,
            "final_status": "CLOSED",
            "restaurant": {"id": restaurant},
            "order_user": {"id": user},
            "order_items": [
                {
                    "id": product,
                    "name": 'Чай "🍵"',
                    "price": _to_decimal(price),
                    "quantity": quantity,
                }
                for product, price, quantity in items
            ],
        }
        return self.add(feeds.ORDERS, order_id=order_id, **{**defaults, **columns})

    def delivery(
        self, order_id: str = "o", fetched_at: datetime = JANUARY, **fields: object
    ) -> Sources:
        record = {
            "order_id": order_id,
            "order_ts": JANUARY,
            "delivery_id": f"d-{order_id}",
            "courier_id": "c",
            "address": "Sample Street, 1",
            "delivery_ts": JANUARY + timedelta(minutes=40),
            "rate": 5,
            "sum": 100,
            "tip_sum": 0,
            **fields,
        }
        payload = {name: value for name, value in record.items() if value is not ...}
        return self.add(
            feeds.DELIVERIES, fetched_at, payload=json.dumps(payload, default=str)
        )

    def event(
        self, event_type: str, event_ts: datetime | None = JANUARY, **payload: object
    ) -> Sources:
        event_json = json.dumps(payload, default=str)
        return self.add(
            feeds.OUTBOX,
            event_ts=event_ts,
            event_type=event_type,
            event_value=event_json,
        )

    def transaction(
        self,
        order_id: str = "o",
        lines: tuple = (("p", 0, 5),),
        event_ts: datetime = JANUARY,
    ) -> Sources:
        payments = [
            {
                "product_id": product,
                "bonus_payment": bonus_payment,
                "bonus_grant": bonus_grant,
            }
            for product, bonus_payment, bonus_grant in lines
        ]
        return self.event(
            "bonus_transaction",
            event_ts,
            user_id=1,
            order_id=order_id,
            product_payments=payments,
        )

    def parties(self) -> Sources:
        """Add the user, restaurant and courier referenced by the other default rows."""
        return self.user().restaurant().courier()

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for source in (*feeds.ALL_SOURCES, feeds.DELIVERY_CUSTOMERS):
            table = pa.Table.from_pylist(
                self.rows[source], to_arrow_schema(source.schema)
            )
            pq.write_table(table, output_dir / f"{source.name}.parquet")
        return str(output_dir)


class _DirtyDataGenerator:
    """Generates random rows from few keys and timestamps, so ties, updates and gaps are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.sources = Sources()
        # Month boundaries, load cutoffs, a settlement day, and a timestamp in a DST gap.
        self.instants = [
            DECEMBER,
            datetime(2023, 12, 31, 23, 59, 59, 999999),
            JANUARY,
            datetime(2024, 2, 10),
            datetime(2024, 2, 15),
            FEBRUARY,
            datetime(2024, 3, 10, 2, 30, 1, 900000),
            datetime(2024, 3, 15),
            APRIL,
        ]
        self.users = ["", "U0", *(f"u{i}" for i in range(14))]
        self.restaurants = ["r0", "r1", "r2", "é", "\U0001f35c", "ｒ", "r" * 26]
        self.products = [f"p{i}" for i in range(7)]
        self.couriers = ["c0", "c1", "c2", "C0", "c3"]
        self.orders = [f"o{i}" for i in range(150)]

    def pick(self, *options: object) -> object:
        return self.random.choice(options)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.pick(*edge_cases) if self.random.random() < 0.04 else default

    def time(self) -> datetime:
        return self.pick(*self.instants)

    def amount(self, upper_bound: int) -> float:
        return self.random.randrange(upper_bound * 100) / 100

    def several(self, max_count: int) -> range:
        return range(self.random.randint(0, max_count))

    def add_user(self) -> None:
        login = self.pick(
            "", " ", *(f"login{i}" for i in range(25)), "LOGIN1", " login2 "
        )
        self.sources.user(
            self.pick(*self.users),
            name=self.mostly(self.pick("Ann", " Ann", "Юлия", "x" * 3000), None),
            login=self.mostly(login, None, "É", "é"),
            update_ts=self.mostly(self.time(), None, datetime(1970, 1, 1)),
            fetched_at=self.time(),
        )

    def add_restaurant(self) -> None:
        def make_menu_item(index: int) -> dict:
            return {
                "_id": self.pick(*self.products),
                "id": index,
                "name": self.pick("Soup", "Soup", "Суп"),
                "price": _to_decimal(self.mostly(self.pick(100, 100, 250.5), None, -1)),
            }

        self.sources.restaurant(
            self.pick(*self.restaurants),
            name=self.mostly(self.pick("Grill", "grill", "Café", "Noodles"), None),
            menu=self.mostly(
                [make_menu_item(i) for i in self.several(4)], None, [None]
            ),
            update_ts=self.mostly(
                self.pick(*self.instants[1:]), None, datetime(2099, 12, 31)
            ),
            fetched_at=self.time(),
        )

    def add_list_entry(self, source: Source, ids: list[str]) -> None:
        name = self.mostly(self.pick("Grill", "Café", "Ли", " Lee "), None)
        text = json.dumps({"_id": self.pick(*ids), "name": name})
        self.sources.add(
            source, self.time(), payload=self.mostly(text, None, text[:-3], "[]")
        )

    def add_order(self) -> None:
        items = [
            (
                self.mostly(self.pick(*self.products), "unknown", None),
                self.mostly(self.pick(100, 250.5, self.amount(3000)), 0, -5),
                self.mostly(self.pick(1, 1, 2, 3), 0, None),
            )
            for _ in self.several(4)
        ]
        statuses = [
            {
                "status_id": self.mostly(self.pick(1, 2, 3, 4), None),
                "dttm": self.mostly(self.time(), None),
            }
            for _ in self.several(5)
        ]
        order_date = self.mostly(
            self.time(), None, datetime(2021, 12, 31), datetime(2300, 5, 5)
        )
        self.sources.order(
            self.pick(*self.orders),
            items,
            user=self.mostly(self.pick(*self.users), "unknown", None),
            restaurant=self.mostly(self.pick(*self.restaurants), "unknown", None),
            order_date=order_date,
            update_ts=self.mostly(self.time(), None, datetime(2100, 1, 1)),
            final_status=self.pick(
                *["CLOSED"] * 9, "CANCELLED", "OPEN", self.pick("closed", None)
            ),
            statuses=self.mostly(statuses, None, [None, *statuses]),
            cost=_to_decimal(self.pick(100, 250.5, None)),
            payment=_to_decimal(self.mostly(self.amount(2000), None, -3000)),
            fetched_at=self.time(),
        )
        self.sources.rows[feeds.ORDERS][-1].update(
            self.mostly(
                {}, {"order_items": None}, {"order_items": [None]}, {"restaurant": None}
            )
        )

    def add_delivery(self) -> None:
        self.sources.delivery(
            self.mostly(self.pick(*self.orders), "unknown", None),
            self.time(),
            delivery_id=self.mostly(f"d{self.random.randrange(220)}", ..., 17),
            courier_id=self.mostly(self.pick(*self.couriers), "unknown"),
            order_ts=self.mostly(
                self.time(), "2024-02-30 10:00:00", "2024-01-05T10:00:00+03:00"
            ),
            delivery_ts=self.mostly(
                self.time(), "2021-01-01 00:00:00", "2024-01-05T10:00:00.5Z"
            ),
            rate=self.mostly(self.pick(3, 4, 5, 5, 5, "5"), 0, 4.5, 5.0, "five"),
            sum=self.pick(100, "250.50"),
            tip_sum=self.mostly(
                self.amount(90), ..., None, -1, "1,5", 2.345, 12345678.905
            ),
            extra=self.mostly(..., True, [1], {"a": "b"}),
        )
        row = self.sources.rows[feeds.DELIVERIES][-1]
        text = row["payload"]
        row["payload"] = self.mostly(
            text, None, "", text[:-1], f"{text} x", f"[{text}]"
        )
        row["fetched_at"] += timedelta(minutes=self.random.randrange(12))

    def add_event(self) -> None:
        def make_payment_line() -> object:
            payment = {
                "product_id": self.pick(*self.products),
                "quantity": self.mostly(1, "2", 1.5),
                "product_cost": self.mostly(100, None),
                "bonus_payment": self.mostly(
                    self.pick(0, 0, self.amount(400)), "n/a", -1
                ),
                "bonus_grant": self.pick(self.amount(20), "1.005"),
            }
            return self.mostly(payment, None, 7, [])

        payloads = {
            "bonus_transaction": {
                "order_id": self.mostly(self.pick(*self.orders), "unknown", None),
                "product_payments": self.mostly(
                    [make_payment_line() for _ in self.several(5)], None, 3, {}
                ),
            },
            "user_balance": {"balance": self.mostly(self.pick(10, "20.5", -3), None)},
            "user_rank": {
                "rank_id": self.pick(0, "1", 1, 3, "x"),
                "rank_name": self.pick("A", None),
            },
        }
        event_type = self.pick("bonus_transaction", *payloads)
        self.sources.event(
            self.mostly(event_type, None, "User_rank"),
            self.mostly(
                self.time(), None, datetime(2023, 6, 1), datetime(2099, 12, 31)
            ),
            user_id=self.mostly(self.pick(*range(12), "2"), None, 2**63),
            **payloads[event_type],
        )
        row = self.sources.rows[feeds.OUTBOX][-1]
        row["event_value"] = self.mostly(
            row["event_value"], None, row["event_value"][:-2]
        )

    def build(self) -> Sources:
        rows_by_source = self.sources.rows
        row_counts = {self.add_user: 40, self.add_restaurant: 70, self.add_order: 330}
        for add_row, count in {
            **row_counts,
            self.add_delivery: 420,
            self.add_event: 640,
        }.items():
            for _ in range(count):
                add_row()
        for _ in range(16):
            self.add_list_entry(feeds.COURIERS, self.couriers)
            self.add_list_entry(
                feeds.DELIVERY_RESTAURANTS, [*self.restaurants, "other"]
            )
        for replayed_event in self.random.sample(rows_by_source[feeds.OUTBOX], 60):
            content = {
                name: value for name, value in replayed_event.items() if name != "id"
            }
            self.sources.add(feeds.OUTBOX, **content)
        for member_id in range(-1, 11):
            user_id = self.pick(*self.users[:8], "unknown", None)
            self.sources.add(feeds.MEMBERS, id=member_id, order_user_id=user_id)
        ranks = [
            ("Bronze", 0),
            ("Silver", 2000),
            ("Silver", 2000),
            ("Lost", None),
            ("x" * 2049, 1),
        ]
        for rank_id, (name, threshold) in enumerate(ranks):
            amounts = {
                "bonus_percent": Decimal("0.03125"),
                "min_payment_threshold": _to_decimal(threshold),
            }
            self.sources.add(feeds.RANKS, id=rank_id, name=name, **amounts)
        for source, rows in rows_by_source.items():
            if source.position == "seq":
                rows.extend(self.random.sample(rows, len(rows) // 10))
            self.random.shuffle(rows)
        return self.sources


def generate_dirty_sources(seed: int) -> Sources:
    """Generate small source tables with data quality issues, including ``seq`` out of poll order."""
    return _DirtyDataGenerator(seed).build()
