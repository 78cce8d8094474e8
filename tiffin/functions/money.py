"""Exact decimal arithmetic for fees and payouts. Amounts are rounded once, by ``to_money``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    size,
    when,
    zip_with,
)

MONEY = "decimal(14,2)"
_ACCUMULATOR_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class PayoutTier:
    """Payout share and minimum payout for a mean rating of at least ``from_rating``."""

    from_rating: Decimal
    share: Decimal
    minimum: Decimal


def to_money(amount: Column) -> Column:
    """Round half away from zero to two decimal places."""
    return amount.cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Round the amount to two decimal places, replacing null with 0."""
    return to_money(coalesce(amount, lit(0)))


def sum_line_items(prices: Column, quantities: Column) -> Column:
    """Sum price times quantity over two parallel arrays, returning null if they are empty.

    The aggregation runs within each row, so totalling an order's items needs no shuffle.
    """
    total = aggregate(
        zip_with(prices, quantities, lambda price, quantity: price * quantity),
        lit(0).cast(_ACCUMULATOR_TYPE),
        lambda acc, amount: (acc + amount).cast(_ACCUMULATOR_TYPE),
    )
    return when(size(prices) > 0, total)


def split_fee(
    total: Column, fee_rate: Decimal, deductions: Column
) -> tuple[Column, Column]:
    """Return the platform fee and the net amount after the fee and ``deductions``."""
    fee = total * lit(fee_rate)
    return fee, total - fee - deductions


def tiered_payout(
    amount: Column,
    rating_sum: Column,
    rating_count: Column,
    tiers: Sequence[PayoutTier],
) -> Column:
    """Compute the payout for ``amount`` using the highest tier the mean rating qualifies for.

    Tiers are compared without division to avoid rounding: 979 points from 200 ratings display as
    4.90 but fall below the 4.9 threshold.
    """
    return coalesce(
        *(
            when(
                rating_sum >= rating_count * lit(tier.from_rating),
                greatest(amount * lit(tier.share), lit(tier.minimum)),
            )
            for tier in sorted(tiers, key=lambda tier: tier.from_rating, reverse=True)
        )
    )
