"""Fee and payout terms shared by the ledger and settlement marts."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from tiffin.functions.money import PayoutTier

# Courier payout tiers: (minimum mean monthly rating, share of order totals, minimum payout).
STANDARD_TIERS = (
    PayoutTier(Decimal("0"), Decimal("0.05"), Decimal("100")),
    PayoutTier(Decimal("4"), Decimal("0.07"), Decimal("150")),
    PayoutTier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    PayoutTier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)


@dataclass(frozen=True)
class Terms:
    """Platform fee and courier payout configuration.

    Attributes:
        fee_share: The platform's share of every order.
        tip_share: The share of tips paid to the courier.
        tiers: Courier payout tiers by mean monthly rating.
        minimum_per_order: Whether a tier's minimum applies to each order instead of the month.
    """

    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")
    tiers: tuple[PayoutTier, ...] = STANDARD_TIERS
    minimum_per_order: bool = False

    def __post_init__(self) -> None:
        values = [self.fee_share, self.tip_share]
        values += [value for tier in self.tiers for value in vars(tier).values()]
        if any(isinstance(value, float) for value in values):
            raise TypeError(
                "Give shares and amounts as Decimal; a float makes the money inexact"
            )
        if not any(tier.from_rating <= 1 for tier in self.tiers):
            raise ValueError("The lowest tier must cover a mean rating of 1")

    @classmethod
    def from_json(cls, text: str) -> Terms:
        """Parse a JSON object with any subset of the attributes. Each tier is a nested object."""
        values = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        if "tiers" in values:
            values["tiers"] = tuple(PayoutTier(**tier) for tier in values["tiers"])
        return cls(**values)


STANDARD_TERMS = Terms()
