"""Prices and pay, as exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenledger.sources.schemas import MONEY_TYPE

# Menu prices: the premium item costs more, every other item the standard price.
PREMIUM_PRODUCT_ID = 1
PREMIUM_PRICE = Decimal("12")
STANDARD_PRICE = Decimal("10")
# Courier pay per kilometre of a delivered order.
COURIER_RATE = Decimal("0.30")
# Surcharge per charged extra, and the extra that is charged by default.
EXTRA_FEE = Decimal("1")
CHARGED_EXTRAS = (4,)


def line_price(product_id: Column, premium_id: int = PREMIUM_PRODUCT_ID,
               premium: Decimal = PREMIUM_PRICE, standard: Decimal = STANDARD_PRICE) -> Column:
    """Price of one order line: premium for ``premium_id``, standard for anything else."""
    return F.when(product_id == premium_id, F.lit(premium)).otherwise(F.lit(standard)) \
        .cast(MONEY_TYPE)


def extras_fee(extras: Column, charged: tuple[int, ...] | None = CHARGED_EXTRAS,
               fee: Decimal = EXTRA_FEE) -> Column:
    """Surcharge of a line: ``fee`` per charged entry of its extras, repeats included.

    ``charged=None`` charges every extra.
    """
    if charged is None:
        n = F.size(extras)
    else:
        n = F.size(F.filter(extras, lambda x: x.isin(*charged)))
    return (F.lit(fee) * n).cast(MONEY_TYPE)


def courier_pay(distance_km: Column, rate: Decimal = COURIER_RATE) -> Column:
    """Pay for one delivered order; an unknown distance pays nothing."""
    return F.coalesce(F.lit(rate) * distance_km, F.lit(Decimal("0")))


def cents(amount: Column) -> Column:
    """An exact amount rounded half up to the cent."""
    return F.round(amount, 2).cast(MONEY_TYPE)
