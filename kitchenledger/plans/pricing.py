"""Revenue, courier pay and profit.

Money is exact: prices and pay are decimals, sums are exact, and each reported
amount is rounded half up to the cent once, at the grain it is reported at.
Revenue is earned per delivered line and courier pay per delivered order, so
the two are always computed at their own grain before they meet.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.money import (CHARGED_EXTRAS, COURIER_RATE, EXTRA_FEE, cents,
                                           courier_pay, extras_fee, line_price)
from kitchenledger.functions.time import period_start
from kitchenledger.operators.cleaning import delivered_lines
from kitchenledger.operators.orders import order_totals
from kitchenledger.sources.schemas import MONEY_TYPE


def revenue_per_product(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered revenue per menu item at fixed prices; changes cost nothing."""
    return delivered_lines(lines, delivered).groupBy("product_id") \
        .agg(cents(F.sum(line_price(F.col("product_id")))).alias("revenue"))


def revenue_with_extras(lines: DataFrame, delivered: DataFrame,
                        charged: tuple[int, ...] | None = CHARGED_EXTRAS,
                        fee: Decimal = EXTRA_FEE) -> DataFrame:
    """Delivered revenue per menu item plus ``fee`` per charged extra.

    ``charged`` lists the extras that cost ``fee`` each time they appear;
    ``None`` charges every extra. Fees are worked out first, so that lines meet
    their orders without their lists of extras.
    """
    fees = lines.select("order_id", "product_id", extras_fee(F.col("extras"), charged, fee).alias("fee"))
    return delivered_lines(fees, delivered).groupBy("product_id") \
        .agg(cents(F.sum(line_price(F.col("product_id")) + F.col("fee"))).alias("revenue"))


def revenue_with_all_extras(lines: DataFrame, delivered: DataFrame,
                            fee: Decimal = EXTRA_FEE) -> DataFrame:
    return revenue_with_extras(lines, delivered, None, fee)


def net_profit(lines: DataFrame, delivered: DataFrame,
               rate: Decimal = COURIER_RATE) -> DataFrame:
    """Delivered revenue minus courier pay, paid once per delivered order."""
    revenue = delivered_lines(lines, delivered).agg(
        cents(F.sum(line_price(F.col("product_id")))).alias("revenue"))
    pay = delivered.agg(cents(F.coalesce(F.sum(courier_pay(F.col("distance_km"), rate)),
                                         F.lit(Decimal("0")))).alias("courier_pay"))
    # Both sides are single-row global aggregates; the pay total is a scalar subquery.
    return revenue.select(F.coalesce("revenue", cents(F.lit(Decimal("0")))).alias("revenue"),
                          pay.scalar().alias("courier_pay")) \
        .withColumn("profit", cents(F.col("revenue") - F.col("courier_pay")))


def profit_per_order(lines: DataFrame, delivered: DataFrame,
                     rate: Decimal = COURIER_RATE) -> DataFrame:
    """Revenue, courier pay and profit of each delivered order, with or without lines."""
    totals = order_totals(lines).select("order_id", "n_items", "revenue")
    joined = delivered.select("order_id", "courier_id", "distance_km").join(
        totals, "order_id", "left")
    revenue = cents(F.coalesce("revenue", F.lit(Decimal("0"))))
    pay = cents(courier_pay(F.col("distance_km"), rate))
    return joined.select(
        "order_id", "courier_id",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        revenue.alias("revenue"), pay.alias("courier_pay"),
        cents(revenue - pay).alias("profit"))


def daily_kpis(lines: DataFrame, clean_deliveries: DataFrame,
               rate: Decimal = COURIER_RATE) -> DataFrame:
    """Figures per order date (date of the order's earliest line)."""
    totals = order_totals(lines).select("order_id", "n_items", "order_time", "revenue")
    status = clean_deliveries.select("order_id", "cancelled", "distance_km")
    joined = totals.join(status, "order_id", "left")
    delivered = F.col("cancelled") == F.lit(False)
    zero = F.lit(Decimal("0"))
    per_day = joined.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        F.count_if(delivered).alias("n_delivered"),
        F.count_if(F.col("cancelled")).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(delivered, F.col("revenue"))), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(delivered, courier_pay(F.col("distance_km"), rate))),
                   zero).alias("pay"))
    return per_day.select(
        "order_date", "n_orders", "n_items", "n_delivered", "n_cancelled",
        cents(F.col("revenue")).alias("revenue"), cents(F.col("pay")).alias("courier_pay"),
        cents(cents(F.col("revenue")) - cents(F.col("pay"))).alias("profit"))


def courier_payout(delivered: DataFrame, rate: Decimal = COURIER_RATE) -> DataFrame:
    """Pay per courier and seven-day period of pickup date; unknown pickups in a NULL period."""
    week = period_start(F.to_date("pickup_time")).alias("week_start")
    per_week = delivered.groupBy("courier_id", week).agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.coalesce(F.sum("distance_km"), F.lit(Decimal("0"))).alias("km"))
    return per_week.select(
        "courier_id", "week_start", "n_delivered",
        cents(F.col("km")).alias("total_km"),
        cents(F.lit(rate) * F.col("km")).alias("pay"))


def menu_item_margin(lines: DataFrame, delivered: DataFrame, rate: Decimal = COURIER_RATE) -> DataFrame:
    """Revenue per menu item minus its lines' equal shares of each order's courier pay."""
    per_item = lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")) \
        .join(delivered.select("order_id", "distance_km"), "order_id")
    in_order = F.sum("n").over(Window.partitionBy("order_id"))
    share = courier_pay(F.col("distance_km"), rate).cast("double") * F.col("n") / in_order
    return per_item.withColumn("share", share).groupBy("product_id").agg(
        F.sum("n").alias("n_items"),
        cents(F.sum(line_price(F.col("product_id")) * F.col("n"))).alias("revenue"),
        F.sum("share").alias("courier_pay")) \
        .withColumn("margin", F.col("revenue").cast("double") - F.col("courier_pay"))


def revenue_at_dated_prices(lines: DataFrame, delivered: DataFrame, prices: DataFrame) -> DataFrame:
    """Delivered revenue per menu item, each line at the price valid when it was ordered.

    ``prices`` holds ``product_id``, ``valid_from`` and ``price``; rows lacking one
    of them are ignored. A price holds until the item's next one, and of several
    from the same moment the highest counts. Lines from before their item's first
    price earn nothing and are counted in ``n_unpriced``.

    Prices are laid out by day, so lines meet them on item and day, and those of a
    busy item are spread over as many keys as there are days.
    """
    sold = delivered_lines(lines, delivered).select("product_id", "order_time", F.to_date("order_time").alias("day"))
    days = lines.agg(F.to_date(F.min("order_time")).alias("first"), F.to_date(F.max("order_time")).alias("last"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    periods = prices.dropna(subset=["product_id", "valid_from", "price"]) \
        .groupBy("product_id", "valid_from").agg(F.max("price").cast(MONEY_TYPE).alias("price")) \
        .withColumn("valid_to", following) \
        .withColumn("begin", F.greatest(F.to_date("valid_from"), days.select("first").scalar())) \
        .withColumn("end", F.least(F.to_date("valid_to"), days.select("last").scalar())) \
        .filter("begin <= end")
    by_day = periods.select(F.col("product_id").alias("item"), "valid_from", "valid_to", "price",
                            F.explode(F.sequence("begin", "end")).alias("valid_day"))
    valid = (F.col("product_id") == F.col("item")) & (F.col("day") == F.col("valid_day")) \
        & (F.col("order_time") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("order_time") < F.col("valid_to")))
    return sold.join(by_day, valid, "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
        cents(F.coalesce(F.sum("price"), F.lit(0))).alias("revenue"))
