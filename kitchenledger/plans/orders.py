"""Order volume analyses.

``lines`` are order lines, raw or cleaned; the functions that read the
modifier lists (``customer_change_counts``, ``delivered_with_both_changes``)
need lines cleaned by ``clean_order_lines``. ``delivered`` comes from
``delivered_orders``. Counts are over order lines, where
identical lines are separate items. Grouped counts aggregate partially before
their shuffle, so a customer or hour holding a large share of the lines costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.lists import has_change
from kitchenledger.functions.time import hour_label, period_start, weekday
from kitchenledger.operators.cleaning import delivered_lines
from kitchenledger.operators.orders import order_totals


def items_ordered(lines: DataFrame) -> DataFrame:
    """Every order line counted, whatever its delivery status."""
    return lines.agg(F.count(F.lit(1)).alias("n_items"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders that have at least one line."""
    return lines.agg(F.count_distinct("order_id").alias("n_orders"))


def deliveries_per_courier(delivered: DataFrame) -> DataFrame:
    """Delivered orders per courier; ``delivered`` holds one row per order."""
    return delivered.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n_orders"))


def delivered_per_product(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered items per menu item, unknown menu ids included."""
    return delivered_lines(lines, delivered).groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("n_items"))


def customer_product_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Items per customer and menu item, any status; unknown menu ids left out.

    Lines are counted first and the counts joined to the menu, so the join
    sees one row per customer and item rather than one per line.
    """
    counts = lines.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n_items"))
    menu = products.select("product_id", "product_name")
    return counts.join(menu, "product_id") \
        .select("customer_id", "product_id", "product_name", "n_items")


def largest_order(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Most lines in one delivered order; NULL when no delivered order has lines."""
    sizes = delivered_lines(lines, delivered).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.max("n").alias("max_items"))


def customer_change_counts(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered lines per customer with no change and with at least one change."""
    changed = has_change(F.col("exclusions"), F.col("extras"))
    return delivered_lines(lines, delivered).groupBy("customer_id").agg(
        F.count_if(~changed).alias("n_unchanged"),
        F.count_if(changed).alias("n_changed"))


def delivered_with_both_changes(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered lines that have both exclusions and extras."""
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    return delivered_lines(lines, delivered).agg(F.count_if(both).alias("n_items"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of the day, hours without lines absent."""
    return lines.groupBy(hour_label(F.col("order_time")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n_items"))


def hourly_volume_full(lines: DataFrame) -> DataFrame:
    """Lines per hour of the day, all 24 hours present."""
    spark = lines.sparkSession
    counts = lines.groupBy(F.hour("order_time").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    return hours.join(counts, "h", "left").select(
        F.lpad(F.col("h").cast("string"), 2, "0").alias("hour"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_items"))


def daily_volume(lines: DataFrame) -> DataFrame:
    """Lines per calendar date with the date's weekday (Monday 0)."""
    day = F.to_date("order_time")
    return lines.groupBy(day.alias("order_date")) \
        .agg(F.count(F.lit(1)).alias("n_items")) \
        .select("order_date", weekday(F.col("order_date")).alias("weekday"), "n_items")


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per day of the week (Monday 0)."""
    return lines.groupBy(weekday(F.col("order_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"))


def hour_weekday_grid(lines: DataFrame) -> DataFrame:
    """Lines in every weekday and hour cell; all 168 cells, empty ones zero."""
    spark = lines.sparkSession
    counts = lines.groupBy(weekday(F.col("order_time")).alias("weekday"),
                           F.hour("order_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    cells = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    return cells.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_items"))


def top_customers(lines: DataFrame, delivered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most delivered lines, ties to the lower id."""
    per_customer = delivered_lines(lines, delivered).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("order_id").alias("n_orders"))
    order = [F.col("n_items").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    # The ranking window runs over the k rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "n_items", "n_orders")


def cancellation_rate_by_hour(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of dispatched orders cancelled, by hour of day the order was placed.

    An order's hour is that of its earliest line; orders without lines or
    without a delivery row are left out. ``clean`` is ``clean_deliveries``.
    """
    placed = order_totals(lines).select("order_id", F.hour("order_time").alias("hour"))
    status = clean.select("order_id", "cancelled")
    return placed.join(status, "order_id").groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_dispatched"),
        F.count_if(F.col("cancelled")).alias("n_cancelled")) \
        .withColumn("cancel_pct", F.col("n_cancelled") * 100.0 / F.col("n_dispatched"))


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the seven-day period of their first order, with how many came back.

    A repeat customer placed at least two distinct orders; ``avg_orders`` is
    the mean number of distinct orders per customer of the cohort.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.min("order_time").alias("first_time"),
        F.count_distinct("order_id").alias("n_orders"))
    return per_customer.groupBy(period_start(F.to_date("first_time")).alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("n_orders") >= 2).alias("n_repeat_customers"),
        F.avg("n_orders").alias("avg_orders"))


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of menu items ordered together, with how much more often than chance.

    Orders are first counted per distinct set of items, which holds one entry
    per menu item at most; pairs are formed once per set.
    """
    baskets = lines.filter(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.sort_array(F.collect_set("product_id")).alias("items")) \
        .groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    per_item = baskets.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("n_item"))
    later = F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.select("n", F.explode(F.flatten(later)).alias("pair")) \
        .groupBy("pair.product_a", "pair.product_b").agg(F.sum("n").alias("n_orders"))
    total = baskets.agg(F.sum("n")).scalar()
    return pairs.join(per_item.select(F.col("item").alias("product_a"), F.col("n_item").alias("n_a")), "product_a") \
        .join(per_item.select(F.col("item").alias("product_b"), F.col("n_item").alias("n_b")), "product_b") \
        .select("product_a", "product_b", "n_orders",
                (F.col("n_orders").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def frequent_item_sets(lines: DataFrame, least_share: float = 0.001, least_items: int = 3) -> DataFrame:
    """Sets of ``least_items`` menu items or more that ``least_share`` of all orders hold together.

    Repeated items of an order count once, and every smaller set within a larger one
    is listed too. ``lift`` compares the share of orders with the set to what the
    shares of its single items would give if customers chose them independently.
    """
    baskets = lines.dropna(subset=["order_id", "product_id"]).groupBy("order_id") \
        .agg(F.collect_set("product_id").alias("items"))
    total = baskets.select(F.count(F.lit(1)).cast("double")).scalar()
    alone = baskets.select(F.explode("items").alias("item")).groupBy("item") \
        .agg((F.count(F.lit(1)) / total).alias("share_alone"))
    found = FPGrowth(itemsCol="items", minSupport=least_share).fit(baskets).freqItemsets
    return found.filter(F.size("items") >= least_items) \
        .select(F.sort_array("items").alias("items"), F.col("freq").alias("n_orders")) \
        .withColumn("item", F.explode("items")).join(alone, "item") \
        .groupBy("items", "n_orders").agg(F.product("share_alone").alias("by_chance")) \
        .select("items", "n_orders", (F.col("n_orders") / total).alias("share"),
                (F.col("n_orders") / total / F.col("by_chance")).alias("lift"))
