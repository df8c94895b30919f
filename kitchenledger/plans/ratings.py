"""Rating checks, the current rating of each order, and the delivery report.

Submissions are validated with the ratings table's rules (all ids and the
score present, score in 1..5). The current rating of an order is the maximum
of its valid submissions under a total order (latest time, then highest
score, then lowest courier and customer), so merging is associative and
commutative: any arrival order and any rerun give the same table, and the
merge is a plain grouped maximum that aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.operators.orders import delivered_order_facts
from kitchenledger.plans.couriers import speed_kmh
from kitchenledger.sources.catalog import DEFAULT_DATABASE, append_table, publish_table, read_table
from kitchenledger.sources.schemas import RATINGS
from kitchenledger.session import checkpoint_root

RATING_COLUMNS = ["customer_id", "order_id", "courier_id", "rating", "rating_date"]
LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Table names the rating jobs keep in the catalog.
RECORDED_TABLE = "recorded_ratings"
REJECTED_TABLE = "rejected_ratings"
CURRENT_TABLE = "current_ratings"
REPORT_TABLE = "delivery_report"


def rejection_reason() -> Column:
    """The first rule a submission breaks, or NULL when it is valid."""
    rating = F.col("rating")
    return (F.when(F.col("customer_id").isNull(), "customer_id missing")
            .when(F.col("order_id").isNull(), "order_id missing")
            .when(F.col("courier_id").isNull(), "courier_id missing")
            .when(rating.isNull(), "rating missing")
            .when((rating < LOWEST_SCORE) | (rating > HIGHEST_SCORE), "rating out of range"))


def valid_submissions(ratings: DataFrame) -> DataFrame:
    """Distinct submissions that pass every rule."""
    return ratings.filter(rejection_reason().isNull()).select(*RATING_COLUMNS).distinct()


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Every submission that breaks a rule, with the first rule it breaks."""
    return ratings.select(*RATING_COLUMNS, rejection_reason().alias("reason")) \
        .filter(F.col("reason").isNotNull())


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def record_ratings(ratings: DataFrame, database: str = DEFAULT_DATABASE,
                   recorded: str = RECORDED_TABLE, rejected: str = REJECTED_TABLE) -> DataFrame:
    """Append new valid submissions to the recorded table; rejects go to their own table.

    Rows already recorded are not appended again, so a rerun after a stop
    adds nothing twice. The reject table is rewritten from the submissions
    each run. Returns the distinct valid submissions.
    """
    spark = ratings.sparkSession
    valid = valid_submissions(ratings)
    existing = read_table(spark, recorded, RATINGS, database)
    # A recorded copy of a submission has the same rating_date, so only recorded
    # rows at or after the earliest submitted date can match. The bound is a
    # literal, pushed into the Parquet scan, which skips row groups of older
    # appends by their statistics; the check then reads recent history only.
    # It travels as text: a Python datetime would pass through the machine's time zone.
    earliest = valid.agg(F.min("rating_date").cast("string")).first()[0]
    if earliest is not None:
        existing = existing.filter(F.col("rating_date") >= F.lit(earliest).cast("timestamp_ntz"))
    fresh = valid.join(existing, _null_safe_on(valid, existing, RATING_COLUMNS), "left_anti")
    # Materialise what to append before writing to a table the plan reads from.
    checkpoint_root(spark)
    append_table(fresh.checkpoint(), recorded, database)
    publish_table(rejected_ratings(ratings), rejected, database)
    return valid


def _ranked(df: DataFrame) -> Column:
    return F.struct(F.col("rating_date").alias("t"), F.col("rating").alias("r"),
                    (-F.col("courier_id")).alias("c"), (-F.col("customer_id")).alias("u"),
                    F.col("courier_id"), F.col("customer_id"))


def latest_ratings(submissions: DataFrame) -> DataFrame:
    """One current rating per order from valid ``submissions``."""
    best = submissions.groupBy("order_id").agg(F.max(_ranked(submissions)).alias("b"))
    return best.select("order_id", F.col("b.customer_id").alias("customer_id"),
                       F.col("b.courier_id").alias("courier_id"),
                       F.col("b.r").alias("rating"), F.col("b.t").alias("rating_date"))


def latest_rating_per_order(ratings: DataFrame, database: str = DEFAULT_DATABASE,
                            table: str = CURRENT_TABLE) -> DataFrame:
    """Upsert the current rating per order into ``table`` and return the table.

    The stored table and the new submissions are merged by the same maximum,
    so a rerun leaves the table unchanged.
    """
    spark = ratings.sparkSession
    current = read_table(spark, table, latest_ratings(valid_submissions(ratings)).schema,
                         database)
    merged = latest_ratings(valid_submissions(ratings).unionByName(
        current.select(*RATING_COLUMNS)))
    return publish_table(merged, table, database)


def derive_ratings(lines: DataFrame, clean_deliveries: DataFrame) -> DataFrame:
    """Rate every dispatched order with lines: 1 when cancelled, otherwise 5."""
    customers = lines.select("order_id", "customer_id").distinct()
    return customers.join(clean_deliveries.select("order_id", "courier_id", "cancelled"),
                          "order_id") \
        .select("customer_id", "order_id", "courier_id",
                F.when(F.col("cancelled"), 1).otherwise(5).alias("rating"))


def _report(facts: DataFrame, rated: DataFrame) -> DataFrame:
    return facts.join(rated, ["order_id", "courier_id"]).select(
        "customer_id", "order_id", "courier_id", "rating", "order_time", "pickup_time",
        "prep_minutes", "summed_minutes", "duration_min",
        speed_kmh(F.col("distance_km"), F.col("duration_min")).alias("kmh"), "n_items")


def delivery_report(lines: DataFrame, delivered: DataFrame, current: DataFrame) -> DataFrame:
    """One row per delivered order whose current rating names its courier and a line's customer."""
    pairs = lines.select("order_id", "customer_id").distinct()
    rated = current.select("order_id", "customer_id", "courier_id", "rating") \
        .join(pairs, ["order_id", "customer_id"], "left_semi")
    return _report(delivered_order_facts(lines, delivered), rated)


def delivery_report_derived(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivery report with ratings derived from cancellation: every delivered order."""
    pairs = lines.select("order_id", "customer_id").distinct()
    rated = pairs.join(delivered.select("order_id", "courier_id"), "order_id") \
        .withColumn("rating", F.lit(5))
    return _report(delivered_order_facts(lines, delivered), rated)


def write_report(report: DataFrame, database: str = DEFAULT_DATABASE,
                 table: str = REPORT_TABLE) -> DataFrame:
    return publish_table(report, table, database)

