"""Cases where time zones, stopped runs, odd values or a second writer once led to wrong rows."""

import datetime as dt
import os
import subprocess
import sys
import threading

import pytest
from pyspark.sql import functions as F

from kitchenledger.functions.time import whole_minutes, whole_seconds
from kitchenledger.plans.couriers import speed_kmh
from kitchenledger.plans.menu import add_product
from kitchenledger.plans.pricing import daily_kpis, profit_per_order
from kitchenledger.plans.tables import load_raw_tables
from kitchenledger.sources.catalog import ensure_table, publish_table
from kitchenledger.sources.schemas import PRODUCTS

HOME = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_elapsed_time_ignores_daylight_saving(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        start, end = (F.lit(t).cast("timestamp_ntz") for t in ("2022-03-27 01:50:00", "2022-03-27 02:10:30"))
        row = spark.range(1).select(whole_minutes(start, end), whole_seconds(start, end), whole_minutes(end, start)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (20, 1230, -20)


RERUN = """
import sys
from kitchenledger.session import build_session
from kitchenledger.plans.ratings import record_ratings
spark = build_session(master="local[1]", conf={"spark.sql.warehouse.dir": sys.argv[1], "spark.sql.shuffle.partitions": "1"})
ratings = spark.sql("select 1L customer_id, 2L order_id, 3L courier_id, 4 rating, timestamp_ntz'2022-01-01 01:00:00' rating_date")
for _ in range(3):
    record_ratings(ratings, "again").count()
print("ROWS", spark.table("again.recorded_ratings").count())
"""


def test_recording_again_west_of_utc_adds_nothing(scratch):
    env = {**os.environ, "TZ": "America/New_York", "PYTHONPATH": HOME}
    out = subprocess.run([sys.executable, "-c", RERUN, scratch], env=env, cwd=scratch, capture_output=True, text=True, timeout=300)
    assert "ROWS 1" in out.stdout, out.stderr[-2000:]


def test_daily_profit_is_revenue_less_reported_pay(spark):
    lines = spark.sql("select 1L order_id, 1L customer_id, 1L product_id, timestamp_ntz'2022-01-01 10:00:00' order_time")
    dispatched = spark.sql("select 1L order_id, 1L courier_id, false cancelled, cast(13.45 as decimal(10,2)) distance_km")
    day = daily_kpis(lines, dispatched).first()
    assert [str(day[c]) for c in ("revenue", "courier_pay", "profit")] == ["12.00", "4.04", "7.96"]
    assert profit_per_order(lines, dispatched).first().profit == day.profit


def test_absurd_speed_is_null(spark):
    row = spark.sql("select cast(2000000 as decimal(10,2)) km, 1 minutes").select(speed_kmh(F.col("km"), F.col("minutes"))).first()
    assert row[0] is None


def test_menu_table_left_empty_is_filled(spark):
    products = spark.createDataFrame([(1, "Plain"), (2, "Rich")], PRODUCTS)
    recipes = spark.createDataFrame([(1, "1, 2")], "product_id long, toppings string")
    ingredients = spark.createDataFrame([(1, "a"), (2, "b")], "ingredient_id long, ingredient_name string")
    ensure_table(spark, "products", PRODUCTS, "stopped")
    assert add_product(products, recipes, ingredients, "stopped").first().toppings == "1, 2"
    assert spark.table("stopped.products").count() == 3


def test_load_beside_other_writers(spark, seed_root):
    failed = []

    def work(job):
        try:
            job()
        except Exception as error:
            failed.append(error)

    products, recipes, ingredients = (spark.read.parquet(f"{seed_root}/{t}.parquet") for t in ("products", "recipes", "ingredients"))
    load_raw_tables(spark, seed_root, "busy", buckets=2)
    jobs = [lambda: load_raw_tables(spark, seed_root, "busy_too", buckets=2),
            lambda: add_product(products, recipes, ingredients, "busy_menu")]
    threads = [threading.Thread(target=work, args=(job,)) for job in jobs]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert not failed
    assert spark.table("busy_too.order_lines").count() == spark.table("busy.order_lines").count()


def test_failed_write_keeps_the_old_table(spark):
    publish_table(spark.range(3), "kept", "halted")
    with pytest.raises(Exception):
        publish_table(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), "kept", "halted")
    assert spark.table("halted.kept").count() == 3


def test_one_file_per_bucket(spark):
    table = publish_table(spark.range(0, 1000, 1, 12), "spread", "bucketed", "id", 4)
    assert len(table.inputFiles()) == 4
