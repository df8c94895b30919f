"""Jobs that write tables: reruns, appends, upserts and schema checks."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kitchenledger import jobs
from kitchenledger.plans import menu, ratings, refresh, tables
from kitchenledger.sources import catalog
from kitchenledger.sources.catalog import dataset_database, qualified
from kitchenledger.sources.raw import read_raw
from seed import RATINGS, write_exports

T = dt.datetime

# Made-up rating submissions covering every rule: valid, repeated, missing ids,
# missing score and scores out of range.
SUBMISSIONS = RATINGS + [
    (101, 1, 1, 4, T(2020, 1, 2, 10, 0)),
    (101, 1, 1, 4, T(2020, 1, 2, 10, 0)),
    (101, 1, 1, 2, T(2020, 1, 3, 10, 0)),
    (None, 2, 1, 5, T(2020, 1, 2, 11, 0)),
    (101, None, 1, 5, T(2020, 1, 2, 11, 0)),
    (101, 2, None, 5, T(2020, 1, 2, 11, 0)),
    (101, 2, 1, None, T(2020, 1, 2, 11, 0)),
    (101, 2, 1, 0, T(2020, 1, 2, 11, 0)),
    (101, 2, 1, 6, T(2020, 1, 2, 11, 0)),
    (101, 2, 1, 6, T(2020, 1, 2, 11, 0)),
]


def test_record_ratings_rerun_appends_nothing(spark, scratch):
    root = write_exports(scratch, replace={"ratings": SUBMISSIONS})
    db = dataset_database(root)
    first = jobs.record_ratings(spark, root).count()
    recorded = spark.table(qualified(ratings.RECORDED_TABLE, db))
    assert first == recorded.count() == 3
    jobs.record_ratings(spark, root)
    assert spark.table(qualified(ratings.RECORDED_TABLE, db)).count() == 3
    rejects = spark.table(qualified(ratings.REJECTED_TABLE, db)).collect()
    reasons = sorted(r.reason for r in rejects)
    assert reasons == ["courier_id missing", "customer_id missing", "order_id missing",
                       "rating missing", "rating out of range", "rating out of range",
                       "rating out of range"]


def test_latest_rating_is_order_independent(spark, scratch):
    root = write_exports(scratch, replace={"ratings": SUBMISSIONS})
    current = {r.order_id: (r.rating, r.rating_date)
               for r in jobs.latest_rating_per_order(spark, root).collect()}
    assert current == {10: (5, T(2020, 1, 12, 9, 0)), 1: (2, T(2020, 1, 3, 10, 0))}
    again = {r.order_id: (r.rating, r.rating_date)
             for r in jobs.latest_rating_per_order(spark, root).collect()}
    assert again == current
    # Submissions arriving in the other order merge to the same table.
    subs = read_raw(spark, root, "ratings")
    reversed_first = ratings.latest_ratings(ratings.valid_submissions(
        subs.filter("rating_date > '2020-01-02 10:00:00'")).unionByName(
        ratings.valid_submissions(subs.filter("rating_date <= '2020-01-02 10:00:00'"))))
    assert {r.order_id: (r.rating, r.rating_date) for r in reversed_first.collect()} == current


def test_add_product_once(spark, scratch):
    root = write_exports(scratch)
    db = dataset_database(root)
    t = read_raw
    row = menu.add_product(t(spark, root, "products"), t(spark, root, "recipes"),
                           t(spark, root, "ingredients"), db, product_id=3).collect()
    assert [tuple(r) for r in row] == [(3, "Supreme", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")]
    menu.add_product(t(spark, root, "products"), t(spark, root, "recipes"),
                     t(spark, root, "ingredients"), db, product_id=3)
    assert spark.table(qualified("products", db)).count() == 3
    assert spark.table(qualified("recipes", db)).count() == 3
    # An existing id is never overwritten or duplicated.
    kept = menu.add_product(t(spark, root, "products"), t(spark, root, "recipes"),
                            t(spark, root, "ingredients"), db, product_id=1).collect()
    assert [tuple(r) for r in kept] == [(1, "Meatlovers", "1, 2, 3, 4, 5, 6, 8, 10")]
    assert spark.table(qualified("products", db)).count() == 3


def test_load_raw_tables_replaces_and_counts(spark, scratch):
    root = write_exports(scratch)
    counts = {r.table_name: r.n_rows for r in jobs.load_raw_tables(spark, root).collect()}
    assert counts == {"order_lines": 14, "deliveries": 10, "couriers": 4, "ratings": 1,
                      "products": 2, "recipes": 2, "ingredients": 12}
    again = {r.table_name: r.n_rows for r in jobs.load_raw_tables(spark, root).collect()}
    assert again == counts
    db = dataset_database(root)
    assert spark.table(qualified("order_lines", db)).count() == 14


def test_load_raw_tables_refuses_wrong_types(spark, scratch):
    root = write_exports(scratch)
    # Made-up export whose ids are stored as text.
    bad = pa.table({"courier_id": pa.array(["1"]), "registration_date": pa.array([dt.date(2021, 1, 1)])})
    pq.write_table(bad, os.path.join(root, "couriers.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        jobs.load_raw_tables(spark, root)


def test_cleaned_tables_leave_raw_exports_alone(spark, scratch):
    root = write_exports(scratch)
    before = read_raw(spark, root, "deliveries").collect()
    jobs.clean_deliveries(spark, root)
    jobs.clean_deliveries(spark, root)
    assert read_raw(spark, root, "deliveries").collect() == before
    assert spark.table(qualified("clean_deliveries", dataset_database(root))).count() == 10


def test_loaded_tables_join_without_shuffling_lines(spark, scratch):
    import contextlib
    import io

    from kitchenledger.operators.cleaning import clean_order_lines, delivered_orders
    from kitchenledger.plans.orders import delivered_per_product
    from kitchenledger.sources.catalog import read_loaded

    root = write_exports(scratch)
    db = dataset_database(root)
    tables.load_raw_tables(spark, root, db, buckets=4)
    lines = clean_order_lines(read_loaded(spark, "order_lines", db))
    delivered = delivered_orders(read_loaded(spark, "deliveries", db))
    result = delivered_per_product(lines, delivered)
    assert {r.product_id: r.n_items for r in result.collect()} == {1: 9, 2: 3}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain()
    assert "hashpartitioning(order_id" not in out.getvalue()


def test_load_raw_tables_accepts_lossless_widening(spark, scratch):
    root = write_exports(scratch)
    # Made-up export whose ids are stored as 32-bit integers.
    narrow = pa.table({"courier_id": pa.array([1, 2], type=pa.int32()),
                       "registration_date": pa.array([dt.date(2021, 1, 1), None])})
    pq.write_table(narrow, os.path.join(root, "couriers.parquet"))
    counts = {r.table_name: r.n_rows for r in jobs.load_raw_tables(spark, root).collect()}
    assert counts["couriers"] == 2
    assert [r.courier_id for r in jobs.courier_registry(spark, root).orderBy("courier_id").collect()] == [1, 2]


def test_a_stopped_merge_keeps_the_current_ratings(spark, scratch, monkeypatch):
    root = write_exports(scratch, replace={"ratings": SUBMISSIONS})
    db = dataset_database(root)
    before = sorted(map(tuple, jobs.latest_rating_per_order(spark, root).collect()))

    def stop(*_):
        raise InterruptedError

    # The merge is written, but the run ends before it is published.
    monkeypatch.setattr(catalog, "publish", stop)
    write_exports(scratch, replace={"ratings": [(101, 1, 1, 1, T(2021, 1, 1))]})
    with pytest.raises(InterruptedError):
        jobs.latest_rating_per_order(spark, root)
    assert sorted(map(tuple, catalog.read_loaded(spark, ratings.CURRENT_TABLE, db).collect())) == before


def test_tables_are_found_without_the_catalog_that_wrote_them(spark, scratch):
    root = write_exports(scratch)
    db = dataset_database(root)
    tables.load_raw_tables(spark, root, db, buckets=4)
    tables.load_raw_tables(spark, root, db, buckets=4)
    for table in spark.catalog.listTables(db):  # their folders stay
        if not table.isTemporary:  # views of the session are listed with every database
            spark.sql(f"DROP TABLE {qualified(table.name, db)}")
    assert catalog.read_loaded(spark, "order_lines", db).count() == 14
    assert len(catalog.read_loaded(spark, "order_lines", db).inputFiles()) <= 4
    assert catalog.replaced_folders(spark, db).count() == 7
    with pytest.raises(LookupError):
        catalog.read_loaded(spark, "never_loaded", db)


def test_refresh_publishes_everything_together(spark, scratch, monkeypatch):
    root = write_exports(scratch, replace={"ratings": SUBMISSIONS})
    db = dataset_database(root)
    first = {r.table_name: tuple(r)[1:] for r in jobs.kitchen_refresh(spark, root).collect()}
    assert first["ratings"] == (11, 1, 7, 3) and first["order_lines"] == (14, 0, 0, 14)
    published = refresh.published_database(db)
    names = [*refresh.CLEANING, refresh.QUARANTINE, refresh.FIGURES]
    rows = {name: sorted(map(str, catalog.read_loaded(spark, name, published).collect())) for name in names}
    assert len(rows[refresh.QUARANTINE]) == 7
    assert rows[refresh.FIGURES] == sorted(map(str, jobs.daily_kpis(spark, root).collect()))

    # A run over more orders that stops while it writes the figures changes no published table.
    write_exports(scratch, extra={"order_lines": [(99, 101, 1, "", "", T(2020, 2, 1))]})
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "daily_kpis", lambda *_: spark.sql("select raise_error('stop') as day"))
        with pytest.raises(Exception, match="stop"):
            jobs.kitchen_refresh(spark, root)
    for name in names:
        assert sorted(map(str, catalog.read_loaded(spark, name, published).collect())) == rows[name]
    assert {r.table_name: r.n_published for r in jobs.kitchen_refresh(spark, root).collect()}["order_lines"] == 15
