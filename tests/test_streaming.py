"""Streaming jobs end where the batch jobs end, across restarts and late files."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, data_root, spark_rows
from kitchenledger import jobs
from kitchenledger.sources.catalog import dataset_database
from kitchenledger.streaming import jobs as streams

PARTS = 4


def _landing(scratch, source, streamed):
    """Copy ``source`` under ``scratch``; each ``streamed`` table becomes a folder of parts.

    Returns the root and a function that lands part files [lo, hi) of every
    streamed table, later parts arriving later.
    """
    root = os.path.join(scratch, "exports")
    os.makedirs(root)
    for f in os.listdir(source):
        if f.endswith(".parquet") and f[:-8] not in streamed:
            shutil.copy(os.path.join(source, f), os.path.join(root, f))
    tables = {name: pq.read_table(os.path.join(source, f"{name}.parquet")) for name in streamed}

    def land(lo, hi):
        for name, t in tables.items():
            folder = os.path.join(root, f"{name}.parquet")
            os.makedirs(folder, exist_ok=True)
            step = -(-t.num_rows // PARTS)
            for i in range(lo, hi):
                pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return root, land


CASES = [
    ("stream_order_volume_windows", ["order_lines"], None),
    ("stream_delivery_dedup", ["deliveries"], "clean_deliveries"),
    ("stream_courier_live_counts", ["deliveries"], None),
    ("stream_ratings_validation", ["ratings"], "record_ratings"),
    ("stream_daily_revenue", ["order_lines", "deliveries"], None),
    ("live_order_status", ["order_lines", "deliveries"], None),
]


@pytest.mark.parametrize("name,streamed,batch", CASES, ids=[c[0] for c in CASES])
def test_restart_matches_batch(spark, scratch, name, streamed, batch):
    source = data_root("odd")
    root, land = _landing(scratch, source, streamed)
    run = {"stream_order_volume_windows": streams.run_order_volume_windows,
           "stream_delivery_dedup": streams.run_delivery_dedup,
           "stream_courier_live_counts": streams.run_courier_live_counts,
           "stream_ratings_validation": streams.run_ratings_validation,
           "stream_daily_revenue": streams.run_daily_revenue,
           "live_order_status": streams.run_live_order_status}[name]
    db = dataset_database(root)
    land(0, 2)
    run(spark, root, db, max_files_per_trigger=1)
    land(2, PARTS)
    # A restart picks up from the checkpoint: the first parts are not counted again.
    streamed_result = run(spark, root, db, max_files_per_trigger=1)
    again = run(spark, root, db, max_files_per_trigger=1)
    expected = getattr(jobs, batch)(spark, source) if batch else None
    if expected is None:
        from helpers import duckdb_rows
        from kitchenledger.streaming import jobs_sql
        want = duckdb_rows(source, getattr(jobs_sql, name.upper()))
    else:
        want = spark_rows(expected)
    assert_same_rows(spark_rows(streamed_result), want)
    assert_same_rows(spark_rows(again), want)


def test_quarantine_sink_holds_rejects(spark, scratch):
    source = data_root("odd")
    root, land = _landing(scratch, source, ["ratings"])
    land(0, PARTS)
    db = dataset_database(root)
    streams.run_ratings_validation(spark, root, db, max_files_per_trigger=2)
    from kitchenledger.streaming.sources import stream_paths
    quarantine = spark.read.parquet(stream_paths(spark, db, "stream_rating_quarantine")[0])
    assert_same_rows(spark_rows(quarantine), spark_rows(jobs.rejected_ratings(spark, source)))
