"""The command line runs one job and writes or shows its rows."""

import os

import pytest

from kitchenledger.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "delivered_per_product" in listed and "_lines" not in listed


def test_writes_a_job_result(spark, seed_root, scratch):
    out = os.path.join(scratch, "result")
    main(["delivered_per_product", seed_root, "--out", out])
    rows = {r.product_id: r.n_items for r in spark.read.parquet(out).collect()}
    assert rows == {1: 9, 2: 3}


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
