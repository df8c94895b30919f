"""Where checkpoints go when a session does or does not name a folder."""

import os
import subprocess
import sys
import tempfile

from kitchenledger.session import checkpoint_root

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from kitchenledger.session import checkpoint_root
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
root = checkpoint_root(spark)
print("ROOT", root)
print("COUNT", spark.range(3).checkpoint().count())
spark.stop()
"""


def test_named_folder_is_used(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_unnamed_folder_falls_back_to_the_warehouse():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf_dir = os.path.join(scratch, "conf")
    os.makedirs(conf_dir)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir,
               PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    warehouse = os.path.join(scratch, "warehouse")
    out = subprocess.run([sys.executable, "-c", SCRIPT, warehouse], env=env, timeout=300,
                         capture_output=True, text=True, check=True).stdout
    assert f"ROOT file:{warehouse}/_checkpoints" in out or f"ROOT {warehouse}/_checkpoints" in out
    assert "COUNT 3" in out
