"""Queries that run Python inside tasks work when the executors cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {ckpt!r}).getOrCreate())
from ordersight.plans import jobs
for name in ("approx_top_sellers", "current_delivery_performance"):
    assert getattr(jobs, name)(spark, {data!r}).count() > 0, name
spark.stop()
print("fine")
"""


def test_python_in_tasks_needs_no_installed_package(data_root):
    elsewhere = tempfile.mkdtemp(prefix="elsewhere-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(repo=REPO, ckpt=os.path.join(elsewhere, "ckpt"), data=os.path.join(data_root, "sf0.001"))
    done = subprocess.run([sys.executable, "-c", code], cwd=elsewhere, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0 and "fine" in done.stdout, done.stderr[-3000:]
