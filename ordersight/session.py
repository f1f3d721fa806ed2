"""Session helpers: where durable intermediate data goes.

Jobs that cut lineage or keep streaming state need a folder every executor can reach. That
folder is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``). When neither
    is set and the session runs in local mode, creates a temporary folder and registers it.
    On a cluster an unset directory is an error: a machine-local folder would be lost with
    its executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="ordersight-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    path = f"{checkpoint_root(spark)}/ordersight/{job}/{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    Cuts lineage: later steps read files that every executor shares, so a lost executor costs
    no recomputation, and adaptive execution sees true sizes. The files stay for the cluster's
    own clean-up of that folder.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
