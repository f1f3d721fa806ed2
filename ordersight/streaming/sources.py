"""File-stream readers for the exports.

A stream source watches a folder; new files are picked up in modification-time order. A
single export file can be streamed too (as a one-file folder), which is how a finished export
is replayed through a streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.sources.exports import DECLARED, STORED_ORDER


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_export(
    spark: SparkSession, path: str, export: str, max_files_per_trigger: int | None = None,
    stored_order: bool = False,
) -> DataFrame:
    """Stream one parquet export (a folder of files, or one file) with its declared types."""
    columns = DECLARED[export]
    schema = T.StructType([T.StructField(c, t, True) for c, t in columns.items()])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        df = reader.option("basePath", parent).parquet(path + "*")
    else:
        df = reader.parquet(path)
    cols = [F.col(c) for c in columns]
    if stored_order:
        cols.append(F.struct(
            F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
        ).alias(STORED_ORDER))
    return df.select(*cols)
