"""An upsert table kept as a log of micro-batch outputs.

Without a transactional table format, an upsert sink is written as one folder per micro-batch
(``batch_id=N``). ``foreachBatch`` may run a batch again after a failure; writing that batch's
folder with overwrite makes the replay replace, not duplicate, its rows. Readers take, per key,
the row of the greatest batch id. Every write is proportional to the micro-batch, never to the
table. ``compact`` writes the current rows up to a batch into a new folder; readers then start
from the newest compaction and read only the batches after it. Nothing is ever deleted, so a
reader that started before a compaction still sees a complete table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"
COMPACTED = "_compacted"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _exists_glob(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


class ChangelogTable:
    """Rows keyed by ``key``; the latest written version of each key is current."""

    def __init__(self, path: str, key: Sequence[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.compact_every = compact_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows; a replay of the same batch id replaces them. Every
        ``compact_every`` batches the table is also compacted."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}", compression="zstd")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(df.sparkSession, batch_id)

    def _compactions(self, spark: SparkSession) -> list[int]:
        root = f"{self.path}/{COMPACTED}"
        if not _exists(spark, root):
            return []
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("upto=") and _exists(spark, f"{root}/{name}/_SUCCESS"):
                done.append((int(name.split("=", 1)[1].split("-", 1)[0]), name))
        return sorted(done)

    def log(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Rows with their ``batch_id``: the newest usable compaction (as one batch) plus the
        batches written after it; None before the first write."""
        if not _exists(spark, self.path):
            return None
        batches = [c for c in self._compactions(spark) if before is None or c[0] < before]
        glob = f"{self.path}/{BATCH}=*"
        if not _exists_glob(spark, glob):
            return None
        log = spark.read.option("basePath", self.path).parquet(glob)
        if before is not None:
            log = log.where(F.col(BATCH) < F.lit(before))
        if not batches:
            return log
        upto, folder = batches[-1]
        base = spark.read.parquet(f"{self.path}/{COMPACTED}/{folder}").withColumn(BATCH, F.lit(upto))
        return base.unionByName(log.where(F.col(BATCH) > F.lit(upto)))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current rows as of batch ``upto`` to a new compaction folder.

        Each attempt gets its own folder and readers use only completed ones, so an attempt cut
        short by a failure is simply ignored; a completed compaction is not written twice.
        """
        if any(c[0] == upto for c in self._compactions(spark)):
            return
        rows = self.current(spark, before=upto + 1)
        if rows is not None:
            rows.write.mode("errorifexists").parquet(f"{self.path}/{COMPACTED}/upto={upto}-{uuid.uuid4().hex[:12]}")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest row per key (optionally among batches before ``before``)."""
        log = self.log(spark, before)
        if log is None:
            return None
        rank = F.row_number().over(Window.partitionBy(*self.key).orderBy(F.col(BATCH).desc()))
        return log.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank", BATCH)

    def changes(self, spark: SparkSession, batch_id: int, without: Sequence[str] = ()) -> DataFrame:
        """Per key ``old`` and ``new``: checksums of its row before and after batch ``batch_id``, NULL if it had none.

        Columns named in ``without`` don't count. Only keys and checksums are shuffled, not the rows.
        """
        after = spark.read.parquet(f"{self.path}/{BATCH}={batch_id}").withColumn(BATCH, F.lit(batch_id))
        before = self.log(spark, batch_id)
        columns = [c for c in after.columns if c not in (BATCH, *without)]
        # A checksum skips NULLs, so it also gets which columns are NULL.
        checksum = F.xxhash64(F.array(*[F.col(c).isNull() for c in columns]), *columns)
        rows = before.select(*columns, BATCH).unionByName(after.select(*columns, BATCH)).select(
            *self.key, F.struct(F.col(BATCH), checksum.alias("checksum")).alias("version"))
        last = rows.groupBy(*self.key).agg(
            F.max(F.when(F.col(f"version.{BATCH}") < batch_id, F.col("version"))).alias("old"), F.max("version").alias("new"))
        return last.select(*self.key, F.col("old.checksum").alias("old"), F.col("new.checksum").alias("new"))

    def latest_batch(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All rows of the newest batch (for tables rewritten whole each batch). Only its folder is opened."""
        if not _exists(spark, self.path):
            return None
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        names = [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]
        batches = sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH}=")), reverse=True)
        for batch in batches:
            folder = f"{self.path}/{BATCH}={batch}"
            if (before is None or batch < before) and _exists(spark, f"{folder}/_SUCCESS"):
                return spark.read.parquet(folder)
        return None
