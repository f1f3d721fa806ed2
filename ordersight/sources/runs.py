"""Stored tables in numbered runs, so that readers never mix the tables of two runs.

A store is a folder. Each run writes its tables into a folder of its own (``run=3/sales_summary``) and publishes them all
by putting one small file in place, ``_runs/finished-3.json``. Readers open the tables of the newest finished run. A run
that stops part-way publishes nothing, and its number is not used again. Finished runs never change and can be read by number; which of
them to keep, and for how long, is up to whoever looks after the storage.

The file also holds each table's row count and a checksum that doesn't depend on the order of rows, by which
``verify`` tells whether what is stored is what was written.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Partition column of tables that are stored by the values of one column.
PART = "_stored_part"


def part_name(value: Column) -> Column:
    """The partition that holds ``value``: never empty and never a number, so that any text survives as a folder name."""
    return F.concat(F.lit("value "), value)


def content_measures(df: DataFrame) -> list[Column]:
    """Row count and checksum of ``df`` as aggregates. A row missing, changed or doubled changes the checksum."""
    row = F.xxhash64(*[F.col(c) for c in df.columns])
    # The exclusive-or alone would miss a row that is there two times too often; sums of 24 bits can't overflow.
    return [
        F.count(F.lit(1)).alias("rows"),
        F.concat_ws("-", F.coalesce(F.bit_xor(row), F.lit(0)), F.coalesce(F.sum(row.bitwiseAND(F.lit(0xFFFFFF))), F.lit(0))).alias("checksum"),
    ]


class RunStore:
    """The runs stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._at(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _numbers(self, state: str) -> list[int]:
        root = self._at(f"{self.path}/_runs")
        names = [s.getPath().getName() for s in self._files.listStatus(root)] if self._files.exists(root) else []
        return sorted(int(m[1]) for m in (re.fullmatch(rf"{state}-(\d+)(\.json)?", name) for name in names) if m)

    def finished(self) -> list[int]:
        """The numbers of the finished runs, oldest first."""
        return self._numbers("finished")

    def begin(self) -> int:
        """Claims the number of a new run. Runs that begin at the same time get different ones."""
        number = max(self._numbers("begun"), default=0) + 1
        while not self._files.createNewFile(self._at(f"{self.path}/_runs/begun-{number}")):
            number += 1
        return number

    def write(self, df: DataFrame, run: int, name: str, by: str | None = None) -> dict:
        """Writes table ``name`` of ``run`` and returns its rows and checksum, measured while writing.

        With ``by`` the table is stored by the values of that column, and a reader of one value opens only its files.
        """
        seen = Observation()
        observed = df.observe(seen, *content_measures(df))
        target = f"{self.path}/run={run}/{name}"
        # Ids hardly shrink without entropy coding, which Zstandard adds.
        if by:
            # Rebalancing gathers a value's rows in few files and splits those of a very common one.
            observed.withColumn(PART, part_name(F.col(by))).hint("rebalance", PART).write.partitionBy(PART).parquet(target, compression="zstd")
        else:
            observed.write.parquet(target, compression="zstd")
        return seen.get

    def publish(self, run: int, written: dict[str, dict]) -> None:
        """Makes ``run`` the current one in a single step. ``written`` has what ``write`` returned for each table."""
        draft = self._at(f"{self.path}/_runs/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(written).encode()))
        out.close()
        if not self._files.rename(draft, self._at(f"{self.path}/_runs/finished-{run}.json")):
            raise OSError(f"run {run} of {self.path} could not be published")

    def chosen(self, run: int | None = None) -> int:
        """``run`` if it is finished, by default the newest finished run."""
        finished = self.finished()
        if not finished or (run is not None and run not in finished):
            raise LookupError(f"{self.path} has no finished run" + ("" if run is None else f" {run}"))
        return finished[-1] if run is None else run

    def read(self, name: str, run: int | None = None, **where: str) -> DataFrame:
        """Table ``name`` of the newest finished run, or of ``run``.

        ``where`` may name the column by which the table is stored and one of its values.
        """
        table = self.spark.read.option("basePath", target := f"{self.path}/run={self.chosen(run)}/{name}").parquet(target)
        for column, value in where.items():
            if PART in table.columns:
                table = table.where(F.col(PART) == part_name(F.lit(value)))
            table = table.where(F.col(column) == F.lit(value))
        return table.drop(PART)

    def verify(self, run: int | None = None) -> DataFrame:
        """Per table of a finished run: rows written, rows stored now, and whether the contents are the same."""
        run = self.chosen(run)
        stream = self._files.open(self._at(f"{self.path}/_runs/finished-{run}.json"))
        written = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        rows = []
        for name, wanted in written.items():
            table = self.read(name, run)
            found = table.agg(*content_measures(table)).first()
            rows.append((run, name, wanted["rows"], found.rows, found.checksum == wanted["checksum"]))
        return self.spark.createDataFrame(
            rows, "run_number bigint, table_name string, rows_written bigint, rows_stored bigint, unchanged boolean")
