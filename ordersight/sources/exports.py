"""Readers for the order exports.

Each export is read by column name and given its declared type; a value that does not fit the
type becomes NULL instead of failing the read. On request a reader adds ``_stored_order``, the
row's place in storage (file name, then row position within the file), taken at the scan so
that "first as stored" survives any later shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight import schemas

STORED_ORDER = "_stored_order"

# Default file stem of each export inside an input folder.
DEFAULT_NAMES = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "lines": "order_lines",
    "payments": "order_payments",
    "updates": "order_updates",
    "signups": "shop_signups",
}

DECLARED = {
    "orders": schemas.ORDERS_COLUMNS,
    "customers": schemas.CUSTOMERS_COLUMNS,
    "lines": schemas.LINES_COLUMNS,
    "payments": schemas.PAYMENTS_COLUMNS,
    "updates": schemas.UPDATES_COLUMNS,
    "signups": schemas.SIGNUPS_COLUMNS,
}


def _stored_order_column(fmt: str) -> Column:
    if fmt == "parquet":
        return F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
    # Text formats have no row index: a split's start offset, then an id that grows with the
    # rows read within the split, keeps the rows of one file in stored order.
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _typed(df: DataFrame, name: str, dtype: T.DataType, fmt: str) -> Column:
    if fmt == "csv":
        return F.nullif(F.col(name), F.lit("")).try_cast(dtype).alias(name)
    current = df.schema[name].dataType
    if current == dtype:
        return F.col(name)
    if isinstance(current, T.TimestampType) and isinstance(dtype, T.TimestampType):
        return F.col(name)
    return F.col(name).try_cast(dtype).alias(name)


def read_export(
    spark: SparkSession,
    path: str,
    columns: dict[str, T.DataType],
    fmt: str = "parquet",
    stored_order: bool = False,
    keep_extra: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read one export, select its declared columns by name and cast them.

    ``fmt`` is ``parquet`` or ``csv`` (headered, all text, empty field = NULL). Missing declared
    columns raise ``ValueError``. With ``keep_extra`` the columns that are not declared follow the others as they
    are. With ``stored_order`` the frame gains ``_stored_order``.

    Values of a CSV export may hold line breaks only with ``multi_line``, which reads each file in one task. Without it
    large files are split.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", multi_line)
    df = reader.load(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols = [_typed(df, c, t, fmt) for c, t in columns.items()]
    if keep_extra:
        cols += [_typed(df, c, df.schema[c].dataType, fmt) for c in df.columns if c not in columns]
    if stored_order:
        cols.append(_stored_order_column(fmt).alias(STORED_ORDER))
    return df.select(*cols)


@dataclass
class OrderExports:
    """The exports found in one input folder.

    ``location`` holds one file (or folder) per export named ``<stem>.<fmt>``; ``names`` maps
    the logical export to its stem. Frames are read lazily, once per call. ``keep_extra`` and
    ``multi_line`` are those of :func:`read_export`.
    """

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    names: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_NAMES))
    keep_extra: bool = False
    multi_line: bool = False

    def path(self, export: str) -> str:
        return f"{self.location.rstrip('/')}/{self.names[export]}.{self.fmt}"

    def read(self, export: str, stored_order: bool = False) -> DataFrame:
        return read_export(
            self.spark, self.path(export), DECLARED[export], self.fmt, stored_order, self.keep_extra, self.multi_line)

    def orders(self, stored_order: bool = False) -> DataFrame:
        return self.read("orders", stored_order)

    def customers(self, stored_order: bool = False) -> DataFrame:
        return self.read("customers", stored_order)

    def lines(self, stored_order: bool = False) -> DataFrame:
        return self.read("lines", stored_order)

    def payments(self, stored_order: bool = False) -> DataFrame:
        return self.read("payments", stored_order)

    def updates(self, stored_order: bool = False) -> DataFrame:
        return self.read("updates", stored_order)

    def signups(self, stored_order: bool = False) -> DataFrame:
        return self.read("signups", stored_order)

    def require(self, *exports: str) -> None:
        """Fail with ``FileNotFoundError`` unless every named export exists."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for export in exports:
            p = jvm.org.apache.hadoop.fs.Path(self.path(export))
            if not p.getFileSystem(conf).exists(p):
                raise FileNotFoundError(self.path(export))
