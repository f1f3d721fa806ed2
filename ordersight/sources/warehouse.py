"""Reading the derived tables back from a SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    """A table from a SQL database, with column names in lower case. Zone-less database timestamps stay zone-less
    (``preferTimestampNTZ``); turn predicate push-down off for databases that cannot compare
    the stored string type."""
    table = (
        spark.read.option("preferTimestampNTZ", "true")
        .option("pushDownPredicate", str(push_down_predicate).lower())
        .jdbc(url, table, properties=properties or {})
    )
    return table.toDF(*[c.lower() for c in table.columns])
