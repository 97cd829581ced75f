"""SQL-database tables (search history, keywords) through Spark's JDBC source.

Reads are range-partitioned so that executors fetch slices in parallel, and
caller values become filters on typed columns, never text spliced into SQL.
Writes go out from the executors in batches, one connection per partition.
Spark commits JDBC writes per partition, so a retried task can repeat rows: an
append to a database is at-least-once.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.sinks import append_rows


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    where: dict[str, Any] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, optionally filtered by column equalities.

    ``where`` maps column names to values; each becomes ``col = value`` on a
    typed column and is pushed to the database by Spark's JDBC source. Give a
    numeric ``partition_column`` with bounds to read in ``num_partitions``
    parallel slices.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partition_column needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    cond: Column | None = None
    for name, value in (where or {}).items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> int:
    """Append rows to a database table in parallel batches; returns the rows written."""
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if num_partitions is not None:
        options["numPartitions"] = str(num_partitions)
    options.update(properties or {})
    return append_rows(rows, fmt="jdbc", options=options)
