"""Sinks: report files, new table versions, appends that report what they wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("clickscope")

REPORT_FORMATS = ("csv", "json", "parquet")


def export_report(
    result: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "errorifexists",
) -> str:
    """Write a job's result rows as report files, from the executors.

    CSV gets a header and ISO-8601 times with their offset.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"report format must be one of {REPORT_FORMATS}, not {fmt!r}")
    writer = result.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
        )
    writer.save(path)
    return path


def append_rows(
    rows: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Append ``rows`` to a table and return how many rows were written.

    The count is observed while the rows are written, so the data is read
    once. Existing rows are left as they are. For a JDBC target, pass
    ``fmt="jdbc"`` and the connection, ``dbtable``, ``batchsize`` and
    ``numPartitions`` in ``options``: every partition writes in batches over
    its own connection.
    """
    observation = Observation("rows_written")
    observed = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None:
        writer.save()
    else:
        writer.save(path)
    written = int(observation.get["rows"])
    log.info("appended %d rows", written)
    return written


def write_new_version(
    table: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write a table as a new version at ``path``; an existing path is an error.

    Results derived from a table are never written over the table being read:
    the caller names a new location and switches readers to it afterwards.
    """
    writer = table.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
