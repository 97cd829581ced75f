"""Readers of the stored tables, each with its declared schema and column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope import schema as S

# Formats whose reader accepts a user-supplied schema.
_SCHEMA_FORMATS = {"parquet", "orc", "json", "csv", "avro", "text"}


def table_location(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root``: ``{root}/{name}.parquet`` for Parquet."""
    base = root.rstrip("/")
    return f"{base}/{name}.parquet" if fmt == "parquet" else f"{base}/{name}"


def read_with_schema(
    spark: SparkSession,
    declared: T.StructType,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table with a declared schema, in the declared column order.

    File formats get the schema up front (no inference, no sampling pass).
    Other sources, such as a Cassandra or JDBC table named through
    ``options``, are read as they are and cast to the declared types. Columns
    come back in declared order even when the store moved a partition column
    (such as ``year_month`` of day folders) to the end.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in _SCHEMA_FORMATS:
        reader = reader.schema(declared)
    df = reader.load(location) if location is not None else reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one of the project's tables from folder ``root``."""
    return read_with_schema(spark, S.SCHEMAS[name], table_location(root, name, fmt), fmt, options)


def load_tracking(
    spark: SparkSession,
    location: str | None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The page-view store as typed rows: year_month, at, session_id, user_id, uri, referer, ip, website_id."""
    return read_with_schema(spark, S.TRACKING, location, fmt, options)


def tracking(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracking")


def tracking_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracking_feed")


def history_search(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_search")


def keywords(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keywords")


def keyword_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyword_changes")


def merchant_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "merchant_products")


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """A merchant's product-id list from a text file: one raw line per row.

    Lines are neither trimmed nor deduplicated, so the join that uses them
    counts a line listed twice twice, as the list says.
    """
    return spark.read.text(path).select(F.col("value").alias("product_id"))


def read_id_lists(spark: SparkSession, path: str, merchant: str = r"([0-9]+)[^/0-9]*$") -> DataFrame:
    """The product-id lists of many merchants, one text file or folder each: ``merchant_id``, ``product_id``.

    The first group of ``merchant``, a regular expression on a file's path, is the merchant's
    id; by default the last number in it, as in ``lists/7.txt``. A line ends at LF, CR LF or CR.
    All files are read in one scan, and large ones by several tasks.
    """
    merchant_id = F.regexp_extract(F.col("_metadata.file_path"), merchant, 1).cast("int")
    return spark.read.text(path).select(merchant_id.alias("merchant_id"), F.col("value").alias("product_id"))
