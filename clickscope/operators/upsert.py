"""Keyed "last write wins" merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "_latest_row"
_ORDER = "_latest_order"


def latest_per_key(rows: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order_by`` value (or tuple).

    ``max_by`` is an ordinary aggregate, so it is combined map-side before the
    shuffle: a key written a million times sends one row per map task, not a
    million. Nulls in the kept row are kept.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    values = [c for c in rows.columns if c not in keys]
    order = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), order).alias(_ROW))
        .select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in values])
    )


def upsert_by_key(
    current: DataFrame,
    updates: DataFrame,
    keys: list[str],
    order_by: str,
    columns: list[str],
) -> DataFrame:
    """Merge ``updates`` into ``current`` under ``keys``; the last update wins.

    A key found in ``updates`` takes every column of its update with the
    largest ``order_by`` (so a null replaces an older value). Any other key
    keeps one of its ``current`` rows. The merge is one aggregation over the
    union of both inputs; merging the same updates twice changes nothing, and
    input order does not matter.
    """
    base = current.select(*columns).withColumn(_ORDER, F.struct(F.lit(0).alias("u"), F.lit(None).cast("bigint").alias("o")))
    newer = updates.select(
        *columns,
        F.struct(F.lit(1).alias("u"), F.col(order_by).cast("bigint").alias("o")).alias(_ORDER),
    )
    merged = latest_per_key(base.unionByName(newer), keys, _ORDER)
    return merged.select(*columns)
