"""Dense, deterministic ids for new rows, assigned in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_id_slice"
_OFFSET = "_id_offset"
_ROW = "_id_row"


def assign_new_ids(
    rows: DataFrame,
    order_by: list[str],
    start_after: Column,
    id_col: str = "id",
    slices: int = 64,
) -> DataFrame:
    """Number ``rows`` with ``start_after + 1, start_after + 2, ...``, each number once.

    Rows are dealt into ``slices`` by a hash of ``order_by``; each slice is
    numbered in that order by its own task, and slice offsets come from the
    running total of the slice sizes - a table of at most ``slices`` rows, which
    is the only thing broadcast. The hash puts a row into the same slice however
    often the input is read, so the same input always gets the same ids.
    ``order_by`` should identify rows uniquely.
    """
    sliced = rows.withColumn(_SLICE, F.pmod(F.xxhash64(*order_by), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_SLICE, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_OFFSET))
    in_slice = Window.partitionBy(_SLICE).orderBy(*order_by)
    return (
        sliced.join(F.broadcast(offsets), on=_SLICE, how="inner")
        .withColumn(_ROW, F.row_number().over(in_slice))
        .withColumn(id_col, (start_after + F.col(_OFFSET) + F.col(_ROW)).cast("bigint"))
        .drop(_SLICE, _OFFSET, _ROW)
    )
