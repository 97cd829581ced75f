"""Top-k per group with ties at the cut-off kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame,
    group_by: list[str],
    order_by: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``n``.

    rank = 1 + the number of rows of the group with a strictly larger
    ``order_by`` value, so every row tied at the boundary is kept. The filter
    on ``rank`` lets Spark insert a partial window-group limit before the
    shuffle: each map task forwards at most the top ``n`` (plus ties) of every
    group, so a large group never travels whole.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(order_by).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)
