"""Per-row lookup of the latest earlier value within a group, without hot-group tasks.

A window partitioned by the group alone would send a whole group (a crawler's
session, a very active visitor) to one task. Here the group's time line is cut
into fixed buckets:

1. per (group, bucket), the largest contributing value - a partial
   aggregation, so a hot group is reduced map-side;
2. per (group, bucket), the largest value of all *earlier* buckets - a window
   over the small per-bucket table (one row per active bucket);
3. within (group, bucket), a range window over the rows, combined with the
   carry from step 2.

The only window over raw rows is partitioned by (group, bucket), so one task
holds at most one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import cut_lineage

_BUCKET = "_asof_bucket"
_BUCKET_MAX = "_asof_bucket_max"
_CARRY = "_asof_carry"

HOUR_US = 3600 * 1_000_000


def latest_before(
    rows: DataFrame,
    by: list[str],
    order_us: str,
    value: str,
    out: str,
    strict: bool = True,
    bucket_us: int = HOUR_US,
    keep_bucket: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``by`` group whose
    ``order_us`` is earlier (``strict``) or earlier-or-equal than this row's.

    ``order_us`` is a bigint time line in microseconds; ``value`` is a bigint
    that is null on rows that do not contribute. ``by`` columns must be
    non-null. ``out`` is null when no earlier contributing row exists.

    With ``keep_bucket`` the bucket column stays on the result; a following
    call with the same ``by`` and ``bucket_us`` then reuses it, and with it the
    partitioning of the rows, so the rows are not shuffled again.

    The rows feed two branches (the per-bucket table and the row windows).
    With ``materialize`` they are checkpointed first, in the shared
    checkpoint folder, so an expensive input (for example the result of an
    earlier look-back) is computed once rather than once per branch; the
    checkpoint keeps the rows' partitioning.
    """
    if _BUCKET in rows.columns:
        keyed = rows
    else:
        bucket = ((F.col(order_us) - F.pmod(F.col(order_us), F.lit(bucket_us))) / F.lit(bucket_us)).cast("bigint")
        keyed = rows.withColumn(_BUCKET, bucket)
    if materialize:
        keyed = cut_lineage(keyed)

    per_bucket = keyed.groupBy(*by, _BUCKET).agg(F.max(value).alias(_BUCKET_MAX))
    earlier_buckets = (
        Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(
        *by, _BUCKET, F.max(_BUCKET_MAX).over(earlier_buckets).alias(_CARRY)
    )

    in_bucket = (
        Window.partitionBy(*by, _BUCKET)
        .orderBy(order_us)
        .rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    result = (
        keyed.join(carry, on=[*by, _BUCKET], how="inner")
        .withColumn(out, F.greatest(F.max(value).over(in_bucket), F.col(_CARRY)))
        .drop(_CARRY)
    )
    return result if keep_bucket else result.drop(_BUCKET)
