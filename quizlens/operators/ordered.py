"""Scans along a total order without moving the whole table into one task.

A plain ``Window.orderBy`` with no partition sorts every row in a single task.  These
operators cut the order into range buckets (minutes of the leading time column, say),
scan each bucket in its own task, and stitch the buckets together with a small table
holding one row per bucket: the carried value for fills, the row offset for positions.

Collapsed tables without natural buckets, such as one row per distinct value, are written
in ranges that Spark balances itself (``in_ranges``), and scanned the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.plans.output import cut

_B0, _B1 = "_bucket_hi", "_bucket_lo"


def _range_bucket(df: DataFrame, name: str, width: float) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(width * 1000.0))
    if isinstance(dtype, T.DateType):
        return F.floor(F.unix_date(c) / F.lit(max(width / 86_400_000.0, 1.0)))
    if isinstance(dtype, T.NumericType):
        return F.floor(c / F.lit(float(width)))
    return c


def _bucketed(df: DataFrame, order_by: Sequence[str], width: float) -> DataFrame:
    """Add two bucket columns that sort like the rows they hold (ascending, nulls first).

    The high part is a range bucket of the first order column.  Rows where that column is
    null share no range, so they are split further by the second order column.
    """
    first = order_by[0]
    lo = F.when(F.col(first).isNull(), F.col(order_by[1])) if len(order_by) > 1 else F.lit(None)
    return df.withColumn(_B0, _range_bucket(df, first, width)).withColumn(_B1, lo)


def _keys_equal(keys: Sequence[str]) -> Column:
    """Null-safe equality of the named columns of the frames aliased ``l`` and ``r``."""
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return cond


def in_ranges(df: DataFrame, *sort: Column | str) -> DataFrame:
    """Write ``df`` in ranges of similar size along ``sort`` and number them in ``_range``."""
    return cut(df.repartitionByRange(*sort).withColumn("_range", F.spark_partition_id()))


def sum_before(df: DataFrame, weight: str, order: str, name: str, *, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``weight`` over the group's rows with a smaller ``order`` value.

    Each value occurs once in a group, and group columns hold no nulls.
    """
    parts = list(partition_by)
    rows = in_ranges(df, *parts, order)
    before = Window.partitionBy(*parts, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*parts, "_range").agg(F.sum(weight).alias("_total"))
    offsets = totals.select(*parts, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    local = rows.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    return local.join(offsets, [*parts, "_range"]).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def fill_along(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    *,
    backward: bool = False,
    bucket_width: float = 60_000.0,
) -> DataFrame:
    """Fill nulls in ``column`` from the nearest non-null row before (or after) it.

    ``order_by`` names the columns of the total order, each ascending with nulls first.
    The fill runs over the whole table, not per group.  Leading (trailing) nulls stay.
    """
    order_by = list(order_by)
    cols = df.columns
    b = _bucketed(df, order_by, bucket_width)
    if backward:
        sort = [F.col(c).desc_nulls_last() for c in order_by]
        bucket_sort = [F.col(_B0).desc_nulls_last(), F.col(_B1).desc_nulls_last()]
    else:
        sort = [F.col(c).asc_nulls_first() for c in order_by]
        bucket_sort = [F.col(_B0).asc_nulls_first(), F.col(_B1).asc_nulls_first()]

    within = Window.partitionBy(_B0, _B1).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_local_fill", F.last(column, ignorenulls=True).over(within))

    # The value each bucket hands on: the running fill at its last row in scan order.
    # Taken from the window's output, so it shares the window's shuffle.
    rank = F.struct(*[F.col(c) for c in order_by])
    pick = F.min_by if backward else F.max_by
    ends = local.groupBy(_B0, _B1).agg(pick(F.col("_local_fill"), rank).alias("_end"))
    ends = in_ranges(ends, *bucket_sort)
    before = Window.partitionBy("_range").orderBy(*bucket_sort).rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col("_end").isNotNull(), F.struct(_B0, _B1))
    range_ends = ends.groupBy("_range").agg(pick("_end", place).alias("_last"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = range_ends.select("_range", F.last("_last", ignorenulls=True).over(earlier).alias("_handed_on"))
    carries = ends.withColumn("_near", F.last("_end", ignorenulls=True).over(before)).join(handed_on, "_range").select(
        _B0, _B1, F.coalesce("_near", "_handed_on").alias("_carry"))

    joined = local.alias("l").join(carries.alias("r"), _keys_equal([_B0, _B1]), "left")
    filled = F.coalesce(F.col("l._local_fill"), F.col("r._carry")).cast(df.schema[column].dataType)
    return joined.select(*[filled.alias(c) if c == column else F.col(f"l.{c}").alias(c) for c in cols])


def ordered_position(
    df: DataFrame,
    sort: Sequence[Column],
    bucket: Column,
    bucket_sort: Column,
    *,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """1-based row position along ``sort`` (within ``partition_by`` groups).

    ``bucket`` must be monotone in ``sort``, and ``bucket_sort`` sorts the bucket column
    (named ``_bucket_hi``) the same way.  Each bucket is numbered in its own task; the
    offsets come from a prefix sum over the per-bucket counts.
    """
    parts = list(partition_by)
    b = df.withColumn(_B0, bucket).withColumn(_B1, F.lit(None).cast("int"))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*parts, _B0).orderBy(*sort)))
    # Bucket sizes from the numbered rows, on the partitioning the window already made.
    counts = numbered.groupBy(*parts, _B0).agg(F.max("_rn").alias("_n"))
    earlier = Window.partitionBy(*parts).orderBy(bucket_sort).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, _B0, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = numbered.alias("l").join(offsets.alias("r"), _keys_equal([*parts, _B0]), "left")
    pos = (F.col("r._offset") + F.col("l._rn")).cast("long").alias(name)
    return joined.select(*[F.col(f"l.{c}").alias(c) for c in df.columns], pos)
