"""Profiling: previews, overview counts, per-column profiles, describe, duplicates.

Per-column results are computed in one aggregation over all columns and reshaped
with ``unpivot``/``inline``, so a profile of k columns is one scan, not k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.operators.ordered import sum_before
from quizlens.plans.output import cut


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows along ``order_by`` (ascending, nulls first): a top-k, not a sort."""
    order = list(order_by or df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row: rows, columns and the total number of null cells."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), missing.cast("long").alias("missing_cells")).select(
        "rows", F.lit(len(df.columns)).cast("long").alias("columns"), "missing_cells"
    )


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column: type name, null count, distinct non-null count.

    With ``approx`` the distinct count is a HyperLogLog++ estimate (relative standard
    deviation ``rsd``), capped at the non-null count.
    """
    parts = []
    for c in df.columns:
        distinct = (
            F.least(F.approx_count_distinct(F.col(c), rsd), F.count(F.col(c)))
            if approx
            else F.count_distinct(F.col(c))
        )
        parts.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(_type_name(df.schema[c].dataType)).alias("data_type"),
                F.count_if(F.col(c).isNull()).cast("long").alias("missing"),
                distinct.cast("long").alias("approx_distinct" if approx else "distinct"),
            )
        )
    return df.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null: count, and percent of rows rounded half-up to 2 places."""
    parts = [F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).cast("long").alias("missing"))
             for c in df.columns]
    per_col = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*parts).alias("_p"))
    return (
        per_col.select("_rows", F.inline("_p"))
        .where(F.col("missing") > 0)
        .select(
            "column", "missing",
            F.round(F.col("missing").cast("decimal(38,0)") * F.lit(100) / F.col("_rows"), 2).cast("double").alias("percent"),
        )
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n, before): how often each value occurs, and how many smaller ones there are."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = df.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    return cut(sum_before(counts, "n", "value", "before", partition_by=["column"]))


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per numeric column.

    Quartiles are exact, unlike those of ``DataFrame.summary``.  All figures come from the
    counts of distinct values, and no task holds all values of a column.
    """
    cols = list(cols or numeric_columns(df))
    values = _value_counts(df, cols)
    n, value, total = F.col("n"), F.col("value"), F.col("total")
    whole = values.groupBy("column").agg(F.sum("n").alias("total"), (F.sum(n * value) / F.sum("n")).alias("average"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + n), value))

    def interpolated(share: float) -> Column:
        place = F.lit(share) * (total - 1)
        low, high, part = value_at(F.floor(place)), value_at(F.ceil(place)), F.max(place - F.floor(place))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    found = values.join(F.broadcast(whole), "column").groupBy("column").agg(
        F.max(total).alias("count"), F.max("average").alias("mean"),
        F.sqrt(F.try_divide(F.sum(n * (value - F.col("average")) ** 2), F.max(total) - 1)).alias("std"),
        F.min("value").alias("min"), interpolated(0.25).alias("q25"), interpolated(0.5).alias("q50"),
        interpolated(0.75).alias("q75"), F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(found, "column", "left").fillna(0, "count")


def column_roles(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """Numeric by type; categorical for text, or numeric with at most ``max_distinct``
    distinct values; time candidate when the name contains 'time' or 'date'."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        numeric = isinstance(f.dataType, T.NumericType)
        text = isinstance(f.dataType, T.StringType)
        distinct = F.count_distinct(c)
        categorical = F.lit(True) if text else (distinct <= max_distinct if numeric else F.lit(False))
        low = f.name.lower()
        parts.append(
            F.struct(
                F.lit(f.name).alias("column"), F.lit(numeric).alias("is_numeric"),
                categorical.alias("is_categorical"),
                F.lit("time" in low or "date" in low).alias("is_time_candidate"),
                distinct.cast("long").alias("distinct"),
            )
        )
    return df.agg(F.array(*parts).alias("_r")).select(F.inline("_r"))


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Surplus rows: rows minus distinct combinations of ``subset`` (whole rows if None).
    Nulls compare equal.  Rows are dealt out by their keys before they are grouped: few repeat, so
    grouping them where they are read would hold most rows of a file block in memory."""
    keys = list(subset or df.columns)
    groups = df.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    label = "all" if subset is None else ",".join(keys)
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus")).select(
        F.lit(label).alias("subset"), "surplus"
    )
