"""Cleaning steps: unit conversion, gap handling, de-duplication, range and ID checks.

Each step is a ``DataFrame -> DataFrame`` function, so recipes are plain folds of
``DataFrame.transform``.  Column statistics used by a step (a quantile, a mean, a mode)
enter the plan as scalar subqueries: computed once, then applied as a constant, with
no join and nothing collected on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlens.functions import columns as C
from quizlens.functions.stats import quantile
from quizlens.operators.ordered import fill_along

# Key of one answer: a learner, a question and the moment it was submitted.
ANSWER_KEY = ["user_id", "question_id", "timestamp"]

# Total order of a raw log used by order-dependent steps (fills, keep first/last):
# these columns, each ascending with nulls first.
LOG_ORDER = ["timestamp", "user_id", "question_id", "solving_id", "elapsed_time", "user_answer"]


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def epoch_to_timestamp(df: DataFrame, column: str = "timestamp", unit: str = "ms") -> DataFrame:
    """Replace an epoch number column by the timestamp it denotes."""
    if isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType)):
        return df
    return df.withColumn(column, C.epoch_to_timestamp(column, unit))


def parse_timestamp(df: DataFrame, column: str = "timestamp", lenient: bool = True) -> DataFrame:
    """Replace a timestamp text column by timestamps; text without an offset is UTC."""
    return df.withColumn(column, C.parse_timestamp(column, lenient))


def elapsed_to_seconds(
    df: DataFrame, divisor: float = 1000.0, column: str = "elapsed_time", out: str = "elapsed_time_seconds"
) -> DataFrame:
    """Add ``out`` = ``column`` / divisor as double, and drop ``column``."""
    return df.withColumn(out, F.col(column).cast("double") / F.lit(float(divisor))).drop(column)


def cast_to_string(df: DataFrame, cols: Sequence[str] = ("user_id", "question_id", "user_answer")) -> DataFrame:
    """Force ID and answer columns to text; nulls stay null."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def normalize_text(df: DataFrame, column: str = "user_answer") -> DataFrame:
    """Lower-case and strip leading and trailing Unicode white space."""
    return df.withColumn(column, C.normalize_text(column))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column; empty text is not null.

    Written as a conjunction of ``isNotNull`` tests, which reach the Parquet scan as
    pushed filters (``dropna`` plans a filter that the scan cannot take).  Floating
    columns also drop NaN, as ``dropna`` does.
    """
    cols = list(subset) if subset else list(df.columns)
    cond = F.lit(True)
    for c in cols:
        keep = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            keep = keep & ~F.isnan(F.col(c))
        cond = cond & keep
    return df.where(cond)


def _fill_numeric_stat(df: DataFrame, column: str, method: str) -> DataFrame:
    stat = F.avg(column) if method == "mean" else quantile(column, 0.5)
    value = df.select(stat.cast("double")).scalar()
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), value))


def impute(
    df: DataFrame,
    cols: Sequence[str] | str | None,
    method: str,
    value: float | str | None = 0,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Fill nulls of the given columns.

    ``mean`` / ``median`` use the column statistic and skip non-numeric columns; the
    filled column becomes double.  ``mode`` uses the most frequent value, smallest on
    ties; an all-null column is left alone.  ``constant`` fills a literal, as text in
    text columns.  ``ffill`` / ``bfill`` carry the nearest known value along
    ``order_by`` over the whole table.
    """
    if isinstance(cols, str):
        cols = [cols]
    targets = list(cols) if cols else list(df.columns)
    targets = [c for c in targets if c in df.columns]
    out = df
    for c in targets:
        if method in ("mean", "median"):
            if _is_numeric(out, c):
                out = _fill_numeric_stat(out, c, method)
        elif method == "mode":
            m = out.select(F.mode(F.col(c), True)).scalar()
            out = out.withColumn(c, F.coalesce(F.col(c), m))
        elif method == "constant":
            out = out.withColumn(c, F.coalesce(F.col(c), _constant_for(out, c, value)))
        elif method in ("ffill", "bfill"):
            order = [o for o in (order_by or LOG_ORDER) if o in out.columns]
            if c not in order:
                order = order + [c]
            out = fill_along(out, c, order, backward=(method == "bfill"))
        else:
            raise ValueError(f"unknown fill method {method!r}")
    return out


def _constant_for(df: DataFrame, column: str, value) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            value = int(value)
        return F.lit(str(value))
    if isinstance(dtype, (T.IntegralType,)) and float(value).is_integer():
        return F.lit(int(float(value))).cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.lit(float(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def dedupe(
    df: DataFrame,
    subset: Sequence[str] | None = ANSWER_KEY,
    keep: str = "first",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key.

    ``first`` / ``last`` keep the row that is smallest / greatest along ``order_by``
    (ascending, nulls first), by default the other columns in their stored order; rows
    equal there are interchangeable.  ``none`` drops every row whose key repeats.  Nulls
    in the key compare equal.  An empty subset means whole rows.

    This is a hash aggregation, not a window: duplicates collapse map-side before the
    shuffle, and no sort of whole partitions is needed.
    """
    cols = df.columns
    key = [c for c in (subset or cols) if c in cols]
    rest = [c for c in cols if c not in key]
    if not rest:
        if keep == "none":
            counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
            return counted.where("_copies = 1").select(*cols)
        return df.dropDuplicates(key) if keep in ("first", "last") else df
    order = [c for c in (order_by or rest) if c in rest]
    ranked = order + [c for c in rest if c not in order]
    row = F.struct(*[F.col(c) for c in ranked])
    if keep == "none":
        agg = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"), F.any_value(row).alias("_row"))
        agg = agg.where("_copies = 1")
    elif keep in ("first", "last"):
        pick = F.min(row) if keep == "first" else F.max(row)
        agg = df.groupBy(*key).agg(pick.alias("_row"))
    else:
        raise ValueError(f"unknown keep {keep!r}")
    return agg.select(*[F.col(c) if c in key else F.col("_row").getField(c).alias(c) for c in cols])


def filter_range(df: DataFrame, column: str, low: float | None = None, high: float | None = None) -> DataFrame:
    """Keep rows with low <= column <= high (either bound optional); nulls drop."""
    cond = F.col(column).isNotNull()
    if low is not None:
        cond = cond & (F.col(column) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return df.where(cond)


def trim_upper_quantile(df: DataFrame, column: str = "elapsed_time_seconds", q: float = 0.99) -> DataFrame:
    """Keep rows at or below the interpolated q-quantile of the rows reaching this step."""
    limit = df.select(quantile(column, q)).scalar()
    return df.where(F.col(column) <= limit)


def cap_upper(df: DataFrame, column: str = "elapsed_time_seconds", limit: float = 700.0, out: str | None = None) -> DataFrame:
    """Clip values above ``limit``; nulls stay null."""
    c = F.col(column)
    return df.withColumn(out or column, F.when(c > F.lit(limit), F.lit(limit).cast(df.schema[column].dataType)).otherwise(c))


def validate_ids(df: DataFrame, rule: str = "prefix") -> DataFrame:
    """``prefix``: question starts with 'q' and user with 'u'.  ``pattern``: question
    matches ``q`` and digits in full; user is non-null and not only white space."""
    if rule == "prefix":
        return df.where(F.col("question_id").startswith("q") & F.col("user_id").startswith("u"))
    if rule == "pattern":
        return df.where(F.col("question_id").rlike(r"^q[0-9]+$") & F.col("user_id").rlike(r"(?U)\S"))
    raise ValueError(f"unknown id rule {rule!r}")


def sort_interactions(df: DataFrame) -> DataFrame:
    """Sort by user (as text), then timestamp: a range-partitioned distributed sort."""
    return df.orderBy(F.col("user_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first())
