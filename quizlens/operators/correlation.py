"""Correlation matrices in long form: Pearson, Spearman and Kendall tau-b.

All three work on the collapsed table of (x, y, count) for each column pair, so their
cost grows with the number of distinct value pairs, never with pairs of rows.

Spearman ranks come from prefix sums over distinct values (average rank of a tie
group = rows before it + (count + 1) / 2).  Kendall counts discordant pairs without a
self-join: with y replaced by its dense rank, every pair that differs in y first
differs at one bit of that rank, inside a group of rows sharing the higher bits.  For
each bit, a prefix sum along x counts, for every row with the bit 0, the rows with
the bit 1 and a strictly smaller x.  That is log2(distinct y) windowed passes.

Every prefix sum runs over balanced ranges of values, so a column with many distinct
values is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.functions.stats import pearson
from quizlens.operators.ordered import sum_before
from quizlens.plans.output import cut


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def _long_form(values: dict[tuple[str, str], DataFrame], cols: Sequence[str], name: str,
               diagonal: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for (a, b), frame in values.items():
        both = [F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"), F.col("v").alias(name)) for x, y in ((a, b), (b, a))]
        parts.append(frame.select(F.inline(F.array(*both))))
    for a, frame in diagonal.items():
        parts.append(frame.select(F.lit(a).alias("x_col"), F.lit(a).alias("y_col"), F.col("v").alias(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _diagonal(df: DataFrame, cols: Sequence[str]) -> dict[str, DataFrame]:
    """1 for a column with some spread over its non-null rows, else null."""
    one = df.agg(*[F.when(F.min(c) < F.max(c), F.lit(1.0)).alias(c) for c in cols])
    return {c: one.select(F.col(c).alias("v")) for c in cols}


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x_col, y_col, r) over pairwise-complete rows, one aggregation for all pairs."""
    cols = list(cols)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [pearson(a, b).alias(f"{a}|{b}") for a, b in _pairs(cols)]
    aggs += [F.when(F.min(c) < F.max(c), F.lit(1.0)).alias(f"{c}|{c}") for c in cols]
    row = d.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(f"{a}|{b}").alias("r"))
               for a, b in _pairs(cols)]
    structs += [F.struct(F.lit(b).alias("x_col"), F.lit(a).alias("y_col"), F.col(f"{a}|{b}").alias("r"))
                for a, b in _pairs(cols)]
    structs += [F.struct(F.lit(c).alias("x_col"), F.lit(c).alias("y_col"), F.col(f"{c}|{c}").alias("r")) for c in cols]
    return row.select(F.inline(F.array(*structs)))


def _pair_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    return cut(
        df.select(F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"), "n")
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("x", "y").agg(F.sum("n").cast("double").alias("c"))
    )


def _average_ranks(counts: DataFrame, col: str) -> DataFrame:
    per = sum_before(counts.groupBy(col).agg(F.sum("c").alias("_c")), "_c", col, "_before")
    return per.select(col, (F.col("_before") + (F.col("_c") + 1) / 2).alias(f"r{col}"))


def spearman_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row, column v: Pearson r of the average ranks of a and b; ``n`` counts equal rows."""
    t = _pair_counts(df, a, b)
    ranked = t.join(_average_ranks(t, "x"), "x").join(_average_ranks(t, "y"), "y")
    n = t.agg(F.sum("c")).scalar()
    m = (n + 1) / 2
    dx, dy = F.col("rx") - m, F.col("ry") - m
    sums = ranked.agg(
        F.sum(F.col("c") * dx * dy).alias("sxy"), F.sum(F.col("c") * dx * dx).alias("sxx"),
        F.sum(F.col("c") * dy * dy).alias("syy"),
    )
    return sums.select(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("v"))


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cols = list(cols)
    df = cut(df.groupBy(*cols).agg(F.count("*").alias("n")))
    return _long_form({p: spearman_pair(df, *p) for p in _pairs(cols)}, cols, "r", _diagonal(df, cols))


def kendall_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row, column v: Kendall tau-b of a and b over rows where both are non-null; ``n`` counts equal rows."""
    t = _pair_counts(df, a, b)
    ys = sum_before(t.select("y", F.lit(1).alias("one")).distinct(), "one", "y", "ry").drop("one")
    t = t.join(ys, "y")
    levels = F.greatest(F.lit(1), F.ceil(F.log2(t.agg(F.max("ry") + 1).scalar())).cast("int"))
    exploded = t.select("x", "ry", "c", F.explode(F.sequence(F.lit(0), levels - 1)).alias("bit"))
    exploded = exploded.select(
        "bit", "x", "c", F.expr("shiftright(ry, bit + 1)").alias("grp"),
        F.expr("shiftright(ry, bit) % 2").alias("hi"),
    )
    per_x = exploded.groupBy("bit", "grp", "x").agg(
        F.sum(F.when(F.col("hi") == 1, F.col("c")).otherwise(0.0)).alias("c1"),
        F.sum(F.when(F.col("hi") == 0, F.col("c")).otherwise(0.0)).alias("c0"),
    )
    ones = sum_before(per_x, "c1", "x", "ones", partition_by=["bit", "grp"])
    discordant = ones.agg(F.coalesce(F.sum(F.col("c0") * F.col("ones")), F.lit(0.0)).alias("D"))
    tx = t.groupBy("x").agg(F.sum("c").alias("k")).agg(F.sum(F.col("k") * (F.col("k") - 1) / 2).alias("n1"))
    ty = t.groupBy("y").agg(F.sum("c").alias("k")).agg(F.sum(F.col("k") * (F.col("k") - 1) / 2).alias("n2"))
    tt = t.agg(F.sum("c").alias("n"), F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("n3"))
    n = tt.select(F.struct("n", "n3")).scalar()
    n1, n2, D = tx.scalar(), ty.scalar(), discordant.scalar()
    n0 = n.getField("n") * (n.getField("n") - 1) / 2
    num = n0 - n1 - n2 + n.getField("n3") - 2 * D
    den = (n0 - n1) * (n0 - n2)
    spark = df.sparkSession
    return spark.range(1).select(F.when(den > 0, num / F.sqrt(den)).alias("v"))


def kendall_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cols = list(cols)
    df = cut(df.groupBy(*cols).agg(F.count("*").alias("n")))
    return _long_form({p: kendall_pair(df, *p) for p in _pairs(cols)}, cols, "tau", _diagonal(df, cols))


def correlation(df: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    if method == "pearson":
        return pearson_matrix(df, cols)
    if method == "spearman":
        return spearman_matrix(df, cols)
    if method == "kendall":
        return kendall_matrix(df, cols)
    raise ValueError(f"unknown correlation method {method!r}")
