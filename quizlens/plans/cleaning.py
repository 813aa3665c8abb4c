"""Cleaning presets and the jobs that write cleaned logs.

Three presets: basic, strict (batch) and capped (interactive analysis) cleaning.  Step
order changes results and is kept: for example the strict preset checks ID prefixes
only after the quantile trim, so rows with bad IDs still count in the 0.99 quantile.

The quantile and all that follows read the de-duplicated rows, some jobs many times, so these
are written once: removing repeats sorts the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import cleaning as CL
from quizlens.operators import outliers as OL
from quizlens.operators.profile import column_profile, describe
from quizlens.plans.output import cut, materialize, read_back, write_table
from quizlens.session import run_folder, use_utc
from quizlens.sources.files import read_log_file
from quizlens.sources.tables import read_answer_log, read_table

CLEAN_COLUMNS = ["timestamp", "solving_id", "question_id", "user_answer", "user_id", "elapsed_time_seconds"]

# Keep-first order among rows of one answer key in the cleaned presets.
_KEEP_FIRST = ["solving_id", "elapsed_time_seconds", "user_answer"]


def _to_seconds(df: DataFrame) -> DataFrame:
    return CL.elapsed_to_seconds(CL.epoch_to_timestamp(df, "timestamp", "ms"))


def clean_basic(raw: DataFrame) -> DataFrame:
    """Units, drop incomplete rows, one row per answer key, >= 1 s, <= the 0.99 quantile."""
    df = _to_seconds(raw)
    df = CL.drop_missing(df)
    df = CL.dedupe(df, CL.ANSWER_KEY, "first", _KEEP_FIRST)
    df = cut(CL.filter_range(df, "elapsed_time_seconds", low=1.0))
    df = CL.trim_upper_quantile(df, "elapsed_time_seconds", 0.99)
    return df.select(*CLEAN_COLUMNS)


def clean_strict(raw: DataFrame) -> DataFrame:
    """The basic cleaning plus answer normalisation and ID prefix checks after the trim."""
    df = _to_seconds(raw)
    df = CL.cast_to_string(df)
    df = CL.drop_missing(df)
    df = CL.dedupe(df, CL.ANSWER_KEY, "first", _KEEP_FIRST)
    df = CL.normalize_text(df, "user_answer")
    df = cut(CL.filter_range(df, "elapsed_time_seconds", low=1.0))
    df = CL.trim_upper_quantile(df, "elapsed_time_seconds", 0.99)
    df = CL.validate_ids(df, "prefix")
    return df.select(*CLEAN_COLUMNS)


def clean_capped(raw: DataFrame, cap_seconds: float = 700.0) -> DataFrame:
    """Cap at 700 s, drop missing answers and repeated keys, normalise, check ID patterns."""
    df = _to_seconds(raw)
    df = CL.cap_upper(df, "elapsed_time_seconds", cap_seconds)
    df = CL.drop_missing(df, ["user_answer"])
    df = CL.dedupe(df, CL.ANSWER_KEY, "first", _KEEP_FIRST)
    df = CL.normalize_text(df, "user_answer")
    df = CL.validate_ids(df, "pattern")
    return df.select(*CLEAN_COLUMNS)


PRESETS = {"basic": clean_basic, "strict": clean_strict, "capped": clean_capped}


def clean(raw: DataFrame, preset: str = "basic") -> DataFrame:
    return PRESETS[preset](raw)


def _summary(spark: SparkSession, cleaned: DataFrame) -> DataFrame:
    return spark.createDataFrame(
        [(cleaned.count(), list(cleaned.columns))], "rows_after bigint, columns array<string>"
    )


def write_cleaned(raw: DataFrame, preset: str, out_dir: str, *, sort: bool = True, fmt: str = "parquet") -> DataFrame:
    """Run a preset, write the cleaned table (sorted by user, then time) and its summary.

    With ``fmt="csv"`` the cleaned table is a folder of CSV files with headers.
    """
    spark = raw.sparkSession
    cleaned = clean(raw, preset)
    if sort:
        cleaned = CL.sort_interactions(cleaned)
    table = materialize(cleaned, f"{out_dir}/cleaned", fmt=fmt)
    write_table(_summary(spark, table), f"{out_dir}/summary")
    return table


def clean_log_file(spark: SparkSession, path: str, preset: str = "basic", out_dir: str | None = None,
                   fmt: str = "csv") -> DataFrame:
    """Clean an answer log kept as a CSV or TSV file and write the result, as CSV by default."""
    use_utc(spark)
    return write_cleaned(read_log_file(spark, path), preset, out_dir or run_folder(spark, "clean_log_file"), fmt=fmt)


def clean_log_basic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Basic cleaning of ``answer_log``; writes the cleaned table and a summary row."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "clean_log_basic")
    return write_cleaned(read_answer_log(spark, data_dir), "basic", out_dir)


def clean_log_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict cleaning of ``answer_log``; writes the table and reports its profile."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "clean_log_strict")
    table = write_cleaned(read_answer_log(spark, data_dir), "strict", out_dir)
    profile = materialize(column_profile(table), f"{out_dir}/profile")
    stats = materialize(describe(table), f"{out_dir}/describe")
    print(f"strict cleaning kept {table.count()} rows")
    profile.show(truncate=False)
    stats.show(truncate=False)
    return table


def clean_log_capped(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Notebook-style cleaning of ``answer_log`` (700 s cap, no sort); writes the table."""
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "clean_log_capped")
    return write_cleaned(read_answer_log(spark, data_dir), "capped", out_dir, sort=False)


# ---------------------------------------------------------------------------
# Saved recipes: a fold of steps, each seeing the result of the previous one.

def apply_step(df: DataFrame, step: dict) -> DataFrame:
    """Apply one saved cleaning step.  A step naming a column that does not exist at
    that point is skipped, as the interactive tool offers only existing columns."""
    action = step["action"]
    target = step.get("target_column")
    method = step.get("method")
    param = step.get("param")
    param2 = step.get("param2")
    cols = df.columns
    if action == "epoch_to_timestamp":
        col = target or "timestamp"
        return CL.epoch_to_timestamp(df, col, method or "ms") if col in cols else df
    if action == "elapsed_to_seconds":
        col = target or "elapsed_time"
        if col not in cols:
            return df
        return CL.elapsed_to_seconds(df, param or 1000.0, col, f"{col}_seconds")
    if action == "drop_missing":
        subset = [c.strip() for c in target.split(",")] if target else None
        if subset and any(c not in cols for c in subset):
            return df
        return CL.drop_missing(df, subset)
    if action == "impute":
        targets = [c.strip() for c in target.split(",")] if target else None
        if targets and all(c not in cols for c in targets):
            return df
        value = param if param is not None else 0
        return CL.impute(df, targets, method, value=value)
    if action == "dedupe":
        subset = [c.strip() for c in target.split(",")] if target else None
        if subset and any(c not in cols for c in subset):
            return df
        return CL.dedupe(df, subset, method or "first")
    if action == "filter_range":
        if target not in cols:
            return df
        return CL.filter_range(df, target, param, param2)
    if action == "treat_outliers":
        if target not in cols:
            return df
        return OL.treat_outliers(df, target, method, param, step.get("outlier_action") or "remove")
    raise ValueError(f"unknown cleaning action {action!r}")


def _takes_statistic(step: dict, columns: list[str]) -> bool:
    """Whether a step reads its rows once more than others, for a statistic or for their neighbours."""
    targets = [c.strip() for c in (step.get("target_column") or ",".join(columns)).split(",")]
    takes = step["action"] == "treat_outliers" or (step["action"] == "impute" and step.get("method") != "constant")
    return takes and any(c in columns for c in targets)


def apply_recipe(df: DataFrame, steps: list[dict]) -> DataFrame:
    """Fold the steps over ``df`` in ``step_no`` order.

    A step that takes a statistic starts from written rows if an earlier one was costly, or
    each such step would double the work of all before it.
    """
    costly = False
    for step in sorted(steps, key=lambda s: s["step_no"]):
        statistic = _takes_statistic(step, df.columns)
        if costly and statistic:
            df, costly = cut(df), False
        df = apply_step(df, step)
        costly = costly or statistic or step["action"] == "dedupe"
    return df


def recipe_steps(steps_table: DataFrame) -> dict[int, list[dict]]:
    """Saved recipes as plain dicts: a small settings table, read on the driver."""
    recipes: dict[int, list[dict]] = {}
    for row in steps_table.dropDuplicates(["recipe_id", "step_no"]).collect():
        recipes.setdefault(int(row["recipe_id"]), []).append(row.asDict())
    return recipes


def apply_cleaning_recipe(
    spark: SparkSession, data_dir: str, recipe_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Apply saved recipes to ``answer_log``.

    Every recipe in ``cleaning_steps`` (or the one given) is applied to the whole log,
    each result is written to its own folder, and the union of all results is returned
    with its ``recipe_id`` (columns a recipe does not produce are null for its rows).  Each written result cuts the lineage of the steps before it.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "apply_cleaning_recipe")
    raw = read_answer_log(spark, data_dir)
    recipes = recipe_steps(read_table(spark, data_dir, "cleaning_steps"))
    ids = [recipe_id] if recipe_id is not None else sorted(recipes)
    results = []
    for rid in ids:
        cleaned = apply_recipe(raw, recipes[rid])
        written = materialize(cleaned, f"{out_dir}/recipe={rid}")
        results.append(written.select(F.lit(rid).cast("long").alias("recipe_id"), "*"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    return out


# -- reference SQL (DuckDB, tables as views) stating what the jobs above return -----

def _cleaned_sql(name: str) -> str:
    from quizlens.plans.sql_common import BASIC_CTE, CAPPED_CTE, STRICT_CTE, with_ctes

    cte = {"basic": BASIC_CTE, "strict": STRICT_CTE, "capped": CAPPED_CTE}[name]
    return with_ctes(cte, f"SELECT * FROM {name}")


CLEAN_LOG_BASIC_SQL = _cleaned_sql("basic")
CLEAN_LOG_STRICT_SQL = _cleaned_sql("strict")
CLEAN_LOG_CAPPED_SQL = _cleaned_sql("capped")
