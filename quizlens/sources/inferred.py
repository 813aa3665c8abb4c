"""Delimited text files whose columns are not known beforehand.

A file's first line names its columns.  Byte-order marks, carriage returns, separators,
blank lines and missing-value tokens are treated as in answer uploads; besides, a separator
inside a quoted field is text, and so is a quote that is never closed.  A column's type is
the first that fits all its values: whole numbers, decimal numbers, times, else text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.functions.columns import parse_timestamp
from quizlens.sources import uploads as UP

WHOLE = r"^[+-]?[0-9]+$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?$"


def split_fields(text: Column, tab: Column) -> Column:
    """The fields of a line without the quotes around them."""

    def by(sep: str) -> Column:
        # possessive repeats keep very long fields off the matcher's stack
        field = f'{sep}("[^"]*+(?:""[^"]*+)*+"(?={sep}|\\z)|[^{sep}]*+)'
        return F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field), F.lit(1))

    return F.transform(F.when(tab, by("\t")).otherwise(by(",")), lambda f: F.regexp_replace(f, r'(?s)^"(.*)"$', "$1"))


def typed(value: Column) -> dict[str, Column]:
    """A text value read as each type, in the order in which types are tried; null where it doesn't fit."""
    text = F.trim(value)
    return {
        "bigint": F.when(text.rlike(WHOLE), text.try_cast("bigint")),
        "double": F.when(text.rlike(UP.NUMBER), text.try_cast("double")),
        "timestamp": F.when(text.rlike(ISO_TIME), parse_timestamp(text)),
        "string": value,
    }


def split_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, names, fields, reason) of the lines below each file's header; blank ones are left out.

    ``reason`` is ``field_count`` for a line with more or fewer fields than the header, else null.
    """
    headers = lines.where("line_no = 1").select("file", F.col("line").alias("header"))
    text, header = UP.clean_line(F.col("line")), UP.clean_line(F.col("header"))
    tab = F.instr(header, "\t") > 0
    rows = lines.where("line_no > 1").join(headers, "file").where(text.rlike(r"\S"))
    rows = rows.select("file", "line_no", "line", split_fields(header, tab).alias("names"), split_fields(text, tab).alias("fields"))
    return rows.withColumn("reason", F.when(F.size("names") != F.size("fields"), "field_count"))


def header_columns(lines: DataFrame) -> DataFrame:
    """(file, column_no, column) from each file's first line."""
    header = UP.clean_line(F.col("line"))
    names = split_fields(header, F.instr(header, "\t") > 0)
    return lines.where("line_no = 1").select("file", F.posexplode(names).alias("at", "column")).select("file", (F.col("at") + 1).alias("column_no"), "column")


def profile_columns(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Type, rows, missing and distinct values of every column of every file.

    ``columns`` comes from ``header_columns`` and ``rows`` are the good ones of ``split_lines``.
    Equal values are counted before anything else, so a column's size matters little from there on.
    """
    tokens = F.array(*[F.lit(t) for t in UP.MISSING_TOKENS])
    cells = rows.select("file", F.posexplode("fields").alias("at", "value")).where(~F.array_contains(tokens, F.col("value")))
    values = cells.groupBy("file", (F.col("at") + 1).alias("column_no"), "value").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("as", F.struct(*[v.alias(t) for t, v in typed(F.col("value")).items()]))
    kinds = [t for t in typed(F.lit("")) if t != "string"]
    fits = values.groupBy("file", "column_no").agg(F.sum("n").alias("present"), *[F.every(F.col("as")[t].isNotNull()).alias(t) for t in kinds])
    chosen = F.coalesce(*[F.when(F.col(t), t) for t in kinds], F.lit("string"))
    types = fits.select("file", "column_no", "present", chosen.alias("data_type"))
    # zero has one value, whatever its sign
    alike = F.coalesce(*[F.when(F.col("data_type") == t, (F.col("as")[t] + 0.0 if t == "double" else F.col("as")[t]).cast("string")) for t in kinds], F.col("value"))
    distinct = values.join(types, ["file", "column_no"]).select("file", "column_no", alike.alias("value")).distinct()
    distinct = distinct.groupBy("file", "column_no").agg(F.count(F.lit(1)).alias("distinct"))
    counts = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    found = columns.join(counts, "file", "left").join(types, ["file", "column_no"], "left").join(distinct, ["file", "column_no"], "left")
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    return found.select(
        "file", "column_no", "column", F.coalesce("data_type", F.lit("string")).alias("data_type"), number("rows").alias("rows"),
        (number("rows") - number("present")).alias("missing"), number("distinct").alias("distinct"),
    )


def typed_table(rows: DataFrame, names: list[str], types: list[str]) -> DataFrame:
    """Good rows of files with the same columns as a table: file, line_no, and each column with its type.

    Columns that repeat a name, or have none, are told apart by their number.
    """
    tokens = F.array(*[F.lit(t) for t in UP.MISSING_TOKENS])
    taken, columns = {"file", "line_no"}, []
    for i, (name, kind) in enumerate(zip(names, types)):
        label = name if name and name.lower() not in taken else f"{name}_{i + 1}"
        taken.add(label.lower())
        value = F.col("fields")[i]
        columns.append(typed(F.when(~F.array_contains(tokens, value), value))[kind].alias(label))
    return rows.select("file", "line_no", *columns)
