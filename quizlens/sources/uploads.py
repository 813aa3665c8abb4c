"""Parsing uploaded CSV / TSV answer files that arrive as rows of text lines.

Every line carries the header line of its file (``header_line``), so parsing is a
row-local projection built from Spark string functions: no per-row Python, and the
same expression serves the batch job (header attached by a join on ``upload_id``) and
the streaming job (header kept in per-upload state).

Rules: one leading U+FEFF and one trailing carriage return are dropped; the header's
separator is a tab if it has one, else a comma, and its six names match the log
columns case-insensitively in any order; blank lines are skipped; a line without
exactly six fields, or with a non-null field that fails its type, is quarantined;
surrounding double quotes are removed; the missing-value tokens below are null;
numeric timestamps are epoch milliseconds (rounded), ISO text is converted to UTC
epoch milliseconds; numeric fields accept forms such as ``38000.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizlens.functions.columns import parse_timestamp
from quizlens.sources.tables import LOG_COLUMNS

# Tokens that uploaders use for a missing value (one per file), as written.
MISSING_TOKENS = ["", "NA", "nan", "null", "NaN", "None", "N/A", "NULL", "n/a", "<NA>"]

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PARSED_COLUMNS = ["upload_id", "line_no"] + LOG_COLUMNS
QUARANTINE_COLUMNS = ["upload_id", "line_no", "line", "reason"]


def clean_line(c: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^\\uFEFF", ""), "\r$", "")


def _split(text: Column, tab: Column) -> Column:
    return F.when(tab, F.split(text, "\t", -1)).otherwise(F.split(text, ",", -1))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def clean_header(line: Column) -> Column:
    """A header line with lower-case names, free of quotes and surrounding spaces, between its separators.

    This is worked out once for each file, so that the file's data lines only have to split it.
    """
    h = clean_line(line)
    tab = F.instr(h, "\t") > 0
    names = F.transform(_split(h, tab), lambda n: F.lower(F.trim(_unquote(F.trim(n)))))
    return F.when(tab, F.array_join(names, "\t")).otherwise(F.array_join(names, ","))


def header_parts(header_line: Column) -> tuple[Column, Column, Column]:
    """(is_tab, names, valid) of a header line from ``clean_header``."""
    tab = F.instr(header_line, "\t") > 0
    names = _split(header_line, tab)
    valid = F.sort_array(names) == F.array(*[F.lit(c) for c in sorted(LOG_COLUMNS)])
    return tab, names, valid


def number_field(field: Column) -> Column:
    """Whole numbers are read as they are; only text with a point or an exponent goes through a double."""
    t = F.trim(field)
    return F.when(t.rlike(NUMBER), F.coalesce(t.try_cast("long"), F.round(t.try_cast("double"), 0).try_cast("long")))


def epoch_millis(field: Column) -> Column:
    t = F.trim(field)
    parsed = parse_timestamp(t)
    millis = F.floor(F.unix_micros(parsed) / F.lit(1000)).cast("long")
    return F.when(t.rlike(NUMBER), number_field(field)).otherwise(millis)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines that carry their file's ``header_line``, as ``clean_header`` gives it.

    Input columns: upload_id, line_no, line, header_line (null when the file has no
    header yet).  Output: the parsed columns plus ``line`` and ``reason`` (null for a
    good row); blank lines are dropped.
    """
    text = clean_line(F.col("line"))
    tab, names, valid = header_parts(F.col("header_line"))
    d = lines.select("upload_id", "line_no", "line", text.alias("_text"), tab.alias("_tab"),
                     names.alias("_names"), valid.alias("_valid"))
    d = d.where(F.col("_text").rlike(r"\S"))
    d = d.withColumn("_fields", _split(F.col("_text"), F.col("_tab")))
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    # Fields are handled as arrays: written out for each column, the generated code is too long for
    # the JVM to compile, and parsing takes three times as long.
    place = lambda c: F.array_position(F.col("_names"), c).cast("int") - 1
    picked = F.transform(F.array(*[F.lit(c) for c in LOG_COLUMNS]), lambda c: F.get("_fields", place(c)))
    d = d.withColumn("_raw", F.transform(F.transform(picked, _unquote), lambda f: F.when(~F.array_contains(tokens, f), f)))
    raw = {c: F.get("_raw", F.lit(i)) for i, c in enumerate(LOG_COLUMNS)}
    whole = ["solving_id", "elapsed_time"]
    d = d.withColumns({"timestamp": epoch_millis(raw["timestamp"]), "_whole": F.transform(F.array(*[raw[c] for c in whole]), number_field)})
    typed = {"timestamp": F.col("timestamp"), **{c: F.get("_whole", F.lit(i)) for i, c in enumerate(whole)}}
    bad_type = F.lit(False)
    for c, value in typed.items():
        bad_type = bad_type | (raw[c].isNotNull() & value.isNull())
    reason = (
        F.when(F.col("_names").isNull(), "no_header")
        .when(~F.col("_valid"), "bad_header")
        .when(F.size("_fields") != 6, "field_count")
        .when(bad_type, "bad_type")
    )
    return d.select("upload_id", "line_no", "line", *[typed.get(c, raw[c]).alias(c) for c in LOG_COLUMNS], reason.alias("reason"))


def attach_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header line (line 1) to its other lines, by a join on upload_id."""
    headers = lines.where(F.col("line_no") == 1).select("upload_id", clean_header(F.col("line")).alias("header_line"))
    data = lines.where(F.col("line_no") > 1)
    return data.join(headers, "upload_id", "left")


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parsed data lines of all uploads, good rows and quarantined ones together."""
    return parse_lines(attach_headers(lines.select("upload_id", "line_no", "line")))


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
