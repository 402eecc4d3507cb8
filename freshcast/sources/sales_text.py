"""Parsing uploaded sales CSV text: strict typed ingest with quarantine, and the lenient label.

Input is a line table (source_file, line_no, line) with one row per text line of each uploaded
file. All parsing is built-in string and regular-expression expressions, evaluated per row
inside whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.functions.parsing import STRICT_DECIMAL, STRICT_INT, lenient_int
from freshcast.schema import SALES_CSV_HEADER, SALES_FIELDS

# Positions (0-based) of the decimal fields; every other field is an integer.
DECIMAL_FIELDS = {7, 9}


def without_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing \\r) and ``skipped`` (blank or a header line)."""
    text = without_cr(F.col("line"))
    skipped = text.rlike(r"^\s*\z") | (text == F.lit(SALES_CSV_HEADER))
    return lines.withColumn("text", text).withColumn("skipped", skipped)


def _field_checks(fields: Column) -> list[tuple[Column, str]]:
    """(failure condition, reason) per validation step, in order."""
    checks: list[tuple[Column, str]] = [(F.size(fields) != len(SALES_FIELDS),
                                         f"expected {len(SALES_FIELDS)} fields")]
    for i, (name, dtype) in enumerate(SALES_FIELDS):
        value = fields[i]
        if i in DECIMAL_FIELDS:
            bad = ~value.rlike(STRICT_DECIMAL) | value.try_cast("double").isNull()
            checks.append((bad, f"{name} is not a decimal number"))
        else:
            bad = ~value.rlike(STRICT_INT) | value.try_cast(dtype.simpleString()).isNull()
            checks.append((bad, f"{name} is not an integer"))
    return checks


def parse_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split uploaded lines into (typed rows, rejected lines, skipped lines).

    Typed rows: source_file, line_no and the eleven sales fields. Rejected lines: source_file,
    line_no, line and the first failing check as ``reason``. Skipped lines: blank lines and header
    lines. Every input line lands in exactly one of the three.
    """
    classified = classify_lines(lines)
    fields = F.split(F.col("text"), ",", -1)
    reason = F.lit(None).cast("string")
    for bad, why in reversed(_field_checks(fields)):
        reason = F.when(bad, F.lit(why)).otherwise(reason)
    checked = classified.where(~F.col("skipped")).withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull())
    typed = good.select("source_file", "line_no", *[
        F.split(F.col("text"), ",", -1)[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(SALES_FIELDS)])
    rejected = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    skipped = classified.where(F.col("skipped")).select("source_file", "line_no", "line")
    return typed, rejected, skipped


def lenient_demand(lines: DataFrame) -> DataFrame:
    """The label read leniently from each data line: source_file, line_no, raw_demand, demand.

    raw_demand is the text after the line's last comma (the whole line if there is none).
    """
    classified = classify_lines(lines).where(~F.col("skipped"))
    raw = F.regexp_extract(F.col("text"), r"([^,]*)$", 1)
    return classified.select("source_file", "line_no", raw.alias("raw_demand"),
                             lenient_int(raw).alias("demand"))
