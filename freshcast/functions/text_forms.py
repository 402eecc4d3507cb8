"""Column expressions that render rows in the legacy text forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(value: Column) -> Column:
    """A double in the shortest decimal that reads back as the same value, always with a digit
    after the point and never in exponent form: 20.5, 0.0, 10000000.0, 0.0001.

    The shortest round-trip digits come from Spark's double-to-string cast; an exponent form
    such as 1.25E7 or 1.0E-4 is then rewritten by moving the decimal point.
    """
    text = value.cast("string")
    mantissa = F.split(text, "E")[0]
    exponent = F.split(text, "E")[1].cast("int")
    negative = mantissa.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(mantissa, "^-", ""), r"\.", "")
    digits = F.when(F.length(digits) > 1, F.regexp_replace(digits, "0+$", "")).otherwise(digits)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = exponent + 1  # digits before the decimal point
    big = F.when(F.length(digits) <= point,
                 F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0"))
                 ).otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."),
                                      digits.substr(point + 1, F.length(digits))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.when(point > 0, big).otherwise(small)
    expanded = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), expanded)
    return F.when(value.isNull(), F.lit(None)).when(text.contains("E"), expanded).otherwise(text)


def field_text(value: Column, is_decimal: bool) -> Column:
    """A field as legacy text: plain decimal for amounts, plain integer otherwise, empty if null."""
    text = plain_decimal(value) if is_decimal else value.cast("string")
    return F.coalesce(text, F.lit(""))


def basket_line(client: Column, lines: Column, fields: Sequence[str], decimals: set[str]) -> Column:
    """'(client,CompactBuffer((f1,...,f8), (f1,...,f8)))' for one client basket."""
    def element(e: Column) -> Column:
        parts = [field_text(e[name], name in decimals) for name in fields]
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    body = F.array_join(F.transform(lines, element), ", ")
    return F.concat(F.lit("("), F.coalesce(client.cast("string"), F.lit("")), F.lit(",CompactBuffer("), body, F.lit("))"))


def pair_line(a: Column, b: Column, n: Column) -> Column:
    """'(a#b,n)' with no spaces."""
    return F.format_string("(%d#%d,%d)", a, b, n)


def popularity_line(item: Column, total: Column) -> Column:
    """'(item, total)' with one space after the comma."""
    return F.format_string("(%d, %d)", item, total)


def int_list_line(values: Sequence[Column]) -> Column:
    """'[v1, v2, ...]' of whole numbers."""
    return F.concat(F.lit("["), F.concat_ws(", ", *[v.cast("long").cast("string") for v in values]), F.lit("]"))
