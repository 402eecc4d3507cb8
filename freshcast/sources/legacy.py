"""Importers for the text files an earlier run left behind.

Input is a line table (path, line_no, line), one row per text line, as ``sources.files.read_lines``
produces from text files. The week and the kind of
each file come from its folder name. Each importer returns ``(rows, rejects)``: well-formed
lines as typed rows, and malformed lines as (path, line_no, reason). Parsing is whole-line
regular-expression validation followed by splitting, all in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.schema import BASKET_FIELDS, FEATURE_COLUMNS, SCORING_FOLDERS, TRAINING_FOLDERS

INT = r"-?[0-9]+"
NUM = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
BASKET_TUPLE = r"\(" + ",".join([INT, INT, INT, INT, NUM, INT, NUM, INT]) + r"\)"
# The tuples are checked one by one, so that a basket can have any number of them.
BASKET_LINE = r"^\((" + INT + r"),CompactBuffer\((.*)\)\)\z"
PAIR_LINE = r"^\((" + INT + r")#(" + INT + r"),(" + INT + r")\)\z"
POPULARITY_LINE = r"^\((" + INT + r"), (" + INT + r")\)\z"


def int_list_line(count: int) -> str:
    """A bracketed list of exactly ``count`` integers separated by ', '."""
    return r"^\[" + INT + r"(?:, " + INT + r"){" + str(count - 1) + r"}\]\z"


def folder_of(path: Column) -> Column:
    """The name of the folder that holds the file; in a partitioned layout (``folder=<name>``,
    as the text exports write) the part after ``=``."""
    return F.regexp_extract(path, r"(?:[^/]*=)?([^/=]+)/[^/]*$", 1)


def _split(lines: DataFrame, ok: Column, reason: str) -> tuple[DataFrame, DataFrame]:
    good = lines.where(ok)
    bad = lines.where(~ok).select("path", "line_no", F.lit(reason).alias("reason"))
    return good, bad


def _folder_kind(lines: DataFrame, suffixes: dict[str, str]) -> DataFrame:
    """Keep lines whose folder is week<w><suffix>; add week and kind."""
    pattern = r"^week([0-9]+)(" + "|".join(suffixes) + r")\z"
    folder = folder_of(F.col("path"))
    kind = F.regexp_extract(folder, pattern, 2)
    mapping = F.create_map(*[x for s, k in suffixes.items() for x in (F.lit(s), F.lit(k))])
    return (lines.withColumn("_folder", folder)
            .where(F.col("_folder").rlike(pattern))
            .withColumn("week", F.regexp_extract("_folder", pattern, 1).try_cast("int"))
            .withColumn("kind", mapping[kind])
            .drop("_folder"))


def _all_cast(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c.isNotNull()
    return out


def import_baskets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per basket element: path, line_no, elem, week, client_id and the eight fields."""
    lines = _folder_kind(lines, {"objectoutput": "basket"})
    elements = F.split(F.regexp_extract("line", BASKET_LINE, 2), r"(?<=\)), (?=\()")
    ok = F.col("line").rlike(BASKET_LINE) & F.forall(elements, lambda e: e.rlike("^" + BASKET_TUPLE + r"\z"))
    good, bad = _split(lines, ok, "not a client basket line")
    tuples = F.regexp_extract_all(F.col("line"), F.lit(r"\(([^()]*)\)"), 1)
    exploded = good.select("path", "line_no", "week",
                           F.regexp_extract("line", BASKET_LINE, 1).try_cast("long").alias("client_id"),
                           F.posexplode(tuples).alias("_pos", "_tuple"))
    parts = F.split(F.col("_tuple"), ",")
    types = {"sale_amount": "double", "return_amount": "double"}
    fields = [parts[i].try_cast(types.get(name, "long")).alias(name) for i, name in enumerate(BASKET_FIELDS)]
    rows = exploded.select("path", "line_no", (F.col("_pos") + 1).cast("int").alias("elem"),
                           "week", "client_id", *fields)
    return rows, bad


def import_pair_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (a#b,n) line: path, line_no, kind, week, item_a, item_b, clients."""
    lines = _folder_kind(lines, {"ProductMatrix": "product", "DepotMatrix": "depot"})
    values = [F.regexp_extract("line", PAIR_LINE, i).try_cast("long") for i in (1, 2, 3)]
    ok = F.col("line").rlike(PAIR_LINE) & _all_cast(values)
    good, bad = _split(lines, ok, "not an (a#b,n) pair line")
    rows = good.select("path", "line_no", "kind", "week",
                       *[v.alias(n) for v, n in zip(values, ("item_a", "item_b", "clients"))])
    return rows, bad


def import_popularity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (item, total) line: path, line_no, kind, week, item_id, popularity."""
    lines = _folder_kind(lines, {"ProductPopularity": "product", "DepotPopularity": "depot"})
    values = [F.regexp_extract("line", POPULARITY_LINE, i).try_cast("long") for i in (1, 2)]
    ok = F.col("line").rlike(POPULARITY_LINE) & _all_cast(values)
    good, bad = _split(lines, ok, "not an (item, total) popularity line")
    rows = good.select("path", "line_no", "kind", "week",
                       values[0].alias("item_id"), values[1].alias("popularity"))
    return rows, bad


def _int_lists(lines: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    body = F.split(F.regexp_extract(F.col("line"), r"^\[(.*)\]\z", 1), ", ")
    values = F.transform(body, lambda v: v.try_cast("long"))
    ok = F.col("line").rlike(int_list_line(count)) & F.forall(values, lambda v: v.isNotNull())
    good, bad = _split(lines.withColumn("_values", values), ok, f"not a list of {count} integers")
    return good, bad


def import_training_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bracketed training rows: path, line_no, horizon, the 32 features and demand (the 33rd)."""
    folder = folder_of(F.col("path"))
    mapping = F.create_map(*[x for f, h in TRAINING_FOLDERS.items() for x in (F.lit(f), F.lit(h))])
    lines = (lines.where(folder.isin(list(TRAINING_FOLDERS)))
             .withColumn("horizon", mapping[folder]))
    good, bad = _int_lists(lines, len(FEATURE_COLUMNS) + 1)
    feats = [F.col("_values")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)]
    rows = good.select("horizon", "path", "line_no", *feats,
                       F.col("_values")[len(FEATURE_COLUMNS)].alias("demand"))
    return rows, bad


def import_scoring_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bracketed scoring rows: path, line_no, week, id (exact 64-bit) and the 32 features."""
    folder = folder_of(F.col("path"))
    mapping = F.create_map(*[x for f, w in SCORING_FOLDERS.items() for x in (F.lit(f), F.lit(w))])
    lines = (lines.where(folder.isin(list(SCORING_FOLDERS)))
             .withColumn("week", mapping[folder].cast("int")))
    good, bad = _int_lists(lines, len(FEATURE_COLUMNS) + 1)
    feats = [F.col("_values")[i + 1].alias(c) for i, c in enumerate(FEATURE_COLUMNS)]
    rows = good.select("path", "line_no", "week", F.col("_values")[0].alias("id"), *feats)
    return rows, bad
