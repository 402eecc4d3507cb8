"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix by weight, but at most a set multiple of its own words. The
whole part of ``target / words`` is given to all of the source's documents as certain copies. The
rest is a sample of fixed size: documents are ranked by random odds divided by their inclusion odds,
and taken in that order until the words still missing are found. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshcast.session import new_run_dir

#: Ranks are dealt into this many bands, and each band again; the exact order matters in one of them.
BANDS = 1024


def word_count(text: Column) -> Column:
    """The number of words between spaces and line breaks; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt out by weight, none above ``most`` times its source.

    Weights are given to the sources in order of their names, a missing name last, and repeat. With
    sources ordered by how soon they are full, each is full exactly if its limit is below its part of
    what the earlier ones leave. The windows see one row per source.
    """
    by_name, by_fullness = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fullness", F.col("source").asc_nulls_last())
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.lit(list(weights)).cast("array<double>"), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("fullness", F.col("limit") / F.col("weight"))
            .withColumn("level", left / weights_left).withColumn("turn", F.row_number().over(by_fullness))
            .withColumn("level", F.min(F.when(F.col("fullness") > F.col("level"), F.struct("turn", "level"))).over(everything)["level"])
            .select("source", "source_size", F.when(F.col("level").isNull() | (F.col("fullness") <= F.col("level")), F.col("limit"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def _cut(rows: DataFrame, band: Column) -> DataFrame:
    """Per source, the band in which the words still missing run out, and the words missing there."""
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source_no").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.groupBy("source_no", band.alias("band")).agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
            .withColumn("before", before).filter((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("words") > F.col("missing")))
            .select("source_no", F.col("band").alias("cut"), (F.col("missing") - F.col("before")).alias("missing_there")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 42,
                preference: Column | None = None, draw_by: Column | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                with_docs: bool = False) -> DataFrame:
    """``id_col``, size, source_size, target, copies and taken (size times copies) of every row.

    ``with_docs`` adds the struct ``doc`` with all of the row's columns. ``docs`` are then read twice, but never shuffled: only a
    few numbers for each source decide how often a row is taken.

    Reruns choose the same documents, since the random numbers are hashes of ``seed`` and ``draw_by``
    (the id if missing; give another column where ids change between runs).
    ``preference`` (a positive number, 1 if missing) multiplies a document's inclusion odds. What is
    still missing after the last document that fits goes to the one whose size comes nearest to it.
    Documents without words get only the certain copies. Rows that repeat an id rank together. A
    missing source is a source; other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "mix")
    measured = [F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
                F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0)).cast("double").alias("preference"),
                F.xxhash64(F.lit(seed), (F.col(id_col) if draw_by is None else draw_by).cast("string")).alias("draw")]

    def stored(table: DataFrame, name: str) -> DataFrame:
        """Tables of a row per source are small files once stored, so that joins with them need no shuffle."""
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sizes = stored(docs.select(*measured), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                     .withColumn("missing", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
                     .withColumn("source_no", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())).coalesce(1), "targets")

    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = uniform / (1 - uniform) / (F.col("chance") / (1 - F.col("chance")) * F.col("preference"))
    place = odds / (1 + odds) * BANDS

    def ranked(rows: DataFrame) -> DataFrame:
        return (rows.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
                .withColumn("place", F.when((F.col("chance") > 0) & (F.col("size") > 0), place))
                .withColumn("band", F.least(F.floor("place"), F.lit(BANDS - 1))).withColumn("inner", F.floor((F.col("place") - F.col("band")) * BANDS)))

    waiting = ranked(sizes).filter("place is not null").select("id", "source_no", "size", "missing", "place", "band", "inner")
    first = stored(_cut(waiting, F.col("band")).withColumnsRenamed({"cut": "cut_band", "missing_there": "missing_band"}), "bands")
    there = waiting.join(first, "source_no").filter("band = cut_band").withColumn("missing", F.col("missing_band"))
    second = stored(_cut(there, F.col("inner")).withColumnsRenamed({"cut": "cut_inner", "missing_there": "missing_inner"}), "inner_bands")
    last = there.join(second, "source_no").filter("inner = cut_inner")
    order = Window.partitionBy("source_no").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("upto", F.sum("size").over(order)).filter("upto > missing_inner")
    cuts = stored(last.groupBy("source_no").agg(F.min(F.struct("place", "id")).alias("beyond"),
                                                F.min_by(F.col("missing_inner") - (F.col("upto") - F.col("size")), F.struct("place", "id")).alias("gap")), "cuts")

    beyond = F.struct("place", "id") >= F.col("beyond")
    fit = F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "place", "id")
    filler = stored(waiting.join(cuts, "source_no").filter(beyond).groupBy("source_no").agg(F.min(fit).alias("filler"), F.first("gap").alias("gap"))
                    .filter("filler.off < gap").select("source_no", F.col("filler.id").alias("filler")), "fillers")
    drawn = F.col("place").isNotNull() & (F.col("beyond").isNull() | ~beyond | F.coalesce(F.col("id") == F.col("filler"), F.lit(False)))
    copies = (F.col("whole") + drawn.cast("long")).cast("long")
    rows = docs.select(*measured, F.struct("*").alias("doc")) if with_docs else sizes
    return (ranked(rows).join(cuts, "source_no", "left").join(filler, "source_no", "left")
            .select(*["doc"] * with_docs, F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
