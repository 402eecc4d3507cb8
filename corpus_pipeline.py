"""Cleans a document table into a training mix: toxic texts, near copies and benchmark passages go, secrets are masked, sources are mixed.

Every stage is a function ``(spark, docs, tables_dir) -> DataFrame`` that works on all the previous one kept.
All but the last return the columns of ``documents``. Texts stay where they are read: what a stage decides is
stored first, and as long as that is small, it is sent to the texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshcast.llm.decontamination import contamination_report
from freshcast.llm.jobs import held_out, liking
from freshcast.llm.mixing import mix_sources
from freshcast.llm.secrets import redact_secrets
from freshcast.llm.simhash import near_duplicates
from freshcast.llm.toxicity import score_toxicity
from freshcast.session import new_run_dir
from freshcast.sources.tables import read_table

#: A row's key is the number of its file times this, plus its place in the file.
FILE_ROWS = 1 << 36


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, since document ids can be missing or repeated; and the key's name.

    Rows just read from Parquet files are keyed by file and place, which each reading finds again. Of other tables, a copy
    with keys is stored.
    """
    key = "_row"
    while key in (c.lower() for c in docs.columns):
        key += "_"
    path = new_run_dir(spark, "row_keys")
    try:
        stored = docs.metadataColumn("_metadata")
        file, place = F.xxhash64(stored["file_path"]), stored["row_index"]
        numbers = docs.select(file.alias(f"{key}_file")).distinct()
    except AnalysisException:
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path), key
    numbers.withColumn(f"{key}_number", F.row_number().over(Window.orderBy(f"{key}_file"))).write.parquet(path)
    rows = docs.withColumns({f"{key}_file": file, key: place}).join(F.broadcast(spark.read.parquet(path)), f"{key}_file")
    return rows.withColumn(key, F.col(f"{key}_number") * FILE_ROWS + F.col(key)).select(*docs.columns, key), key


def _without(rows: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The documents whose row is not rejected."""
    path = new_run_dir(rows.sparkSession, "rejected")
    rejected.select(key).write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; a label counts for every row with its id."""
    rows, key = _keyed(spark, docs)
    labels = rows.select(key, "doc_id").join(read_table(spark, tables_dir, "labels"), "doc_id")
    scores = score_toxicity(rows, labels, learn_from=~held_out(3), id_col=key)
    return _without(rows, scores.filter("predicted = 1"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows, key = _keyed(spark, docs)
    groups = near_duplicates(rows, max_bits=4, shingle_words=4, id_col=key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias(key))
    return _without(rows, groups.join(kept.select(key), key, "left_anti"), key)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of ten words from the benchmark."""
    rows, key = _keyed(spark, docs)
    report = contamination_report(rows, read_table(spark, tables_dir, "benchmark"), span_words=10, id_col=key)
    return _without(rows, report.filter("contaminated"), key)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and random strings masked."""
    rows, key = _keyed(spark, docs)
    return redact_secrets(rows, id_col=key).drop(key).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's share asks for, numbered by ``copy`` (which replaces a column of that name)."""
    rows, key = _keyed(spark, docs)
    taken = mix_sources(rows, weights=(3, 1, 2), share=1.5, most=2, id_col=key, draw_by=F.xxhash64("doc_id", "text"), preference=liking(F.col("text")), with_docs=True)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return taken.filter("copies > 0").select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"], copy)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``; each result is stored in the shared work folder and read again."""
    path, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
