"""One function per text job: ``(spark, tables_dir) -> DataFrame`` over the whole stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.llm.decontamination import contamination_report
from freshcast.llm.language_model import score_texts
from freshcast.llm.mixing import mix_sources, word_count
from freshcast.llm.nearest import nearest_vectors
from freshcast.llm.personal_data import find_personal_data, label_by_pattern
from freshcast.llm.quality import score_quality
from freshcast.llm.secrets import secrets_report
from freshcast.llm.sharding import read_shards, shard_of, write_shards
from freshcast.llm.simhash import near_duplicates
from freshcast.llm.toxicity import score_toxicity
from freshcast.session import new_run_dir
from freshcast.sources.tables import read_table


def held_out(folds: int, id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: the checksum of its id falls into fold 1 of ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 1


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), learn_from=~held_out(5))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), max_bits=4, shingle_words=4)


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in passages of ten or more words from the benchmark."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), span_words=10)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn_from=~held_out(3))


def liking(text: Column) -> Column:
    """Inclusion odds by length: a text of 100 words has half the odds of a very long one."""
    return (word_count(text) + 1) / (word_count(text) + 101)


def mix_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes every document, with sources weighed 3 : 1 : 2 and longer texts preferred."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2, preference=liking(F.col("text")))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document, by their characters."""
    return secrets_report(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0, k=20)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of them and their labels."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), learn_from=~held_out(3))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document; the random field learns from up to 1,000 of them, labelled by pattern."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, label_by_pattern(docs))


def documents_in_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where every document stands after writing them to equal shards, and where it would go with one shard more."""
    docs, path = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "shards")
    write_shards(docs, path, weights=[1] * shards)
    text = F.coalesce("text", F.lit(""))
    read = ["doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    return read_shards(spark, path, docs.schema, read).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), [1] * (shards + 1)).alias("grown_shard"))
