"""Benchmark passages in training texts, found by winnowed fingerprints.

Of every window of neighbouring word k-grams, the one with the smallest hash is kept. A passage of
``span_words`` words that stands in both a text and a benchmark item thus leaves the same
fingerprint, at the same place, on both sides. Fingerprints are joined and each hit is extended
word by word; it counts where the agreement reaches ``span_words`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshcast.llm.words import NOT_ALPHANUMERIC, Words, sequence_hashes, words_of
from freshcast.session import new_run_dir

#: Bits of the table that tells whether a benchmark can have a fingerprint; 2 MB, however large the benchmark.
KNOWN_BITS = 1 << 24
_BUCKET_BITS = 32_768
HITS_SCHEMA = "id {id_type}, words long, length int, print long, at long, around binary"


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the place of its smallest one (the last of equal ones)."""
    size = len(hashes) - window + 1
    best, place = hashes[:size].copy(), np.arange(size)
    for k in range(1, window):
        following = hashes[k:k + size]
        lower = following <= best
        best[lower] = following[lower]
        place[lower] = np.flatnonzero(lower) + k
    return place


def _prints(words: Words, hashes: np.ndarray, span: int, gram: int, short: list[int]) -> Iterator[tuple]:
    """(length, hash, first word) of winnowed k-grams, and of every run as long as a short item."""
    left = words.row_starts[1:][words.row_of_word] - np.arange(len(hashes))
    if len(hashes) >= span:
        grams = sequence_hashes(hashes, gram)
        place = np.unique(winnow(grams, span - gram + 1)[left[:len(hashes) - span + 1] >= span])
        yield 0, grams[place], place
    for length in short:
        place = np.flatnonzero(left[:max(0, len(hashes) - length + 1)] >= length)
        yield length, sequence_hashes(hashes, length)[place], place


def _around(words: Words, hashes: np.ndarray, place: np.ndarray, span: int, gram: int) -> list[bytes]:
    """The hashes of the words around a k-gram that a passage of ``span`` words can take in; 0 beyond the text."""
    at = place[:, None] + np.arange(gram - span, span)[None, :]
    row = words.row_of_word[place]
    inside = (at >= words.row_starts[row][:, None]) & (at < words.row_starts[row + 1][:, None])
    near = np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))
    return [line.tobytes() for line in near]


def _finder(span: int, gram: int, short: list[int], known=None):
    """A task function: a row with each text's number of words, then rows of its fingerprints.

    With ``known``, only fingerprints in that table leave the task; without it, the texts are
    benchmark items, and one shorter than ``span`` is a single run.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
                hashes, rows = words.hashes(), words.rows
                yield _rows(ids.slice(words.first_row, rows), words.counts, np.full(rows, -1), np.zeros(rows, dtype=np.uint64),
                            np.zeros(rows, dtype=np.int64), [None] * rows)
                for length, prints, place in _prints(words, hashes, span, gram, short):
                    if known is None:
                        kept = words.counts[words.row_of_word[place]] == length if length else np.ones(len(place), dtype=bool)
                    else:
                        bit = prints % np.uint64(KNOWN_BITS)
                        kept = (known.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    prints, place = prints[kept], place[kept]
                    if len(place):
                        row = words.row_of_word[place]
                        around = [None] * len(place) if length else _around(words, hashes, place, span, gram)
                        yield _rows(ids.take(pa.array(row + words.first_row)), np.zeros(len(place), dtype=np.int64), np.full(len(place), length),
                                    prints, place - words.row_starts[row], around)

    return find


def _rows(ids, words, length, prints, at, around) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(words.astype(np.int64)), pa.array(length.astype(np.int32)), pa.array(prints.view(np.int64)),
         pa.array(at.astype(np.int64)), pa.array(around, type=pa.binary())], names=["id", "words", "length", "print", "at", "around"])


def _extender(span: int, gram: int):
    """A task function that extends each pair of equal k-grams to both sides and keeps long enough agreements."""
    before = span - gram

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=np.uint64).reshape(len(batch), -1)
                            for name in ("around", "item_around"))
            same = (ours == theirs) & (ours != 0)
            back = np.cumprod(same[:, :before][:, ::-1], axis=1).sum(axis=1)
            ahead = np.cumprod(same[:, before:], axis=1).sum(axis=1)
            first = batch.column("at").to_numpy() - back
            hit = np.flatnonzero(back + ahead >= span)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(hit)), batch.column("item").take(pa.array(hit)), pa.array(first[hit]),
                 pa.array((first + back + ahead)[hit])], names=["id", "item", "first", "beyond"])

    return extend


def _known_prints(prints: DataFrame) -> np.ndarray:
    """A table with a bit for each remainder that a benchmark fingerprint leaves."""
    value = F.pmod("print", F.lit(KNOWN_BITS)) + 1
    rows = (prints.groupBy(F.bitmap_bucket_number(value).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")).collect())
    table = np.zeros((KNOWN_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in rows:
        table[row.bucket - 1, :len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return table.reshape(-1)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span_words: int = 10, gram_words: int = 5,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> tuple[DataFrame, DataFrame]:
    """(texts, hits): each text's id and number of words, and the passages (id, item, first, beyond) in words.

    A benchmark item of fewer than ``span_words`` words counts where it stands whole. Words are runs
    of ASCII letters, digits and any other characters beyond ASCII, compared without regard to A-Z case.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "passages")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.filter(F.col(item_col).isNotNull()).select(F.col(item_col).alias("id"), F.col("text"))
    schema = lambda table: HITS_SCHEMA.format(id_type=table.schema["id"].dataType.simpleString())
    shorter = list(range(1, span_words))
    items.mapInArrow(_finder(span_words, gram_words, shorter), schema(items)).write.parquet(f"{path}/items")
    prints = (spark.read.parquet(f"{path}/items").filter("length >= 0")
              .select("length", "print", F.col("id").alias("item"), F.col("around").alias("item_around")).distinct())
    short = [row.length for row in prints.filter("length > 0").select("length").distinct().collect()]
    known = spark.sparkContext.broadcast(_known_prints(prints))
    texts.mapInArrow(_finder(span_words, gram_words, sorted(short), known), schema(texts)).write.parquet(f"{path}/texts")
    found = spark.read.parquet(f"{path}/texts")
    pairs = found.filter("length >= 0").join(prints, ["length", "print"])
    kind = f"id {texts.schema['id'].dataType.simpleString()}, item {items.schema['id'].dataType.simpleString()}, first long, beyond long"
    hits = (pairs.filter("length = 0").select("id", "item", "at", "around", "item_around").mapInArrow(_extender(span_words, gram_words), kind)
            .unionByName(pairs.filter("length > 0").select("id", "item", F.col("at").alias("first"), (F.col("at") + F.col("length")).alias("beyond"))))
    return found.filter("length = -1").groupBy("id").agg(F.sum("words").alias("n_words")), hits


def contamination_report(docs: DataFrame, benchmark: DataFrame, span_words: int = 10, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id") -> DataFrame:
    """Per text: words, words inside benchmark passages, the number and digest of the items found, and whether any was.

    A missing or empty text has no words. Items without an id or words match nothing. Rows that share
    an id give one row, whose words add up and whose hits are merged by place. Other columns are ignored.
    """
    texts, hits = find_benchmark_passages(docs, benchmark, span_words, id_col=id_col, text_col=text_col, item_col=item_col)
    earlier = Window.partitionBy("id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("beyond") - F.greatest("first", F.coalesce(F.max("beyond").over(earlier), F.lit(0)))
    covered = (hits.groupBy("id", "first").agg(F.max("beyond").alias("beyond"))
               .withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("id").agg(F.sum("fresh").alias("n_hit")))
    items = hits.groupBy("id").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    found = covered.join(items, covered["id"].eqNullSafe(items["id"])).select(covered["id"].alias("hit_id"), "n_hit", "items")
    return (texts.join(found, texts["id"].eqNullSafe(found["hit_id"]), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>"))), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
