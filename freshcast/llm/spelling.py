"""Spelling variants: words one letter apart, each with the far more frequent word it is a form of.

Near words are found with asymmetric chunks. The shorter word of a pair is cut into two disjoint
chunks; one edit leaves one of them whole, and in the other word it stands at most one place off. So the
shorter word sends its two chunks, the other one its grams at the places where such a chunk can stand,
and only words that meet there are compared. Where very many words share a chunk, the same step is taken
again on what the chunk leaves over: the shared part grows by half of the rest each time. So the words
compared stay in proportion to the vocabulary, and no pair is lost.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshcast.session import new_run_dir

#: Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: A task holds the counts of about so many distinct words at once.
HELD_WORDS = 200_000

#: Words that share a chunk are compared at once if that takes at most this many comparisons for each of them.
COMPARISONS = 32


def lower_words(text: bytes, min_letters: int = 1) -> list[str]:
    """The runs of at least ``min_letters`` letters in a UTF-8 text, with A-Z in lower case."""
    return re.findall(f"{LETTERS}{{{min_letters},}}", text.translate(_LOWER).decode(errors="replace"))


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts with A-Z in lower case, as often as they occur. Rare and short ones are left out.

    Tasks add up their words before they are shuffled, and send what they have whenever ``HELD_WORDS`` are exceeded.
    """

    def sums(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(lower_words(text.as_py() or b"", min_letters))
                if len(counts) > HELD_WORDS:
                    yield sums(counts)
                    counts = Counter()
        yield sums(counts)

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(add_up, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _cut(rows: DataFrame) -> DataFrame:
    """Every row twice: the letters not yet shared are halved, and the first or the second half joins the shared ones.

    ``head`` and ``tail`` count the shared letters at both ends of the shorter word, which has ``letters``.
    """
    rest = F.col("letters") - F.col("head") - F.col("tail")
    half = F.floor(rest / 2).cast("int")
    ends = F.explode(F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")),
                             F.struct(F.col("head").alias("head"), (F.col("tail") + rest - half).alias("tail")))).alias("ends")
    shared = F.xxhash64("letters", "head", "tail", F.left("word", F.col("head")), F.right("word", F.col("tail")))
    return (rows.select("word", "n", "shorter", "letters", ends).select("word", "n", "shorter", "letters", "ends.*")
            .withColumn("shared", shared))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every ordered pair of ``words`` that differ by one added, removed or replaced letter.

    ``words`` has distinct words of two letters or more, and their counts.
    """
    spark, path = words.sparkSession, new_run_dir(words.sparkSession, "near_words")
    length = F.length("word")
    roles = F.explode(F.array(*[F.struct(F.lit(shorter).alias("shorter"), letters.alias("letters"))
                                for shorter, letters in ((True, length), (False, length), (False, length - 1))])).alias("role")
    rows = _cut(words.select("word", "n", roles).select("word", "n", "role.*", F.lit(0).alias("head"), F.lit(0).alias("tail")))
    for step in range(64):
        short, other = F.count_if("shorter"), F.count_if(~F.col("shorter"))
        (rows.filter(F.col("letters") - F.col("head") - F.col("tail") > 1).groupBy("shared").agg(short.alias("short"), other.alias("other"))
         .filter(F.col("short") * F.col("other") > COMPARISONS * (F.col("short") + F.col("other")))
         .select("shared").write.parquet(f"{path}/crowded/{step}"))
        crowded = spark.read.parquet(f"{path}/crowded/{step}")
        calm = rows.join(crowded, "shared", "left_anti")
        longer = calm.filter("not shorter").select("shared", F.col("word").alias("other"), F.col("n").alias("other_n"))
        once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
        (calm.filter("shorter").join(longer, "shared").filter(once & (F.levenshtein("word", "other", 1) == 1))
         .select("word", "n", "other", "other_n").write.parquet(f"{path}/pairs/{step}"))
        if crowded.isEmpty():
            break
        _cut(rows.join(crowded, "shared", "left_semi")).write.parquet(f"{path}/rows/{step}")
        rows = spark.read.parquet(f"{path}/rows/{step}")
    pairs = spark.read.parquet(*[f"{path}/pairs/{done}" for done in range(step + 1)]).distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def _follow(forms: DataFrame, steps: int) -> DataFrame:
    """(word, root): where each word of ``forms(word, form)`` ends after up to ``steps`` forms; each join doubles the distance."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_spellings(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of ``count_words``.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (the first in the alphabet if several are), if it
    occurs at least ``ratio`` times as often as the word. ``root`` is the last form reached, the word itself if it has none.
    Missing and empty texts have no words, repeated texts count again, and other columns are ignored.
    """
    if ratio < 2 or min_letters < 2:
        raise ValueError("ratio and min_letters must be at least 2")
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "spellings")
    count_words(docs, text_col, min_letters, min_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    (words.join(nearest, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
             F.when(frequent, -F.col("best.less")).alias("form_n")).write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = _follow(forms.filter("form is not null"), steps=int(math.log(most, ratio)) + 1)
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
