"""Quality scores by co-training.

One classifier sees only the content of a text, the other only its metadata: language, source and
length. Over several rounds each labels the unlabelled rows it is surest of for the other one. Both
are then calibrated on the given labels and combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.llm.linear import logistic, train_linear
from freshcast.llm.words import WHITESPACE, Words, words_of

_LINE_BREAKS = np.arange(256) == 0x0A
_LANGUAGES, _SOURCES = 16, 64
_CLASSES = {
    "letters": [b for b in range(256) if b >= 0x80 or chr(b).isalpha()], "capitals": range(65, 91), "digits": range(48, 58),
    "stops": [ord(c) for c in ".,;:!?"], "symbols": [ord(c) for c in "#$%&*|<>{}[]=~^@\\/+_"], "bangs": [ord("!")],
}


def _per_row(words: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(words.row_of_word, weights=values, minlength=words.rows)


def _distinct_share(words: Words) -> np.ndarray:
    """The share of a text's words that are different ones; 1 for a text without words."""
    pairs = np.stack([words.hashes(), words.row_of_word.astype(np.uint64)])
    pairs = pairs[:, np.lexsort(pairs)]
    new = np.ones(pairs.shape[1], dtype=bool)
    new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    distinct = np.bincount(pairs[1, new].astype(np.int64), minlength=words.rows)
    return np.where(words.counts > 0, distinct / np.maximum(words.counts, 1), 1.0)


def content_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, word lengths, and how much the words and lines of each text repeat."""
    blocks = []
    for words in words_of(texts, WHITESPACE):
        size = np.maximum(np.diff(words.offsets), 1)
        columns = [np.ones(words.rows)]
        for members in _CLASSES.values():
            upto = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[words.data], dtype=np.int64)])
            columns.append((upto[words.offsets[1:]] - upto[words.offsets[:-1]]) / size)
        lengths = words.ends - words.starts
        mean = _per_row(words, lengths) / np.maximum(words.counts, 1)
        repeated = np.zeros(len(lengths))
        hashes = words.hashes()
        repeated[1:] = (hashes[1:] == hashes[:-1]) & (words.row_of_word[1:] == words.row_of_word[:-1])
        columns += [np.log1p(words.counts), mean / 10, _per_row(words, lengths == 1) / np.maximum(words.counts, 1), _distinct_share(words),
                    _per_row(words, repeated) / np.maximum(words.counts, 1)]
        blocks.append(np.column_stack(columns))
    lines = [_distinct_share(lines) for lines in words_of(texts, _LINE_BREAKS)]
    width = 1 + len(_CLASSES) + 5
    found = np.column_stack([np.concatenate(blocks), np.concatenate(lines)]) if blocks else np.zeros((0, width + 1))
    return np.column_stack([found, found[:, 1:] ** 2])


def metadata_features(langs: list, sources: list, sizes: np.ndarray) -> np.ndarray:
    """Language and source, each hashed to a fixed number of columns, and the length by bands."""
    table = np.zeros((len(langs), 1 + _LANGUAGES + _SOURCES + 8))
    rows = np.arange(len(langs))
    table[:, 0] = 1
    table[rows, 1 + np.array([crc32(str(x).encode()) % _LANGUAGES for x in langs], dtype=int)] = 1
    table[rows, 1 + _LANGUAGES + np.array([crc32(str(x).encode()) % _SOURCES for x in sources], dtype=int)] = 1
    table[rows, 1 + _LANGUAGES + _SOURCES + np.clip(np.log2(np.maximum(sizes, 1)) - 5, 0, 7).astype(int)] = 1
    return table


@dataclass(frozen=True)
class CoTrained:
    """Weights of both views, and how their log-odds are calibrated and added up."""

    views: tuple[np.ndarray, np.ndarray]
    combine: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return logistic(np.column_stack([np.ones(len(content)), content @ self.views[0], metadata @ self.views[1]]) @ self.combine)


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.05, sure: float = 0.9) -> CoTrained:
    """Train on rows whose label is 0 or 1 and let the views label the others (-1) for each other.

    In a round, a view passes on at most ``share`` of the rows for each class, the ones it is surest
    of and only from a probability of ``sure`` on. Given labels are never changed.
    """
    own = [labels.astype(float), labels.astype(float)]
    fit = lambda k: train_linear(views[k][own[k] >= 0], own[k][own[k] >= 0])
    for _ in range(rounds):
        scores = [logistic(views[k] @ fit(k)) for k in (0, 1)]
        for k in (0, 1):
            for label, certainty in ((1.0, scores[k]), (0.0, 1 - scores[k])):
                open_ = np.flatnonzero((own[1 - k] < 0) & (certainty >= sure))
                own[1 - k][open_[np.argsort(-certainty[open_], kind="stable")[:int(share * len(labels)) + 1]]] = label
    weights = (fit(0), fit(1))
    given = labels >= 0
    odds = np.column_stack([np.ones(given.sum()), *(views[k][given] @ weights[k] for k in (0, 1))])
    return CoTrained(weights, train_linear(odds, labels[given].astype(float)))


def smallest_hashes(ids: DataFrame, rows: int, most: int) -> DataFrame:
    """At most ``most`` of the ``rows`` rows of ``ids``, chosen by a hash of the column id.

    A bound on the hash, from the row count, leaves little more than ``most`` rows to be sorted.
    """
    share = min(1.0, (1.1 * most + 100) / max(rows, 1))
    bound = min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))
    return ids.filter(F.xxhash64("id") <= F.lit(bound)).orderBy(F.xxhash64("id"), "id").limit(most)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = 10_000, max_unlabelled: int = 10_000,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", label_col: str = "quality") -> DataFrame:
    """``id_col``, held_out, score (0 to 1) and predicted (1 from 0.5 on) of every row of ``docs``.

    The classifiers are fitted on rows for which ``learn_from`` (over ``id_col``) holds: at most
    ``max_labelled`` with a label and ``max_unlabelled`` without, each chosen by a hash of the id.
    Missing texts count as empty, a missing language or source is one of its own, and labels other than 0
    and 1 are no labels.
    Without labels every score is 0.5. Rows that repeat an id keep a row each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    ids = rows.filter("learn").select("id").join(known, "id", "left")
    with_label, without = F.col("label").isNotNull(), F.col("label").isNull()
    sizes = ids.agg(F.count_if(with_label).alias("labelled"), F.count_if(without).alias("unlabelled")).first()
    chosen = (smallest_hashes(ids.filter(with_label), sizes.labelled, max_labelled)
              .unionByName(smallest_hashes(ids.filter(without), sizes.unlabelled, max_unlabelled)))

    def described(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(t) if t else 0 for t in batch.column("text").to_pylist()], dtype=np.int64)
        return content_features(batch.column("text")), metadata_features(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), sizes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array(list(view)) if len(batch) else pa.array([], type=pa.list_(pa.float64())) for view in described(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *views], names=["label", "content", "metadata"])

    sample = (rows.join(F.broadcast(chosen), "id").select(F.coalesce("label", F.lit(-1)).alias("label"), "text", "lang", "source")
              .mapInArrow(describe, "label int, content array<double>, metadata array<double>").toArrow())
    given = sample["label"].to_numpy()
    matrix = lambda name: sample[name].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    model = co_train((matrix("content"), matrix("metadata")), given) if (given >= 0).any() else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = np.full(len(part), 0.5) if model is None else model.score(*described(part))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("learn"), pa.array(found)], names=["id", "learn", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, learn boolean, score double")
            .select(F.col("id").alias(id_col), (~F.col("learn")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
