"""Language-model scores from log-frequency Bloom filters.

A pair of neighbouring words is stored once for every step of a count scale that it reaches. A reader
finds its count by probing step after step until one is missing, and smooths it with the exact
unigram model. Every pair of the corpus is kept:

* Frequent pairs stand in one filter of fixed size that travels to every worker. At most
  ``tokens / count`` pairs can reach a count, so the count from which a pair is frequent follows from
  the corpus size.
* All other pairs stand in further filters, one for every ``segment_tokens`` of the corpus. Texts send
  the pairs that the first filter lacks to the filter that may hold them. No such pair is frequent, so no filter is asked
  far more often than others.

Counts of the most frequent words travel to the workers too. The pair model takes all other words for
one class and tells them apart by their exact counts, which come from a join. So the probabilities of
all words after a context add up to 1, but for false hits of the filters and the rounding of counts,
which is right on average.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.llm.words import Words, mix, sequence_hashes, words_of
from freshcast.session import new_run_dir

#: Stand-ins for the borders of a text among the word hashes.
TEXT_START, TEXT_END = np.uint64(0x5AFE0000000001), np.uint64(0x5AFE0000000002)
#: Stands for every word outside the dictionary in word pairs.
OTHER_WORD = np.uint64(0x5AFE0000000003)
COUNTS_SCHEMA = "hash long, n long"
_MERGE_ROWS = 1_000_000
_LOW_HALF, _PROBE_STRIDE = np.uint64(0xFFFFFFFF), np.uint64(0x9E3779B9)


@dataclass(frozen=True)
class ModelSpec:
    """Sizes of the filters, and the smoothing.

    The filter of frequent pairs has ``filter_bits`` (16 MB by default) in ``segments`` parts and room for
    ``capacity`` pairs. ``scale`` is the ratio between count steps; ``pair_weight`` is the weight of the
    unigram model against a context's pair counts.
    """

    filter_bits: int = 1 << 27
    segments: int = 64
    probes: int = 4
    scale: float = 1.5
    capacity: int = 1 << 23
    segment_tokens: int = 1 << 21
    dictionary_words: int = 1 << 19
    pair_weight: float = 300.0


def _with_borders(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with both borders of every text, and the positions of words and end borders."""
    rows = np.arange(words.rows)
    sequence = np.empty(len(words.starts) + 2 * words.rows, dtype=np.uint64)
    first = words.row_starts[:-1] + 2 * rows
    sequence[first] = TEXT_START
    sequence[words.row_starts[1:] + 2 * rows + 1] = TEXT_END
    sequence[np.arange(len(words.starts)) + 2 * words.row_of_word + 1] = words.hashes()
    tokens = np.ones(len(sequence), dtype=bool)
    tokens[first] = False
    return sequence, np.flatnonzero(tokens)


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    h, n = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(h)
    h, n = h[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    return h[first], np.add.reduceat(n, first)


def _counter(shared):
    """A task function that counts words, or word pairs if it gets a dictionary, before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [], [], 0

        def merged() -> pa.RecordBatch:
            h, n = _summed(hashes, counts)
            hashes.clear()
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], names=["hash", "n"])

        for batch in batches:
            for words in words_of(batch.column(0)):
                sequence, tokens = _with_borders(words)
                found = sequence[tokens] if shared is None else sequence_hashes(shared.value.classes(sequence)[0], 2)[tokens - 1]
                h, n = np.unique(found, return_counts=True)
                hashes.append(h)
                counts.append(n)
                held += len(h)
                if held > _MERGE_ROWS:
                    yield merged()
                    held = 0
        if hashes:
            yield merged()

    return count


def word_counts(texts: DataFrame) -> DataFrame:
    """(hash, n) of every word in the only column of ``texts``."""
    return texts.mapInArrow(_counter(None), COUNTS_SCHEMA).groupBy("hash").agg(F.sum("n").alias("n"))


class LogFrequencyFilter:
    """A Bloom filter that answers with the step a count reaches on a logarithmic scale that starts at ``least``."""

    def __init__(self, bits: int, segments: int, least: int, spec: ModelSpec, stored: np.ndarray | None = None) -> None:
        self.segments, self.segment_bits, self.probes = segments, bits // segments, spec.probes
        self.bits = np.zeros(bits // 8, dtype=np.uint8) if stored is None else stored
        levels = [least]
        while levels[-1] < 1 << 48:
            levels.append(max(levels[-1] + 1, math.ceil(levels[-1] * spec.scale)))
        self.levels = np.array([0, *levels], dtype=np.float64)

    def steps(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The step for each count; one between two steps goes up or down by its hash, so that counts are right on average."""
        below = np.searchsorted(self.levels, counts, side="right") - 1
        share = (counts - self.levels[below]) / (self.levels[below + 1] - self.levels[below])
        return below + ((below > 0) & (mix(~hashes) / 2.0 ** 64 < share))

    def _positions(self, hashes: np.ndarray, step: int) -> Generator[np.ndarray, np.ndarray | None, None]:
        """The bit of every hash for one probe after another. Send back which hashes to go on with, or None for all."""
        keyed = mix(hashes + np.uint64(step * 0xD1342543DE82EF95 % (1 << 64)))
        first, stride = (hashes % np.uint64(self.segments)) * np.uint64(self.segment_bits), (keyed >> np.uint64(32)) | np.uint64(1)
        for _ in range(self.probes):
            kept = yield first + (((keyed & _LOW_HALF) * np.uint64(self.segment_bits)) >> np.uint64(32))
            if kept is not None:
                keyed, first, stride = keyed[kept], first[kept], stride[kept]
            keyed = keyed + stride * _PROBE_STRIDE

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        steps = self.steps(hashes, counts)
        for step in range(1, int(steps.max(initial=0)) + 1):
            for at in self._positions(hashes[steps >= step], step):
                np.bitwise_or.at(self.bits, at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))

    def _holding(self, hashes: np.ndarray, step: int) -> np.ndarray:
        """Positions of the hashes that are stored for a step."""
        left, probes = np.arange(len(hashes)), self._positions(hashes, step)
        at = next(probes)
        for probe in range(self.probes):
            kept = np.flatnonzero((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)
            left = left[kept]
            if probe + 1 < self.probes:
                at = probes.send(kept)
        return left

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The count of every hash, found by probing one step after another until one is missing; 0 if it is not stored."""
        counts, stored = np.zeros(len(hashes)), self._holding(hashes, 1)
        distinct, at = np.unique(hashes[stored], return_inverse=True)
        steps, left, step = np.ones(len(distinct), dtype=np.int64), np.arange(len(distinct)), 2
        while len(left) and step < len(self.levels):
            left = left[self._holding(distinct[left], step)]
            steps[left] = step
            step += 1
        counts[stored] = self.levels[steps][at]
        return counts


@dataclass(frozen=True)
class PairSegments:
    """How the pairs that are not frequent are dealt to filters: the high bits of a hash choose one, the low 40 are the key in it."""

    number: int
    least_frequent: int
    spec: ModelSpec

    @staticmethod
    def plan(tokens: int, spec: ModelSpec) -> PairSegments:
        return PairSegments(max(1, math.ceil(tokens / spec.segment_tokens)), max(2, math.ceil(tokens / spec.capacity)), spec)

    def column(self) -> Column:
        return (F.shiftrightunsigned("hash", 40) % self.number).cast("int")

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(40)) % np.uint64(self.number)).astype(np.int32)

    def filter(self, stored: bytes | None = None) -> LogFrequencyFilter:
        """A filter with 16 bits for every token it may have to count."""
        return LogFrequencyFilter(16 * self.spec.segment_tokens, 1, 1, self.spec, None if stored is None else np.frombuffer(stored, dtype=np.uint8))


_KEY = np.uint64((1 << 40) - 1)


def store_pairs(learned: DataFrame, dictionary, segments: PairSegments, path: str) -> DataFrame:
    """Count all word pairs and store, under ``path``, a filter for each segment (segment, bits) and the frequent pairs (hash, n)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, LogFrequencyFilter] = {}
        for batch in batches:
            part, hashes, counts = (batch.column(k).to_numpy() for k in range(3))
            frequent = counts >= segments.least_frequent
            if frequent.any():
                size = int(frequent.sum())
                yield pa.RecordBatch.from_arrays([pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary()), pa.array(hashes[frequent]),
                                                  pa.array(counts[frequent])], names=["segment", "bits", "hash", "n"])
            for segment in np.unique(part[~frequent]).tolist():
                rows = ~frequent & (part == segment)
                filters.setdefault(segment, segments.filter()).add(hashes[rows].view(np.uint64) & _KEY, counts[rows])
        for segment, filled in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([filled.bits.tobytes()]), pa.nulls(1, pa.int64()),
                                              pa.nulls(1, pa.int64())], names=["segment", "bits", "hash", "n"])

    (learned.mapInArrow(_counter(dictionary), COUNTS_SCHEMA).select(segments.column().alias("segment"), "hash", "n")
     .repartitionById(segments.number, F.col("segment")).groupBy("segment", "hash").agg(F.sum("n").alias("n"))
     .mapInArrow(fill, "segment int, bits binary, hash long, n long").write.parquet(path))
    return learned.sparkSession.read.parquet(path)


def frequent_filter(frequent: DataFrame, least: int, spec: ModelSpec) -> LogFrequencyFilter:
    """The filter over the given pairs, whose counts are at least ``least``.

    Every part is filled by one task; the driver only joins the parts, whose total size is fixed.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = LogFrequencyFilter(spec.filter_bits, spec.segments, least, spec), set()
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            part.add(hashes, batch.column(1).to_numpy())
            seen.update(np.unique(hashes % np.uint64(spec.segments)).tolist())
        if seen:
            kept = part.bits.reshape(spec.segments, -1)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(seen)), pa.array([kept[s].tobytes() for s in sorted(seen)])],
                                             names=["segment", "bits"])

    filled = (frequent.repartition(spec.segments, F.pmod(F.col("hash"), F.lit(spec.segments)))
              .select("hash", "n").mapInArrow(fill, "segment long, bits binary"))
    whole = LogFrequencyFilter(spec.filter_bits, spec.segments, least, spec)
    parts = whole.bits.reshape(spec.segments, -1)
    for row in filled.collect():
        parts[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
    return whole


@dataclass(frozen=True)
class UnigramModel:
    """Exact counts: totals, and those of the most frequent words by hash."""

    tokens: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def denominator(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of words in the dictionary, 0 for others."""
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[at], 0)

    @property
    def others(self) -> tuple[int, float]:
        """How often words outside the dictionary occur, and the probability of any such word, seen or not."""
        count = self.tokens - int(self.counts.sum())
        return count, (count + 0.5 * (self.distinct - len(self.hashes) + 1)) / self.denominator

    def classes(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence with OTHER_WORD for all words outside the dictionary, and the dictionary's count for each (0 for others)."""
        distinct, at = np.unique(sequence, return_inverse=True)
        counts = self.lookup(distinct)
        counts[distinct == TEXT_START] = self.lookup(np.array([TEXT_END]))[0]
        return np.where((counts > 0) | (distinct == TEXT_START), distinct, OTHER_WORD)[at], counts[at]


def unigram_model(counts: DataFrame, spec: ModelSpec) -> tuple[UnigramModel, int]:
    """The totals and the dictionary, and the count from which words are in the dictionary.

    Words enter by count, whole half-octaves at a time, as long as ``dictionary_words`` holds them. The
    end of a text always enters.
    """
    band = F.floor(F.log2("n") * 2)
    bands = sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"),
                                                          F.min("n").alias("least")).collect(), key=lambda r: -r.band)
    held, from_count = 0, 1 << 62
    for row in bands:
        held += row.words
        if held > spec.dictionary_words:
            break
        from_count = row.least
    frequent = counts.filter((F.col("n") >= from_count) | (F.col("hash") == int(TEXT_END))).toArrow()
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = UnigramModel(sum(r.tokens for r in bands), sum(r.words for r in bands), hashes[order],
                         frequent["n"].to_numpy()[order])
    return model, from_count


#: Figures of a text (tokens to score), or a word outside the dictionary with its uses in a text.
SCORED_SCHEMA = "id long, learn boolean, hash long, uses long, tokens long, known long, base double, score double"
#: The same rows, filters, and questions to a filter: 9 bytes a pair (key and unigram weight), ``sizes`` pairs for each of ``ids``.
ROUTED_SCHEMA = f"segment int, bits binary, ids array<long>, sizes array<int>, pairs binary, {SCORED_SCHEMA}"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
          "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def _rows(schema: str, size: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; other numbers are 0 and everything else is missing."""
    names, arrays = [], []
    for name, kind in (part.split() for part in schema.split(", ")):
        values = columns.get(name)
        if values is None:
            values = np.zeros(size) if name in ("uses", "tokens", "known", "base", "score") else pa.nulls(size, _TYPES[kind])
        names.append(name)
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values.astype(_TYPES[kind].to_pandas_dtype())))
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _questions(segments: PairSegments, ids: pa.Array, row: np.ndarray, pairs: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """One row for each segment that the pairs belong to."""
    segment = segments.of(pairs)
    order = np.argsort(segment.astype(np.int64) * len(ids) + row, kind="stable")
    segment, row = segment[order], row[order]
    packed = np.column_stack([pairs[order].view(np.uint8).reshape(-1, 8)[:, :5], weights[order].astype(np.float32).view(np.uint8).reshape(-1, 4)])
    new_segment = np.concatenate([[True], segment[1:] != segment[:-1]])
    texts = np.flatnonzero(new_segment | np.concatenate([[True], row[1:] != row[:-1]]))
    starts = np.flatnonzero(new_segment)
    bounds = pa.array(np.append(np.searchsorted(texts, starts), len(texts)).astype(np.int32))
    ends = np.append(starts, len(row))
    return _rows(ROUTED_SCHEMA, len(starts), segment=segment[starts], ids=pa.ListArray.from_arrays(bounds, ids.take(pa.array(row[texts]))),
                 sizes=pa.ListArray.from_arrays(bounds, pa.array(np.diff(np.append(texts, len(row))).astype(np.int32))),
                 pairs=pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()))


def _scorer(shared, segments: PairSegments):
    """A task function that scores texts as far as the workers' model goes; it passes on other words and other pairs."""
    weight = segments.spec.pair_weight

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams, frequent = shared.value
        other_count, other_share = unigrams.others
        for batch in batches:
            for words in words_of(batch.column(1)):
                sequence, tokens = _with_borders(words)
                row = np.repeat(np.arange(words.rows), words.counts + 1)
                classes, counts = unigrams.classes(sequence)
                known = counts[tokens] > 0
                single = np.where(known, (counts[tokens] + 0.5) / unigrams.denominator, other_share)
                context = np.where(classes == OTHER_WORD, other_count, counts)[tokens - 1]
                pairs = sequence_hashes(classes, 2)[tokens - 1]
                count = frequent.lookup(pairs)
                chance = np.log10((count + weight * single) / (context + weight)) - np.where(known, 0.0, math.log10(other_share))
                total = lambda values: np.bincount(row, weights=values, minlength=words.rows)
                ids, learn = (batch.column(k).slice(words.first_row, words.rows) for k in (0, 2))
                spread = mix(np.arange(words.rows) + words.first_row)
                yield _rows(ROUTED_SCHEMA, words.rows, segment=segments.of(spread), id=ids, learn=learn, hash=spread.view(np.int64), tokens=words.counts + 1,
                            known=total(known), base=total(np.where(known, np.log10(single), 0.0)), score=total(chance))
                asked = np.flatnonzero((count == 0) & (context > 0))
                if len(asked):
                    yield _questions(segments, ids, row[asked], pairs[asked], weight * single[asked])
                rare = np.flatnonzero(~known)
                if len(rare):
                    keys = np.stack([row[rare].astype(np.uint64), sequence[tokens[rare]]])
                    keys = keys[:, np.lexsort(keys)]
                    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
                    rows = pa.array(keys[0, first].astype(np.int64))
                    yield _rows(ROUTED_SCHEMA, len(first), segment=segments.of(keys[1, first]), id=ids.take(rows), learn=learn.take(rows),
                                hash=keys[1, first].view(np.int64), uses=np.diff(np.append(first, len(rare))))

    return score


def _answerer(segments: PairSegments):
    """A task function that answers questions with the filter that comes before them, and passes on all other rows."""
    names = [part.split()[0] for part in SCORED_SCHEMA.split(", ")]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stored = None, None
        for batch in batches:
            segment, bits, pairs = (batch.column(name) for name in ("segment", "bits", "pairs"))
            ready = batch.filter(pc.and_(pc.is_null(bits), pc.is_null(pairs)))
            if len(ready):
                yield ready.select(names)
            segment = segment.to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]])) if len(batch) else []
            for start, end in zip(starts, np.append(starts, len(batch))[1:]):
                if segment[start] != current:
                    current, stored = segment[start], None
                if bits[start].is_valid:
                    stored = segments.filter(bits[start].as_py())
                packed = np.frombuffer(b"".join(pairs.slice(start, end - start).drop_null().to_pylist()), dtype=np.uint8).reshape(-1, 9)
                if stored is None or not len(packed):
                    continue
                keys = np.zeros((len(packed), 8), dtype=np.uint8)
                keys[:, :5] = packed[:, :5]
                count = stored.lookup(keys.view(np.uint64).ravel())
                gain = np.log10(1 + count / np.ascontiguousarray(packed[:, 5:]).view(np.float32).ravel())
                ids, sizes = (batch.column(name).slice(start, end - start).flatten() for name in ("ids", "sizes"))
                firsts = np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]])
                yield _rows(SCORED_SCHEMA, len(ids), id=ids, hash=mix(np.arange(len(ids))).view(np.int64), score=np.add.reduceat(gain, firsts))

    return answer


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn_from`` holds.

    Returns ``id_col``, held_out, n_tokens, n_known, train_tokens, base_score (unigram) and score
    (pair model), both as log10 probabilities of the whole text with its end.

    A missing or empty text has its end as only token. Rows that share an id count as one text whose
    figures add up; a missing id is an id of its own. Without any rows to learn from, every word is
    unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learn"))
    learned = texts.filter("learn").select("text")
    path = new_run_dir(spark, "word-counts")
    word_counts(learned).write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    unigrams, from_count = unigram_model(counts, spec)
    segments = PairSegments.plan(unigrams.tokens, spec)
    stored = store_pairs(learned, spark.sparkContext.broadcast(unigrams), segments, f"{path}/pairs")
    frequent = frequent_filter(stored.filter("bits is null"), segments.least_frequent, spec)
    shared = spark.sparkContext.broadcast((unigrams, frequent))

    routed = (texts.mapInArrow(_scorer(shared, segments), ROUTED_SCHEMA)
              .unionByName(stored.filter("bits is not null").select("segment", "bits"), allowMissingColumns=True))
    scored = (routed.repartitionById(segments.number, F.col("segment")).sortWithinPartitions("segment", F.col("bits").isNull())
              .mapInArrow(_answerer(segments), SCORED_SCHEMA))
    rare = counts.filter(F.col("n") < from_count)
    single = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / unigrams.denominator) * F.col("uses")
    known = F.col("known") + F.when(F.col("n").isNotNull(), F.col("uses")).otherwise(0)
    return (scored.join(rare, "hash", "left")
            .groupBy(F.col("id").alias(id_col))
            .agg(F.max(~F.col("learn")).alias("held_out"), F.sum("tokens").alias("n_tokens"), F.sum(known).alias("n_known"),
                 F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
                 F.sum(F.col("base") + single).alias("base_score"), F.sum(F.col("score") + single).alias("score")))
