"""Personal data in texts: strict patterns, and a linear-chain conditional random field over word shapes.

Email and IP addresses, card and phone numbers in their usual forms are found by pattern. The random
field labels every word from its shape and its neighbours' labels and adds what the patterns miss,
such as numbers in other groupings. It is trained on a small labelled table and decoded by the
Viterbi algorithm in numpy, for many stretches of words at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.llm.words import Words, words_of

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits can only start a match at its first digit, so later starts are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9]){15,}")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > done and text[first - 1] in _LOCAL:
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            done = domain.end()
            yield first, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, first, beyond) of all personal data in a usual form, by kind and place."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    small = lambda match: all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split("."))
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if small(m)]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if len(digits(m)) <= 19 and _luhn(digits(m))]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


_SHAPES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "at": b"@", "dot": b".", "dash": b"-", "plus": b"+", "bracket": b"()",
           "beyond": range(128, 256)}
#: Number of values of each feature: character classes present, digits, length, dots and dashes, class of the first byte.
FEATURE_SIZES = (1 << (len(_SHAPES) + 1), 24, 24, 25, len(_SHAPES) + 1)
_CLASS = np.full(256, len(_SHAPES), dtype=np.uint8)
for _number, _members in enumerate(_SHAPES.values()):
    _CLASS[list(_members)] = _number


def shape_features(words: Words) -> np.ndarray:
    """One row per word with a value for each feature of its shape."""
    classes = _CLASS[words.data]

    def count(number: int) -> np.ndarray:
        upto = np.zeros(len(classes) + 1, dtype=np.int32)
        np.cumsum(classes == number, out=upto[1:])
        return upto[words.ends] - upto[words.starts]

    counts = [count(k) for k in range(len(_SHAPES) + 1)]
    present = sum((c > 0).astype(np.int32) << k for k, c in enumerate(counts))
    names = list(_SHAPES)
    marks = np.minimum(counts[names.index("dot")], 4) * 5 + np.minimum(counts[names.index("dash")], 4)
    return np.column_stack([present, np.minimum(counts[names.index("digit")], 23), np.minimum(words.ends - words.starts, 23), marks,
                            classes[words.starts] if len(words.starts) else np.zeros(0, dtype=np.int32)])


@dataclass(frozen=True)
class RandomField:
    """Weights for each feature value and label, and for each pair of neighbouring labels; label 0 is none."""

    emissions: tuple[np.ndarray, ...]
    transitions: np.ndarray

    @staticmethod
    def empty() -> RandomField:
        labels = len(KINDS) + 1
        return RandomField(tuple(np.zeros((n, labels)) for n in FEATURE_SIZES), np.zeros((labels, labels)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., k]] for k, table in enumerate(self.emissions))

    def decode(self, features: np.ndarray, text_of_word: np.ndarray) -> np.ndarray:
        """The likeliest label of every word.

        A word whose own score favours "none" by more than two transitions can outweigh has that label
        in the best path of any text, so paths are only searched over the stretches between such words.
        """
        scores = self.scores(features)
        labels = np.zeros(len(scores), dtype=np.int64)
        reach = 2 * (self.transitions.max() - self.transitions.min())
        open_ = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= reach)
        if not len(open_):
            return labels
        breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(text_of_word[open_]) > 0)) + 1
        first = open_[np.concatenate([[0], breaks])]
        length = np.diff(np.concatenate([[0], breaks, [len(open_)]]))
        starts_text = (first == 0) | (text_of_word[np.maximum(first - 1, 0)] != text_of_word[first])
        last = first + length - 1
        ends_text = (last == len(labels) - 1) | (text_of_word[np.minimum(last + 1, len(labels) - 1)] != text_of_word[last])
        for size in np.unique(length):
            same = length == size
            at = first[same][:, None] + np.arange(size)
            labels[at] = self._viterbi(scores[at], ~starts_text[same], ~ends_text[same])
        return labels

    def _viterbi(self, scores: np.ndarray, after_none: np.ndarray, before_none: np.ndarray) -> np.ndarray:
        """Best paths of equally long stretches (stretch, word, label) that may follow or precede a word with label 0."""
        count, size, _ = scores.shape
        best = scores[:, 0] + after_none[:, None] * self.transitions[0]
        back = np.zeros(scores.shape, dtype=np.int8)
        for k in range(1, size):
            paths = best[:, :, None] + self.transitions
            back[:, k] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, k]
        path = np.empty((count, size), dtype=np.int64)
        path[:, -1] = (best + before_none[:, None] * self.transitions[:, 0]).argmax(axis=1)
        for k in range(size - 1, 0, -1):
            path[:, k - 1] = back[np.arange(count), k, path[:, k]]
        return path


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


def train(features: np.ndarray, labels: np.ndarray, rounds: int = 150, step: float = 0.3, penalty: float = 1e-4) -> RandomField:
    """Fit a random field to windows of words (window, word, feature) and their labels, by likelihood and AdaGrad."""
    field = RandomField.empty()
    weights = [*field.emissions, field.transitions]
    squares = [np.full(w.shape, 1e-6) for w in weights]
    count, size, _ = features.shape
    kinds = field.transitions.shape[0]
    wanted = np.eye(kinds)[labels]
    pairs = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
    for _ in range(rounds):
        scores = field.scores(features)
        ahead, behind = np.empty(scores.shape), np.zeros(scores.shape)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.transitions, 1)
            behind[:, size - 1 - t] = _log_sum(field.transitions + (scores + behind)[:, size - t, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        error = wanted - np.exp(ahead + behind - total[:, None, None])
        both = np.exp(ahead[:, :-1, :, None] + field.transitions + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = []
        for k, table in enumerate(field.emissions):
            slope = np.zeros(table.shape)
            np.add.at(slope, features[..., k].ravel(), error.reshape(-1, kinds))
            slopes.append(slope)
        for weight, square, slope in zip(weights, squares, [*slopes, pairs - both.sum(axis=(0, 1))]):
            slope = slope / count - penalty * weight
            square += slope ** 2
            weight += step * slope / np.sqrt(square)
    return field


_WINDOWS_PER_TEXT = 5


def _training_windows(texts: list[str], spans: list[list[tuple[int, int, int]]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` words at the start of each text and around words with a digit or @, with a label per word."""
    features, labels = [], []
    for text, marked in zip(texts, spans):
        byte = lambda at: len(text[:at].encode())
        for words in words_of(pa.array([text])):
            if len(words.starts) < size:
                continue
            own = np.zeros(len(words.starts), dtype=np.int64)
            for kind, first, beyond in marked:
                own[(words.ends > byte(first)) & (words.starts < byte(beyond))] = kind + 1
            shapes = shape_features(words)
            striking = np.flatnonzero(own | (shapes[:, 1] > 0))[:_WINDOWS_PER_TEXT]
            near = {0} | {int(min(max(0, at - size // 2), len(own) - size)) for at in striking}
            features += [shapes[k:k + size] for k in near]
            labels += [own[k:k + size] for k in near]
    return np.array(features).reshape(-1, size, len(FEATURE_SIZES)), np.array(labels, dtype=np.int64).reshape(-1, size)


def train_on_texts(texts: list[str], spans: list[list[tuple[int, int, int]]], window_words: int = 16) -> RandomField | None:
    """A random field from texts and their (kind, first, beyond) spans; None if no text is long enough."""
    features, labels = _training_windows(texts, spans, window_words)
    return train(features, labels) if len(features) else None


def field_spans(field: RandomField, words: Words) -> dict[int, list[tuple[int, int, int]]]:
    """By row, the (kind, first, beyond) characters of neighbouring words that share a label."""
    row = words.row_of_word
    labels = field.decode(shape_features(words), row) if len(row) else np.zeros(0, dtype=np.int64)
    hit = np.flatnonzero(labels)
    if not len(hit):
        return {}
    new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(labels[hit]) != 0) | (np.diff(row[hit]) != 0)]))
    first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1]
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    base = characters[words.offsets[row[first]]]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for r, kind, a, b in zip(row[first].tolist(), (labels[first] - 1).tolist(), (characters[words.starts[first]] - base).tolist(),
                             (characters[words.ends[last]] - base).tolist()):
        found.setdefault(r, []).append((kind, a, b))
    return found


def _shown(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{first}:{beyond}" for kind, first, beyond in spans)


def find_personal_data(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: how many spans of each kind the patterns find, these spans, and all spans with those the random field adds.

    ``labelled`` is the small training table (text, spans array<struct<kind,first,beyond>>), which is
    read by the driver. Added spans never overlap one found by pattern. Spans are ordered by kind, then
    place, in characters. Missing texts count as empty; rows that repeat an id keep a row each; without
    training texts only the patterns apply. Other columns are ignored.
    """
    examples = labelled.select("text", "spans").filter("text is not null").collect()
    field = train_on_texts([r.text for r in examples], [[tuple(s) for s in r.spans or []] for r in examples])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            for words in words_of(batch.column(1)):
                possible = np.isin(_CLASS[words.data], [list(_SHAPES).index("digit"), list(_SHAPES).index("at")])
                upto = np.concatenate([[0], np.cumsum(possible)])[words.offsets]
                texts = batch.column(1).slice(words.first_row, words.rows)
                added, counts, base, everything = field_spans(field, words) if field else {}, [], [], []
                for row, any_ in enumerate((np.diff(upto) > 0).tolist()):
                    known = pattern_spans(texts[row].as_py()) if any_ else []
                    more = _apart(added.get(row, []), known)
                    counts.append([sum(kind == k for kind, _, _ in known) for k in range(len(KINDS))])
                    base.append(_shown(known))
                    everything.append(_shown(sorted(known + more)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, words.rows), *(pa.array(c, type=pa.int64()) for c in zip(*counts)), pa.array(base), pa.array(everything)],
                    names=["id", *KINDS, "base", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(find, f"id {kind}, email long, ip long, card long, phone long, base string, spans string")
            .select(F.col("id").alias(id_col), *(F.col(k).alias(f"n_{k}") for k in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans"))


def _apart(spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that touch none of the known ones."""
    if not spans or not known:
        return spans
    order = sorted((first, beyond) for _, first, beyond in known)
    starts, furthest = np.array([a for a, _ in order]), np.maximum.accumulate([b for _, b in order])
    at = np.searchsorted(starts, [beyond for _, _, beyond in spans])
    return [span for span, k in zip(spans, at.tolist()) if k == 0 or furthest[k - 1] <= span[1]]


def label_by_pattern(docs: DataFrame, max_rows: int = 1_000, max_chars: int = 20_000, choose: Column | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """A small training table: up to ``max_rows`` texts with a digit or @, of up to ``max_chars`` characters, and their pattern spans."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int32()), ("beyond", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "first": a, "beyond": b} for k, a, b in pattern_spans(text)] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, type=kind)], names=["text", "spans"])

    text = F.col(text_col)
    fit = text.rlike("[0-9@]") & (F.char_length(text) <= max_chars) & (choose if choose is not None else F.lit(True))
    return (docs.filter(fit).orderBy(F.xxhash64(id_col), text).limit(max_rows).select(text.alias("text"))
            .mapInArrow(label, "text string, spans array<struct<kind:int,first:int,beyond:int>>"))
