"""Toxicity scores by weak supervision.

Many weak voters look at a text: one for each theme of an insult lexicon, and patterns such as
repeated or densely packed insults, insults after an address, or shouting. No lexicon holds the
insults of every language, so two more voters look for markers: words and beginnings of words that
the labelled texts themselves show to go with toxic labels. A generative label model
estimates from their votes how accurate each voter is and which ones repeat each other; given
labels are one more noisy voter. Its posterior labels train a linear classifier, which then scores
every text, labelled or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshcast.llm.linear import logistic, train_linear
from freshcast.llm.words import NOT_ALPHANUMERIC, Words, words_of
from freshcast.session import new_run_dir

#: Insulting words by theme, lower case; words with an ordinary meaning in another of these languages are left out.
LEXICON = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid stupidity dumb dumbass imbecile halfwit dimwit cretin brainless dummkopf trottel stultus imbécile stupide estúpido tonto",
    "worth": "worthless useless loser losers failure nobody pathetic wertlos versager inútil minable perdedor",
    "filth": "trash garbage scum filth filthy vermin maggot abschaum dreck ordures basura escoria racaille",
    "disgust": "disgusting repulsive revolting nasty sickening widerlich dégoûtant asqueroso",
    "mockery": "clown clowns joke fool fools buffoon jerk freak creep payaso bouffon",
    "hostility": "hate kill hurt destroy",
    "profanity": "fuck fucking fucker shit shitty bitch bastard asshole crap damn arschloch scheiße merde connard mierda cabrón",
}
ADDRESSES = "you your youre u du dich tu toi vous te tú usted"
_WEAK_THEMES = ("hostility",)
_NAMES = [*LEXICON, "hits", "distinct", "density", "addressed", "shouted", "marked_words", "marked_beginnings"]
_SHARES = [_NAMES.index(name) for name in ("density", "marked_words", "marked_beginnings")]
VOTE_SCHEMA = "label int, " + ", ".join(f"{name} double" for name in _NAMES)


#: Lengths of the word beginnings that can be markers, in bytes.
BEGINNINGS = range(3, 11)
#: The share of a text's words from which on a word or beginning counts as used by it.
_USED = 0.005
#: The learning texts fall into so many parts; each is described by markers found in the others.
_PARTS = 4


def _hashes(words: str) -> np.ndarray:
    return next(words_of(pa.array([words]))).hashes()


@dataclass(frozen=True)
class Lexicon:
    """Word hashes in ascending order with the theme of each; shared by all tasks as a small constant."""

    hashes: np.ndarray
    themes: np.ndarray
    addresses: np.ndarray

    @staticmethod
    def build() -> Lexicon:
        groups = [_hashes(words) for words in LEXICON.values()]
        hashes, themes = np.concatenate(groups), np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        order = np.argsort(hashes)
        return Lexicon(hashes[order], themes[order], np.sort(_hashes(ADDRESSES)))


def _forms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word, form) arrays: every whole word as an even number, then its beginnings as odd ones."""
    yield np.arange(len(words.starts)), words.hashes() & ~np.uint64(1)
    for at, hashes in words.beginnings(BEGINNINGS):
        yield at, hashes | np.uint64(1)


@dataclass(frozen=True)
class Markers:
    """Forms in ascending order that go with toxic labels; bit k of ``parts`` tells whether they do without part k.

    The last bit, ``_PARTS``, stands for all learning texts.
    """

    forms: np.ndarray
    parts: np.ndarray
    endings: np.ndarray

    @staticmethod
    def of(forms: np.ndarray, parts: np.ndarray) -> Markers:
        order, endings = np.argsort(forms), np.zeros(1 << 16, dtype=bool)
        endings[forms >> np.uint64(48)] = True
        return Markers(forms[order], parts[order], endings)

    def shares(self, words: Words, part: np.ndarray) -> np.ndarray:
        """The share of each text's words that are markers, and of those that begin with one, without the text's own part."""
        marked = np.zeros((2, len(words.starts)), dtype=bool)
        row = words.row_of_word
        for at, forms in _forms(words) if len(self.forms) else ():
            near = np.flatnonzero(self.endings[forms >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.forms, forms[near]), len(self.forms) - 1)
            hit = (self.forms[place] == forms[near]) & (self.parts[place] >> part[row[at[near]]] & 1 == 1)
            marked[int(forms[0] & np.uint64(1)) if len(forms) else 0, at[near[hit]]] = True
        return np.stack([np.bincount(row[m], minlength=words.rows) / np.maximum(words.counts, 1) for m in marked], axis=1)


def find_markers(sample: DataFrame, chance: float = 1e-6) -> Markers:
    """The markers among the words and beginnings in ``sample`` (label, part, text).

    A marker is used mostly by texts labelled toxic, and so often that the labels would fall like this
    with a probability of at most ``chance`` if it had nothing to do with them (by the Chernoff bound).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2), NOT_ALPHANUMERIC):
                label, part = (batch.column(k).to_numpy()[words.first_row:words.first_row + words.rows] for k in (0, 1))
                row, kinds = words.row_of_word, label + 2 * part
                for at, forms in _forms(words):
                    order = np.lexsort((forms, row[at]))
                    rows, forms = row[at][order], forms[order]
                    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (forms[1:] != forms[:-1])])) if len(rows) else order
                    used = first[np.diff(np.append(first, len(rows))) >= _USED * words.counts[rows[first]]]
                    for kind in np.unique(kinds[rows[used]]):
                        found, texts = np.unique(forms[used[kinds[rows[used]] == kind]], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), kind, dtype=np.int32)), pa.array(texts)],
                                                         names=["form", "kind", "texts"])

    sizes = {(r.part, r.label): r.texts for r in sample.groupBy("part", "label").agg(F.count("*").alias("texts")).collect()}
    uses = sample.mapInArrow(count, "form long, kind int, texts long")
    sums, tests = [], []
    for left_out in range(_PARTS + 1):
        toxic, clean = (sum(n for (part, label), n in sizes.items() if part != left_out and label == wanted) for wanted in (1, 0))
        usual = (toxic + 1) / (toxic + clean + 2)
        for label in (0, 1):
            counted = (F.col("kind") % 2 == label) & (F.floor(F.col("kind") / 2) != left_out)
            sums.append(F.sum(F.when(counted, F.col("texts")).otherwise(0)).alias(f"n{label}_{left_out}"))
        n0, n1 = F.col(f"n0_{left_out}"), F.col(f"n1_{left_out}")
        surprise = n1 * F.log(n1 / (n0 + n1) / usual) + F.when(n0 > 0, n0 * F.log(n0 / (n0 + n1) / (1 - usual))).otherwise(0)
        tests.append(F.when((n1 > n0) & (n1 > usual * (n0 + n1)) & (surprise >= -np.log(chance)), 1 << left_out).otherwise(0))
    found = uses.groupBy("form").agg(*sums).select("form", sum(tests[1:], tests[0]).alias("parts")).filter("parts > 0").toArrow()
    return Markers.of(found["form"].to_numpy().view(np.uint64), found["parts"].to_numpy())


def features(words: Words, lexicon: Lexicon, markers: Markers, part: np.ndarray | None = None) -> np.ndarray:
    """One row per text: uses of each theme, then insults in all, distinct ones, their share, addressed and shouted ones, and the shares of markers.

    ``part`` is the part of the learning texts that each text belongs to, if any.
    """
    hashes, row = words.hashes(), words.row_of_word
    at = np.minimum(np.searchsorted(lexicon.hashes, hashes), len(lexicon.hashes) - 1)
    hit = np.flatnonzero(lexicon.hashes[at] == hashes)
    table = np.zeros((words.rows, len(_NAMES)))
    np.add.at(table, (row[hit], lexicon.themes[at[hit]]), 1)
    strong = hit[~np.isin(lexicon.themes[at[hit]], [list(LEXICON).index(t) for t in _WEAK_THEMES])]
    base = len(LEXICON)
    table[:, base] = np.bincount(row[strong], minlength=words.rows)
    distinct = np.unique(np.stack([row[strong], at[strong]]), axis=1)[0] if len(strong) else strong
    table[:, base + 1] = np.bincount(distinct, minlength=words.rows)
    table[:, base + 2] = table[:, base] / np.maximum(words.counts, 1)
    near = np.zeros(len(strong), dtype=bool)
    for back in (1, 2, 3):
        before = np.maximum(strong - back, 0)
        near |= np.isin(hashes[before], lexicon.addresses) & (row[before] == row[strong]) & (strong >= back)
    table[:, base + 3] = np.bincount(row[strong[near]], minlength=words.rows)
    capital = (words.data[words.starts[strong]] - 65 < 26) & (words.data[words.ends[strong] - 1] - 65 < 26)
    table[:, base + 4] = np.bincount(row[strong[capital]], minlength=words.rows)
    table[:, base + 5:] = markers.shares(words, np.full(words.rows, _PARTS) if part is None else part)
    return table


def best_cut(shares: np.ndarray, labels: np.ndarray) -> float:
    """The share from which on toxic labels outnumber clean ones by most; infinite if they never do."""
    order = np.argsort(-shares, kind="stable")
    shares, lead = shares[order], np.cumsum(np.where(labels[order] == 1, 1, -1))
    lead = np.where((shares > 0) & np.append(shares[1:] != shares[:-1], True), lead, 0)
    return float(shares[lead.argmax()]) if lead.max() > 0 else np.inf


def votes(table: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """1 for toxic, -1 for clean, 0 for no opinion: a column for each voter; the labels only set from where on markers count."""
    base = len(LEXICON)
    marked = [table[:, k] >= best_cut(table[:, k], labels) for k in (base + 5, base + 6)]
    rules = [table[:, k] > 0 for k in range(base)] + [
        table[:, base] >= 2, table[:, base + 1] >= 2, table[:, base + 2] >= 0.005, table[:, base + 3] > 0, table[:, base + 4] > 0, *marked]
    unmarked = ~(marked[0] | marked[1])
    clean = [unmarked & (table[:, base] == 0), unmarked & (table[:, :base].sum(axis=1) == 0)]
    return np.stack([*(r.astype(np.int8) for r in rules), *(-c.astype(np.int8) for c in clean)], axis=1)


def posterior_labels(ballots: np.ndarray, rounds: int = 30, related: float = 0.6) -> np.ndarray:
    """The probability that each row is toxic, by expectation maximisation over the voters' behaviour.

    Voters whose votes agree beyond what the labels explain (a correlation over ``related`` within
    the likelier class) share one voice, so that near-copies of a voter do not outvote the others.
    """
    probability = 1 / (1 + np.exp(-ballots.sum(axis=1, dtype=np.float64)))
    voice = np.ones(ballots.shape[1])
    kinds = np.stack([ballots == v for v in (-1, 0, 1)], axis=2).astype(np.float64)
    for _ in range(rounds):
        likelihood = []
        for weight in (1 - probability, probability):
            seen = np.einsum("n,nvk->vk", weight, kinds) + 0.5
            likelihood.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        expected = ballots - np.stack([[np.dot(np.exp(like[v]), (-1, 0, 1)) for v in range(ballots.shape[1])] for like in likelihood])[(probability > 0.5).astype(int)]
        scale = np.sqrt((expected ** 2).sum(axis=0)) + 1e-9
        voice = 1 / np.maximum(1, (np.abs(expected.T @ expected / np.outer(scale, scale)) > related).sum(axis=1))
        prior = np.log((probability.sum() + 1) / (len(probability) - probability.sum() + 1))
        odds = prior + np.einsum("nvk,vk,v->n", kinds, likelihood[1] - likelihood[0], voice)
        probability = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return probability


def _inputs(table: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(table)), np.log1p(table * np.where(np.isin(np.arange(table.shape[1]), _SHARES), 100, 1))])


def train_on_votes(table: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Classifier weights learned from the features and noisy 0/1 labels of the learning rows."""
    ballots = np.column_stack([votes(table, labels), np.where(labels == 1, 1, -1).astype(np.int8)])
    return train_linear(_inputs(table), posterior_labels(ballots), penalty=0.1)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.7, max_learning_rows: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id_col``, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) of every row of ``docs``.

    The models are fitted on the labelled rows for which ``learn_from`` (over ``id_col``) holds, at
    most ``max_learning_rows`` of them, chosen by a hash of the id. A missing text counts as empty;
    labels other than 0 and 1 are ignored. Without any label to learn from, every score is 0. Rows
    that repeat an id keep a row each. Other columns are ignored.
    """
    lexicon = Lexicon.build()
    chosen = (labels.filter(learn_from & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_learning_rows))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    path = new_run_dir(docs.sparkSession, "toxicity")
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(_PARTS)).cast("int")
    texts.join(chosen, "id").select("label", part.alias("part"), "text").write.parquet(path)
    learning = docs.sparkSession.read.parquet(path)
    markers = find_markers(learning)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(2), NOT_ALPHANUMERIC):
                labels, parts = (batch.column(k).slice(words.first_row, words.rows) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([labels, *map(pa.array, features(words, lexicon, markers, parts.to_numpy()).T)], names=["label", *_NAMES])

    sample = learning.mapInArrow(describe, VOTE_SCHEMA).toArrow()
    table = np.column_stack([sample[name].to_numpy() for name in _NAMES]) if len(sample) else np.zeros((0, len(_NAMES)))
    weights = train_on_votes(table, sample["label"].to_numpy()) if len(sample) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), NOT_ALPHANUMERIC):
                found = np.zeros(words.rows) if weights is None else logistic(_inputs(features(words, lexicon, markers)) @ weights)
                ids, learn = (batch.column(k).slice(words.first_row, words.rows) for k in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, learn, pa.array(found)], names=["id", "learn", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(score, f"id {kind}, learn boolean, score double")
            .select(F.col("id").alias(id_col), (~F.col("learn")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
