"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces; a
forward pass computes it without listing them.  A text's languages are ranked
by the product over its words.  The piece probabilities are learnt by
expectation maximisation from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.frames import add_text_results
from centroidal.llm.vocabulary import SPACE, Vocabulary, default_model, load

UNDETERMINED = "und"
#: Labelled documents per language that the model is learnt from, about.
SAMPLE_PER_LANGUAGE = 400
ROUNDS = 3
#: Share of the probability that is spread over all pieces alike.
SPREAD = 1e-3
#: Words that a task remembers.
REMEMBERED = 500_000

_UNKNOWN = "\0"
_RESCALE = 24  # characters between two rescalings, before a product can underflow
_REACH = 15  # characters before a rescaling that pieces (of up to 16) may still go on from


class Lattice:
    """All pieces that occur in a list of words, as steps between character positions."""

    def __init__(self, segmenter: Segmenter, words: Sequence[str]):
        joined = "".join(words)
        if strange := set(joined) - segmenter.known:
            joined = joined.translate(dict.fromkeys(map(ord, strange), _UNKNOWN))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.sizes, self.first = sizes, np.cumsum(sizes + 1) - sizes - 1  # each word has one more state than characters
        found = np.fromiter(chain.from_iterable(segmenter.automaton.iter(joined)), np.int64).reshape(-1, 2)
        word = np.repeat(np.arange(len(words)), sizes)[found[:, 0]]
        self.end = found[:, 0] + 1 + word
        self.piece = found[:, 1]
        self.start = self.end - segmenter.lengths[self.piece]
        self.offset = self.end - self.first[word]
        self.states = len(joined) + len(words)
        order = np.argsort(self.offset, kind="stable")
        steps = np.flatnonzero(np.diff(self.offset[order], prepend=-1))
        self.by_end = np.split(order, steps[1:]) if len(order) else []

    def forward(self, weights: np.ndarray, factors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of reaching each state per language, and the logarithm of each word's factor.

        ``factors`` (states x languages) gets the logarithm of each rescaling at the first state that it applies to.
        """
        reached = np.zeros((self.states, weights.shape[1]))
        reached[self.first] = 1.0
        scale = np.zeros((len(self.sizes), weights.shape[1]))
        for step in self.by_end:
            ends = self.end[step]
            new = np.flatnonzero(np.diff(ends, prepend=-1))
            reached[ends[new]] = np.add.reduceat(reached[self.start[step]] * weights[self.piece[step]], new)
            at = int(self.offset[step[0]])
            if at % _RESCALE == 0 and len(long := np.flatnonzero(self.sizes > at)):
                factor = reached[self.first[long] + at]
                recent = self.first[long][:, None] + np.arange(at - _REACH, at + 1)
                reached[recent] /= factor[:, None]
                scale[long] += np.log(factor)
                if factors is not None:
                    factors[recent[:, 0]] += np.log(factor)
        return reached, scale

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        reached, scale = self.forward(weights)
        return np.log(reached[self.first + self.sizes]) + scale

    def expected_counts(self, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of words that occur ``times``."""
        factors = np.zeros((self.states, 1))
        reached, _ = self.forward(weights, factors)
        level = np.cumsum(factors[:, 0])
        steps = weights[self.piece, 0] * np.exp(level[self.start] - level[self.end])  # between states as they are scaled
        left = np.zeros(self.states)
        last = self.first + self.sizes
        left[last] = times / reached[last, 0]
        used = np.zeros(len(self.piece))
        from_first = self.offset - (self.end - self.start)
        by_start = np.argsort(-from_first, kind="stable")  # last starts first
        cuts = np.flatnonzero(np.diff(from_first[by_start], prepend=-1))
        for step in np.split(by_start, cuts[1:]):
            onward = steps[step] * left[self.end[step]]
            np.add.at(left, self.start[step], onward)
            used[step] = onward * reached[self.start[step], 0]
        return np.bincount(self.piece, used, len(weights))


class Segmenter:
    """Finds vocabulary pieces in lower-cased words."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        self.lengths = np.ones(vocabulary.size + 1, np.int64)
        for piece, i in vocabulary.ids.items():
            if piece == SPACE or piece.strip(SPACE):
                self.automaton.add_word(piece, i)
                self.lengths[i] = len(piece)
        self.automaton.add_word(_UNKNOWN, vocabulary.size)
        self.automaton.make_automaton()
        self.known = {p for p in vocabulary.ids if len(p) == 1}

    @staticmethod
    def words(text: str) -> list[str]:
        return [SPACE + w for w in text.lower().replace(SPACE, " ").split()]

    def learn(self, texts: Sequence[str]) -> np.ndarray:
        """Piece probabilities of one language."""
        counts = Counter(w for t in texts for w in self.words(t))
        size = len(self.lengths)
        weights = np.full((size, 1), 1.0 / size)
        if not counts:
            return weights[:, 0]
        lattice, times = Lattice(self, list(counts)), np.array(list(counts.values()), float)
        for _ in range(ROUNDS):
            used = lattice.expected_counts(weights, times)
            weights = ((1 - SPREAD) * used / used.sum() + SPREAD / size)[:, None]
        return weights[:, 0]


class Scorer:
    """Log-probability of texts per language; words seen before are looked up."""

    def __init__(self, segmenter: Segmenter, weights: np.ndarray):
        self.segmenter, self.weights = segmenter, weights
        self.index: dict[str, int] = {}
        self.each = np.empty((0, weights.shape[1]))

    def totals(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self.index) > REMEMBERED:
            self.index.clear()
        done, index = len(self.index), self.index
        words = [[index.setdefault(w, len(index)) for w in self.segmenter.words(t)] for t in texts]
        if len(index) > len(self.each):
            self.each = np.concatenate([self.each[:done], np.empty((len(index) - done + REMEMBERED // 4, self.each.shape[1]))])
        if len(index) > done:
            fresh = list(islice(reversed(index), len(index) - done))[::-1]
            self.each[done : len(index)] = Lattice(self.segmenter, fresh).log_probabilities(self.weights)
        return [self.each[used].sum(axis=0) for used in words]


def learn_languages(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, model: str | None = None, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> tuple[list[str], np.ndarray]:
    """Learn piece probabilities (pieces x languages) from rows with a text and a language.

    Each language learns from about ``per_language`` documents, chosen by a
    hash of their id, so a language that holds most rows costs no more than
    a rare one.  Only the finished probabilities come to the Spark driver.
    """
    path = model or default_model()
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("draw"))
    rows = rows.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((0, 0))
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def learn(key: tuple, table: pa.Table) -> pa.Table:
        weights = Segmenter(load(path)).learn(table["text"].to_pylist())
        return pa.table({"lang": [key[0].as_py()], "weights": [weights.tobytes()]})

    learnt = drawn.select("lang", "text").groupBy("lang").applyInArrow(learn, "lang string, weights binary").collect()
    learnt.sort(key=lambda r: r["lang"])
    return [r["lang"] for r in learnt], np.array([np.frombuffer(r["weights"]) for r in learnt]).T


def identify_languages(
    docs: DataFrame,
    languages: tuple[list[str], np.ndarray],
    model: str | None = None,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability given the whole text (0 to 1).

    A null text, one without a letter, and any text when no language was
    learnt get ``und`` with score 0.  Columns of those names are replaced;
    all others stay.
    """
    path = model or default_model()
    names, weights = languages

    def make():
        scorer = Scorer(Segmenter(load(path)), weights)

        def compute(texts: Sequence[str]) -> list:
            found: list[list] = [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
            spoken = [i for i, t in enumerate(texts) if names and any(map(str.isalpha, t))]
            for i, total in zip(spoken, scorer.totals([texts[i] for i in spoken]), strict=True):
                best = int(total.argmax())
                found[0][i], found[1][i] = names[best], float(1 / np.exp(total - total[best]).sum())
            return found

        return compute

    return add_text_results(docs, "lang_pred string, score double", make, text, keep)
