"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. Every sentence gets a
probability, a document's is their noisy-or (that at least one offends), and the weights are fitted
so that the document's fits its label. The same weights then point at the offending sentences.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of what a model is fitted on: its documents, and the characters of all of them together.
TRAINING_DOCUMENTS, TRAINING_CHARS = 6000, 24_000_000
BUCKETS = 1 << 18
STEM_LENGTHS = (4, 5, 6, 7)
# Shorter sentences are joined with the next, so that shouted single words don't each count.
LEAST_WORDS = 8
# Word weights remembered by one Python worker.
MAX_KNOWN_WORDS = 500_000

_SENTENCE_END = re.compile(r"[.!?]+(?:\s+|$)|\n+")
_AROUND_WORDS = "\"'()[]{}<>*#$%&|,;:.!?-_~`"


def sentences(text: str) -> list[tuple[str, list[str]]]:
    """The sentences of a text, each with its different lower-case words; none without a word."""
    found = []
    start = seen = 0
    words: list[str] = []
    for end in (*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)):
        words += text[seen:end].lower().split()
        seen = end
        if len(words) >= LEAST_WORDS:
            found.append((text[start:end].strip(), list(dict.fromkeys(words))))
            start, words = end, []
    if words:
        found.append((text[start:].strip(), list(dict.fromkeys(words))))
    return found


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its first letters, so that other endings are known too."""
    bare = word.strip(_AROUND_WORDS)
    return [zlib.crc32(part.encode()) % BUCKETS
            for part in (f"{bare}$", *(bare[:n] for n in STEM_LENGTHS if n < len(bare)))]


@dataclass
class ToxicityModel:
    """Weights by hash bucket, and the score that every sentence starts from."""

    weights: np.ndarray
    base: float
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return {"used": used.astype("i4"), "values": self.weights[used].astype("f4"),
                "base": self.base}

    def __setstate__(self, state: dict) -> None:
        self.weights = np.zeros(BUCKETS)
        self.weights[state["used"]] = state["values"]
        self.base = state["base"]
        self._known = {}

    def sentence_scores(self, split: list[list[str]]) -> np.ndarray:
        """The probability that each sentence, given by its words, offends."""
        known = self._known
        words = list(chain.from_iterable(split))
        try:
            values = np.fromiter(map(known.__getitem__, words), float, len(words))
        except KeyError:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = float(self.weights[word_features(word)].sum())
            values = np.fromiter(map(known.__getitem__, words), float, len(words))
        starts = np.cumsum([0, *map(len, split)])[:-1]
        return 1 / (1 + np.exp(-np.clip(np.add.reduceat(values, starts) + self.base, -30, 30)))

    def score(self, text: str) -> float:
        """The probability that at least one sentence offends; an empty text has none."""
        split = [words for _, words in sentences(text)]
        if not split:
            return 0.0
        return float(-np.expm1(np.log1p(-self.sentence_scores(split)).sum()))


def fit_toxicity_model(texts: list[str], toxic: np.ndarray, steps: int = 150, rate: float = 0.1,
                       penalty: float = 2e-4, least_documents: int = 5) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or's log loss.

    Weights are never negative: ordinary words around an insult don't excuse it. ``penalty`` draws
    them to 0, and only buckets found in ``least_documents`` documents or more get one.
    """
    vocabulary: dict[str, int] = {}
    word_ids, sentence_starts, document_starts = [], [], []
    for text in texts:
        document_starts.append(len(sentence_starts))
        for _, own in sentences(text):
            sentence_starts.append(len(word_ids))
            word_ids += [vocabulary.setdefault(w, len(vocabulary)) for w in own]
        if document_starts[-1] == len(sentence_starts):  # without a word it teaches nothing
            document_starts.pop()
            toxic = np.delete(toxic, len(document_starts))
    words = np.array(word_ids)
    parts = [word_features(w) for w in vocabulary]
    feature = np.fromiter(chain.from_iterable(parts), np.int64)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    sizes = np.diff([*document_starts, len(sentence_starts)])
    sentence_of = np.repeat(np.arange(len(sentence_starts)),
                            np.diff([*sentence_starts, len(words)]))
    document_of = np.repeat(np.arange(len(sizes)), sizes)

    met = np.unique(document_of[sentence_of] * len(parts) + words) % len(parts)
    in_documents = np.bincount(feature, np.bincount(met, minlength=len(parts))[owner], BUCKETS)
    used = np.flatnonzero(in_documents >= least_documents)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    feature = place[feature]
    owner, feature = owner[feature >= 0], feature[feature >= 0]

    weights, base = np.zeros(len(used)), -6.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        of_word = np.bincount(owner, weights[feature], len(parts))
        raw = np.add.reduceat(of_word[words], sentence_starts) + base
        p = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        clean = np.exp(np.add.reduceat(np.log1p(-p), document_starts))
        push = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        of_sentence = push[document_of] * p / len(sizes)
        by_word = np.bincount(words, of_sentence[sentence_of], len(parts))
        gradient = np.append(np.bincount(feature, by_word[owner], len(used)) - penalty,
                             of_sentence.sum())
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        change = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights = np.maximum(weights + change[:-1], 0)
        base += change[-1]
    by_bucket = np.zeros(BUCKETS)
    by_bucket[used] = weights
    return ToxicityModel(by_bucket, float(base))


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the part of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame,
                         max_documents: int = TRAINING_DOCUMENTS,
                         max_chars: int = TRAINING_CHARS) -> ToxicityModel:
    """Fit a model on labelled documents (``toxic`` 1 or 0) outside the held-out part.

    At most ``max_documents``, a third of them toxic, in an order that depends on the ids alone.
    They are read whole: if they have over ``max_chars`` characters, fewer are taken, whatever their
    length. Only a text that exceeds its kind's part of these by itself is left out, as are NULL
    labels and texts. Without examples of both kinds no text is toxic.
    """
    usable = labels.where(~is_held_out(F.col("doc_id")))
    places = {1: max_documents // 3, 0: max_documents - max_documents // 3}
    room = {1: max_chars // 3, 0: max_chars - max_chars // 3}
    picked = [usable.where(F.col("toxic") == toxic)
                    .select("doc_id", "toxic", F.xxhash64("doc_id").alias("place"))
                    .orderBy("place", "doc_id").limit(n)
              for toxic, n in places.items()]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most max_documents rows
    own_room = F.when(F.col("toxic") == 1, room[1]).otherwise(room[0])
    labelled = (docs.select("doc_id", "text").join(chosen, "doc_id")
                .where(F.length("text") <= own_room))
    sizes = labelled.select("toxic", "place", F.length("text").alias("chars")).toPandas()
    fits = F.lit(False)
    for toxic, own in sizes.groupby("toxic"):
        total = own.groupby("place")["chars"].sum().cumsum()
        last = total.index[total <= room[toxic]].max()
        if pd.notna(last):
            fits |= (F.col("toxic") == int(toxic)) & (F.col("place") <= int(last))
    rows = (labelled.where(fits).select("doc_id", "text", "toxic").toPandas()
            .sort_values(["doc_id", "text"]))
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), -30.0)
    return fit_toxicity_model(rows["text"].tolist(), rows["toxic"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a whole text is toxic; 0 for an empty or NULL one."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return scores(F.coalesce(text, F.lit("")))


def offending_sentences(text: Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """The sentences of each text that offend by themselves, in their order."""

    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        def pick(text: str) -> list[str]:
            own = sentences(text)
            if not own:
                return []
            scores = model.sentence_scores([words for _, words in own])
            return [s for (s, _), p in zip(own, scores, strict=True) if p >= threshold]

        return texts.map(pick)

    return found(F.coalesce(text, F.lit("")))
