"""Quality rules that label every line as content or boilerplate.

A linear-chain conditional random field scores what a line looks like and which label follows
which; Viterbi decoding finds the best labels of a whole document. It is kept if enough of its
words lie in content lines and it passes two plain rules on length and repetition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound of the labelled documents a model is fitted on.
TRAINING_DOCUMENTS = 1000
# Longer documents are fitted as sequences of this many lines, at most so many of each, which are
# spread over the whole text.
SEQUENCE_LINES, SEQUENCES_EACH = 32, 4

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_DIGITS = b"0123456789"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
FEATURES = 10


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def repeated_words(words: list[bytes]) -> np.ndarray:
    """True for each word within a window of three that occurs twice or more."""
    covered = np.zeros(len(words), bool)
    if len(words) < 4:
        return covered
    known = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(known) + codes[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + codes[2:], return_inverse=True,
                                 return_counts=True)
    again = times[window] > 1
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return covered


def describe_lines(text: str) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Counts over the whole text, then the words and the features of each line with a word."""
    data = text.encode()
    words = data.split()
    repeated = repeated_words(words)
    seen: set[bytes] = set()
    sizes, rows = [], []
    at = duplicates = 0
    for line in data.split(b"\n"):
        own = line.split()
        if not own:
            continue
        size, n = len(own), len(line)
        again = line in seen
        duplicates += again
        seen.add(line)
        letters = _count(line, _LETTERS)
        rows.append((
            1.0,
            min(1.0, 10 * _count(line, _SYMBOLS) / n),
            min(1.0, 10 * line.count(b"!") / n),
            _count(line, _CAPITALS) / max(letters, 1),
            _count(line, _DIGITS) / n,
            1.0 - len(set(own)) / size,
            np.count_nonzero(repeated[at:at + size]) / size,
            float(again),
            float(size < 4),
            float(own[-1][-1:] in b".!?"),
        ))
        sizes.append(size)
        at += size
    counts = {
        "n_words": len(words),
        "word_chars": len(data) - _count(data, _WHITE) - _count(data, _CONTINUATION),
        "n_symbols": _count(data, _SYMBOLS),
        "n_dup_lines": duplicates,
        "n_repeat_words": int(np.count_nonzero(repeated)),
    }
    return counts, np.array(sizes), np.array(rows, float).reshape(-1, FEATURES)


@dataclass(frozen=True)
class LineModel:
    """Scores of the labels 0 (boilerplate) and 1 (content)."""

    emissions: np.ndarray  # feature, label
    transitions: np.ndarray  # label, next label

    def content_lines(self, features: np.ndarray) -> np.ndarray:
        """Viterbi decoding: True for each line that the best label sequence marks as content."""
        scores = (features @ self.emissions).tolist()
        (stay0, to1), (to0, stay1) = self.transitions.tolist()
        bad, good = scores[0]
        steps = []
        for next_bad, next_good in scores[1:]:
            from_good = good + to0 > bad + stay0
            keeps_good = good + stay1 >= bad + to1
            steps.append((from_good, keeps_good))
            bad, good = ((good + to0 if from_good else bad + stay0) + next_bad,
                         (good + stay1 if keeps_good else bad + to1) + next_good)
        label = good >= bad
        labels = [label]
        for step in reversed(steps):
            label = step[label]
            labels.append(label)
        return np.array(labels[::-1], bool)


# Without labelled examples of both kinds every line counts as content.
PLAIN_MODEL = LineModel(np.outer(np.eye(FEATURES)[0], [0.0, 1.0]), np.zeros((2, 2)))


def fit_line_model(features: np.ndarray, present: np.ndarray, labels: np.ndarray,
                   steps: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the mean log-likelihood of whole label sequences.

    ``features`` has the axes sequence, line, feature; ``present`` marks the lines that exist;
    ``labels`` has one label for each sequence, which all of its lines are taken to share.
    """
    n, length, _ = features.shape
    weights = np.zeros((FEATURES + 2, 2))
    moments = np.zeros((2, *weights.shape))
    lines = present.sum()
    truth = np.eye(2)[labels]
    seen = np.einsum("ntf,nt,nl->fl", features, present, truth)
    follows = present[:, 1:].sum(1)
    pairs = np.diag([follows[labels == 0].sum(), follows[labels == 1].sum()])
    for step in range(1, steps + 1):
        scores = features @ weights[:FEATURES] * present[..., None]
        between = weights[FEATURES:]
        forward = np.empty((length, n, 2))
        backward = np.zeros((length, n, 2))
        forward[0] = scores[:, 0]
        for t in range(1, length):
            onward = np.logaddexp.reduce(forward[t - 1][:, :, None] + between, axis=1)
            forward[t] = np.where(present[:, t, None], onward + scores[:, t], forward[t - 1])
        for t in range(length - 2, -1, -1):
            onward = np.logaddexp.reduce(
                between + (backward[t + 1] + scores[:, t + 1])[:, None, :], axis=2)
            backward[t] = np.where(present[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        share = np.exp(forward + backward - total[:, None]).transpose(1, 0, 2) * present[..., None]
        expected = np.zeros((2, 2))
        for t in range(1, length):
            joint = np.exp(forward[t - 1][:, :, None] + between
                           + (backward[t] + scores[:, t])[:, None, :] - total[:, None, None])
            expected += (joint * present[:, t, None, None]).sum(0)
        gradient = np.vstack([seen - np.einsum("ntf,ntl->fl", features, share),
                              pairs - expected]) / lines - penalty * weights
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        weights += rate * (moments[0] / (1 - 0.9 ** step)) / (
            np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:FEATURES], weights[FEATURES:])


def sequence_starts(text: str, n_lines: int) -> list[int]:
    """The first lines of the sequences that a text is fitted by: all of them, or one from each of
    ``SEQUENCES_EACH`` equal parts of the text, chosen by a hash of it."""
    n = -(-n_lines // SEQUENCE_LINES)
    if n <= SEQUENCES_EACH:
        return list(range(0, n_lines, SEQUENCE_LINES))
    seed = zlib.crc32(text.encode())
    bounds = [part * n // SEQUENCES_EACH for part in range(SEQUENCES_EACH + 1)]
    return [SEQUENCE_LINES * (low + zlib.crc32(b"%d" % part, seed) % (high - low))
            for part, (low, high) in enumerate(zip(bounds, bounds[1:]))]


def train_line_model(docs: DataFrame, labels: DataFrame,
                     max_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model on at most ``max_documents`` labelled documents (``quality`` 1 or 0).

    The lines of a document take its label. Half of the places go to either label, in an order
    that depends on the ids alone. NULL labels and texts are left out.
    """
    picked = [labels.where(F.col("quality") == quality).select("doc_id", "quality")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
              for quality in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most max_documents rows

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, quality in zip(batch["text"], batch["quality"], strict=True):
                features = describe_lines(text)[2]
                rows += [(features[i:i + SEQUENCE_LINES].astype("<f4").tobytes(), quality)
                         for i in sequence_starts(text, len(features))]
            yield pd.DataFrame(rows, columns=["lines", "quality"])

    found = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id")
             .select("text", F.col("quality").cast("int"))
             .mapInPandas(sequences, "lines binary, quality int").toPandas())
    if found["quality"].nunique() < 2:
        return PLAIN_MODEL
    found = found.sort_values(["lines", "quality"])
    features = np.zeros((len(found), SEQUENCE_LINES, FEATURES))
    present = np.zeros((len(found), SEQUENCE_LINES), bool)
    for i, lines in enumerate(found["lines"]):
        own = np.frombuffer(lines, "<f4").reshape(-1, FEATURES)
        features[i, :len(own)] = own
        present[i, :len(own)] = True
    return fit_line_model(features, present, found["quality"].to_numpy())


def judge(text: Column, model: LineModel, min_words: int = MIN_WORDS,
          max_repeated_percent: int = MAX_REPEATED_PERCENT,
          min_content_share: float = MIN_CONTENT_SHARE) -> Column:
    """Counts and verdict for each whole text, as a struct.

    ``base_failed`` if it has under ``min_words`` words or over ``max_repeated_percent`` of them lie
    in repeated windows of three; ``content_share`` is the share of its words in content lines;
    ``kept`` if it passes both. An empty or NULL text has no words and fails.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, content_share double, kept boolean")
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts, sizes, features = describe_lines(text)
            n = counts["n_words"]
            failed = n < min_words or 100 * counts["n_repeat_words"] > max_repeated_percent * n
            share = float(sizes[model.content_lines(features)].sum() / n) if n else 0.0
            rows.append((*counts.values(), failed, share,
                         not failed and share >= min_content_share))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words", "base_failed", "content_share",
                                           "kept"])

    return verdicts(F.coalesce(text, F.lit("")))
