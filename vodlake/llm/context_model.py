"""Log probability of texts under a byte-context model (prediction by partial matching).

The model is a trie of byte contexts with the symbols that followed each in the training texts. A
symbol is predicted from the longest context that it has followed. Every longer one costs an escape,
and the symbols that it would have offered no longer count in the shorter ones. Contexts shorter
than the longest count a symbol once for each longer context it was seen in.

No machine holds the whole trie. It is cut into slices by the two bytes before a symbol, so that all
contexts of two bytes or more lie whole in one slice; shorter ones are few and go to every task.
Texts are scored in blocks: a block asks every slice about its different contexts and words once, and
adds up the answers. Word counts for a plain unigram score travel the same way. Whatever is stored or
shuffled is compressed first: sorted contexts as their differences take a fraction of their size.

Texts are modelled with A-Z in lower case and one space between words. NULL counts as empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.llm.slices import mix, slice_count
from vodlake.llm.storage import stored

ORDER = 5                 # bytes in the longest context
BLOCK_BYTES = 4 << 20     # text scored together
WINDOW_BYTES = 1 << 18    # text whose contexts are put together at once
TASK_GRAMS = 1 << 20      # contexts counted by one task before it passes them on
TASK_WORDS = 150_000      # words likewise
SLICE_BYTES = 32 << 20    # training text per slice

START, END = 0xFE, 0xFF   # bytes that no UTF-8 text holds
SYMBOLS = 255             # all bytes but START

# One shape for all records: training counts, blocks of text, their questions and the answers.
_RECORD = "slice int, block long, keys binary, numbers binary"
_NONE = np.array([], np.uint64)


@dataclass(frozen=True)
class ContextModel:
    """A trained model: its slices as a stored table, and what every task needs."""

    table: DataFrame
    slices: int
    order: int
    pairs: np.ndarray   # for each symbol and byte before it, the different bytes before both
    texts: int          # training texts
    tokens: int         # their words and ends
    distinct_tokens: int


def plain(text: bytes | None) -> bytes:
    """A text with A-Z in lower case and one space between words."""
    return b" ".join((text or b"").lower().split())


def squeeze(data: bytes | np.ndarray) -> bytes:
    """Compress text or numbers. Bytes of equal weight in all numbers come to lie side by side."""
    if isinstance(data, np.ndarray):
        data = data.view(np.uint8).reshape(len(data), data.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def expand(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd",
                         asbytes=True)


def expand_numbers(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(expand(data), np.uint8).reshape(size, -1).T.copy().view(dtype).ravel()


def squeeze_grams(found: np.ndarray) -> bytes:
    """Compress different grams in order."""
    return squeeze(np.diff(found, prepend=np.uint64(0)))


def expand_grams(data: bytes) -> np.ndarray:
    return np.cumsum(expand_numbers(data, np.uint64), dtype=np.uint64)


def grams(texts: Iterable[bytes], order: int) -> Iterator[np.ndarray]:
    """Every byte of the texts, and their ends, with the ``order`` bytes before each, as numbers.

    Their lowest byte is the symbol. Start markers come along as symbols, to keep all positions.
    """
    start = bytes([START]) * order
    data = np.frombuffer(b"".join(start + t + bytes([END]) for t in texts), np.uint8)
    for at in range(order, len(data), WINDOW_BYTES):
        size = min(WINDOW_BYTES, len(data) - at)
        found = np.zeros(size, np.uint64)
        for back in range(order, -1, -1):
            found = found << np.uint64(8) | data[at - back:at - back + size]
        yield found


class GramCounts:
    """Sums of counts by gram. Parts wait until they are worth sorting together."""

    def __init__(self):
        self._parts, self._size, self._limit = [], 0, TASK_GRAMS

    def add(self, found: np.ndarray, numbers: np.ndarray) -> None:
        self._parts.append((found, numbers))
        self._size += len(found)
        if self._size > self._limit:
            self._limit = max(TASK_GRAMS, 2 * len(self.sums()[0]))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """The different grams in order, and their counts."""
        found = np.concatenate([_NONE, *(f for f, _ in self._parts)])
        numbers = np.concatenate([np.array([], np.int64), *(n for _, n in self._parts)])
        if len(found):
            order = np.argsort(found, kind="stable")
            found, numbers = found[order], numbers[order]
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            found, numbers = found[first], np.add.reduceat(numbers, first)
        self._parts, self._size = [(found, numbers)], len(found)
        return found, numbers

    def is_large(self) -> bool:
        return self._limit > TASK_GRAMS


def different(found: np.ndarray) -> np.ndarray:
    """The different grams in order. (Faster than numpy's own function, which hashes.)"""
    found = np.sort(found)
    return found[np.r_[True, found[1:] != found[:-1]][:len(found)]]


def all_grams(texts: list[bytes], order: int) -> pa.ChunkedArray:
    return pa.chunked_array(map(pa.array, grams(texts, order)), pa.uint64())


def different_grams(texts: list[bytes], order: int) -> np.ndarray:
    """The different contexts with a symbol in the texts, in order."""
    found = np.sort(all_grams(texts, order).unique().to_numpy())
    return found[found & np.uint64(255) != START]


def text_sums(texts: list[bytes], order: int,
              values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """For each text, the sum of its grams' values. ``values`` gives those of all different ones in
    order."""
    coded = all_grams(texts, order).dictionary_encode()
    found = coded.chunk(0).dictionary.to_numpy()
    by_gram = np.argsort(found)
    by_gram = by_gram[found[by_gram] & np.uint64(255) != START]  # start markers count nothing
    value = np.zeros(len(found))
    value[by_gram] = values(found[by_gram])
    starts = np.cumsum([0, *(len(t) + 1 + order for t in texts[:-1])])
    return np.add.reduceat(np.concatenate([value[c.indices.to_numpy()] for c in coded.chunks]),
                           starts)


def split_words(texts: list[bytes]) -> pa.ListArray:
    """The words of each text; a text without words has one that is empty."""
    return pc.split_pattern(pa.array(texts, pa.binary()), " ")


def gram_slices(found: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the grams that each slice holds."""
    to = mix(found >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(slices)
    order = np.argsort(to, kind="stable")
    first = np.flatnonzero(np.diff(to[order], prepend=slices))
    for part in np.split(order, first[1:]) if len(order) else []:
        yield int(to[part[0]]), part


def word_slices(words: Iterable[bytes], slices: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of each slice. Their slices are numbered after those of the grams."""
    parts: dict[int, list[bytes]] = {}
    for word in filter(None, words):
        parts.setdefault(slices + crc32(word) % slices, []).append(word)
    yield from parts.items()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                           names=["slice", "block", "keys", "numbers"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def train_context_model(docs: DataFrame, text: str = "text", order: int = ORDER) -> ContextModel:
    """Learn from all texts of ``docs``; contexts have up to ``order`` (2 to 7) bytes."""
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(slice_count(docs.sparkSession), size // SLICE_BYTES)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, words, texts_seen = GramCounts(), Counter(), 0

        def grams_out() -> pa.RecordBatch:
            keys, numbers = tally.sums()
            return _batch([(s, -1, squeeze_grams(keys[part]), squeeze(numbers[part]))
                           for s, part in gram_slices(keys, slices)])

        def words_out() -> pa.RecordBatch:
            return _batch([(s, -1, squeeze(b" ".join(part)),
                            squeeze(np.array([words[w] for w in part], np.int64)))
                           for s, part in word_slices(words, slices)])

        for block in text_blocks((None, t.as_py()) for b in batches for t in b.column(0)):
            texts_seen += len(block)
            texts = [text for _, text in block]
            found, times = split_words(texts).flatten().value_counts().flatten()
            for word, n in zip(found.to_pylist(), times.to_pylist(), strict=True):
                words[word] += n
            found, times = all_grams(texts, order).value_counts().flatten()
            real = found.to_numpy() & np.uint64(255) != START
            tally.add(found.to_numpy()[real], times.to_numpy()[real])
            if tally.is_large():
                yield grams_out()
                tally = GramCounts()
            if len(words) > TASK_WORDS:
                yield words_out()
                words.clear()
        yield grams_out()
        yield words_out()
        yield _batch([(2 * slices, -1, squeeze(b""), squeeze(np.array([texts_seen])))])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, parts in groupby(_rows(batches), key=lambda row: row[0]):
            if number < slices:
                tally = GramCounts()
                for _, _, found, times in parts:
                    tally.add(expand_grams(found), expand_numbers(times, np.int64))
                keys, numbers = tally.sums()
                yield _batch([(number, -1, squeeze_grams(keys), squeeze(numbers))])
            else:
                counts: Counter[bytes] = Counter()
                for _, _, more, times in parts:
                    for word, n in zip(expand(more).split(b" "),
                                       expand_numbers(times, np.int64).tolist(), strict=True):
                        counts[word] += n
                yield _batch([(number, -1, squeeze(b" ".join(counts)),
                               squeeze(np.array(list(counts.values()), np.int64)))])

    table = stored(texts.mapInArrow(count, _RECORD).repartition(slices, "slice")
                   .sortWithinPartitions("slice").mapInArrow(add, _RECORD), "context-model")

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums = np.zeros(1 << 16, np.int64), Counter()
        for number, _, keys, numbers in _rows(batches):
            if number < slices:
                found = different(expand_grams(keys) & np.uint64(0xFFFFFF))
                pairs += np.bincount((found & np.uint64(0xFFFF)).astype(int), minlength=1 << 16)
            else:
                count = expand_numbers(numbers, np.int64)
                sums[-1] += int(count.sum())  # the last slice holds the number of text ends
                sums[-2] += int(np.count_nonzero(count))
                sums[-3] += int(count.sum()) if number == 2 * slices else 0
        seen = np.flatnonzero(pairs)
        yield pa.record_batch([pa.array([*seen.tolist(), *sums], pa.int32()),
                               pa.array([*pairs[seen].tolist(), *sums.values()], pa.int64())],
                              names=["what", "n"])

    # At most one row for each pair of bytes, and the three sums.
    sums = {row["what"]: row["n"] for row in table.mapInArrow(sum_up, "what int, n long")
            .groupBy("what").agg(F.sum("n").alias("n")).collect()}
    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in sums.items():
        if pair >= 0:
            pairs[pair] = n
    return ContextModel(table, slices, order, pairs, sums.get(-3, 0), sums.get(-1, 0),
                        sums.get(-2, 0))


def text_blocks(texts: Iterable[tuple[int | None, bytes | None]]
                ) -> Iterator[list[tuple[int | None, bytes]]]:
    """Texts with their ids, made plain, in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for own, text in texts:
        block.append((own, plain(text)))
        size += len(text or b"") + 1
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class Level:
    """Contexts of one length: their symbols, and what a longer context leaves of them."""

    def __init__(self, found: np.ndarray, numbers: np.ndarray):
        self.grams, self.numbers = found, numbers.astype(float)
        contexts = found >> np.uint64(8)
        self.first = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]][:len(found)])
        self.contexts = contexts[self.first]
        self.total = self._sum(self.numbers)
        self.symbols = np.diff(np.r_[self.first, len(found)]).astype(float)

    def _sum(self, numbers: np.ndarray) -> np.ndarray:
        return np.add.reduceat(numbers, self.first) if len(self.first) else np.array([])

    def covers(self, shorter: Level, mask: np.uint64) -> None:
        """Note how much of each context's next shorter one its own symbols make up."""
        self.covered = self._sum(shorter.numbers[np.searchsorted(shorter.grams,
                                                                 self.grams & mask)])


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is, and whether it is there at all."""
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


class ContextTrie:
    """One slice of the trie, with all contexts shorter than two bytes."""

    def __init__(self, found: np.ndarray, numbers: np.ndarray, pairs: np.ndarray, order: int):
        self.levels = [Level(found, numbers)]
        for length in range(order - 1, 1, -1):
            self.levels.append(Level(*np.unique(self.levels[-1].grams & self._mask(length),
                                                return_counts=True)))
        seen = np.flatnonzero(pairs)
        self.levels.append(Level(seen.astype(np.uint64), pairs[seen]))
        self.levels.append(Level(*np.unique(seen.astype(np.uint64) & np.uint64(255),
                                            return_counts=True)))
        for i, level in enumerate(self.levels[:-1]):
            level.covers(self.levels[i + 1], self._mask(order - i - 1))

    @staticmethod
    def _mask(length: int) -> np.uint64:
        """Keeps a symbol and ``length`` bytes before it."""
        return np.uint64((1 << 8 * (length + 1)) - 1)

    def log10(self, wanted: np.ndarray) -> np.ndarray:
        """The log probability of each gram's symbol after its context."""
        result, rest = np.zeros(len(wanted)), np.arange(len(wanted))
        covered, excluded = np.zeros(len(wanted)), np.zeros(len(wanted))
        for i, level in enumerate(self.levels):
            if not len(level.grams):
                continue
            own = wanted[rest] & self._mask(len(self.levels) - 1 - i)
            at, known = find(level.contexts, own >> np.uint64(8))
            left = np.where(known, level.total[at] - covered, 0)
            symbols = np.where(known, level.symbols[at] - excluded, 0)
            gram, seen = find(level.grams, own)
            escape = ~seen & (symbols > 0)
            # Half an occurrence of every symbol is kept for those not seen.
            result[rest[seen]] += np.log10((level.numbers[gram[seen]] - 0.5) / left[seen])
            result[rest[escape]] += np.log10(0.5 * symbols[escape] / left[escape])
            # Only symbols not found yet go on to shorter contexts.
            rest, at, known = rest[~seen], at[~seen], known[~seen]
            if i < len(self.levels) - 1:
                covered = np.where(known, level.covered[at], 0)
            excluded = np.where(known, level.symbols[at], 0)
        result[rest] -= np.log10(np.maximum(SYMBOLS - excluded, 1))
        return result


def score_texts(docs: DataFrame, model: ContextModel, row_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Scores of every text: its id, ``n_tokens`` (words and the end), ``n_known`` of them that the
    training texts hold, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its tokens drawn
    one by one as often as in training, 0.1 added to each count. Rows that repeat an id are scored
    each; rows without an id are left out.
    """
    slices, order, pairs = model.slices, model.order, model.pairs

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        rows = ((own.as_py(), t.as_py()) for b in batches for own, t in zip(*b.columns, strict=True))
        for number, block in enumerate(text_blocks(rows), number):
            yield _batch([(-1, number, squeeze(b"\n".join(text for _, text in block)),
                           squeeze(np.array([own for own, _ in block], np.int64)))])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, number, joined, _ in _rows(batches):
            texts = expand(joined).split(b"\n")
            found = different_grams(texts, order)
            words = split_words(texts).flatten().unique().to_pylist()
            yield _batch([(s, number, squeeze_grams(found[part]), b"")
                          for s, part in gram_slices(found, slices)]
                         + [(s, number, squeeze(b" ".join(part)), b"")
                            for s, part in word_slices(words, slices)])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in groupby(_rows(batches), key=lambda row: row[0]):
            trie, counts = None, {}
            for _, block, keys, numbers in rows:
                keys = expand_grams(keys) if number < slices else expand(keys).split(b" ")
                if block == -1:  # the model's own part comes first, if it has one
                    numbers = expand_numbers(numbers, np.int64)
                    if number < slices:
                        trie = ContextTrie(keys, numbers, pairs, order)
                    else:
                        counts = dict(zip(keys, numbers.tolist(), strict=True))
                    continue
                if number < slices:
                    trie = trie or ContextTrie(_NONE, np.array([], np.int64), pairs, order)
                    found = trie.log10(keys).astype(np.float32)
                else:
                    found = np.array([counts.get(w, 0) for w in keys], np.int64)
                yield _batch([(number, block, b"", squeeze(found))])

    ends, tokens, distinct = model.texts, model.tokens, model.distinct_tokens

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def log_share(count: np.ndarray) -> np.ndarray:
            return np.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))

        for _, rows in groupby(_rows(batches), key=lambda row: row[1]):
            _, _, joined, own = next(rows)  # the text comes before all answers
            answers = {number: numbers for number, _, _, numbers in rows}
            texts = expand(joined).split(b"\n")

            def logs(found: np.ndarray) -> np.ndarray:
                result = np.zeros(len(found))
                for number, part in gram_slices(found, slices):
                    result[part] = expand_numbers(answers[number], np.float32)
                return result

            score = text_sums(texts, order, logs)
            split = split_words(texts)
            coded = split.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            counts = {b"": 0}
            for number, part in word_slices(words, slices):
                counts.update(zip(part, expand_numbers(answers[number], np.int64).tolist(),
                                  strict=True))
            count = np.array([counts[w] for w in words])
            real = np.array([w != b"" for w in words])

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values[coded.indices.to_numpy()],
                                       split.offsets.to_numpy()[:-1])

            yield pa.record_batch(
                [pa.array(expand_numbers(own, np.int64)),
                 pa.array(by_text(real.astype(np.int64)) + 1),
                 pa.array(by_text((count > 0).astype(np.int64)) + int(ends > 0)),
                 pa.array(by_text(np.where(real, log_share(count), 0)) + log_share(np.array(ends))),
                 pa.array(score)],
                names=["id", "n_tokens", "n_known", "base_score", "score"])

    blocks = stored(docs.select(F.col(row_id).cast("long"), F.col(text).cast("binary"))
                    .where(F.col(row_id).isNotNull()).mapInArrow(join, _RECORD), "text-blocks")
    answers = (blocks.mapInArrow(ask, _RECORD)
               .unionByName(model.table.where(f"slice < {2 * slices}"))
               .repartition(slices, "slice").sortWithinPartitions("slice", "block")
               .mapInArrow(answer, _RECORD))
    scored = (blocks.unionByName(answers)
              .repartition(slices, "block").sortWithinPartitions("block", "slice")
              .mapInArrow(add_up, "id long, n_tokens long, n_known long, base_score double, "
                                  "score double"))
    return scored.withColumnRenamed("id", row_id)
