"""Packing documents into token sequences of one length with little padding.

A document longer than a sequence is cut into full sequences and a rest. The rests fill sequences
by minimum bin slack: the longest rest opens a sequence, and subset-sum dynamic programming over a
bit set picks the rests that bring it closest to its capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.llm.bpe_codec import encoded_pieces, load_encoding

CAPACITY = 2048
# Rests a task holds at a time to choose from.
POOL = 4096
# What the tokenizer takes as one token wherever a text holds it.
SPECIAL_TOKENS = (("<|endoftext|>", 50256),)


def closest_fill(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, none used more often than ``counts`` allows, whose sum comes closest to
    ``room`` without passing it.

    Bit s of a state says that the lengths seen so far can add up to s. Lengths are tried from the
    longest down, in powers of two of their number, until some sum meets ``room``; the states are
    then walked back to tell how often each length was taken.
    """
    mask = (1 << (room + 1)) - 1
    state, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0 and not state >> room & 1:
            take = min(times, left)
            steps.append((state, length, take))
            state |= state << length * take & mask
            left, times = left - take, times * 2
        if state >> room & 1:
            break
    total, chosen = state.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def fill_sequences(pool: dict[int, list], capacity: int, keep: int = 0) -> Iterator[list]:
    """Take pieces out of ``pool`` (lists of pieces by length) and yield them a sequence at a time,
    until at most ``keep`` pieces are left."""
    counts = {n: len(pieces) for n, pieces in pool.items() if pieces}
    left = sum(counts.values())
    while left > keep:
        longest = max(counts)
        counts[longest] -= 1
        chosen = [longest, *closest_fill(counts, capacity - longest)]
        counts[longest] += 1
        yield [pool[n].pop() for n in chosen]
        for n in chosen:
            counts[n] -= 1
            if not counts[n]:
                del counts[n]
        left -= len(chosen)


def pack(docs: DataFrame, ranks_path: str, end_id: int = 1, capacity: int = CAPACITY,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    A document's tokens are those of its whole text and ``end_id``; an empty or NULL text has only
    the latter. One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Rows that repeat an id are packed as documents of their own. Only
    the last sequences of a task may be far from full. Columns besides the two named play no part.

    Each task packs what it reads: no document is shuffled, and the pool of open rests is bounded.
    """
    width = 4
    fields = [(doc_id, docs.schema[doc_id].dataType.simpleString()), ("start", "bigint"),
              ("length", "bigint"), ("ids", "binary"), ("doc_tokens", "bigint"),
              ("sequence_id", "bigint"), ("offset", "bigint")]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in fields)
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path, SPECIAL_TOKENS)
        # Sequences of different tasks never share an id.
        next_sequence = TaskContext.get().partitionId() << 40
        pool: dict[int, list] = defaultdict(list)
        waiting = 0
        rows: list[tuple] = []
        kind = None

        def put(pieces: list[tuple]) -> None:
            nonlocal next_sequence
            offset = 0
            for doc, start, ids, total in pieces:
                length = len(ids) // width
                rows.append((doc, start, length, ids, total, next_sequence, offset))
                offset += length
            next_sequence += 1

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
            kinds = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            rows.clear()
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                   names=[name for name, _ in fields])

        for batch in batches:
            kind = batch.column(0).type
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [np.array(ids, "<u4").tobytes() for ids in encoded_pieces(
                    encoding, body.as_py() or "", partial(encoding.encode, allowed_special="all"))]
                ids = b"".join([*found, end])
                total = len(ids) // width
                full = total - total % capacity
                for start in range(0, full, capacity):
                    put([(doc, start, ids[start * width:(start + capacity) * width], total)])
                if full < total:
                    pool[total - full].append((doc, full, ids[full * width:], total))
                    waiting += 1
                if waiting >= POOL:
                    for pieces in fill_sequences(pool, capacity, keep=POOL // 4):
                        waiting -= len(pieces)
                        put(pieces)
                if len(rows) >= POOL:
                    yield out()
        for pieces in fill_sequences(pool, capacity):
            put(pieces)
        if rows:
            yield out()

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(place, schema)
