"""Removing passages that repeat anywhere in a collection, to the byte.

A string of ``length`` bytes repeats if it also starts elsewhere. Each one is assigned to the spot
within it whose short hash is smallest, its anchor, so equal strings always share an anchor, and
neighbouring ones mostly do too. The stretch of text behind an anchor is then settled in one of two
ways: it occurs as a whole somewhere else, or it goes with all different stretches of its anchor
into one shard, whose suffix array and common prefixes show which strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlake.llm.slices import BYTE_VALUES, PACKED, map_slices, mix, pack_slices, slice_count
from vodlake.llm.storage import stored
from vodlake.llm.suffix_sort import permuted_common_prefixes, suffix_array

REPEAT_BYTES = 200
# Bytes under a hash; a power of two.
GRAM_BYTES = 32
# Text that is searched for anchors, or sorted, at a time.
CHUNK_BYTES, SHARD_BYTES = 1 << 18, 1 << 18

STRETCH = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("start", "<i8"),
                    ("end", "<i8")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM_BYTES`` bytes from each position on."""
    hashes, width = BYTE_VALUES[data], 1
    while width < GRAM_BYTES:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    return mix(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    count = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max,
                                       values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def stretches(texts: list[bytes], docs: list[int], length: int) -> np.ndarray:
    """For each anchor of each text, the bytes of all strings that belong to it."""
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < length:
        return np.zeros(0, STRETCH)
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    # The position settles equal hashes: the first in a string is its anchor.
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (window_minima(ranked, length - GRAM_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype("i8")
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[owner]
    anchor[~inside] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[anchor[first] >= 0], last[anchor[first] >= 0]
    found = np.zeros(len(first), STRETCH)
    found["anchor"] = hashes[anchor[first]]
    found["content"] = np.frombuffer(
        b"".join(hashlib.blake2b(data[a:b], digest_size=8).digest()
                 for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)), "<u8")
    found["doc"] = np.array(docs, np.int64)[owner[first]]
    begin = (ends - [len(t) for t in texts])[owner[first]]
    found["start"] = first - begin
    found["end"] = last + length - begin
    return found


def settle(found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches that occur twice or more, and one of each that must be compared with others.

    ``anchor`` is NULL for the former: all of their bytes repeat.
    """
    found = found[np.lexsort((found["start"], found["doc"], found["content"], found["anchor"]))]
    new_anchor = np.append(True, found["anchor"][1:] != found["anchor"][:-1])
    new = new_anchor | np.append(True, found["content"][1:] != found["content"][:-1])
    times = np.diff(np.flatnonzero(new), append=len(found))
    again = np.repeat(times > 1, times)
    # Anchors with one content have nothing to compare, whether it repeats or not.
    contents = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))
    open_ = new & np.repeat(contents > 1, np.diff(np.flatnonzero(new_anchor), append=len(found)))
    for part, is_open in ((found[again], False), (found[open_], True)):
        anchors = part["anchor"].view("<i8")
        yield pa.record_batch([
            pa.array(part["doc"]), pa.array(part["start"]), pa.array(part["end"]),
            pa.array(anchors, mask=np.full(len(part), not is_open))],
            names=["doc", "start", "end", "anchor"])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def repeats_in_shard(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """The spans of each text covered by strings that start twice or more in the shard."""
    # Each text ends with a symbol that no byte has.
    data = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.uint16) + 1, 0)
                           for t in texts])
    before, common = permuted_common_prefixes(data, suffix_array(data))
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    at = np.flatnonzero((common >= length) & (np.arange(len(data)) + length < ends[owner]))
    at = np.unique(np.append(at, before[at]))
    if not len(at):
        return
    begin = ends - [len(t) + 1 for t in texts]
    first = np.flatnonzero(np.append(True, (np.diff(at) > length) | (np.diff(owner[at]) > 0)))
    last = np.append(first[1:], len(at)) - 1
    for a, b in zip(at[first].tolist(), at[last].tolist(), strict=True):
        yield int(owner[a]), int(a - begin[owner[a]]), int(b + length - begin[owner[a]])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = REPEAT_BYTES) -> DataFrame:
    """For each document with repeats, the byte spans to remove: ``doc``, ``starts``, ``ends``."""
    slices = slice_count(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"),
                       F.col(text).cast("binary").alias("text")).where(
                           F.octet_length("text") >= length)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, ids, size = [], [], [], 0
            for doc, body in zip(batch.column(0), batch.column(1), strict=True):
                texts.append(body.as_py())
                ids.append(-1 if doc.as_py() is None else doc.as_py())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    found.append(stretches(texts, ids, length))
                    texts, ids, size = [], [], 0
            if texts:
                found.append(stretches(texts, ids, length))
            all_found = np.concatenate(found) if found else np.zeros(0, STRETCH)
            yield pack_slices(all_found, all_found["anchor"], slices)

    spans = stored(map_slices(rows.mapInArrow(search, PACKED), slices, STRETCH,
                              "doc long, start long, end long, anchor long", settle), "stretches")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort whole anchors together until they fill a shard."""
        texts: list[bytes] = []
        places: list[tuple[int, int]] = []
        size, anchor = 0, None

        def out() -> pa.RecordBatch:
            found = [(places[i][0], places[i][1] + a, places[i][1] + b)
                     for i, a, b in repeats_in_shard(texts, length)]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                   names=["doc", "start", "end"])

        for batch in batches:
            for own, doc, start, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != anchor and size >= SHARD_BYTES:
                    yield out()
                    texts, places, size = [], [], 0
                anchor = own
                texts.append(body)
                places.append((doc, start))
                size += len(body)
        if texts:
            yield out()

    # Only texts with open stretches are read again; what is cut out of them is short.
    open_ = (spans.where("anchor IS NOT NULL").groupBy("doc")
             .agg(F.collect_list(F.struct("anchor", "start", "end")).alias("open")))
    cut = (rows.join(open_, "doc").select("doc", "text", F.explode("open").alias("o"))
           .select("o.anchor", "doc", "o.start",
                   F.substring("text", (F.col("o.start") + 1).cast("int"),
                               (F.col("o.end") - F.col("o.start")).cast("int")).alias("body")))
    compared = (cut.repartition(slices, "anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, "doc long, start long, end long"))
    whole = spans.where("anchor IS NULL").select("doc", "start", "end")
    return (whole.unionByName(compared).groupBy("doc")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = REPEAT_BYTES, out: str = "cut") -> DataFrame:
    """Add ``out`` to each document: ``kept`` (its other bytes, joined), ``n_removed``, ``n_spans``.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else in the
    collection, the same document included. A NULL text counts as empty. Ids are whole numbers and
    unique; a row without one keeps its text, though others count it as elsewhere. What is kept may
    begin or end inside a character.
    """
    spans = stored(repeated_spans(docs, doc_id, text, length), "spans").select(
        F.col("doc").alias("_spans_doc"), F.struct("starts", "ends").alias("_spans"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for body, a, b in zip(texts, starts, ends, strict=True):
            if a is None:
                rows.append((body, 0, 0))
                continue
            first, last = merged(np.asarray(a), np.asarray(b))
            edges = zip([0, *last.tolist()], [*first.tolist(), len(body)], strict=True)
            rows.append((b"".join(body[i:j] for i, j in edges), int((last - first).sum()),
                         len(first)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return (docs.join(spans, F.col(doc_id) == F.col("_spans_doc"), "left")
            .withColumn(out, cut(body, F.col("_spans.starts"), F.col("_spans.ends")))
            .drop("_spans_doc", "_spans"))


def whole_characters(data: Column) -> Column:
    """Bytes as text, without characters that a cut has left incomplete."""

    @F.pandas_udf("string")
    def text(parts: pd.Series) -> pd.Series:
        return parts.map(lambda b: b.decode(errors="ignore"))

    return text(data)
