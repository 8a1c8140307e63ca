"""Near copies by an exact Jaccard join on word n-grams.

Two sets are close enough only if few elements are in one of them alone. The universe of elements is
therefore hashed into more segments than that number, by a partition for each band of set sizes: a
close pair then agrees in some segment, or differs there by one element. Each set publishes the
cheapest segments that make this certain: segments of rare elements first, then the same with any
one element deleted, and elements that very many documents share last. Sets that meet are compared,
first by sketches that bound their difference, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.llm.components import connected_components
from vodlake.llm.slices import BYTE_VALUES, PACKED, map_slices, mix, pack_slices, slice_count
from vodlake.llm.storage import stored

WORDS = 5
# Elements in at least this share of the documents are common. There are at most (mean set size) /
# share of them, however many documents there are.
COMMON_SHARE = 0.005
CHUNK_BYTES = 1 << 18
# Sets that meet in a segment and are in different components are compared in blocks of this size.
BLOCK = 4096
# A set of n elements has a sketch of over 4 * n bits, within these bounds as powers of two.
LEAST_BITS, MOST_BITS = 6, 20

MEETING = np.dtype([("signature", "<u8"), ("node", "<i8")])
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BASE = 0x9E3779B97F4A7C15 | 3


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and a hash of each word."""
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * _powers(_BASE, len(data))))
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return starts, mix((sums[ends] - sums[starts]) * back[starts])


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different word n-grams of each text, in order, and whose they are.

    A text with fewer words has one element, its whole sequence; one without words has none.
    """
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    starts, hashes = word_hashes(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.minimum(counts, words)[owner]
    padded = np.append(hashes, np.zeros(words, np.uint64))
    grams = size.astype(np.uint64)
    for i in range(words):
        grams = mix(grams + np.where(i < size, padded[i:i + len(owner)], np.uint64(0)))
    whole = place + size <= counts[owner]
    grams, owner = grams[whole], owner[whole]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[:len(grams)]
    return grams[new], owner[new]


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(values))
    ends = np.searchsorted(owner, np.arange(n), "right")
    return total[ends] - total[np.append(0, ends[:-1])]


def node_ids(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """A hash of each whole set: texts with the same set are one node."""
    return mix(_sums(mix(grams ^ np.uint64(_BASE)), owner, n)).view(np.int64)


def segment_count(level: np.ndarray) -> np.ndarray:
    """Segments for sets of 2**level elements and up to twice as many. Of sets below 64 elements
    each element is a segment of its own."""
    return np.where(level < 6, 1 << 62, 3 << np.maximum(level - 2, 0))


def signatures(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, common: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What each set publishes, and whose it is. Two sets whose intersection is at least ``percent``
    of their union share a signature."""
    level = np.maximum(np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64), 5)
    limit = (2 << level) - 1  # the largest size in the own band
    largest = sizes * 100 // percent  # that a partner can have
    is_common = np.isin(grams, common)
    signed, whose = [], []
    for up in (0, 1):
        partner = np.minimum(largest, limit) if up == 0 else largest
        differ = (sizes + partner) * (100 - percent) // (100 + percent)
        takes_part = (sizes > 0) & ((up == 0) | (largest > limit))
        need = np.where(takes_part, differ + 1, 0)
        mine = takes_part[owner]
        doc, value = owner[mine], grams[mine]
        if not len(doc):
            continue
        band = (level + up)[doc]
        segment = mix(value + band.astype(np.uint64)) % segment_count(band).astype(np.uint64)
        segment |= is_common[mine].astype(np.uint64) << np.uint64(63)
        order = np.lexsort((segment, doc))
        doc, value, segment, band = doc[order], mix(value[order]), segment[order], band[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (segment[1:] != segment[:-1]))
        starts = np.flatnonzero(new)
        lengths = np.diff(starts, append=len(doc))
        whole = np.add.reduceat(value, starts)
        name = mix(segment[starts] * np.uint64(_BASE) + band[starts].astype(np.uint64))
        # Whole segments and, for those with two elements or more, their one-deletion neighbours.
        several = np.flatnonzero(lengths > 1)
        group = np.concatenate([np.arange(len(starts)), several])
        cost = (segment[starts] >> np.uint64(63)).astype(np.int64)[group] * 2
        cost[len(starts):] += 1
        order = np.lexsort((group, cost, doc[starts][group]))
        of = doc[starts][group][order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        short = np.bincount(of, minlength=len(sizes)) < need
        if short.any():
            raise ValueError(f"a set of {sizes[short][0]} elements fills too few segments")
        chosen = order[rank < need[of]]
        exact = group[chosen[chosen < len(starts)]]
        signed.append(mix(whole[exact] ^ name[exact]))
        whose.append(doc[starts][exact])
        deleted = np.zeros(len(starts), bool)
        deleted[group[chosen[chosen >= len(starts)]]] = True
        at = np.repeat(np.arange(len(starts)), lengths)
        out = np.flatnonzero(deleted[at])
        signed.append(mix((whole[at[out]] - value[out]) ^ name[at[out]]))
        whose.append(doc[out])
    if not signed:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(signed), np.concatenate(whose)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of about ``CHUNK_BYTES`` at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for own, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(own)
            texts.append(body.as_py())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if texts:
            yield ids, texts


def parity_sketches(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Bits that tell whether an odd number of each set's elements hash to them.

    Where the bits of two sets differ, some element is in one set alone, so the number of different
    bits is at most that of such elements, and close to it.
    """
    bits = np.clip(np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 3,
                   LEAST_BITS, MOST_BITS)
    ends = np.cumsum(1 << bits)
    at = (ends - (1 << bits))[owner] + (grams & ((1 << bits[owner]) - 1).astype("u8")).astype("i8")
    packed = np.packbits(np.bincount(at, minlength=ends[-1]) & 1 == 1)
    return [part.tobytes() for part in np.split(packed, ends[:-1] // 8)]


def folded(sketch: bytes, length: int) -> np.ndarray:
    """The sketch of the same set with ``length`` bytes, as 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, length // 8), axis=0)


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's node, set size and sketch; then the n-grams common in what was read."""
    seen, total = [], 0
    for ids, texts in _chunks(batches):
        n = len(texts)
        grams, owner = shingle_sets(texts)
        sizes = np.bincount(owner, minlength=n)
        values, times = np.unique(grams, return_counts=True)
        often = times >= COMMON_SHARE * n
        seen.append((values[often & (times > 1)].view(np.int64), times[often & (times > 1)]))
        total += n
        yield pa.record_batch([
            pa.array(ids, pa.int64()), pa.array(node_ids(grams, owner, n), mask=sizes == 0),
            pa.array(sizes, pa.int64()),
            pa.array(parity_sketches(grams, owner, sizes), pa.binary()),
            pa.nulls(n, pa.int64())], names=["doc", "node", "size", "sketch", "gram"])
    if seen:
        values = np.concatenate([v for v, _ in seen])
        values, at = np.unique(values, return_inverse=True)
        times = np.bincount(at, np.concatenate([t for _, t in seen]), len(values)).astype(np.int64)
        keep = times >= COMMON_SHARE * total / 2
        n = int(keep.sum())
        yield pa.record_batch([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                               pa.array(times[keep]), pa.nulls(n, pa.binary()),
                               pa.array(values[keep])],
                              names=["doc", "node", "size", "sketch", "gram"])


def meet(found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with a common signature: each set of a group with the group's first. Groups of
    three or more are listed too, once for all signatures of the same sets: a hash of these as
    ``meeting``, each set, and their number."""
    found = np.unique(found)
    starts = np.flatnonzero(np.append(True, found["signature"][1:] != found["signature"][:-1]))
    sizes = np.diff(starts, append=len(found))
    first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    node = found["node"]
    later = np.arange(len(found)) > first
    pairs = np.unique(np.stack([node[first], node])[:, later], axis=1)
    yield pa.record_batch([pa.nulls(pairs.shape[1], pa.int64()), pa.array(pairs[0]),
                           pa.array(pairs[1])], names=["meeting", "a", "b"])
    members = mix(np.add.reduceat(mix(node.view(np.uint64)), starts)) if len(node) else starts
    once = np.zeros(len(starts), bool)
    once[np.unique(members, return_index=True)[1]] = True
    large = np.repeat(once & (sizes > 2), sizes)
    yield pa.record_batch([pa.array(np.repeat(members, sizes)[large].view(np.int64)),
                           pa.array(node[large]), pa.array(size[large])],
                          names=["meeting", "a", "b"])


def link_near_copies(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked if the intersection of their sets of five-word n-grams is at least
    ``percent`` of the union. One row per document: its id, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest id in its group). Letters A to Z are lower-cased; words end at
    ASCII white space. A NULL text or one without words is linked with nothing. Ids are whole
    numbers, unique and not NULL.
    """
    slices = slice_count(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    described = stored(rows.mapInArrow(
        describe, "doc long, node long, size long, sketch binary, gram long"), "described")
    profiles = described.where("doc IS NOT NULL").drop("gram")
    least = COMMON_SHARE * profiles.count() / 2
    # At most 2 * (mean set size) / COMMON_SHARE rows.
    common = np.array([r.gram for r in described.where("gram IS NOT NULL").groupBy("gram")
                       .agg(F.sum("size").alias("n")).where(F.col("n") >= max(least, 3))
                       .select("gram").collect()], np.int64).view(np.uint64)
    nodes = stored(profiles.where("size > 0").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"),
        F.first("sketch").alias("sketch")), "nodes")

    def publish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            grams, owner = shingle_sets(texts)
            found, whose = signatures(grams, owner, np.bincount(owner, minlength=len(texts)),
                                      common, percent)
            records = np.zeros(len(found), MEETING)
            records["signature"] = found
            records["node"] = node_ids(grams, owner, len(texts))[whose]
            records = np.unique(records)
            yield pack_slices(records, records["signature"], slices)

    met = stored(map_slices(rows.mapInArrow(publish, PACKED), slices, MEETING,
                            "meeting long, a long, b long", meet), "met")

    def side(end: str) -> DataFrame:
        return nodes.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"),
                            F.col("sketch").alias(f"sketch_{end}"))

    def may_link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for one, other, size in zip(
                    batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist(),
                    (batch["size_a"].to_numpy() + batch["size_b"].to_numpy()).tolist(),
                    strict=True):
                length = min(len(one), len(other))
                apart = int(np.bitwise_count(folded(one, length) ^ folded(other, length)).sum())
                near.append(apart * (100 + percent) <= size * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are linked, by their whole sets."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = ends.join(nodes, "node").select("doc", "node")

        def read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in _chunks(batches):
                grams, owner = shingle_sets(texts)
                cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(
                    [part.tobytes() for part in np.split(grams, cuts)], pa.binary())],
                    names=["node", "grams"])

        sets = stored(rows.join(wanted, "doc").select("node", "text")
                      .mapInArrow(read_sets, "node long, grams binary"), "sets")

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = []
                for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True):
                    a, b = (np.frombuffer(x.as_py(), "<u8") for x in (a, b))
                    both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                    linked.append(100 * both >= percent * (len(a) + len(b) - both))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(end),
                                           F.col("grams").alias(f"grams_{end}")), end)
        return pairs.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long")

    pairs = met.where("meeting IS NULL").select("a", "b").distinct()
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                  .mapInArrow(may_link, "a long, b long"), "near")
    links = stored(verified(near), "linked")
    components = connected_components(links)

    blocks = (F.col("n") / BLOCK).cast("int") + 1

    def tiles(components: DataFrame) -> DataFrame:
        """The groups that are not one component yet, in blocks that each meet each other."""
        large = (met.where("meeting IS NOT NULL")
                 .select("meeting", F.col("a").alias("node"), F.col("b").alias("n")).distinct()
                 .join(components, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        split = stored(large.groupBy("meeting").agg(F.min("component").alias("low"),
                                                    F.max("component").alias("high"))
                       .where("low != high").select("meeting"), "split")
        return (large.join(split, "meeting").join(nodes.drop("doc"), "node")
                .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .select(F.xxhash64("meeting", F.least("own", "other"), F.greatest("own", "other"))
                        .alias("tile"), "node", "component", "size", "sketch"))

    def cross(batches: Iterable[pa.RecordBatch], closest: bool) -> Iterator[pa.RecordBatch]:
        """Pairs of sets in different components that may be linked; if ``closest``, only the most
        likely one of each set."""
        tile, parts = None, []

        def pairs_of(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("size")
            node, component = table["node"].to_numpy(), table["component"].to_numpy()
            size, sketch = table["size"].to_numpy(), table["sketch"].to_pylist()
            # Only sets up to this one are small enough for a link.
            last = np.searchsorted(size, size * 100 // percent, "right")
            found, rows, first = [], np.zeros((0, 0), np.uint64), 0
            for i in range(len(node) - 1):
                length = len(sketch[i])
                if rows.shape[1] != length // 8:
                    rows, first = np.stack([folded(c, length) for c in sketch[i:]]), i
                rest = i + 1 + np.flatnonzero(component[i + 1:last[i]] != component[i])
                differ = rows[rest - first] ^ rows[i - first]
                apart = np.bitwise_count(differ).sum(1, dtype=np.int64)
                if closest and len(rest):
                    rest, apart = rest[[apart.argmin()]], apart[[apart.argmin()]]
                hits = rest[apart * (100 + percent) <= (size[rest] + size[i]) * (100 - percent)]
                found.append(np.stack([np.full(len(hits), node[i]), node[hits]]))
            found = np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0)
            return pa.record_batch([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

        for batch in batches:
            tiles = batch["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if parts and tiles[a] != tile:
                    yield pairs_of(pa.Table.from_batches(parts))
                    parts = []
                tile = tiles[a]
                parts.append(batch.slice(a, b - a))
        if parts:
            yield pairs_of(pa.Table.from_batches(parts))

    # Likely links first: they join most components, which leaves few pairs to compare in full.
    for closest in (True, False):
        more = stored(tiles(components).repartition(slices, "tile").sortWithinPartitions("tile")
                      .mapInArrow(partial(cross, closest=closest), "a long, b long").distinct(),
                      "more")
        if not more.isEmpty():
            links = stored(links.unionByName(verified(more)), "linked")
            components = connected_components(links)

    labelled = nodes.select("node", "doc").join(components, "node", "left") \
                    .withColumn("component", F.coalesce("component", "node"))
    smallest = stored(labelled.groupBy("component").agg(F.min("doc").alias("component_id")),
                      "smallest")
    classes = stored(labelled.join(smallest, "component").select("node", "component_id"), "classes")
    return (profiles.join(classes, "node", "left")
            .select(F.col("doc").alias(doc_id), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc").alias("component_id")))
