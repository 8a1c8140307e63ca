"""Hard negatives for contrastive training, found with packed R-trees.

An anchor's positives are the rows of its own label that score highest against it. Its hard negatives
are rows of other labels that score nearly as high: within a window below a positive's score.

All vectors lie in R-trees of bounded size, packed by sort-tile-recursive ordering within each label.
A box around some vectors limits their inner products with an anchor from both sides. Every tree is
searched best first: boxes wait in a queue by their upper limit, and those outside the window, of the
wrong label or strictly below the worst row kept are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vodlake.llm.storage import stored

TREE_ROWS = 8192
LEAF_ROWS = 512
CHILDREN = 4       # boxes in one box of the level above
PROBE_ROWS = 256   # probes sent to a tree together

ANY = 1 << 62      # beyond every score

_ROWS = ["id", "label"]
_PROBES = ["id", "label", "positive_id", "least", "most"]
_BLOCK = "tree int, dims int, facts binary, vectors binary"


def usable(rows: DataFrame, row_id: str, vector: str, label: str, scale: float) -> DataFrame:
    """``id``, ``label`` and whole-number ``vector`` (components times ``scale``, rounded down) of the
    rows that have an id, a label, and a vector of finite numbers only."""
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & finite)
            .select("is_anchor", F.col(row_id).cast("long").alias("id"),
                    F.col(label).cast("long").alias("label"),
                    F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector")))


def packed_order(vectors: np.ndarray, first: int = 0) -> np.ndarray:
    """Sort-tile-recursive order: rows sorted by one coordinate and cut into slabs, each of which is
    sorted by the next coordinate, until a slab fills one leaf."""
    leaves = -(-len(vectors) // LEAF_ROWS)
    order = np.arange(len(vectors))
    if leaves < 2 or first == vectors.shape[1]:
        return order
    slabs = int(np.ceil(leaves ** (1 / (vectors.shape[1] - first))))
    order = np.argsort(vectors[:, first], kind="stable")
    size = -(-leaves // slabs) * LEAF_ROWS
    return np.concatenate([slab[packed_order(vectors[slab], first + 1)]
                           for slab in np.split(order, range(size, len(order), size))])


def blocks(rows: DataFrame, facts: list[str], size: int, pack: bool) -> DataFrame:
    """Blocks of up to ``size`` rows with vectors of one length: their ``facts`` (whole numbers) and
    vectors, within each label in packed order if ``pack``. ``tree`` is the partition."""

    def block(dims: int, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_list()).astype(np.int64).reshape(len(rows), dims)
        order = np.arange(len(rows))
        if pack:
            labels = rows["label"].to_numpy()
            by_label = np.argsort(labels, kind="stable")
            cuts = np.flatnonzero(np.diff(labels[by_label])) + 1
            order = np.concatenate([part[packed_order(vectors[part])]
                                    for part in np.split(by_label, cuts)])
        own = rows[facts].to_numpy(np.int64)[order]
        return pd.DataFrame([(TaskContext.get().partitionId(), dims, own.tobytes(),
                              vectors[order].tobytes())],
                            columns=["tree", "dims", "facts", "vectors"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for dims, more in batch.groupby(batch["vector"].map(len)):
                found = pd.concat([waiting.pop(dims), more]) if dims in waiting else more
                whole = len(found) // size * size
                for at in range(0, whole, size):
                    yield block(dims, found[at:at + size])
                if whole < len(found):
                    waiting[dims] = found[whole:]
        for dims, found in waiting.items():
            yield block(dims, found)

    return rows.select(*facts, "vector").mapInPandas(cut, _BLOCK)


def unpack(block: dict, facts: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns of facts and the vectors of a block."""
    vectors = np.frombuffer(block["vectors"], np.int64)
    own = np.frombuffer(block["facts"], np.int64).reshape(-1, facts)
    return own.T, vectors.reshape(len(own), block["dims"])


def small(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers as floating point if their products are exact that way, which is far faster."""
    limit = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    return vectors.astype(float) if limit < 2 ** 52 else vectors


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, each from :func:`small`."""
    if a.dtype != b.dtype:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return a @ b.T


class Tree:
    """An R-tree over vectors in packed order. Level 0 holds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, small(vectors)
        # The smallest and the largest label and components in each box.
        low = high = np.column_stack([labels, vectors])
        self.low, self.high, self.labels_in = [], [], []
        while not self.low or len(low) > 1:
            at = np.arange(0, len(low), CHILDREN if self.low else LEAF_ROWS)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.low.append(small(low[:, 1:]))
            self.high.append(small(high[:, 1:]))
            self.labels_in.append((low[:, 0], high[:, 0]))

    def limits(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and the greatest product that each box allows each anchor."""
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(exact_products(above, low) + exact_products(below, high),
                 exact_products(above, high) + exact_products(below, low))
                for low, high in zip(self.low, self.high, strict=True)]

    def boxes(self, level: int, label: int, same_label: bool) -> np.ndarray:
        """Which boxes can hold rows of the label, or of others."""
        low, high = self.labels_in[level]
        return (low <= label) & (label <= high) if same_label else (low != label) | (high != label)

    def search(self, kept: list[tuple[int, int]], own: int, label: int, anchor: np.ndarray,
               same_label: bool, k: int, least: int, most: int,
               limits: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Keep the ``k`` best rows but ``own`` with a score from ``least`` to ``most``.

        ``kept`` is a heap of (score, -id), worst first, so ties go to smaller ids; it may hold rows
        of other trees. ``limits`` are the anchor's for each box.
        """
        fit = [self.boxes(level, label, same_label) & (low <= most) & (high >= least)
               for level, (low, high) in enumerate(limits)]
        queue = [(-ANY, len(limits) - 1, 0)]  # a heap of (-upper limit, level, box)
        while queue:
            limit, level, box = heapq.heappop(queue)
            if len(kept) == k and -limit < kept[0][0]:
                break
            if level:
                inside = slice(box * CHILDREN, (box + 1) * CHILDREN)
                for child in np.flatnonzero(fit[level - 1][inside]).tolist():
                    child += inside.start
                    heapq.heappush(queue, (-int(limits[level - 1][1][child]), level - 1, child))
                continue
            rows = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            scores = exact_products(self.vectors[rows], anchor)
            floor = max(least, kept[0][0]) if len(kept) == k else least
            good = np.flatnonzero((scores >= floor) & (scores <= most))
            good = good[(self.labels[rows][good] == label) == same_label]
            for score, found in zip(scores[good].tolist(), self.ids[rows][good].tolist(),
                                    strict=True):
                if found != own:
                    heapq.heappush(kept, (int(score), -found))
                    if len(kept) > k:
                        heapq.heappop(kept)


def search(trees: DataFrame, probes: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows that each probe finds, as ``anchor_id``, ``positive_id``, ``rank``,
    ``score`` and ``id``. A probe has an anchor's ``id``, ``label`` and ``vector``, a ``positive_id``,
    and the ``least`` and ``most`` score wanted. Every tree is searched for every probe."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, own_trees = None, []
        for batch in batches:
            found = []
            for block in batch.to_dict("records"):
                if block["tree"] != number:
                    number, own_trees = block["tree"], []
                if not block["is_probe"]:  # the trees come first
                    (ids, labels), vectors = unpack(block, len(_ROWS))
                    own_trees.append(Tree(ids, labels, vectors))
                    continue
                facts, anchors = unpack(block, len(_PROBES))
                anchors, facts = small(anchors), facts.T.tolist()
                kept: list[list] = [[] for _ in facts]
                for tree in own_trees:
                    if tree.vectors.shape[1] != block["dims"]:
                        continue
                    limits = tree.limits(anchors)
                    for i, (own, label, _, least, most) in enumerate(facts):
                        tree.search(kept[i], own, label, anchors[i], same_label, k, least, most,
                                    [(low[i], high[i]) for low, high in limits])
                found += [(own, positive, score, -other)
                          for (own, _, positive, _, _), best in zip(facts, kept, strict=True)
                          for score, other in best]
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "score", "id"])

    # One number for each tree, and the largest is all the driver reads.
    last = trees.agg(F.max("tree")).first()[0] or 0
    sent = blocks(probes, _PROBES, PROBE_ROWS, pack=False).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(last))))
    found = (trees.withColumn("is_probe", F.lit(False))
             .unionByName(sent.withColumn("is_probe", F.lit(True)))
             .repartition(2 * (last + 1), "tree").sortWithinPartitions("tree", "is_probe")
             .mapInPandas(run, "anchor_id long, positive_id long, score long, id long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id",
                        vector: str = "embedding", label: str = "label", scale: float = 256,
                        positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the best ``positives`` of every anchor.

    Scores are inner products of whole-number vectors: components times ``scale``, rounded down, so
    they are exact and ties are real; products must stay below 2**62. A negative has another label,
    and its score lies within ``window``, percentages of the positive's score. Higher scores come
    first, then smaller ids. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id or label, and vectors that are NULL or hold a NULL or a value that isn't
    finite, take no part. Vectors of different lengths never meet. Rows that repeat an id are
    candidates of their own, but never for that id's anchor, which is taken once.
    """
    found = usable(rows.withColumn("is_anchor", is_anchor), row_id, vector, label, scale)
    found = stored(found, "vectors")
    trees = max(1, -(-found.count() // TREE_ROWS))
    # The id keeps rows with equal vectors from meeting in one tree. Small trees are searched together.
    packed = stored(blocks(found.repartitionByRange(trees, "label", F.get("vector", F.lit(0)), "id"),
                           _ROWS, TREE_ROWS, pack=True).withColumn("tree", F.col("tree") % trees),
                    "trees")
    anchors = (found.where("is_anchor").groupBy("id")
               .agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))
    best = stored(search(packed, anchors.select(
        "*", F.lit(0).alias("positive_id"), F.lit(-ANY).alias("least"), F.lit(ANY).alias("most")),
        same_label=True, k=positives), "positives")
    low, high = window
    # A negative score has no window: its larger share is the smaller number.
    wanted = best.where("score >= 0").select(
        F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"),
        F.expr(f"(score * {low} + 99) div 100").alias("least"),
        F.expr(f"score * {high} div 100").alias("most"))
    probes = anchors.join(wanted, "id")
    scores = best.select("anchor_id", F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return search(packed, probes, same_label=False, k=negatives) \
        .join(scores, ["anchor_id", "positive_id"]) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"))


