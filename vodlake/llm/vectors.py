"""Exact nearest neighbours by a block matrix join.

Vectors are cut into blocks and quantised to int8 with the length of each one's rounding error.
Every block of queries meets every block of candidates. One matrix product gives all distances of
the tile, each within a known bound; pairs that can't be among the nearest are dropped, the others
are computed anew in double precision, and heaps merge the tiles.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 1024

_BLOCK = "dims int, ids binary, vectors binary, codes binary, scale double, errors binary"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Int8 codes, their common scale, and how far each vector lies from its codes."""
    scale = float(np.abs(vectors).max()) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale, axis=1)


def blocks(rows: DataFrame, row_id: str, vector: str, size: int) -> DataFrame:
    """Blocks of up to ``size`` usable vectors of one length each.

    Vectors that are NULL, empty, all zero, or hold a NULL or a value that isn't finite are left
    out, as are rows without an id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = defaultdict(list)

        def block(dims: int) -> pd.DataFrame:
            ids, vectors = zip(*waiting.pop(dims), strict=True)
            matrix = np.array(vectors, "<f8")
            codes, scale, errors = quantise(matrix)
            return pd.DataFrame([(dims, np.array(ids, "<i8").tobytes(), matrix.tobytes(),
                                  codes.tobytes(), scale, errors.tobytes())],
                                columns=["dims", "ids", "vectors", "codes", "scale", "errors"])

        for batch in batches:
            for own, values in zip(batch["id"], batch["vector"], strict=True):
                values = np.asarray(values, float)
                if np.isfinite(values).all() and values.any():
                    waiting[len(values)].append((own, values))
                    if len(waiting[len(values)]) == size:
                        yield block(len(values))
        for dims in list(waiting):
            yield block(dims)

    return (rows.select(F.col(row_id).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
            .dropna().mapInPandas(cut, _BLOCK))


def nearest_in_tile(queries: dict, candidates: dict, k: int) -> Iterator[tuple[int, list]]:
    """For each query of a tile, its ``k`` nearest candidates as (distance, id), exactly."""
    scale = queries["scale"] * candidates["scale"]
    # Products of int8 codes summed in float32 stay exact while they are below 2**24.
    exact = np.float32 if queries["dims"] * 127 ** 2 < 1 << 24 else np.float64
    a, b = queries["codes"].astype(exact), candidates["codes"].astype(exact)
    near = (np.square(a, dtype=float).sum(1)[:, None] * queries["scale"] ** 2
            + np.square(b, dtype=float).sum(1) * candidates["scale"] ** 2
            - 2 * scale * (a @ b.T).astype(float))
    near = np.sqrt(np.maximum(near, 0))
    # Room for the rounding of the sums above.
    slack = queries["errors"][:, None] + candidates["errors"] + 1e-6 * (1 + near)
    least, most = near - slack, near + slack
    most[queries["ids"][:, None] == candidates["ids"]] = np.inf
    reach = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else \
        np.full(len(most), np.inf)
    for i, own in enumerate(queries["ids"]):
        left = np.flatnonzero((least[i] <= reach[i]) & (candidates["ids"] != own))
        away = candidates["vectors"][left] - queries["vectors"][i]
        distances = np.sqrt(np.square(away).sum(1))
        order = np.lexsort((candidates["ids"][left], distances))[:k]
        yield int(own), list(zip(distances[order].tolist(),
                                 candidates["ids"][left][order].tolist(), strict=True))


def nearest(rows: DataFrame, is_query: Column, k: int = 10, row_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` marks, by Euclidean distance.

    One row per neighbour: ``query_id``, ``rank`` from 1, the neighbour's id under its own name, and
    ``score``, the distance. Ties go to the smaller id; a query with fewer than ``k`` candidates has
    them all. Vectors of different lengths are never compared. Rows that repeat an id are candidates
    of their own, but never of that id's query.
    """
    sides = {side: found.select(F.struct("*").alias(side)) for side, found in (
        ("q", blocks(rows.where(is_query), row_id, vector, QUERY_ROWS)),
        ("c", blocks(rows, row_id, vector, BLOCK_ROWS)))}

    def read(block: dict) -> dict:
        dims = block["dims"]
        return {"dims": dims, "scale": block["scale"], "ids": np.frombuffer(block["ids"], "<i8"),
                "vectors": np.frombuffer(block["vectors"], "<f8").reshape(-1, dims),
                "codes": np.frombuffer(block["codes"], np.int8).reshape(-1, dims),
                "errors": np.frombuffer(block["errors"], "<f8")}

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list] = defaultdict(list)
        for batch in batches:
            for q, c in zip(batch["q"].tolist(), batch["c"].tolist(), strict=True):
                if q["dims"] == c["dims"]:
                    for own, found in nearest_in_tile(read(q), read(c), k):
                        best[own] = heapq.nsmallest(k, best[own] + found)
        found = [(own, *pair) for own, pairs in best.items() for pair in pairs]
        yield pd.DataFrame(found, columns=["query_id", "score", "id"])

    # A row of either side is a block of thousands of vectors.
    tiles = sides["c"].crossJoin(sides["q"])
    found = (tiles.withColumns({s: F.struct(*[F.col(f"{s}.{n}") for n in
                                              ("dims", "ids", "vectors", "codes", "scale",
                                               "errors")]) for s in ("q", "c")})
             .mapInPandas(join, "query_id long, score double, id long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(row_id), "score"))
