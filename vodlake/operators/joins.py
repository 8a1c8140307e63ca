"""Join helpers with a proven size bound for broadcasting."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vodlake.sources.tables import source_version

# Row bounds under which a side is shipped to every executor instead of shuffled.
# Catalog rows are a few hundred bytes, so the default stays well under 100 MB.
CATALOG_BROADCAST_ROWS = 250_000
ROUTES_BROADCAST_ROWS = 10_000

# Results of bound checks, per DataFrame object: a frame reused across queries (such as
# a fixed routing table handed to every run of a job) is counted once.
_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


# Results for unchanged stored tables, by (path, modification time, bound).
_CHECKED_VERSIONS: dict[tuple[str, int, int], bool] = {}


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1.

    A table frame read by :func:`vodlake.sources.tables.read_table` is checked once per
    stored version of the table.
    """
    version = source_version(df)
    if version is not None:
        key = (*version, max_rows)
        if key not in _CHECKED_VERSIONS:
            _CHECKED_VERSIONS[key] = df.limit(max_rows + 1).count() <= max_rows
        return _CHECKED_VERSIONS[key]
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def broadcast_if_bounded(df: DataFrame, max_rows: int, source: DataFrame | None = None
                         ) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows`` rows.

    ``source`` is a frame ``df`` derives from without adding rows (a projection, filter or
    distinct of it); bounding the source bounds ``df``, and the source's check is shared.
    Otherwise the side is returned unmarked and Spark chooses a shuffle join (adaptive
    execution still broadcasts it if the runtime size turns out small, and splits skewed
    partitions when it does not).
    """
    return F.broadcast(df) if has_at_most(source if source is not None else df, max_rows) \
        else df
