"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vodlake.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Fail when a declared column is missing or typed differently in ``actual``."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"column {field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Paths whose footer schema matched the declared one, with the modification time seen.
_VALIDATED: dict[tuple[str, str], int] = {}
# The stored version (path, modification time) each table frame was read from.
_SOURCE_VERSION: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Last modification time of ``path`` (a file or folder) on the cluster's file system,
    or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def source_version(df: DataFrame) -> tuple[str, int] | None:
    """The stored version a frame returned by :func:`read_table` was read from."""
    return _SOURCE_VERSION.get(df)


def read_table(spark: SparkSession, path: str, declared: StructType, name: str = "") -> DataFrame:
    """Read a Parquet table, check it against ``declared`` and keep the declared columns.

    The schema comes from the files' footers, never inferred from values, and rows are
    kept as stored: repeats, NULLs and text unchanged. A path already checked at the same
    modification time is read with the declared schema directly.
    """
    mtime = modification_time(spark, path)
    key = (path, declared.json())
    if mtime is not None and _VALIDATED.get(key) == mtime:
        df = spark.read.schema(declared).parquet(path)
    else:
        df = spark.read.parquet(path)
        check_schema(name or path, df.schema, declared)
        _VALIDATED[key] = mtime
    out = df.select(*[F.col(f.name) for f in declared.fields])
    if mtime is not None:
        _SOURCE_VERSION[out] = (path, mtime)
    return out


@dataclass
class Tables:
    """The five raw tables of a delivery."""

    manifests: DataFrame
    segments: DataFrame
    title_catalog: DataFrame
    metadata_docs: DataFrame
    channel_routes: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` in a delivery folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), RAW_TABLES[name], name)


class LazyTables(Tables):
    """Tables read from a delivery folder on first use, so a query opens only what it needs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self._spark, self._folder, name)
        return self._cache[name]

    manifests = property(lambda self: self._get("manifests"))
    segments = property(lambda self: self._get("segments"))
    title_catalog = property(lambda self: self._get("title_catalog"))
    metadata_docs = property(lambda self: self._get("metadata_docs"))
    channel_routes = property(lambda self: self._get("channel_routes"))


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """The raw tables stored as ``<folder>/<name>.parquet``."""
    return LazyTables(spark, folder)


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per raw table: its name and number of rows (Parquet answers from footers)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), F.col("rows"))
             for name, df in tables.by_name().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
