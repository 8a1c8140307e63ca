"""Relational tables over JDBC.

Reads split a numeric or date column into ranges so each task pulls one slice; appends
batch rows per connection. Spark's JDBC source cannot delete rows by predicate, so the
daily job's deletes persist to the Parquet store (``vodlake.plans.store``); over JDBC the
job's outputs are appended DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | str | None = None,
              upper_bound: int | str | None = None, num_partitions: int = 1,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in ``num_partitions`` slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
                  .option("fetchsize", str(fetch_size))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts, at most ``max_connections`` tasks
    writing at once."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").mode("append").option("url", url) \
                .option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
