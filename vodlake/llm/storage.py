"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vodlake.session import workspace_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` below the cluster's shared folder."""
    return f"{workspace_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy survives lost executors, and what reads it no longer repeats the work before it.
    """
    path = shared_path(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
