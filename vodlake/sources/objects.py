"""Fetching metadata objects from a real object store or file system.

``fetch_objects`` reads one object per wanted key on the executors, in Arrow batches,
through ``pyarrow.fs`` (S3, GCS, HDFS or local paths). It is the keyed alternative to
listing a whole bucket: Spark's ``binaryFile`` source fails on a missing explicit path and
a glob would list every object. Keys are spread over tasks by a hash repartition first.
"""

from __future__ import annotations

import sys
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Ship this module's code with the tasks, so executors need no installed copy of vodlake.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Objects that one task reads at the same time, and tries for each before the task fails.
READS_IN_FLIGHT = 16
TRIES = 3


def read_object(fs, path: str, tries: int = TRIES) -> bytes | None:
    """The bytes at ``path``, or None if nothing is stored there. Other errors are raised once every
    try has failed, so a failed read never passes for a missing object."""
    for left in range(tries - 1, -1, -1):
        try:
            with fs.open_input_stream(path) as f:
                return f.read()
        except FileNotFoundError:
            return None
        except OSError:
            if not left:
                raise
            time.sleep(0.2 * (tries - left))


def _reader(bucket_roots: dict[str, str], in_flight: int):
    roots = dict(bucket_roots)

    def read(batches):
        import pyarrow.fs as pafs

        systems = {bucket: pafs.FileSystem.from_uri(root) for bucket, root in roots.items()}

        def body(place: tuple) -> bytes | None:
            bucket, key = place
            if bucket is None or key is None:
                return None
            if bucket not in systems:
                raise ValueError(f"no location is given for bucket {bucket}")
            fs, base = systems[bucket]
            return read_object(fs, f"{base.rstrip('/')}/{key}")

        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                bodies = list(pool.map(body, zip(pdf["bucket"], pdf["object_key"])))
                yield pdf.assign(body=pd.Series(bodies, dtype=object, index=pdf.index))

    return read


def fetch_objects(locations: DataFrame, bucket_roots: dict[str, str],
                  partitions: int | None = None, in_flight: int = READS_IN_FLIGHT) -> DataFrame:
    """Adds ``body`` (the object's bytes, NULL when absent) to rows with ``bucket`` and
    ``object_key``; ``bucket_roots`` maps a bucket name to its URI (``s3://name`` or a
    folder). Each task reads up to ``in_flight`` objects at a time. A failure other than a missing
    object, such as a timeout or a missing permission, is tried again and then fails the task."""
    schema = StructType([*locations.schema.fields, StructField("body", BinaryType(), True)])
    spread = locations.repartition(partitions, "bucket", "object_key") if partitions \
        else locations.repartition("bucket", "object_key")
    return spread.mapInPandas(_reader(bucket_roots, in_flight), schema)
