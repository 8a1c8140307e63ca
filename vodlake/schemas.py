"""Declared schemas of the raw tables and of the tables the job writes."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DoubleType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


MANIFEST_COLUMNS = ["manifestid", "datetime", "country", "mso", "device", "client",
                    "contentid", "segduration"]

# The ten catalog columns a playback carries, in catalog order.
CATALOG_VALUE_COLUMNS = ["contenttype", "channel", "title", "serietitle", "releaseyear",
                         "season", "episode", "genre", "rating", "duration"]
CATALOG_COLUMNS = ["contentid", *CATALOG_VALUE_COLUMNS]

PLAYBACK_COLUMNS = ["datetime", "country", "mso", "device", "client", "contentid",
                    *CATALOG_VALUE_COLUMNS, "watch_seconds"]

MANIFESTS = StructType(_strings(*MANIFEST_COLUMNS))

SEGMENTS = StructType(_strings("manifestid", "datetime"))

TITLE_CATALOG = StructType(_strings(*CATALOG_COLUMNS[:-1])
                           + [StructField("duration", LongType(), True)])

METADATA_DOCS = StructType([
    StructField("object_key", StringType(), True),
    StructField("bucket", StringType(), True),
    StructField("body", BinaryType(), True),
    StructField("last_modified", TimestampType(), True),
])

CHANNEL_ROUTES = StructType(_strings("code", "bucket", "folder"))

PLAYBACKS = StructType(_strings(*PLAYBACK_COLUMNS[:6]) + _strings(*CATALOG_VALUE_COLUMNS[:-1])
                       + [StructField("duration", LongType(), True),
                          StructField("watch_seconds", LongType(), True)])

CATALOG_ROWS = StructType([StructField("requested_id", StringType(), True), *TITLE_CATALOG.fields])

CATALOG_REJECTS = StructType(_strings("requested_id", "reject_reason"))

RUN_SUMMARY = StructType([
    StructField("run_date", DateType(), True),
    StructField("segments_purged", LongType(), True),
    StructField("manifests_found", LongType(), True),
    StructField("manifests_deleted", LongType(), True),
    StructField("missing_titles", LongType(), True),
    StructField("catalog_loaded", LongType(), True),
    StructField("catalog_rejected", LongType(), True),
    StructField("loaded_ids", ArrayType(StringType()), True),
    StructField("playbacks_registered", LongType(), True),
    StructField("elapsed_seconds", DoubleType(), True),
    StructField("error", StringType(), True),
])

XML_FIELD = StructType([StructField("present", BooleanType(), True),
                        StructField("value", StringType(), True)])

# The raw tables of one daily delivery, by name.
RAW_TABLES = {
    "manifests": MANIFESTS,
    "segments": SEGMENTS,
    "title_catalog": TITLE_CATALOG,
    "metadata_docs": METADATA_DOCS,
    "channel_routes": CHANNEL_ROUTES,
}
