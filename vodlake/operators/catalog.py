"""Catalog enrichment: find titles that play requests ask for but the catalog lacks, route
each to its metadata document, fetch and parse the document, and split loadable titles
from rejects with the first reason that applies.

Titles are few next to play requests, but the code never assumes they fit on the driver:
ids stay in DataFrames, broadcasts sit behind a proven row bound, and documents are
parsed by an Arrow-batched UDF on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vodlake.functions.durations import duration_seconds, duration_tokens
from vodlake.functions.ids import channel_code, metadata_object_key, strip_id_prefix
from vodlake.functions.xml import (BAD_ENCODING, CHILD_TAGS, DESCENDANT_TAGS, MALFORMED_XML,
                                   field_present, field_value, parse_metadata)
from vodlake.operators.joins import (CATALOG_BROADCAST_ROWS, ROUTES_BROADCAST_ROWS,
                                     broadcast_if_bounded)
from vodlake.schemas import CATALOG_COLUMNS
from vodlake.sources.objects import fetch_objects

# Reject reasons, in the order they are tested.
NULL_ID = "null_id"
UNKNOWN_ROUTE = "unknown_route"
FETCH_FAILED = "fetch_failed"
MISSING_FIELD = "missing_field"
BAD_DURATION = "bad_duration"
UNSUPPORTED_TYPE = "unsupported_type"
REJECT_REASONS = [NULL_ID, UNKNOWN_ROUTE, FETCH_FAILED, BAD_ENCODING, MALFORMED_XML,
                  MISSING_FIELD, BAD_DURATION, UNSUPPORTED_TYPE]

# Fields every title needs, and the extra ones an episode needs.
_REQUIRED_CHILDREN = ["externalId", "contentType", "channel", "release", "duration"]
_REQUIRED_ANYWHERE = ["title", "genre", "rating"]
_EPISODE_CHILDREN = ["season", "episode"]
_EPISODE_ANYWHERE = ["seriesTitle"]


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog ids as ``_catalog_id``, broadcast when proven small."""
    ids = catalog.select(F.col("contentid").alias("_catalog_id")) \
                 .where(F.col("_catalog_id").isNotNull()).distinct()
    return broadcast_if_bounded(ids, CATALOG_BROADCAST_ROWS, source=catalog)


def requested_ids(manifests: DataFrame) -> DataFrame:
    """Distinct title ids requested by play requests (prefix removed; NULL kept)."""
    return manifests.select(strip_id_prefix(F.col("contentid")).alias("content_id")).distinct()


def uncatalogued(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of ``ids`` (column ``content_id``) equal to no catalog id; NULL is kept."""
    cat = catalog_ids(catalog)
    return ids.join(cat, ids["content_id"] == cat["_catalog_id"], "left_anti")


def missing_content_ids(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requested ids equal to no catalog id; a NULL id matches nothing and is kept."""
    return uncatalogued(requested_ids(manifests), catalog)


def manifests_without_catalog(manifests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play requests of any date whose title id (prefix removed) is not catalogued."""
    ids = catalog_ids(catalog)
    return manifests.join(ids, strip_id_prefix(manifests["contentid"]) == ids["_catalog_id"],
                          "left_anti").select(*manifests.columns)


def routes_side(routes: DataFrame) -> DataFrame:
    return broadcast_if_bounded(routes.select("code", "bucket", "folder"), ROUTES_BROADCAST_ROWS,
                                source=routes)


def route_content(missing: DataFrame, routes: DataFrame) -> DataFrame:
    """Each missing id with its channel code and the route's bucket and folder (NULL when
    the code has no route)."""
    coded = missing.select(F.col("content_id").alias("requested_id"),
                           channel_code(F.col("content_id")).alias("code"))
    return coded.join(routes_side(routes), "code", "left") \
                .select("requested_id", "code", "bucket", "folder")


def object_locations(ids: DataFrame, routes: DataFrame, id_col: str = "content_id") -> DataFrame:
    """Non-NULL ids whose code has a route, with bucket and ``folder/id/id.xml`` key."""
    coded = ids.where(F.col(id_col).isNotNull()) \
               .select(F.col(id_col), channel_code(F.col(id_col)).alias("code"))
    routed = coded.join(routes_side(routes), "code", "inner")
    return routed.select(F.col(id_col), "code", "bucket",
                         metadata_object_key(F.col("folder"), F.col(id_col)).alias("object_key"))


def metadata_object_key_table(manifests: DataFrame, routes: DataFrame) -> DataFrame:
    """Object-store location of each requested title's metadata document."""
    return object_locations(requested_ids(manifests), routes).select("content_id", "bucket",
                                                                     "object_key")


def fetch_from_table(locations: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach each location's object body from the object-store table (NULL when absent).

    Documents are first reduced to the wanted keys, so Spark can send these to the document
    table when they are few, and only matching bodies leave the scan.
    """
    keys = locations.select("bucket", "object_key") \
                    .where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull()).distinct()
    bodies = docs.select("bucket", "object_key", "body") \
                 .join(keys, ["bucket", "object_key"])
    return locations.join(bodies, ["bucket", "object_key"], "left")


def fetch_metadata_objects(missing: DataFrame, routes: DataFrame, docs: DataFrame) -> DataFrame:
    """Routable missing ids with their object's bytes, unchanged (NULL when no object)."""
    located = object_locations(missing, routes).withColumnRenamed("content_id", "requested_id")
    return fetch_from_table(located, docs).select("requested_id", "code", "bucket",
                                                  "object_key", "body")


def _all_present(parsed: Column, tags: list[str]) -> Column:
    cond = F.lit(True)
    for tag in tags:
        cond = cond & F.coalesce(field_present(parsed, tag), F.lit(False))
    return cond


def document_reject_reason(parsed: Column, seconds: Column) -> Column:
    """First failing check of a fetched document, or NULL when it loads."""
    ctype = field_value(parsed, "contentType")
    is_episode = F.coalesce(ctype == "episode", F.lit(False))
    fields_ok = (_all_present(parsed, _REQUIRED_CHILDREN + _REQUIRED_ANYWHERE)
                 & (~is_episode | _all_present(parsed, _EPISODE_CHILDREN + _EPISODE_ANYWHERE)))
    return (F.when(parsed["error"].isNotNull(), parsed["error"])
            .when(~fields_ok, F.lit(MISSING_FIELD))
            .when(seconds.isNull(), F.lit(BAD_DURATION))
            .when(~F.coalesce(ctype.isin("movie", "episode"), F.lit(False)),
                  F.lit(UNSUPPORTED_TYPE)))


def catalog_fields(parsed: Column, seconds: Column) -> list[Column]:
    """The eleven catalog columns of a parsed document; movies get 'na' for series title,
    season and episode even when those tags are present."""
    ctype = field_value(parsed, "contentType")
    is_movie = ctype == "movie"

    def episode_only(tag: str) -> Column:
        return F.when(is_movie, F.lit("na")).otherwise(field_value(parsed, tag))

    return [field_value(parsed, "externalId").alias("contentid"),
            ctype.alias("contenttype"),
            field_value(parsed, "channel").alias("channel"),
            field_value(parsed, "title").alias("title"),
            episode_only("seriesTitle").alias("serietitle"),
            field_value(parsed, "release").alias("releaseyear"),
            episode_only("season").alias("season"),
            episode_only("episode").alias("episode"),
            field_value(parsed, "genre").alias("genre"),
            field_value(parsed, "rating").alias("rating"),
            seconds.alias("duration")]


def parsed_documents(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``_parsed`` (one parse per document) and ``_seconds`` (duration in seconds)."""
    parsed = docs.withColumn("_parsed", parse_metadata(F.col(body_col)))
    return parsed.withColumn(
        "_seconds", duration_seconds(duration_tokens(field_value(F.col("_parsed"), "duration"))))


def parse_metadata_docs(docs: DataFrame) -> DataFrame:
    """Every object parsed and validated: catalog fields, or NULLs and a reject reason."""
    p = parsed_documents(docs)
    reason = document_reject_reason(F.col("_parsed"), F.col("_seconds"))
    p = p.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    fields = [F.when(ok, c) for c in catalog_fields(F.col("_parsed"), F.col("_seconds"))]
    return p.select("object_key", *[f.alias(n) for f, n in zip(fields, CATALOG_COLUMNS)],
                    "reject_reason")


def _tag_rows(parsed: Column, tags: list[str]) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("tag"),
                              F.coalesce(field_present(parsed, t), F.lit(False)).alias("present"),
                              field_value(parsed, t).alias("value"))
                     for t in tags])


def xml_fields(docs: DataFrame, tags: list[str]) -> DataFrame:
    """One row per (well-formed UTF-8 document, tag): presence and first-match text."""
    p = parsed_documents(docs).where(F.col("_parsed")["error"].isNull())
    return p.select("object_key", F.inline(_tag_rows(F.col("_parsed"), tags)))


def xml_child_fields(docs: DataFrame) -> DataFrame:
    """Fields that must be direct children of the root element."""
    return xml_fields(docs, CHILD_TAGS)


def xml_first_descendant_fields(docs: DataFrame) -> DataFrame:
    """Fields taken from the first matching element at any depth."""
    return xml_fields(docs, DESCENDANT_TAGS)


def duration_table(docs: DataFrame) -> DataFrame:
    """Each parseable document's duration text, its tokens and its seconds (or NULL)."""
    p = parsed_documents(docs).where(F.col("_parsed")["error"].isNull()
                                     & field_present(F.col("_parsed"), "duration"))
    text = field_value(F.col("_parsed"), "duration")
    return p.select("object_key", text.alias("duration_text"),
                    duration_tokens(text).alias("tokens"), F.col("_seconds").alias("seconds"))


def title_candidates(missing: DataFrame, routes: DataFrame,
                     docs: DataFrame | dict[str, str]) -> DataFrame:
    """Every missing id with its route, document, catalog fields and reject reason.

    ``docs`` is a table of documents, or the location of each bucket to fetch them from.

    Persist (or write) this frame when both the loaded rows and the rejects are needed,
    so each document is fetched and parsed once.
    """
    coded = missing.select(F.col("content_id").alias("requested_id"),
                           channel_code(F.col("content_id")).alias("code"))
    routed = coded.join(routes_side(routes), "code", "left")
    located = routed.withColumn(
        "object_key", F.when(F.col("requested_id").isNotNull(),
                             metadata_object_key(F.col("folder"), F.col("requested_id"))))
    fetched = fetch_objects(located, docs) if isinstance(docs, dict) \
        else fetch_from_table(located, docs)
    # Documents are small but slow to parse: left to their size, they would all meet in one task.
    tasks = fetched.sparkSession.sparkContext.defaultParallelism
    p = parsed_documents(fetched.repartition(tasks))
    reason = (F.when(F.col("requested_id").isNull(), F.lit(NULL_ID))
              .when(F.col("bucket").isNull(), F.lit(UNKNOWN_ROUTE))
              .when(F.col("body").isNull(), F.lit(FETCH_FAILED))
              .otherwise(document_reject_reason(F.col("_parsed"), F.col("_seconds"))))
    return p.select("requested_id", reason.alias("reject_reason"),
                    *catalog_fields(F.col("_parsed"), F.col("_seconds")))


def loaded_titles(candidates: DataFrame) -> DataFrame:
    """Candidate rows that load: requested id plus the eleven catalog columns."""
    return candidates.where(F.col("reject_reason").isNull()) \
                     .select("requested_id", *CATALOG_COLUMNS)


def rejected_titles(candidates: DataFrame) -> DataFrame:
    """Candidate rows that do not load, with their first reason."""
    return candidates.where(F.col("reject_reason").isNotNull()) \
                     .select("requested_id", "reject_reason")


def loaded_content_ids(loaded: DataFrame) -> DataFrame:
    """One row: the requested ids that load, ascending by code point, no repeats."""
    return loaded.agg(F.sort_array(F.collect_set("requested_id")).alias("loaded_ids"))


def append_catalog(catalog: DataFrame, loaded: DataFrame) -> DataFrame:
    """The catalog as given plus one row per loaded title (keyed by the document's own id,
    appended even when that id differs from the requested one or is already present)."""
    return catalog.select(*CATALOG_COLUMNS).unionByName(loaded.select(*CATALOG_COLUMNS))


def refreshed_catalog(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """The catalog brought up to date with its titles' documents.

    ``candidates`` holds each distinct catalog id once as ``requested_id``, with what its document
    says (see :func:`title_candidates`). A title that loads gets one row in place of all it had: its
    own id and the document's other fields. The rows of the others stay as they are, with the
    ``reject_reason``.
    """
    loaded = loaded_titles(candidates).select(
        F.col("requested_id").alias("contentid"), *CATALOG_COLUMNS[1:],
        F.lit(None).cast("string").alias("reject_reason"))
    # A NULL id meets its reason here; few titles fail, whatever the size of the catalog.
    rejects = rejected_titles(candidates)
    kept = catalog.join(rejects, F.col("contentid").eqNullSafe(F.col("requested_id"))) \
                  .select(*CATALOG_COLUMNS, "reject_reason")
    return loaded.unionByName(kept)


def catalog_coverage(manifests: DataFrame, catalog: DataFrame, routes: DataFrame) -> DataFrame:
    """Per channel code: requested titles, how many are catalogued or missing, and whether
    the code has a route."""
    req = requested_ids(manifests).where(F.col("content_id").isNotNull())
    ids = catalog_ids(catalog)
    flagged = req.join(ids, req["content_id"] == ids["_catalog_id"], "left") \
                 .select(channel_code(F.col("content_id")).alias("code"),
                         F.col("_catalog_id").isNotNull().alias("_catalogued"))
    per_code = flagged.groupBy("code").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("_catalogued")).alias("catalogued"))
    codes = routes_side(routes).select(F.col("code").alias("_route_code")).distinct()
    return (per_code.join(codes, per_code["code"] == codes["_route_code"], "left")
            .select("code", "requested", "catalogued",
                    (F.col("requested") - F.col("catalogued")).alias("missing"),
                    F.col("_route_code").isNotNull().alias("routed")))


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected titles per reason and channel code."""
    return rejects.groupBy("reject_reason", channel_code(F.col("requested_id")).alias("code")) \
                  .agg(F.count(F.lit(1)).alias("titles"))
