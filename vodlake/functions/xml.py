"""Parsing metadata documents.

Each document is decoded strictly as UTF-8 and parsed once with the standard library's
ElementTree inside an Arrow-batched pandas UDF; everything after the parse (validation,
type shaping, duration conversion) stays in Spark column expressions.

Spark's built-in ``xpath_*`` functions fail the whole job on one malformed document and
cannot tell an empty element from an absent one, and ``from_xml`` keeps the last of
repeated tags; neither gives the first-match semantics the catalog needs.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Tags that must be direct children of the root element (first such child wins).
CHILD_TAGS = ["externalId", "contentType", "channel", "release", "season", "episode", "duration"]
# Tags looked up at any depth, the root included, first in document order.
DESCENDANT_TAGS = ["title", "seriesTitle", "genre", "rating"]

# Ship this module's code with the UDF, so executors need no installed copy of vodlake.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_ENCODING = "bad_encoding"
MALFORMED_XML = "malformed_xml"


def _field(tag: str) -> str:
    return tag.lower()


PARSED_DOC = StructType(
    [StructField("error", StringType(), True)]
    + [f for tag in CHILD_TAGS + DESCENDANT_TAGS
       for f in (StructField(f"{_field(tag)}_present", BooleanType(), True),
                 StructField(_field(tag), StringType(), True))]
)


def parse_document(body: bytes | None) -> dict:
    """Fields of one document: presence flags and first-match texts, or an error code.

    A value is the element's text before its first child element, with entities and CDATA
    decoded and nothing trimmed; an empty element gives None. Namespaced tags never match.
    """
    out: dict = dict.fromkeys(PARSED_DOC.fieldNames())
    if body is None:
        out["error"] = BAD_ENCODING
        return out
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        out["error"] = BAD_ENCODING
        return out
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        out["error"] = MALFORMED_XML
        return out
    for tag in CHILD_TAGS:
        node = root.find(tag)
        out[f"{_field(tag)}_present"] = node is not None
        out[_field(tag)] = node.text if node is not None and node.text != "" else None
    for tag in DESCENDANT_TAGS:
        node = next(root.iter(tag), None)
        out[f"{_field(tag)}_present"] = node is not None
        out[_field(tag)] = node.text if node is not None and node.text != "" else None
    return out


@F.pandas_udf(PARSED_DOC)
def _parse_documents(bodies: pd.Series) -> pd.DataFrame:
    rows = [parse_document(b) for b in bodies]
    return pd.DataFrame(rows, columns=PARSED_DOC.fieldNames())


# Marked non-deterministic so the optimizer never copies the call into a pushed-down
# filter: each document is parsed exactly once per query.
_parse_once = _parse_documents.asNondeterministic()


def parse_metadata(body: Column) -> Column:
    """Struct of parse results for a binary document body (see :data:`PARSED_DOC`)."""
    return _parse_once(body)


def field_value(parsed: Column, tag: str) -> Column:
    return parsed[_field(tag)]


def field_present(parsed: Column, tag: str) -> Column:
    return parsed[f"{_field(tag)}_present"]
