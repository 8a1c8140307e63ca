"""Byte and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(body: Column) -> Column:
    """Strict UTF-8 decoding: the text unchanged (byte-order mark, breaks and spaces kept),
    or NULL when any byte sequence is invalid. Never yields replacement characters."""
    return F.try_validate_utf8(body.cast("string"))
