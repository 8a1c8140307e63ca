"""Column expressions over title, viewer and session ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_id_prefix(c: Column) -> Column:
    """Drop the two-character source prefix ('u:', 'c:', ...), whatever it is.

    Counts code points, gives '' for two characters or fewer and keeps NULL.
    """
    return F.substr(c, F.lit(3))


def channel_code(content_id: Column) -> Column:
    """Characters 7 and 8 of a catalog id (one character or '' when shorter)."""
    return F.substring(content_id, 7, 2)


def metadata_object_key(folder: Column, content_id: Column) -> Column:
    """``folder/id/id.xml`` as plain text; NULL when either part is NULL."""
    return F.concat(folder, F.lit("/"), content_id, F.lit("/"), content_id, F.lit(".xml"))
