"""Running-time text (``HH:MM:SS``) to seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_tokens(text: Column) -> Column:
    """Split on ':' and drop empty pieces: ``01::30:00`` gives ``[01, 30, 00]``."""
    return F.array_remove(F.split(text, ":"), "")


def duration_seconds(tokens: Column) -> Column:
    """3600h + 60m + s when there are exactly three integer tokens, else NULL.

    Each token may carry a sign and surrounding spaces. There is no range check
    (``00:95:00`` is 5700); an overflow gives NULL rather than a wrong number.
    """
    h, m, s = (F.try_element_at(tokens, F.lit(i)).try_cast("bigint") for i in (1, 2, 3))
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(F.size(tokens) == 3, total)
