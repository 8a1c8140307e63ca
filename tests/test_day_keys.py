"""The day that a request is filed under, against a plain search of its text."""

import datetime as dt
import re

from vodlake.functions.dates import leading_date
from vodlake.plans.store import MULTI_DAY, NO_DAY, day_key

TEXTS = [None, "", "junk", "2025-03-14", "2025-03-14 10:00:00", "2025-03-14T10:00:00Z",
         "2025-03-14 10:00:00-05:00", "2025-03-14-15-16", "2025-03-14 2025-03-15",
         "2025-03-14 2025-03-14", " 2025-03-14", "12025-03-14", "2025-03-145", "2025-02-30 08:00:00",
         "2025-13-01", "2025-03-14\n2025-03-15", "2025-03-14\n10:00", "2024-02-29 1", "2023-02-29"]


def plain_key(text):
    found = set(re.findall(r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))", text or ""))
    return found.pop() if len(found) == 1 else MULTI_DAY if found else NO_DAY


def plain_date(text):
    try:
        return dt.datetime.strptime((text or "")[:10], "%Y-%m-%d").date()
    except ValueError:
        return None


def test_day_of_a_request(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "datetime string")
    rows = df.select("datetime", day_key(df.datetime).alias("key"),
                     leading_date(df.datetime).alias("day")).collect()
    assert [(r.datetime, r.key, r.day) for r in rows] == \
        [(t, plain_key(t), plain_date(t)) for t in TEXTS]
