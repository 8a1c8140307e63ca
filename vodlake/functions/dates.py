"""Day and time expressions over the text ``datetime`` columns.

Times arrive as text from the players, mostly ``YYYY-MM-DD HH:MM:SS`` but sometimes in ISO
form or as junk. A row *holds* a day when its text contains the day's ``YYYY-MM-DD`` text
anywhere; no time zone is applied and NULL holds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every position where a YYYY-MM-DD shaped text starts; the lookahead lets matches overlap.
_DATE_LIKE_ANYWHERE = r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"


def iso_day(day: _dt.date | str) -> str:
    if isinstance(day, str):
        return _dt.date.fromisoformat(day).isoformat()
    return day.isoformat()


def day_list(start: _dt.date | str, end: _dt.date | str) -> list[str]:
    """The days from ``start`` to ``end`` inclusive, as YYYY-MM-DD text."""
    first = _dt.date.fromisoformat(iso_day(start))
    last = _dt.date.fromisoformat(iso_day(end))
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def run_dates(run_date: _dt.date | str, processed_offset: int = 1,
              purge_offset: int = 3) -> tuple[str, str, str]:
    """Run day D, the processed day D-1 and the purge day D-3, as YYYY-MM-DD text."""
    d = _dt.date.fromisoformat(iso_day(run_date))
    return (d.isoformat(), (d - _dt.timedelta(days=processed_offset)).isoformat(),
            (d - _dt.timedelta(days=purge_offset)).isoformat())


def holds_day(datetime_col: Column, day: str) -> Column:
    """True when the text contains ``day``; NULL text gives NULL (use in filters)."""
    return datetime_col.contains(F.lit(day))


def holds_day_strict(datetime_col: Column, day: str) -> Column:
    """Like :func:`holds_day` but never NULL, so it can be negated safely."""
    return F.coalesce(datetime_col.contains(F.lit(day)), F.lit(False))


def days_held(datetime_col: Column, days: list[str]) -> Column:
    """The days of ``days`` that the text contains, without repeats (NULL for NULL text).

    Exact for any text: a day's text is itself YYYY-MM-DD shaped, so it is among the
    overlapping YYYY-MM-DD shaped substrings exactly when the text contains it.
    """
    found = F.regexp_extract_all(datetime_col, F.lit(_DATE_LIKE_ANYWHERE), F.lit(1))
    return F.array_intersect(found, F.array(*[F.lit(d) for d in days]))


def holds_any_day(datetime_col: Column) -> Column:
    """True when the text contains some calendar date ``YYYY-MM-DD``; False for NULL."""
    found = F.regexp_extract_all(datetime_col, F.lit(_DATE_LIKE_ANYWHERE), F.lit(1))
    return F.coalesce(F.exists(found, valid_date_text), F.lit(False))


_YMD = r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"


def _day_fits_month(text: Column) -> Column:
    """For text starting ``YYYY-MM-DD`` with a valid month: the day exists in that month
    (Gregorian leap years), by integer arithmetic alone."""
    year = F.substring(text, 1, 4).cast("int")
    month = F.substring(text, 6, 2).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .when(month.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))
    return F.substring(text, 9, 2).cast("int") <= days


def valid_date_text(text: Column) -> Column:
    """True when the text is exactly a valid calendar date ``YYYY-MM-DD`` (integer checks
    only, no date parsing)."""
    return F.when(text.rlike(f"^{_YMD}$"), _day_fits_month(text)).otherwise(F.lit(False))


def leading_date(datetime_col: Column) -> Column:
    """The first ten characters as a date when they form a valid YYYY-MM-DD, else NULL.

    A cast also takes shorter forms, such as ``2025-3-1``. Two hyphens in place and a digit at the end
    leave only the full one, and cost far less than a pattern.
    """
    full = ((F.substring(datetime_col, 5, 1) == "-") & (F.substring(datetime_col, 8, 1) == "-")
            & F.substring(datetime_col, 10, 1).between("0", "9"))
    return F.when(full, F.substring(datetime_col, 1, 10).try_cast("date"))


def minute_text(datetime_col: Column) -> Column:
    """The first sixteen characters with a 'T' at position 11 read as a space (not yet
    validated; see :func:`valid_minute`)."""
    head = F.substring(datetime_col, 1, 16)
    sep = F.substring(head, 11, 1)
    return F.concat(F.substring(head, 1, 10), F.when(sep == "T", F.lit(" ")).otherwise(sep),
                    F.substring(head, 12, 5))


def valid_minute(minute: Column) -> Column:
    """True when the text is exactly a valid time ``YYYY-MM-DD HH:MM``."""
    return F.when(minute.rlike(f"^{_YMD} ([01][0-9]|2[0-3]):[0-5][0-9]$"),
                  _day_fits_month(minute)).otherwise(F.lit(False))


def leading_minute(datetime_col: Column) -> Column:
    """``YYYY-MM-DD HH:MM`` from the first sixteen characters, a 'T' at position 11
    read as a space; NULL unless they form a valid time."""
    minute = minute_text(datetime_col)
    return F.when(valid_minute(minute), minute)


def leading_second(datetime_col: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` from the first nineteen characters, a 'T' at position 11
    read as a space; NULL unless they form a valid time."""
    seconds = F.substring(datetime_col, 17, 3)
    return F.when(seconds.rlike("^:[0-5][0-9]$"),
                  F.concat(leading_minute(datetime_col), seconds))


def start_hour(datetime_col: Column) -> Column:
    """Characters 12-13 as an hour 0-23 when they are two digits in range, else NULL."""
    hh = F.substring(datetime_col, 12, 2)
    return F.when(hh.rlike(r"^(0[0-9]|1[0-9]|2[0-3])$"), hh.cast("int"))
