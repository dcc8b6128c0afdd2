"""Calendar functions.

Weeks follow the retail convention of the feeds: a week runs Sunday to
Saturday and is labelled by its Saturday (``W-SAT``).  The plain ``W``
frequency ends weeks on Sunday, so resampling a Saturday label moves it one
day forward.  ``date_trunc('week')`` starts on Monday and is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for social post dates: a day with or without a time, and a day that starts with the month.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
MONTH_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

FREQS = ("W", "M", "Q", "Y")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(c) -> Column:
    """Integer ``yyyyMMdd`` key, such as 20190105, to a date."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def parse_day_first(c) -> Column:
    """Text ``dd-MM-yyyy`` to a date."""
    return F.to_date(_col(c), "dd-MM-yyyy")


def parse_timestamp_lenient(c) -> Column:
    """Text such as ``2019-03-04``, ``2019-03-04 15:30:00`` or ``03/04/2019`` (month first) to a timestamp.

    Any other text, impossible dates and nulls give null.  The shape of the text decides how it is
    read, so each value is parsed once.  The result has no time zone: an hour that the session's
    zone skips or repeats stays as written.
    """
    text = _col(c)
    iso = F.when(text.rlike(ISO_TIME), text).when(text.rlike(MONTH_FIRST), F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2), F.substring(text, 4, 2)))
    return iso.try_cast("timestamp_ntz")


def week_ending(c, day: str = "Sat") -> Column:
    """The given weekday on or after the date (Saturday for ``W-SAT``, Sunday for ``W``)."""
    return F.next_day(F.date_sub(_col(c), 1), day)


def period_end(c, freq: str) -> Column:
    """Last day of the ``W`` (Sunday-ending), ``W-SAT``, ``M``, ``Q`` or ``Y`` period holding the date."""
    d = _col(c)
    if freq == "W":
        return week_ending(d, "Sun")
    if freq == "W-SAT":
        return week_ending(d, "Sat")
    if freq == "M":
        return F.last_day(d)
    if freq == "Q":
        return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    if freq == "Y":
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"unknown frequency {freq!r}")


def period_step(freq: str) -> Column:
    """Interval between consecutive period starts."""
    return {
        "W": F.expr("INTERVAL 7 DAYS"),
        "W-SAT": F.expr("INTERVAL 7 DAYS"),
        "M": F.expr("INTERVAL 1 MONTH"),
        "Q": F.expr("INTERVAL 3 MONTHS"),
        "Y": F.expr("INTERVAL 1 YEAR"),
    }[freq]


def period_start(end: Column, freq: str) -> Column:
    """First day of the period whose last day is ``end``.

    Calendars are stepped on period starts, since stepping month ends from
    28 February would drift.
    """
    if freq in ("W", "W-SAT"):
        return F.date_sub(end, 6)
    if freq == "M":
        return F.trunc(end, "month")
    if freq == "Q":
        return F.trunc(end, "quarter")
    if freq == "Y":
        return F.trunc(end, "year")
    raise ValueError(f"unknown frequency {freq!r}")


def periods_between(first_end: Column, last_end: Column, freq: str) -> Column:
    """Array of every period end from ``first_end`` to ``last_end`` inclusive."""
    starts = F.sequence(period_start(first_end, freq), period_start(last_end, freq), period_step(freq))
    if freq in ("W", "W-SAT"):
        return F.transform(starts, lambda s: F.date_add(s, 6))
    return F.transform(starts, lambda s: period_end(s, freq))
