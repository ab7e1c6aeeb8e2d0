"""Lenient reading of the free-form message date into ISO 8601 text.

Accepted, after an optional leading weekday ('Tue, '):

- ``d MMM yyyy HH:mm:ss +hhmm`` with an English month abbreviation,
- ``yyyy-MM-dd HH:mm:ss`` (no offset written: ``+00:00``).

The result is built from the written parts, so the written offset is kept and no
time-zone conversion can shift the wall time. Calendar validity is checked with a
date parse; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

WEEKDAY_PREFIX = r"^[A-Za-z]+, "
WRITTEN_FORM = r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d) ([+-])(\d{2})(\d{2})$"
NUMERIC_FORM = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"


def iso_date(text: Column) -> Column:
    """ISO 8601 text ('yyyy-MM-ddTHH:mm:ss+hh:mm') of a message date, or null."""
    s = F.regexp_replace(text, WEEKDAY_PREFIX, "")

    def g(pattern, i):
        return F.regexp_extract(s, pattern, i)

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), g(WRITTEN_FORM, 2))
    w_date = F.concat_ws("-", g(WRITTEN_FORM, 3), F.lpad(month_no.cast("string"), 2, "0"),
                         F.lpad(g(WRITTEN_FORM, 1), 2, "0"))
    w_time = F.concat_ws(":", g(WRITTEN_FORM, 4), g(WRITTEN_FORM, 5), g(WRITTEN_FORM, 6))
    w_offset = F.concat(g(WRITTEN_FORM, 7), g(WRITTEN_FORM, 8), F.lit(":"), g(WRITTEN_FORM, 9))
    written = F.when(s.rlike(WRITTEN_FORM) & (month_no > 0)
                     & F.try_to_date(w_date, "yyyy-MM-dd").isNotNull(),
                     F.concat(w_date, F.lit("T"), w_time, w_offset))

    n_date = F.concat_ws("-", g(NUMERIC_FORM, 1), g(NUMERIC_FORM, 2), g(NUMERIC_FORM, 3))
    n_time = F.concat_ws(":", g(NUMERIC_FORM, 4), g(NUMERIC_FORM, 5), g(NUMERIC_FORM, 6))
    numeric = F.when(s.rlike(NUMERIC_FORM) & F.try_to_date(n_date, "yyyy-MM-dd").isNotNull(),
                     F.concat(n_date, F.lit("T"), n_time, F.lit("+00:00")))
    return F.coalesce(written, numeric)


def log_time(ts: Column | None = None, zone: str | None = None) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a time stamp (now when none) in ``zone``, or in the session's zone when none."""
    t = F.current_timestamp() if ts is None else ts
    if zone is None:
        return F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    # Wall time without a zone, counted from the epoch, so the session's zone plays no part.
    seconds = F.make_dt_interval(secs=(F.unix_seconds(t)).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("string")
