"""Column expressions used by the jobs; all are built-in Spark functions.

With ANSI mode on, unguarded casts and array indexing raise on bad input.
These helpers use ``try_cast`` and ``get`` so dirty values become NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indicator texts of the cases feed that the daily table pivots.
CONFIRMED_CASES = "confirmed cases"
DEATHS = "deaths"

# Indicator texts of the hospital feed, by branch of the daily/weekly split.
DAILY_INDICATORS = ["Daily hospital occupancy", "Daily ICU occupancy"]
WEEKLY_INDICATORS = ["Weekly new hospital admissions per 100k", "Weekly new ICU admissions per 100k"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_item(c: Column | str, pattern: str, index: int) -> Column:
    """Item ``index`` (0-based) of ``c`` split on the regex ``pattern``; NULL if absent."""
    return F.get(F.split(_col(c), pattern), index)


def strip_prefix(c: Column | str, prefix: str = "PC_") -> Column:
    """Remove every occurrence of ``prefix`` (not only a leading one)."""
    return F.regexp_replace(_col(c), prefix, "")


def parse_week_number(piece: Column | str) -> Column:
    """Week text such as ``W05`` or ``W7`` to an integer.

    One leading capital letter and then one leading zero are removed and the
    rest is read as an integer; anything else gives NULL.
    """
    stripped = F.regexp_replace(F.regexp_replace(_col(piece), "^[A-Z]", ""), "^0", "")
    return stripped.try_cast("int")


def week_label_year(label: Column | str) -> Column:
    """Year of a ``YYYY-Www`` label: the text before the first hyphen as an integer."""
    return split_item(label, "-", 0).try_cast("int")


def week_label_week(label: Column | str) -> Column:
    """Week of a ``YYYY-Www`` label: the second hyphen-separated piece, parsed."""
    return parse_week_number(split_item(label, "-", 1))


def strip_flags(c: Column | str) -> Column:
    """Remove the lowercase letter flags (``p``, ``e``, ``b`` ...) from a number."""
    return F.regexp_replace(_col(c), "[a-z]", "")


def to_percentage(c: Column | str) -> Column:
    """Flagged percentage text to ``decimal(4,2)``, rounding half up; NULL if it
    does not parse or does not fit (``': '``, ``''``, ``'100.0'``)."""
    return strip_flags(c).try_cast("decimal(4,2)")


def week_literal(week: Column | str, letter: str = "W") -> Column:
    """``W`` followed by the week number written without padding (``W5``)."""
    return F.concat(F.lit(letter), _col(week).cast("string"))


def int_key(c: Column | str) -> Column:
    """Text compared with an integer key: read as an integer, NULL if not one."""
    return _col(c).try_cast("int")


def load_date(run_date: _dt.date | None) -> Column:
    """The run's load date: the given date, else today's date."""
    return F.lit(run_date) if run_date is not None else F.current_date()


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def zoned_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of the instant ``ts`` in time zone ``zone``."""
    # The instant is first rendered as a wall-clock time in the session zone,
    # then moved from that zone to ``zone``, so the session setting cancels out.
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts)))


def zoned_date_label(ts: Column | str, zone: str) -> Column:
    """``yyyy-MM-dd`` text of the instant's calendar day in ``zone``."""
    return F.date_format(zoned_date(ts, zone), "yyyy-MM-dd")


def delay_days(event_date: Column | str, arrived: Column | str) -> Column:
    """Days from the reported day to the UTC calendar day of arrival."""
    return F.datediff(utc_date(arrived), _col(event_date))


# A packed count takes 33 bits: zero for NULL, else the count moved up to start at one.
_COUNT_SPAN, _COUNT_SHIFT = 2**33, 2**31 + 1


def arrival_and_count(arrival: str, count: str) -> Column:
    """One number that orders rows by arrival, then by a 32-bit count; NULLs come first.

    Its maximum is a hash aggregation, which the maximum of a struct is not.
    """
    micros = F.coalesce(F.unix_micros(F.col(arrival)), F.lit(-(2**62))).cast("decimal(20,0)")
    packed = F.coalesce(F.col(count).cast("bigint") + F.lit(_COUNT_SHIFT), F.lit(0)).cast("decimal(11,0)")
    return (micros * F.lit(_COUNT_SPAN).cast("decimal(11,0)") + packed).cast("decimal(32,0)")


def packed_count(packed: Column) -> Column:
    """The count in a number made by ``arrival_and_count``."""
    count = F.pmod(packed, F.lit(_COUNT_SPAN).cast("decimal(32,0)")).cast("bigint")
    return F.when(count > 0, count - F.lit(_COUNT_SHIFT))
