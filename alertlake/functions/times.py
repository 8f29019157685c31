"""Alert time text to the event-time forms used by the jobs.

Alerts carry their time as text holding epoch seconds, for example
``"1730611800.123456"``.  Producers also send exponent form, padding and junk, so
every form is derived from the trimmed text with built-in expressions only (they
stay inside whole-stage code generation) and is null when the text is not a
finite number inside years 1 to 9999:

* event time: double seconds times 1000 in double precision, truncated to whole
  milliseconds (``"1.001"`` gives 1000 ms, as double arithmetic does);
* second: the exact decimal value truncated toward zero, so
  ``"1526547295.999999999"`` stays in second ...295 although the double rounds up;
* epoch double: the text as a double, fraction kept.

Wall-clock text is rendered from ``TIMESTAMP_NTZ`` values, so it never depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation, with an optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Epoch bounds of years 1 to 9999 (0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z).
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799
MIN_EPOCH_MILLI = MIN_EPOCH_SECOND * 1000
MAX_EPOCH_MILLI = MAX_EPOCH_SECOND * 1000 + 999



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(text: Column | str) -> Column:
    """The trimmed text when it is a decimal number, else null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def epoch_double(text: Column | str) -> Column:
    """Epoch seconds as a double with the fraction kept; null unless finite."""
    d = number_text(text).try_cast("double")
    return F.when((d > F.lit(float("-inf"))) & (d < F.lit(float("inf"))), d)


def event_millis(text: Column | str) -> Column:
    """Event time in epoch milliseconds: double seconds x 1000, truncated."""
    ms = (epoch_double(text) * F.lit(1000.0)).try_cast("bigint")
    return F.when(ms.between(MIN_EPOCH_MILLI, MAX_EPOCH_MILLI), ms)


def event_time(text: Column | str) -> Column:
    """Event time as a timestamp with millisecond precision."""
    return F.timestamp_millis(event_millis(text))


def millis_instant(millis: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside years 1-9999."""
    ms = _col(millis)
    return F.timestamp_millis(F.when(ms.between(MIN_EPOCH_MILLI, MAX_EPOCH_MILLI), ms))


def epoch_second(text: Column | str) -> Column:
    """Whole epoch seconds: the exact decimal value truncated toward zero.

    Fraction digits past the 18th cannot change the truncated value, so they are
    cut before the decimal cast, which would otherwise round them.
    """
    exact = F.regexp_replace(number_text(text), r"([.][0-9]{18})[0-9]+", "$1")
    sec = exact.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(sec.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), sec)


def second_instant(second: Column | str) -> Column:
    """A whole epoch second as a timestamp (an instant)."""
    return F.timestamp_seconds(_col(second))


def utc_wall_clock(second: Column | str) -> Column:
    """Epoch seconds as a UTC ``TIMESTAMP_NTZ`` wall clock."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", _col(second), epoch)


def zoned_wall_clock(second: Column | str, zone: Column | str) -> Column:
    """Epoch seconds as the ``TIMESTAMP_NTZ`` wall clock of ``zone``.

    ``zone`` is a column or a literal zone id such as ``"UTC+07:00"`` or
    ``"Europe/Berlin"``.
    """
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wall_clock(second))


def wall_clock_text(second: Column | str, zone: Column | str | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole epoch second, in UTC or ``zone``."""
    ntz = utc_wall_clock(second) if zone is None else zoned_wall_clock(second, zone)
    return ntz.cast("string")


def calendar_parts(second: Column | str) -> list[Column]:
    """UTC year, month, day, hour, minute and second of a whole epoch second."""
    ntz = utc_wall_clock(second)
    return [
        F.year(ntz).alias("year"),
        F.month(ntz).alias("month"),
        F.dayofmonth(ntz).alias("day"),
        F.hour(ntz).alias("hour"),
        F.minute(ntz).alias("minute"),
        F.second(ntz).alias("second"),
    ]

