"""Hour buckets: ``yyyyMMddHH`` text, ``(pday, phour)`` partitions and hour numbers.

All arithmetic is zone-free: an hour number counts whole hours since
1970-01-01 00 on the proleptic calendar, so days and months roll over
without daylight-saving gaps.  Text is produced by casting, never through
the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PTIME = re.compile(r"[0-9]{10}\Z")
_PDAY = re.compile(r"[0-9]{8}\Z")


def hour_number(pday: Column | str, phour: Column | str) -> Column:
    """Hours since the epoch for a partition; NULL when it does not parse."""
    day = F.try_to_date(_col(pday), "yyyyMMdd")
    hour = _col(phour).try_cast("int")
    valid = hour.between(0, 23) & (F.length(_col(phour)) == 2)
    return F.when(valid, F.unix_date(day).cast("long") * 24 + hour)


def pday_of(hour_no: Column | str) -> Column:
    """``yyyyMMdd`` text of an hour number."""
    h = _col(hour_no)
    days = ((h - F.pmod(h, F.lit(24))) / 24).cast("int")
    return F.translate(F.date_from_unix_date(days).cast("string"), "-", "")


def phour_of(hour_no: Column | str) -> Column:
    """Zero-padded ``HH`` text of an hour number."""
    return F.lpad(F.pmod(_col(hour_no), F.lit(24)).cast("string"), 2, "0")


def ptime_of(pday: Column | str, phour: Column | str) -> Column:
    """``yyyyMMddHH`` text of a partition."""
    return F.concat(_col(pday), _col(phour))


def hour_of_epoch_ms(ms: Column | str) -> Column:
    """Hour number of an epoch-milliseconds value (its UTC calendar hour)."""
    m = _col(ms)
    return ((m - F.pmod(m, F.lit(3_600_000))) / 3_600_000).cast("long")


# Parameter handling on the driver: these validate and step the small number
# of period strings a job is given; they never touch data.

def parse_ptime(ptime: str) -> _dt.datetime:
    """Validate ``yyyyMMddHH`` and return it as a naive datetime."""
    if not isinstance(ptime, str) or not _PTIME.match(ptime):
        raise ValueError(f"hour must be yyyyMMddHH digits, got {ptime!r}")
    try:
        return _dt.datetime.strptime(ptime, "%Y%m%d%H")
    except ValueError as exc:
        raise ValueError(f"not a real hour: {ptime!r}") from exc


def parse_pday(pday: str) -> _dt.date:
    """Validate ``yyyyMMdd`` (eight digits, a real calendar date)."""
    if not isinstance(pday, str) or not _PDAY.match(pday):
        raise ValueError(f"day must be yyyyMMdd digits, got {pday!r}")
    try:
        return _dt.datetime.strptime(pday, "%Y%m%d").date()
    except ValueError as exc:
        raise ValueError(f"not a real calendar date: {pday!r}") from exc


def shift_ptime(ptime: str, hours: int) -> str:
    """``ptime`` moved by whole hours, as ``yyyyMMddHH``."""
    return (parse_ptime(ptime) + _dt.timedelta(hours=hours)).strftime("%Y%m%d%H")


def ptime_hour_number(ptime: str) -> int:
    """Hours since 1970-01-01 00 of a ``yyyyMMddHH`` parameter."""
    t = parse_ptime(ptime)
    return (t.date() - _dt.date(1970, 1, 1)).days * 24 + t.hour


def ptime_range(first: str, last: str) -> list[str]:
    """Every hour from ``first`` to ``last`` inclusive."""
    start, end = parse_ptime(first), parse_ptime(last)
    if end < start:
        raise ValueError(f"hour range runs backwards: {first} > {last}")
    n = int((end - start).total_seconds() // 3600)
    return [(start + _dt.timedelta(hours=i)).strftime("%Y%m%d%H") for i in range(n + 1)]


def day_range(start: str, end: str) -> list[str]:
    """Days ``start <= D < end``; empty when equal, an error when reversed."""
    a, b = parse_pday(start), parse_pday(end)
    if b < a:
        raise ValueError(f"day range is reversed: {start} > {end}")
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days)]


def hours_predicate(first: str, last: str, pday: str = "pday",
                    phour: str = "phour") -> Column:
    """Rows whose partition hour lies in ``[first, last]``.

    Written as plain comparisons on the partition columns so that it prunes
    directories and pushes down into columnar scans.
    """
    parse_ptime(first)
    parse_ptime(last)
    d0, h0, d1, h1 = first[:8], first[8:], last[:8], last[8:]
    day, hour = F.col(pday), F.col(phour)
    if d0 == d1:
        return (day == d0) & hour.between(h0, h1)
    return (((day == d0) & (hour >= h0))
            | ((day > d0) & (day < d1))
            | ((day == d1) & (hour <= h1)))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
