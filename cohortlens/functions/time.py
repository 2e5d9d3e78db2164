"""UTC time keys of an epoch-seconds column.

All keys are computed from the epoch with integer arithmetic and date
functions on a ``DateType``, so they are UTC whatever the session time zone.

The clock hour writes hour 0 as 24 of the *same* date (00:30 on 1 March is
clock hour 24 of 1 March).  The local hour of the reports is a fixed shift
of that clock hour, ``(clock_hour + 3) mod 24``, which never moves the date or
the month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
LOCAL_HOUR_SHIFT = 3


def utc_date(epoch: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(epoch: Column) -> Column:
    return F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def clock_hour(epoch: Column) -> Column:
    """UTC hour 1..24, hour 0 written 24."""
    h = utc_hour(epoch)
    return F.when(h == 0, F.lit(24)).otherwise(h).cast("int")


def utc_month(epoch: Column) -> Column:
    """``yyyy-MM`` of the UTC creation time."""
    return F.date_format(utc_date(epoch), "yyyy-MM")


def local_hour(clock: Column, shift: int = LOCAL_HOUR_SHIFT) -> Column:
    """Fixed shift of a clock hour to 0..23."""
    return F.pmod(clock + F.lit(shift), F.lit(24)).cast("int")


def time_keys(epoch: Column) -> dict[str, Column]:
    """The text keys of the time reports, zero-padded."""
    date = utc_date(epoch)
    hh = F.lpad(clock_hour(epoch).cast("string"), 2, "0")
    return {
        "clock_hour": clock_hour(epoch),
        "key_hour": hh,
        "key_hour_date": F.concat_ws(" ", hh, F.date_format(date, "dd MM yyyy")),
        "key_hour_month": F.concat_ws(" ", hh, F.date_format(date, "MM yyyy")),
        "key_date": F.date_format(date, "dd MM yyyy"),
        "key_ymd": F.date_format(date, "yyyy MM dd"),
    }


def parse_time_key(key: Column, pattern: str) -> Column:
    """Typed parts of a text key written by ``time_keys``.

    ``pattern`` is one of ``'HH'``, ``'HH dd MM yyyy'``, ``'HH MM yyyy'``,
    ``'dd MM yyyy'`` or ``'yyyy MM dd'``; the result is a struct of
    ``clock_hour`` (int), ``date`` (date) and ``month`` (``yyyy-MM``), each
    NULL where the key does not carry it.
    """
    names = pattern.split(" ")
    parts = F.split(key, " ")
    part = {name: parts.getItem(i) for i, name in enumerate(names)}
    hour = part["HH"].cast("int") if "HH" in part else F.lit(None).cast("int")
    if {"dd", "MM", "yyyy"} <= part.keys():
        date = F.make_date(part["yyyy"].cast("int"), part["MM"].cast("int"), part["dd"].cast("int"))
    else:
        date = F.lit(None).cast("date")
    if {"MM", "yyyy"} <= part.keys():
        month = F.concat_ws("-", part["yyyy"], part["MM"])
    else:
        month = F.lit(None).cast("string")
    return F.struct(hour.alias("clock_hour"), date.alias("date"), month.alias("month"))


def series_month_label(month: Column) -> Column:
    """``yyyy-MM`` written as the ``MM-yyyy`` label of trend series."""
    return F.concat_ws("-", F.substring(month, 6, 2), F.substring(month, 1, 4))
