"""Durations and hours of zone-less timestamps, whatever the session's time zone.

``timestampdiff`` and ``date_trunc`` go through the session time zone, which
moves times in the hour that daylight saving skips; these do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: str, end: str) -> Column:
    """Microseconds from column ``start`` to column ``end``."""
    return F.expr(f"cast(cast(cast({end} - {start} as interval second) as decimal(20,6)) * 1000000 as bigint)")


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from column ``start`` to column ``end``, rounded towards zero."""
    return F.expr(f"cast(cast(cast({end} - {start} as interval second) as decimal(20,6)) as bigint)")


def hour_of(time: str) -> Column:
    """Column ``time`` cut to its full hour."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(second from {time}))")
