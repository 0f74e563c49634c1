"""Business time as closed-form Column expressions.

A *slot* is a Monday-to-Friday clock hour starting at ``open`` through ``close - 1``
(09:00 to 17:00 by default: nine slots a day, no holidays). Counting the slots an
interval touches by joining it to an hourly calendar is a range join whose size grows
with the interval; here the count is arithmetic on each row instead:

* ``slots_before(h)`` numbers the slots starting before the hour-aligned time ``h``,
  counted from Monday 1970-01-05: five weekdays per week, ``close - open`` slots each,
  plus the slots of ``h``'s own day that start before it.
* the slots in ``[hour(a), hour(b)]`` are ``slots_before(hour(b) + 1h) - slots_before(hour(a))``.
* slots are numbered consecutively, so slot ``i`` lies on business day ``i div H``;
  the distinct dates among slots ``lo .. hi-1`` follow from the first and last index.

All arithmetic uses dates and clock fields, so it is zone-free and works on
``timestamp_ntz`` directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MONDAY = "1970-01-05"
DEFAULT_OPEN = 9
DEFAULT_CLOSE = 18


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_weekday(ts) -> Column:
    """Monday = 1 to Sunday = 7 (Spark's ``dayofweek`` counts from Sunday)."""
    return F.weekday(_c(ts)) + 1


def hour_floor(ts) -> Column:
    """The start of the clock hour holding ``ts``, as ``timestamp_ntz``."""
    t = _c(ts)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01 00:00 of the hour holding ``ts``."""
    t = _c(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 \
        + F.hour(t).cast("bigint")


def second_index(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of ``ts`` (floored)."""
    t = _c(ts)
    return hour_index(t) * 3600 + F.minute(t).cast("bigint") * 60 + F.second(t).cast("bigint")


def elapsed(unit: str, start, end) -> Column:
    """Signed count of ``unit`` boundaries crossed from ``start`` to ``end``.

    ``day`` is the calendar date difference; ``hour`` and ``second`` count clock-hour
    and second boundaries, so 23:59 to 00:01 is one hour and one day.
    """
    a, b = _c(start), _c(end)
    if unit == "day":
        return F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    if unit == "hour":
        return hour_index(b) - hour_index(a)
    if unit == "second":
        return second_index(b) - second_index(a)
    raise ValueError(f"unsupported unit {unit}")


def _days_from_epoch_monday(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit(EPOCH_MONDAY).cast("date")).cast("bigint")


def slots_before(ts, open_hour: int = DEFAULT_OPEN, close_hour: int = DEFAULT_CLOSE) -> Column:
    """Number of slots (since Monday 1970-01-05) that start before the hour of ``ts``."""
    t = _c(ts)
    width = close_hour - open_hour
    d = _days_from_epoch_monday(t)
    weeks = F.floor(d / 7).cast("bigint")
    k = F.pmod(d, F.lit(7)).cast("bigint")
    full_days = weeks * 5 + F.least(k, F.lit(5).cast("bigint"))
    in_day = F.when(k < 5, F.least(F.greatest(F.hour(t).cast("bigint") - open_hour, F.lit(0).cast("bigint")),
                                   F.lit(width).cast("bigint"))).otherwise(F.lit(0).cast("bigint"))
    return full_days * width + in_day


def _bounds(start, end, open_hour, close_hour):
    a, b = _c(start), _c(end)
    lo = slots_before(a, open_hour, close_hour)
    hi = slots_before(F.timestamp_add("HOUR", F.lit(1), hour_floor(b)), open_hour, close_hour)
    return a, b, lo, hi


def business_hours_between(start, end, open_hour: int = DEFAULT_OPEN,
                           close_hour: int = DEFAULT_CLOSE) -> Column:
    """Slots from the hour of ``start`` through the hour of ``end``; 0 when reversed, NULL on a NULL end."""
    a, b, lo, hi = _bounds(start, end, open_hour, close_hour)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("bigint")) \
        .otherwise(F.greatest(hi - lo, F.lit(0).cast("bigint")))


def business_days_between(start, end, open_hour: int = DEFAULT_OPEN,
                          close_hour: int = DEFAULT_CLOSE) -> Column:
    """Distinct dates among the slots of ``business_hours_between``; 0 when none."""
    width = close_hour - open_hour
    a, b, lo, hi = _bounds(start, end, open_hour, close_hour)
    days = F.floor((hi - 1) / width).cast("bigint") - F.floor(lo / width).cast("bigint") + 1
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("bigint")) \
        .when(hi > lo, days).otherwise(F.lit(0).cast("bigint"))


def slot_start(index, open_hour: int = DEFAULT_OPEN, close_hour: int = DEFAULT_CLOSE) -> Column:
    """The start time of slot number ``index`` (inverse of ``slots_before``)."""
    width = close_hour - open_hour
    i = _c(index).cast("bigint")
    day = F.floor(i / width).cast("bigint")
    within = i - day * width
    week = F.floor(day / 5).cast("bigint")
    date = F.date_add(F.lit(EPOCH_MONDAY).cast("date"), (week * 7 + (day - week * 5)).cast("int"))
    return F.timestamp_add("HOUR", (within + open_hour).cast("int"), date.cast("timestamp_ntz"))


def roll_to_business_start(ts, open_hour: int = DEFAULT_OPEN, close_hour: int = DEFAULT_CLOSE) -> Column:
    """The hour of ``ts`` when it is a slot, else the start of the next slot.

    Friday from closing and the weekend roll to Monday's opening, other evenings to the
    next day's opening and early mornings to that day's opening.
    """
    t = _c(ts)
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")) \
        .otherwise(slot_start(slots_before(t, open_hour, close_hour), open_hour, close_hour))


def is_business_hour(ts, open_hour: int = DEFAULT_OPEN, close_hour: int = DEFAULT_CLOSE) -> Column:
    t = _c(ts)
    return (F.weekday(t) < 5) & (F.hour(t) >= open_hour) & (F.hour(t) < close_hour)


def epoch_millis_to_ts(col) -> Column:
    """1970-01-01 00:00:00 plus ``col`` milliseconds, as ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _c(col),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
