"""Parsing and arithmetic for wall-clock timestamps. No export includes a time zone."""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterdesk.rules import DEFAULT_RULES, YEAR_FIRST_FORMAT

MINUTES_PER_DAY = 24 * 60

_FORMAT_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def _rewrite_as_iso(text: Column, layout: str) -> Column:
    """Rewrite ``text`` in ISO order if it matches ``layout``, or else as an unparseable string.

    Uses a single replacement so that ``text``, which may be expensive, is evaluated only once.
    """
    fields = _FORMAT_FIELD_PATTERN.findall(layout)
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"time layout {layout!r} must contain yyyy, MM and dd")
    patterns = {name: "(" + r"\d" * len(name) + ")" for name in fields}
    patterns["yyyy"] = "(?!0000)" + patterns["yyyy"]
    group_refs = {name: f"${index}" for index, name in enumerate(fields, 1)}
    regex = "".join(
        patterns.get(part) or re.escape(part)
        for part in _FORMAT_FIELD_PATTERN.split(layout)
    )
    replacement = _FORMAT_FIELD_PATTERN.sub(
        lambda match: group_refs.get(match[0], "00"), YEAR_FIRST_FORMAT
    )
    return F.regexp_replace(text, rf"(?s)\A(?: *{regex} *\z|.*)", replacement)


def parse_timestamp_lenient(
    text: Column, layouts: Sequence[str] = DEFAULT_RULES.time_layouts
) -> Column:
    """Parse trimmed text that exactly matches one of ``layouts``; return null otherwise.

    A layout combines ``yyyy``, ``MM``, ``dd`` and optionally ``HH``, ``mm``, ``ss`` with literal
    characters. ``try_to_timestamp`` is avoided because it converts through the session time zone
    and would shift timestamps that fall into a daylight-saving gap.
    """
    candidates = [
        _rewrite_as_iso(text, layout).try_cast("timestamp_ntz") for layout in layouts
    ]
    return F.coalesce(*candidates)


def parse_timestamp_strict(
    text: Column, layouts: Sequence[str] = DEFAULT_RULES.time_layouts
) -> Column:
    """Like :func:`parse_timestamp_lenient`, but unparseable text fails the job. Null stays null."""
    error = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.when(
        text.isNotNull(), F.coalesce(parse_timestamp_lenient(text, layouts), error)
    )


def timestamp_ntz_literal(value: datetime | date | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` gives a datetime the local time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def minutes_interval(minutes: Column | int) -> Column:
    """Return an interval of the given number of minutes."""
    return F.expr("INTERVAL 1 MINUTE") * minutes


def just_before(time: Column) -> Column:
    """Return ``time`` minus one microsecond, to make an inclusive upper bound exclusive."""
    return time - F.expr("INTERVAL 1 MICROSECOND")


def next_timestamp(time: Column) -> Column:
    """Return ``time`` plus one microsecond, to make an inclusive lower bound exclusive."""
    return time + F.expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minute_of_day(time: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(time) * 60 + F.minute(time)


def minute_of_day_distance(time: Column, minute: Column) -> Column:
    """Return the minutes between ``time`` and a minute of the day, without wrapping at midnight."""
    return F.abs(minute_of_day(time) - minute)


def day_start(time: Column) -> Column:
    """Truncate a timestamp or date to midnight at the start of its day."""
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + minutes_interval(F.hour(time) * 60)


def week_start(time: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the date of the first day of the month."""
    return F.trunc(time.cast("date"), "month")


def default_close_time(closed_at: Column, handled_at: Column) -> Column:
    """Return a block's close time, defaulting to the midnight after it was first handled."""
    return F.coalesce(
        closed_at, day_start(handled_at) + minutes_interval(MINUTES_PER_DAY)
    )


def add_grace(
    handled_at: Column, grace_minutes: int = DEFAULT_RULES.grace_minutes
) -> Column:
    """Return the inclusive deadline for a first call to count as on time."""
    return handled_at + minutes_interval(grace_minutes)


def to_micros(time: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01."""
    return (
        (time - timestamp_ntz_literal("1970-01-01")).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def from_micros(micros: Column | int) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp; the inverse of :func:`to_micros`."""
    seconds = (F.lit(micros).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return timestamp_ntz_literal("1970-01-01") + F.make_dt_interval(secs=seconds)
