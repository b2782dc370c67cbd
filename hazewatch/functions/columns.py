"""Column expressions: document ids, time conversions and JSON rendering.

Everything is composed from built-in functions so it stays inside whole-stage code
generation; nothing here runs Python per row. None of the expressions depends on the
session time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazewatch.schemas import SERVER_ZONE

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_DAY = 86_400_000


def document_id(*key: str) -> Column:
    """Index document id: the key values as decimal text joined by ``_``.

    Unlike ``concat_ws``, a null key part gives a null id instead of being skipped.
    """
    parts: list[Column] = []
    for i, k in enumerate(key):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.col(k).cast("string"))
    return F.concat(*parts)


def truncate_to_millis(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds (truncation, never rounding); null stays null.

    Subtracts the sub-millisecond part of the seconds field as an interval, so a
    ``timestamp_ntz`` never passes through the session time zone.
    """
    sub_milli = F.extract(F.lit("SECOND"), ts) % F.lit(Decimal("0.001"))
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sub_milli)


def micros_of_day_to_text(micros: Column) -> Column:
    """Microseconds after midnight as ``HH:mm:ss`` (whole seconds; hours may exceed 23)."""
    secs = F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return F.when(
        micros.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(secs / 3600).cast("bigint"),
            F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("bigint"),
            F.pmod(secs, F.lit(60)),
        ),
    )


def utc_text_to_instant(text: Column) -> Column:
    """ISO-8601 text such as ``2026-03-05T16:30:00.5Z`` as an instant (``timestamp``)."""
    return text.try_cast("timestamp")


def utc_text_to_local(text: Column, zone: str = SERVER_ZONE) -> Column:
    """UTC ISO-8601 text as wall-clock time of ``zone`` (``timestamp_ntz``, microseconds kept).

    The trailing ``Z`` is dropped so the text parses as a UTC wall clock, which
    ``convert_timezone`` then moves to the server zone; the session zone plays no part.
    """
    utc_wall = F.regexp_replace(text, "[Zz]$", "").try_cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def instant_to_local(ts: Column, zone: str = SERVER_ZONE) -> Column:
    """An instant (``timestamp``) as wall-clock time of ``zone`` (``timestamp_ntz``).

    Applied per column, where a source stores instants; wall-clock columns stay as they
    are.
    """
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def at_time_of_day(day: Column, time: Column) -> Column:
    """A date and a time of day (text ``HH:mm:ss``) as wall-clock time; null if either is null."""
    parts = F.split(time, ":")
    since_midnight = F.make_dt_interval(
        F.lit(0), parts[0].try_cast("int"), parts[1].try_cast("int"), parts[2].try_cast("decimal(18,6)")
    )
    return day.cast("timestamp_ntz") + since_midnight


def epoch_millis_to_local_date(ms: Column, offset_hours: int = 8) -> Column:
    """Calendar date of an epoch-millisecond instant in a fixed UTC offset."""
    return F.date_from_unix_date(
        F.floor((ms + F.lit(offset_hours * 3_600_000)) / F.lit(MILLIS_PER_DAY)).cast("int")
    )


def json_document(*cols: str | Column) -> Column:
    """A JSON object of the given columns with null fields written as null.

    Timestamps without zone render as ISO-8601 local text with milliseconds, dates as
    ``yyyy-MM-dd``; Unicode text is kept as characters.
    """
    return F.to_json(
        F.struct(*cols),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
            "dateFormat": "yyyy-MM-dd",
        },
    )
