"""Parse, format and extract fields from local timestamps, in English or German, with ``strftime``-style patterns.

Nothing here uses the session time zone, so timestamps in a daylight-saving gap are preserved as written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    hour,
    lit,
    lpad,
    make_date,
    minute,
    quarter,
    regexp_extract,
    regexp_replace,
    second,
    substring,
    unix_date,
    when,
)

from statlens.functions.arrays import lookup_by_position
from statlens.functions.columns import ColumnLike, column

# Full names by language. Months start at January and weekdays at Sunday.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December".split(),
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
}
WEEKDAY_NAMES = {
    "en": "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split(),
    "de": "Sonntag Montag Dienstag Mittwoch Donnerstag Freitag Samstag".split(),
}
SECONDS_PER_UNIT = {
    "seconds": 1,
    "minutes": 60,
    "hours": 3600,
    "days": 86_400,
    "weeks": 604_800,
}


def _pieces(pattern: str) -> list[str]:
    return re.findall("%.|[^%]+", pattern)


def _parse_with_pattern(text: Column, pattern: str, language: str) -> Column:
    """Rewrite text that fully matches the pattern in ISO format and cast it. The cast validates the date."""
    tokens = _pieces(pattern)
    months = [name[:3] if "%b" in tokens else name for name in MONTH_NAMES[language]]
    regexes = {
        "%Y": "(?!0000)[0-9]{4}",
        "%S": "[0-5][0-9]",
        "%B": "|".join(months),
        "%b": "|".join(months),
    }
    regexes |= dict.fromkeys(["%y", "%m", "%d", "%H", "%M"], "[0-9]{2}")
    codes = [token for token in tokens if token.startswith("%")]
    if set(codes) - set(regexes) or not {"%Y", "%y"} & set(codes):
        raise ValueError(
            f"cannot parse with {pattern!r}; it needs a year and may use {' '.join(regexes)}"
        )
    regex = (
        r"\A"
        + "".join(
            f"({regexes[token]})" if token in regexes else re.escape(token)
            for token in tokens
        )
        + r"\z"
    )

    def extract(code: str) -> Column:
        return regexp_extract(text, regex, codes.index(code) + 1)

    def group_ref(code: str, default: str) -> str:
        return f"${codes.index(code) + 1}" if code in codes else default

    year = lit(group_ref("%Y", ""))
    month = lit(group_ref("%m", "01"))
    if "%y" in codes:
        year = concat(
            when(extract("%y") < "69", "20").otherwise("19"), lit(group_ref("%y", ""))
        )
    for code in {"%B", "%b"} & set(codes):
        month = array_position(lit(months), extract(code)).cast("string")
    day_and_time = f"{group_ref('%d', '01')} {group_ref('%H', '00')}:{group_ref('%M', '00')}:{group_ref('%S', '00')}"
    iso = regexp_replace(
        text, lit(regex), concat_ws("-", year, month, lit(day_and_time))
    )
    return when(text.rlike(regex), iso.try_cast("timestamp_ntz"))


def parse_time(
    text: ColumnLike, patterns: Sequence[str], language: str = "en"
) -> Column:
    """Parse a timestamp with the first pattern that succeeds. Invalid text or dates return null, with no rollover."""
    return coalesce(
        *[_parse_with_pattern(column(text), pattern, language) for pattern in patterns]
    )


def weekday(time: ColumnLike) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(column(time)) - 1


def week_of_year(time: ColumnLike) -> Column:
    """Return the 1-based week number, counted in seven-day blocks from 1 January. This is not the ISO week."""
    return ((dayofyear(column(time)) + 6) / 7).cast("int")


def weekday_name(time: ColumnLike, language: str = "en") -> Column:
    """Return the full name of the day of the week."""
    return lookup_by_position(WEEKDAY_NAMES[language], dayofweek(column(time)))


def month_name(time: ColumnLike, language: str = "en") -> Column:
    """Return the full name of the month."""
    return lookup_by_position(MONTH_NAMES[language], F.month(column(time)))


def calendar_fields(time: ColumnLike) -> dict[str, Column]:
    """Return the common date and time fields of a timestamp, plus whole days and seconds since the Unix epoch."""
    time = column(time)
    epoch_days = unix_date(time.cast("date"))
    return {
        "year": F.year(time),
        "quarter": quarter(time),
        "month": F.month(time),
        "day": dayofmonth(time),
        "hour": hour(time),
        "minute": minute(time),
        "second": second(time),
        "week": week_of_year(time),
        "weekday": weekday(time),
        "is_pm": hour(time) >= 12,
        "epoch_days": epoch_days,
        "epoch_seconds": epoch_days.cast("long") * 86_400
        + hour(time) * 3600
        + minute(time) * 60
        + second(time),
    }


def format_time(time: ColumnLike, pattern: str, language: str = "en") -> Column:
    """Format a timestamp with a ``strftime``-style pattern."""
    time = column(time)

    def zero_pad(number: Column, width: int = 2) -> Column:
        return lpad(number.cast("string"), width, "0")

    formatters = {
        "%Y": lambda: zero_pad(F.year(time), 4),
        "%y": lambda: zero_pad(F.year(time) % 100),
        "%m": lambda: zero_pad(F.month(time)),
        "%B": lambda: month_name(time, language),
        "%b": lambda: substring(month_name(time, language), 1, 3),
        "%d": lambda: zero_pad(dayofmonth(time)),
        "%j": lambda: zero_pad(dayofyear(time), 3),
        "%A": lambda: weekday_name(time, language),
        "%a": lambda: substring(
            weekday_name(time, language), 1, 2 if language == "de" else 3
        ),
        "%w": lambda: weekday(time).cast("string"),
        "%H": lambda: zero_pad(hour(time)),
        "%I": lambda: zero_pad((hour(time) + 11) % 12 + 1),
        "%p": lambda: when(hour(time) < 12, "AM").when(hour(time) >= 12, "PM"),
        "%M": lambda: zero_pad(minute(time)),
        "%S": lambda: zero_pad(second(time)),
        "%%": lambda: lit("%"),
    }
    tokens = _pieces(pattern)
    if any(token.startswith("%") and token not in formatters for token in tokens):
        raise ValueError(
            f"cannot format with {pattern!r}; it may use {' '.join(formatters)}"
        )
    return concat(
        *[
            formatters[token]() if token in formatters else lit(token)
            for token in tokens
        ]
    )


def time_between(start: ColumnLike, end: ColumnLike, unit: str = "seconds") -> Column:
    """Return ``end - start`` as a fractional number of ``unit``. Every day is treated as 24 hours."""
    interval = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    return interval.cast("decimal(18, 6)").cast("double") / SECONDS_PER_UNIT[unit]


def days_until(time: ColumnLike, month: int, day: int) -> Column:
    """Return the number of days until the given date in the same year, negative if it has already passed."""
    time = column(time)
    return datediff(make_date(F.year(time), lit(month), lit(day)), time.cast("date"))
