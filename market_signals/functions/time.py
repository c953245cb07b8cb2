"""Expressions that convert timestamps and date strings to dates."""

MICROS_PER_DAY = 86_400_000_000

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?"
_UTC_OFFSET_PATTERN = "[+-][0-9]{2}(:?[0-9]{2})?"


def epoch_day(epoch_time: str, units_per_day: int) -> str:
    """Convert a Unix epoch time to a date, using floor division so pre-1970 values are correct."""
    epoch_days = (
        f"({epoch_time} - pmod({epoch_time}, {units_per_day})) div {units_per_day}"
    )
    return f"date_from_unix_date(int({epoch_days}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_day(f"unix_micros({timestamp})", MICROS_PER_DAY)


def leading_day(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` prefix as a date, or null if invalid. Any time or offset is ignored."""
    return f"CASE WHEN {text} RLIKE '^{_DATE_PATTERN}' THEN try_cast(left({text}, 10) AS DATE) END"


def iso_utc_day(text: str) -> str:
    """Parse an ISO date or datetime string as a UTC date, or return null if it is invalid.

    Strings without a time zone are treated as UTC. Only an offset can change the date, so only
    strings with an offset are parsed as timestamps.
    """
    with_seconds = (
        f"if(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    return f"""CASE
        WHEN {text} RLIKE '^{_DATE_PATTERN}({_TIME_PATTERN}( ?(Z|UTC))?)?$'
            THEN try_cast(left({text}, 10) AS DATE)
        WHEN {text} RLIKE '^{_DATE_PATTERN}{_TIME_PATTERN} ?{_UTC_OFFSET_PATTERN}$'
            THEN {utc_day(f"try_cast({with_seconds} AS TIMESTAMP)")}
    END"""
