"""Strict ISO 8601 parsing and date arithmetic, independent of the session time zone."""

from hiretide.functions.sql import matches, regex_replace

_DATE = r"^\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_END = r"\z"
_ISO_8601_PATTERN = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_iso_date(text: str) -> str:
    """Parse a YYYY-MM-DD string as a date; return null for any other input."""
    return f"IF({matches(text, _DATE + _END)}, try_cast({text} AS DATE), NULL)"


def parse_iso_instant(text: str) -> str:
    """Parse a datetime with a UTC offset as a timestamp; return null for any other input."""
    with_seconds = regex_replace(text, r"^(.{16})(?!:)", "$1:00")
    is_instant = matches(text, _DATE + _TIME + _OFFSET + _END)
    return f"IF({is_instant}, try_cast({with_seconds} AS TIMESTAMP), NULL)"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset.

    Accepts the basic and extended formats at day precision or finer. A plain cast would reject
    some of these and accept a bare year.
    """
    extended_format = regex_replace(text, _ISO_8601_PATTERN, "$1-$3-$4T$5:$6:$7.$8$9")
    zero_filled = regex_replace(extended_format, r"(?<=[T:.])(?!\d)", "00")
    with_offset = regex_replace(zero_filled, r"\.\d+\z", "$0Z")
    return f"IF({matches(text, _ISO_8601_PATTERN)}, try_cast({with_offset} AS TIMESTAMP), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def week_start(date_expr: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"date_sub({date_expr}, weekday({date_expr}))"
