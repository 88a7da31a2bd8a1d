"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from rackwatch.functions.sql import literal

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_WIRE_TIME = literal(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
_ISO_TIME = literal(
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(ts: datetime | None) -> str:
    """Return a SQL timestamp literal. The datetime must be timezone-aware."""
    return (
        "timestamp(NULL)"
        if ts is None
        else f"timestamp_micros({to_micros(ts - EPOCH)})"
    )


def shift_timestamp(ts: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {to_micros(offset)})"


def slot_start(ts: str, interval: timedelta) -> str:
    """Round `ts` down to the start of its epoch-aligned interval."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(interval)}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / 1e6)"


def at_least_apart(start: str, end: str, duration: timedelta) -> str:
    return f"({micros_between(start, end)} >= {to_micros(duration)})"


def format_date(ts: str) -> str:
    """Format the UTC date as YYYY-MM-DD."""
    return f"string(date_from_unix_date(int(unix_micros({slot_start(ts, DAY)}) div {to_micros(DAY)})))"


def format_hour(ts: str) -> str:
    """Format the UTC hour as YYYY-MM-DD-HH."""
    hour = f"pmod(unix_micros({ts}), {to_micros(DAY)}) div {to_micros(HOUR)}"
    return f"concat({format_date(ts)}, '-', lpad(string({hour}), 2, '0'))"


def format_iso_time(ts: str) -> str:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SSZ, truncating fractional seconds."""
    ts_ntz = (
        f"timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )
    return f"concat(replace(string({ts_ntz}), ' ', 'T'), 'Z')"


def parse_iso_time(text: str) -> str:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no zone. Invalid input yields null."""
    expanded = f"regexp_replace({text}, {_ISO_TIME}, '$1-$2-$3T$4:$5:$6.$7 $8')"
    with_seconds = f"replace({expanded}, ':.', ':00.')"
    with_zone = f"replace(regexp_replace({with_seconds}, ' $', 'Z'), ' ')"
    normalized = f"CASE WHEN {text} RLIKE {_WIRE_TIME} THEN {text} WHEN {text} RLIKE {_ISO_TIME} THEN {with_zone} END"
    return f"try_cast({normalized} AS timestamp)"
