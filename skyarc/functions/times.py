"""UTC calendar arithmetic on epoch microseconds, independent of the session's time zone."""

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(value: str, divisor: int | str) -> str:
    """Divide integers, rounding towards negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div ({divisor}))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def period_index(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor_div(f"unix_micros({timestamp})", period_micros)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_index(timestamp, DAY)}))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def format_utc(timestamp: str) -> str:
    """Format a timestamp like ``2024-03-01 08:05:00.25+00``, without trailing zeros in the fractional seconds."""
    wall_clock = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"concat(string({wall_clock}), '+00')"


FLYING_MICROS = micros_between("takeoff_time", "landing_time")
