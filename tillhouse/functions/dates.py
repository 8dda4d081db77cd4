"""Seller calendar expressions. Weeks run Sunday to Saturday, and dates are UTC regardless of the session time zone."""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as a UTC ISO string. Avoids `date_format`, which applies the session time zone and DST."""
    return f"string(TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND)"


def format_utc_minute(timestamp: str) -> str:
    """Format a timestamp as 'yyyy-MM-dd HH:mm' in UTC."""
    return f"substring_index({format_utc_timestamp(timestamp)}, ':', 2)"


def month_start(day: str) -> str:
    """Return the first day of the month containing `day`."""
    return f"trunc({day}, 'month')"


def week_start(day: str) -> str:
    """Return the Sunday on or before `day`."""
    return f"date_sub({day}, dayofweek({day}) - 1)"


def week_end(start_date: str) -> str:
    """Return the last day of the week that begins on `start_date`."""
    return f"date_add({start_date}, 6)"


def last_full_week(day: str) -> str:
    """Return the Sunday of the latest week that ended before `day`. The current week is excluded even on a Saturday."""
    return f"date_sub({week_start(day)}, 7)"


def full_weeks(start_date: str, today: str) -> str:
    """Return an array with the Sunday of every full week between `start_date` (inclusive) and `today` (exclusive)."""
    first_week = week_start(f"date_add({start_date}, 6)")
    last_week = last_full_week(today)
    return f"IF({first_week} <= {last_week}, sequence({first_week}, {last_week}, INTERVAL 7 DAYS), array())"
