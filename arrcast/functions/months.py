"""SQL expressions for calendar-month arithmetic. A month is always represented by the date of its first day."""

MICROS_PER_DAY = 86_400_000_000


def month_of(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def utc_month(timestamp_expr: str) -> str:
    """Truncate a timestamp to its UTC month, regardless of the session time zone."""
    epoch_micros = f"unix_micros({timestamp_expr})"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return month_of(f"date_from_unix_date(int({epoch_days}))")


def month_number(date_expr: str) -> str:
    """Convert a date to months since January 1970, an index that is cheap to increment, group by and compare."""
    return f"((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"


def month_start(month_number_expr: str) -> str:
    """Convert a `month_number` back to the first day of that month."""
    return f"add_months(DATE '1970-01-01', {month_number_expr})"


def months_apart(start_date: str, end_date: str) -> str:
    """Count the month boundaries between two dates. The result is negative if `end_date` is in an earlier month."""
    return f"({month_number(end_date)} - {month_number(start_date)})"
