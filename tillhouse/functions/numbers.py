"""SQL expressions for ratios, percentages, human-readable sizes and hashed IDs."""

from tillhouse.functions.sql import comma_separated


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return f"CASE WHEN ({denominator}) > 0 THEN double({numerator}) / double({denominator}) END"


def cast_money(total: str) -> str:
    """Cast a monetary total to the decimal type used by all reports."""
    return f"CAST({total} AS decimal(24,2))"


def sum_or_zero(value: str) -> str:
    """Sum the values, returning 0 instead of null when there are none."""
    return f"coalesce(sum({value}), 0)"


def median_of_sorted(values: str) -> str:
    """Return the median of a sorted array as a double, or null if the array is empty."""
    return f"((double(get({values}, (size({values}) - 1) >> 1)) + get({values}, size({values}) >> 1)) / 2)"


def coverage_pct(covered: str, total: str) -> str:
    """Return `covered` as a percentage of `total`, rounded half up to one decimal place, or 0 if `total` is 0."""
    return f"CAST(coalesce(try_divide(CAST({covered} AS decimal(19,0)) * 100, {total}), 0) AS decimal(4,1))"


def format_size(size_bytes: str) -> str:
    """Format a byte count in base 1024, such as '1023 B', '1.2 KB' or '1.00 GB', rounding half to even."""
    return f"""CASE
        WHEN {size_bytes} < {2**10} THEN concat({size_bytes}, ' B')
        WHEN {size_bytes} < {2**20} THEN format_string('%.1f KB', bround({size_bytes} / {2**10}, 1))
        WHEN {size_bytes} < {2**30} THEN format_string('%.1f MB', bround({size_bytes} / {2**20}, 1))
        WHEN {size_bytes} >= {2**30} THEN format_string('%.2f GB', bround({size_bytes} / {2**30}, 2))
    END"""


def hashed_id(*key_columns: str) -> str:
    """Hash the given values into a deterministic, non-negative 63-bit ID."""
    return f"shiftrightunsigned(xxhash64({comma_separated(key_columns)}), 1)"
