"""DuckDB SQL expression helpers shared by the reference queries."""


def trim_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(isfinite({expr}), {expr}, null)"


def parse_int(expr: str) -> str:
    """Return SQL that trims a decimal string and truncates it to an int, yielding null if the cast fails."""
    return f"try_cast(trunc(try_cast({trim_whitespace(expr)} as double)) as int)"
