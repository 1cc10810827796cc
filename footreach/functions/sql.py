"""Helpers for safely rendering Python values and identifiers as Spark SQL."""

import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[\w :.,;/=|-]*", re.ASCII)


def literal(value: str | bool | int | float) -> str:
    """Render a value as a typed SQL literal. Strings with special characters are hex-encoded."""
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, int):
        return f"({value}L)"
    return double(value)


def double(value: float) -> str:
    """Render a DOUBLE literal. Spark would parse a bare ``0.5`` as a DECIMAL."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name


def null_safe_in(expression: str, values: Iterable[str]) -> str:
    """Build an IN predicate that evaluates to false instead of null for a null input."""
    literals = ", ".join(literal(value) for value in values)
    return f"coalesce({expression} IN ({literals}), false)" if literals else "false"


def look_up(expression: str, table: Mapping[str, float]) -> str:
    """Look up the expression's value in ``table``, returning null for a missing key."""
    entries = ", ".join(
        f"{literal(key)}, {double(value)}" for key, value in table.items()
    )
    return f"map({entries})[{expression}]" if entries else "double(NULL)"


def round_half_up(expression: str) -> str:
    """Round a non-negative double to the nearest BIGINT, with ties rounded up."""
    return f"floor({expression} + 0.5D)"


def is_finite(expression: str) -> str:
    """Check that a value is not null, NaN or infinite."""
    return f"coalesce(abs({expression}) < double('inf'), false)"


def clamp(expression: str, low: str = "0D", high: str = "1D") -> str:
    """Clamp a value to [low, high]."""
    return f"greatest({low}, least({high}, {expression}))"


def try_cast_integer(expression: str, data_type: str = "int") -> str:
    """Cast a number or string to an integer type: 12.0 becomes 12; 2.5 and "5-9" become null."""
    number = f"try_cast(string({expression}) AS DECIMAL(38, 18))"
    return f"try_cast(if({number} % 1 = 0, {number}, NULL) AS {data_type})"
