"""Quote and escape identifiers and literals for use in SQL expressions."""

import re
from collections.abc import Iterable
from datetime import UTC, datetime


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return a SQL string literal. Braces are also escaped to prevent Spark's `${name}` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def timestamp_literal(timestamp: datetime) -> str:
    """Return a SQL timestamp literal. Naive datetimes are treated as UTC, regardless of the session time zone."""
    tz_aware = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return f"TIMESTAMP_LTZ '{tz_aware.astimezone(UTC).isoformat()}'"
