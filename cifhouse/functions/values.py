"""SQL expressions that cast raw mmCIF strings to typed values."""

from pyspark.sql.types import DataType, StringType, TimestampType

# mmCIF placeholders for unknown and inapplicable values.
UNKNOWN = "?"
INAPPLICABLE = "."

_SECONDS_PER_DAY = 86_400
_TIME_WITH_ZONE_PATTERN = r":\d[\d.:]*+\s*+\S"


def nullify_placeholder(value: str) -> str:
    """Replace the value with null if it exactly matches either placeholder."""
    return f"CASE WHEN {value} NOT IN ('{UNKNOWN}', '{INAPPLICABLE}') THEN {value} END"


def cast_value(value: str, data_type: DataType) -> str:
    """Cast a raw value to `data_type`. Placeholders and values that fail to cast become null."""
    cleaned = nullify_placeholder(value)
    if data_type == StringType():
        return cleaned
    if data_type == TimestampType():
        return _utc_timestamp(cleaned)
    return f"try_cast({cleaned} AS {data_type.simpleString()})"


def is_cast_failure(value: str, data_type: DataType) -> str:
    """Check whether `cast_value` produces null for a value that is neither null nor a placeholder."""
    if data_type == StringType():
        return "false"
    return f"({nullify_placeholder(value)} IS NOT NULL AND {cast_value(value, data_type)} IS NULL)"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def _utc_timestamp(value: str) -> str:
    """Parse a timestamp as UTC unless it specifies a zone, so the session time zone never affects stored data."""
    utc_string = f"CAST(try_cast({value} AS TIMESTAMP_NTZ) AS STRING) || 'Z'"
    return f"try_cast(if({value} RLIKE r'{_TIME_WITH_ZONE_PATTERN}', {value}, {utc_string}) AS TIMESTAMP_LTZ)"
