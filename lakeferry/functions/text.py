"""Serialization and strict parsing for the string format used in raw tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.functions.clock import to_utc_ntz
from lakeferry.functions.columns import ColumnOrName

# Options for `to_json` and `from_json` that preserve microsecond precision.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:[0-5]\d"
_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def as_text(value: Column, data_type: DataType) -> Column:
    """Serialize to a string: timestamps with microseconds, binary as hex, nested values as JSON."""
    match data_type:
        case StringType():
            return value
        case TimestampType():
            return as_text(to_utc_ntz(value), TimestampNTZType())
        case TimestampNTZType():
            # date_format would apply the session time zone and shift times in a DST gap.
            text = value.cast("string")
            padding = F.substr(
                F.lit(".000000"), F.length(text) - (_WHOLE_SECONDS_LENGTH - 1)
            )
            return F.concat(text, padding)
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            return F.to_json(value, TIMESTAMP_FORMAT_OPTIONS)
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse `as_text` output. Other formats, such as padding or excess precision, return null."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            pattern = r"-?\d+"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(\.\d{{1,{scale}}})?" if scale else ""
            pattern = rf"-?\d{{1,{max(precision - scale, 1)}}}{fraction}"
        case FractionalType():
            pattern = r"-?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity"
        case BooleanType():
            pattern = "true|false"
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType():
            pattern = rf"{_DATE_PATTERN} {_TIME_PATTERN}\.\d{{6}}"
        case _:
            raise ValueError(f"text can't be converted to {data_type.simpleString()}")
    return _null_unless_matches(text, pattern).try_cast(data_type)


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to `target_type`, returning null if the conversion would be lossy."""
    match source_type, target_type:
        case StringType(), TimestampNTZType():
            return clock_reading(value)
        case TimestampType(), TimestampNTZType():
            return to_utc_ntz(value)
    return from_text(as_text(value, source_type), target_type)


def clock_reading(text: Column) -> Column:
    """Parse an ISO timestamp with optional fraction and zone. The zone is dropped, not applied."""
    pattern = (
        rf"\A({_DATE_PATTERN}[ T]{_TIME_PATTERN}(\.\d{{1,6}})?)(Z|[+-]\d\d:\d\d)?\z"
    )
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def utc_instant(text: Column) -> Column:
    """Parse a UTC timestamp formatted as yyyy-MM-ddTHH:mm:ssZ; null if invalid."""
    matched_text = _null_unless_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z")
    return F.substring(matched_text, 1, _WHOLE_SECONDS_LENGTH).try_cast("timestamp_ntz")


def truncate_to_bytes(value: Column, data_type: DataType, max_bytes: int) -> Column:
    """Truncate a string or binary value to at most `max_bytes`, without splitting a character."""
    prefix_length = F.lit(max_bytes)
    if isinstance(data_type, StringType):
        # A character ends within the limit if the next one starts at most one byte beyond it.
        prefix_length = (
            F.length(F.substring(value.cast("binary"), 1, max_bytes + 1).cast("string"))
            - 1
        )
    return F.when(
        F.octet_length(value) > max_bytes, F.substring(value, 1, prefix_length)
    ).otherwise(value)


def fingerprint(*cols: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of `cols` in order. Null and empty strings hash differently."""
    return F.sha2(F.to_json(F.struct(*cols), TIMESTAMP_FORMAT_OPTIONS), 256)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
