"""Strict parsing of CSV records.

Spark's CSV parser is lenient: it closes open quotes and reads `NaN` or ` 5 ` as numbers. Deliveries must be validated
as received, so these expressions accept only RFC 4180 quoting and plain number notation. A single regex match
validates a whole record, and only valid records need to be split into fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, StructType

from tunelake.schemas import FLOAT, INTEGER

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",\r\n]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_FIELD_AFTER_COMMA = f',"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?'
_RECORD_AFTER_LINE_END = r'\n((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))*+)'


def _build_int_range_pattern(max_value: int) -> str:
    """Build a regex for the integers from 0 to `max_value`.

    It matches numbers with fewer digits, smaller numbers with the same number of digits, and `max_value` itself.
    """
    digits = str(max_value)
    lower_patterns = [
        f"{digits[:position]}[0-{int(digit) - 1}][0-9]{{{len(digits) - position - 1}}}"
        for position, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(lower_patterns)}|{digits})"


_NUMBER_PATTERNS = {
    INTEGER: f"(?:[+-]?{_build_int_range_pattern(2**63 - 1)}|-0*{2**63})(?![0-9])",
    FLOAT: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def _build_field_pattern(data_type: DataType) -> str:
    number_pattern = _NUMBER_PATTERNS.get(data_type)
    return (
        f'(?:{number_pattern}|"(?:{number_pattern})?")?+' if number_pattern else _FIELD
    )


def split_records(text: Column) -> Column:
    """Split CSV text at every LF or CRLF outside quotes. Blank lines produce empty records."""
    return regexp_extract_all(concat(lit("\n"), text), lit(_RECORD_AFTER_LINE_END), 1)


def is_well_formed(record: Column, num_fields: int) -> Column:
    """Check that a record is properly quoted and has exactly `num_fields` fields."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")


def matches_schema(record: Column, schema: StructType) -> Column:
    """Check that a record is well-formed and that each field is empty or matches its column's type."""
    return record.rlike(
        r"\A"
        + ",".join(_build_field_pattern(field.dataType) for field in schema)
        + r"\z"
    )


def split_well_formed_fields(record: Column) -> Column:
    """Split a record into fields and strip their outer quotes. The record must be well-formed."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1)


def try_split_fields(record: Column, num_fields: int) -> Column:
    """Split a record into fields, returning null unless it is well-formed with `num_fields` fields."""
    return when(is_well_formed(record, num_fields), split_well_formed_fields(record))


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast an already validated field to `data_type`, returning null if it is empty."""
    text = (
        field if data_type in _NUMBER_PATTERNS else replace(field, lit('""'), lit('"'))
    )
    return when(field != "", text.cast(data_type))


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or invalid for that type."""
    if data_type in _NUMBER_PATTERNS:
        return when(
            field.rlike(rf"\A{_NUMBER_PATTERNS[data_type]}\z"),
            field.try_cast(data_type),
        )
    return cast_field(field, data_type)
