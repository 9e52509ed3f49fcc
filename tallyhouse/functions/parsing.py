"""Strict parsers for string columns. Malformed input returns null instead of raising an error.

Spark's built-in casts are lenient: they trim whitespace and accept "2024" as a date. These parsers
validate the format first.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    substring,
    transform,
    when,
)

from tallyhouse.functions.text import empty_as_null, is_full_match, replace, strip
from tallyhouse.schemas import to_struct_type

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?"
TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d"

_END_SENTINEL = uuid4().hex[:16]


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number as `decimal_type`, rounding half away from zero. Return null on overflow."""
    return when(is_full_match(text, NUMBER_PATTERN), text.try_cast(decimal_type))


def parse_time(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD HH:MM:SS timestamp, allowing fractional seconds, a T and a trailing Z."""
    return when(is_full_match(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD or YYYY/MM/DD format."""
    return when(
        is_full_match(text, DATE_PATTERN), replace(text, "/", "-").try_cast("date")
    )


_PARSERS = {
    "string": empty_as_null,
    "bigint": parse_integer,
    "timestamp_ntz": parse_time,
    "date": parse_date,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the Spark type named by `data_type`. Empty strings become null for every type."""
    return _PARSERS[data_type](text)


def csv_fields(line: Column, delimiter: str = ",", trim: bool = False) -> Column:
    """Split a CSV line into fields, or return null if a quoted field is malformed.

    With `trim`, whitespace is allowed around quotes and stripped from both ends of each field.
    `from_csv` is unsuitable because it pads or truncates each line to fit the schema, hiding the
    field count that the jobs validate.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be one character")
    escaped_delimiter = rf"\x{{{ord(delimiter):x}}}"
    padding = rf"[\s&&[^{escaped_delimiter}]]*+" if trim else ""
    quoted_pattern = r'"(?:[^"]++|"")*+"'
    unquoted_pattern = rf'(?!")[^{escaped_delimiter}]*+'
    field_pattern = (
        f"{padding}({quoted_pattern}|{unquoted_pattern}){padding}{escaped_delimiter}"
    )
    terminated_line = concat(line, lit(delimiter))

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), '""', '"')
        return when(text.startswith('"'), unescaped).otherwise(text)

    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(field_pattern), 1), unquote
    )
    is_well_formed = is_full_match(terminated_line, f"(?:{field_pattern})++")
    fields = when(~line.contains('"'), split(line, escaped_delimiter)).when(
        is_well_formed, parsed_fields
    )
    return transform(fields, strip) if trim else fields


def parse_json_object(
    text: Column, fields: Sequence[str], single_quotes: bool = False
) -> Column:
    """Parse `fields` into a struct of strings, or return null unless the text is exactly one JSON object.

    Spark ignores content after the first JSON value. To detect it, the text is wrapped in an array with
    a random sentinel that no producer can predict, which must parse as the second and final element.
    """
    parsed_array = from_json(
        concat(lit("["), text, lit(f',{{"{fields[0]}":"{_END_SENTINEL}"}}]')),
        f"array<{to_struct_type(dict.fromkeys(fields, 'string'))}>",
        {"allowSingleQuotes": str(single_quotes), "allowNonNumericNumbers": "false"},
    )

    def extract_single_object(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1)[fields[0]] == _END_SENTINEL),
            get(items, 0),
        )

    return transform(array(parsed_array), extract_single_object)[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters do not re-evaluate it.

    Catalyst inlines an expression into each filter that it pushes down, but it does not push a
    filter through the generator that produces the filter's input.
    """
    return explode(array(value))
