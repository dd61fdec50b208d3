"""Line-level parsing and validation for CSV exports.

Fields are delimited by commas outside double quotes, and enclosing quotes are stripped. A valid value is empty, ``NaN``
or a decimal number. This is stricter than Spark's CSV reader, which accepts ``12d``, ``0x1p3`` and ``Inf``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cardsieve.schema import CSV_FEATURE_PREFIX, TXN_SCHEMA, WIRE_FIELDS

# Ordered from narrowest to widest. ``infer_field_type`` returns an index into this list.
FIELD_TYPES = ["empty", "integer", "double", "string"]


def _optionally_quoted(pattern: str) -> str:
    return f'(?:{pattern}|"{pattern}")'


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _build_line_pattern(value_pattern: str, header: Sequence[str]) -> str:
    return _anchor_pattern(
        ",".join(
            _optionally_quoted(value_pattern) if is_measure(name) else _FIELD
            for name in header
        )
    )


_INTEGER = r" *+[+-]?+\d++ *+"
_DOUBLE = r"(?: *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+|NaN)"
# Fast path: covers nearly all numbers and matches in half the time.
_PLAIN_NUMBER = r"-?+\d++\.?+\d*+"
_FIELD = r'(?:[^,"]++|"[^"]*+"?+)*+'
_COMMA_AND_FIELD = f",({_FIELD})"


def is_measure(name: str) -> bool:
    """Return whether a column must be numeric (time, amount, label or feature). Other columns accept any string."""
    return name in WIRE_FIELDS or name.startswith(CSV_FEATURE_PREFIX)


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def is_header(line: Column, header: Sequence[str] = WIRE_FIELDS) -> Column:
    return line.rlike(
        _anchor_pattern(
            ",".join(_optionally_quoted(re.escape(name)) for name in header)
        )
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. An unterminated quoted field extends to the end of the line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1)


def unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def infer_field_type(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that can represent a field from ``split_fields``."""
    return (
        F.when(field.isin("", '""'), 0)
        .when(
            ~field.contains(".")
            & field.rlike(_anchor_pattern(_optionally_quoted(_INTEGER))),
            1,
        )
        .when(field.rlike(_anchor_pattern(_optionally_quoted(_DOUBLE))), 2)
        .otherwise(3)
    )


def normalize_numbers(line: Column) -> Column:
    """Replace plain numbers with ``0`` or ``0.``, preserving each field's ``infer_field_type`` result."""
    return F.regexp_replace(line, r'(?<![^,"])-?+\d++(\.?+)\d*+', "0$1")


def classify_line(line: Column, header: Sequence[str] = WIRE_FIELDS) -> Column:
    """Return the line's status: ``good``, ``blank``, ``header`` or, if malformed, ``field_count`` or ``bad_value``."""
    return (
        F.when(
            line.rlike(_build_line_pattern(_PLAIN_NUMBER, header))
            | line.rlike(_build_line_pattern(f"{_DOUBLE}?+", header)),
            "good",
        )
        .when(is_blank(line), "blank")
        .when(is_header(line, header), "header")
        .when(F.size(split_fields(line)) != len(header), "field_count")
        .otherwise("bad_value")
    )


def parse_transaction_line(line: Column) -> Column:
    """Parse a valid line into a transaction struct."""
    return F.from_csv(line, TXN_SCHEMA)


def build_fields_schema(names: Sequence[str]) -> StructType:
    """Build the schema for the named CSV fields: doubles for measures, strings otherwise."""
    return StructType(
        [
            StructField(name, DoubleType() if is_measure(name) else StringType())
            for name in names
        ]
    )
