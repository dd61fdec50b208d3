"""Message serialization and parsing. Each payload is one transaction as a flat UTF-8 JSON object.

``from_json`` with the 31-field schema handles nearly all messages but is unreliable on edge cases: it ignores trailing
text, keeps the earlier value when a duplicate key's value is unparseable, and does not distinguish type mismatches
from syntax errors. Those few messages are rewritten to force strict parsing and then parsed again.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardsieve.schema import TXN_COLUMNS, TXN_SCHEMA, WIRE_FIELDS, build_double_schema

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxNumLen": "1000000",
    "maxNestingDepth": "1000000",
}

_STRING_OR_BARE_CONSTANT = r'(?s)"((?:[^"\\]++|\\.)*+)"?+|(NaN|-?Infinity)(?!\s*+:)'
# Matches a number, an underscore-prefixed constant, or the quoted infinity the parser emits on double overflow.
_MARKED_NUMBER = r'\A(?:-?\d.*+|_NaN|_-?Infinity|"-?Infinity")\z'
_MARKED_FIELDS = ", ".join(f"_{name}: string" for name in WIRE_FIELDS)
_ENVELOPE_SCHEMA = f"body array<struct<{_MARKED_FIELDS}, last: string>>, broken string"


def transaction_to_json() -> Column:
    """Serialize the row's 31 values to JSON. NaN and infinity become null because JSON cannot represent them."""
    struct_args = ", ".join(
        f"'{field}', if(abs({column}) < double('inf'), double({column}), NULL)"
        for field, column in zip(WIRE_FIELDS, TXN_COLUMNS)
    )
    return F.to_json(
        F.expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
    )


def fields_to_json(fields: Column, schema: StructType) -> Column:
    """Serialize a struct of doubles and strings to JSON, preserving field names. Numeric strings become numbers."""

    def finite_or_null(number: Column) -> Column:
        return F.when(F.abs(number) < math.inf, number)

    def to_json_value(field: StructField) -> Column:
        value = fields[field.name]
        if isinstance(field.dataType, DoubleType):
            return finite_or_null(value)
        as_long = value.try_cast("bigint")
        as_double = value.try_cast("double")
        return F.coalesce(
            *(
                col.cast("variant")
                for col in (
                    as_long,
                    finite_or_null(as_double),
                    F.when(as_double.isNull(), value),
                )
            )
        )

    return F.to_json(
        F.struct(*(to_json_value(field).alias(field.name) for field in schema)),
        {"ignoreNullFields": "false"},
    )


def payload_bytes(text: Column) -> Column:
    return text.cast("binary")


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if the encoding is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_permissive(text: Column) -> Column:
    """Parse JSON into a struct of 31 doubles plus the corrupt record field ``broken``, which is null on success."""
    return F.from_json(
        text, f"{build_double_schema(WIRE_FIELDS)}, broken string", _JSON_OPTIONS
    )


def extract_transaction(text: Column, parsed: Column) -> Column:
    """Extract a transaction from JSON text, given its ``parse_json_permissive`` result.

    Returns null unless the text is exactly one complete JSON object. If a field is missing or holds anything other
    than a number, NaN or infinity, only that field is null.
    """
    before_last_byte = F.substring(
        payload_bytes(text), 1, F.octet_length(text) - 1
    ).cast("string")
    ends_at_first_brace = text.endswith("}") & ~before_last_byte.contains("}")
    fast_path_txn = parsed.dropFields("broken").cast(f"struct<{TXN_SCHEMA}>")
    return F.when(
        parsed["broken"].isNull() & ends_at_first_brace, fast_path_txn
    ).otherwise(_parse_json_strict(text))


def _parse_json_strict(text: Column) -> Column:
    """Parse the JSON fields as strings, then convert only the numeric values.

    Every string is prefixed with an underscore to distinguish ``"1.5"`` from ``1.5`` when both are read as strings.
    The object is then wrapped in an array, followed by a sentinel element. The sentinel's key has no underscore, so
    no payload can spoof it, and it is parsed as the second element only if the payload was exactly one value.
    """
    marked = F.regexp_replace(text, _STRING_OR_BARE_CONSTANT, '"_$1$2"')
    parsed = F.from_json(
        F.concat(F.lit('{"body":['), marked, F.lit(',{"last":1}]}')),
        _ENVELOPE_SCHEMA,
        _JSON_OPTIONS,
    )

    def to_numeric_csv(envelope: Column) -> Column:
        record = F.get(envelope["body"], 0)
        sentinel = F.get(envelope["body"], 1)
        is_valid = (
            envelope["broken"].isNull()
            & record.isNotNull()
            & sentinel["last"].isNotNull()
        )
        members = F.array(*(record[f"_{name}"] for name in WIRE_FIELDS))
        return F.when(
            is_valid,
            F.array_join(
                F.transform(members, _extract_numeric_text), ",", null_replacement=""
            ),
        )

    return F.from_csv(F.transform(F.array(parsed), to_numeric_csv)[0], TXN_SCHEMA)


def _extract_numeric_text(member: Column) -> Column:
    return F.when(member.rlike(_MARKED_NUMBER), F.btrim(member, F.lit('_"')))
