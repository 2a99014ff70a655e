"""Strict decoding of messages that should each contain a single JSON object.

Spark's parser is lenient: it accepts single quotes, ignores content after the first value and
returns partial results on error. This module rejects any message that is not well-formed.
The parser's limits still apply: about 1,000 nesting levels and 20 million characters per string.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starsift.functions.times import parse_time

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Random field name that producers cannot guess, so it never appears in a message.
_SENTINEL = f"seal_{secrets.token_hex(12)}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")|(?s:".*+)'

# The parser rejects numbers with more than 1,000 digits, so long numbers are quoted first.
_LONG_NUMBER_CHARS = 999
_LONG_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"|[-+.\deE]{{1,{_LONG_NUMBER_CHARS}}}+(?![-+.\deE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)


def decode_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a `schema` struct, or return null if it is not a single JSON object.

    Keys must match exactly, and duplicate keys resolve to the last value. A type mismatch nulls
    only the affected field, except that string fields accept any value as compact JSON.
    """
    # Read every field as a string, which cannot fail. To distinguish 5 from "5", also parse a
    # masked copy of the message in which all string values are empty.
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*schema.names, _SENTINEL]]
    )
    all_strings = all(
        isinstance(field.dataType, StringType | TimestampType) for field in schema
    )
    masked_copies = (
        [] if all_strings else [F.regexp_replace(text, _NAME_OR_STRING, "$1$2$3")]
    )

    def cast_fields(body: Column, masked: Column) -> Column:
        fields = (
            _cast_field(body[f.name], masked[f.name], f.dataType).alias(f.name)
            for f in schema
        )
        return F.struct(*fields)

    return _parse_single_value(text, string_schema, cast_fields, *masked_copies)


def field_names(text: Column) -> Column:
    """Return the sorted, distinct top-level keys, or null if the text is not one JSON object."""
    return _parse_single_value(
        text,
        MapType(StringType(), StringType()),
        lambda body, _: F.sort_array(F.array_distinct(F.map_keys(body))),
    )


def drop_json_field(text: Column, name: str) -> Column:
    """Drop top-level members called `name` from a well-formed JSON object, keeping others as is."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf'"{_STRING_BODY}"|[^"\[\]{{}},]++|.'), 0
    )

    def make_state(depth: Column, member: Column, members: Column) -> Column:
        return F.struct(
            depth.alias("depth"), member.alias("member"), members.alias("members")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        member = acc["member"]
        members = acc["members"]
        next_depth = (
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        )
        ends_member = (depth == 1) & token.isin(",", "}")
        return (
            F.when(
                ends_member,
                make_state(next_depth, F.lit(""), F.array_append(members, member)),
            )
            .when(depth == 0, make_state(next_depth, member, members))
            .otherwise(make_state(next_depth, F.concat(member, token), members))
        )

    def should_keep(member: Column) -> Column:
        raw_key = F.regexp_extract(member, f'"{_STRING_BODY}"', 0)
        return F.try_variant_get(F.try_parse_json(raw_key), "$", "string") != name

    initial_state = make_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    members = F.aggregate(tokens, initial_state, consume_token)["members"]
    return F.concat(
        F.lit("{"), F.array_join(F.filter(members, should_keep), ","), F.lit("}")
    )


def _parse_single_value(
    text: Column,
    data_type: DataType,
    convert: Callable[[Column, Column], Column],
    *copies: Column,
) -> Column:
    """Parse `[text, sentinel, optional copy]` and pass the parsed text and copy to `convert`.

    The sentinel is the second element only if the text is exactly one value. A text that closes
    the array, opens another or contains two values cannot forge a sentinel in that position.
    """
    envelope_schema = (
        StructType().add("items", ArrayType(data_type)).add("rejected", StringType())
    )
    items = F.concat_ws(",", text, F.lit(f'{{"{_SENTINEL}":1}}'), *copies)

    def parse(items: Column) -> Column:
        quoted = F.regexp_replace(items, _LONG_NUMBER, '$1"$2"')
        sanitized = F.when(
            F.octet_length(items) > _LONG_NUMBER_CHARS, quoted
        ).otherwise(items)
        return F.from_json(
            F.concat(F.lit('{"items":['), sanitized, F.lit("]}")),
            envelope_schema,
            _STRICT_JSON_OPTIONS,
        )

    def unwrap(parsed: Column) -> Column:
        body, sentinel, body_copy = (
            F.get(parsed["items"], index) for index in range(3)
        )
        is_valid = parsed["rejected"].isNull() & sentinel[_SENTINEL].isNotNull()
        return F.when(is_valid & body.isNotNull(), convert(body, body_copy))

    return F.get(F.transform(F.transform(F.array(items), parse), unwrap), 0)


def _cast_field(value: Column, masked: Column, data_type: DataType) -> Column:
    """Cast a field's text to `data_type`. `masked` is empty iff the field was a JSON string."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, TimestampType):
        return parse_time(value)
    unquoted = F.when(masked != "", value)
    if isinstance(data_type, NumericType):
        # A huge exponent overflows to infinity, which the parser emits in quotes.
        return F.btrim(unquoted, F.lit('"')).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(unquoted.isin("true", "false"), unquoted == "true")
    return F.try_variant_get(F.try_parse_json(unquoted), "$", data_type.simpleString())
