"""Strict parsers for ingested text. Malformed input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# JSON tokens (RFC 8259). Possessive quantifiers prevent stack overflows on long input.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_SCALAR = f"{_JSON_NUMBER}|true|false|null"
_JSON_WHITESPACE = r"[ \t\r\n]++"

# Matches a flat array or object after strings are replaced with `"` and other values with 0.
_JSON_FLAT_CONTAINER = r'\[(?:["0](?:,["0])*+)?\]|\{(?:":["0](?:,":["0])*+)?\}'


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign and, for decimal types, an optional fraction."""
    pattern = DECIMAL_PATTERN if isinstance(data_type, DecimalType) else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_json_object(text: Column) -> Column:
    """Parse a single JSON object into an array of structs with string `key` and `value` fields.

    Numbers, arrays and objects are preserved verbatim, regardless of length or depth. They are
    quoted first because `from_json` would reformat or reject them. The input is validated
    separately because `from_json` also ignores trailing content.
    """
    members = F.from_json(
        _quote_numbers(_quote_containers(text)), "map<string, string>"
    )
    return F.when(_is_json_object(text), F.map_entries(members))


def get_last_member(members: Column, name: str) -> Column:
    """Return the last member with key `name`, or null if absent. Its `value` may itself be null."""
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == name), F.lit(-1)
    )


def _is_json_object(text: Column) -> Column:
    """Validate a JSON object by masking its tokens and collapsing containers, innermost first."""
    masked = text
    for pattern, placeholder in (
        (_JSON_STRING, '"'),
        (_JSON_SCALAR, "0"),
        (_JSON_WHITESPACE, ""),
    ):
        masked = F.regexp_replace(masked, pattern, placeholder)
    closing_brackets = F.regexp_extract_all(text, F.lit(r"[\]}]"), 0)
    reduced = F.aggregate(
        closing_brackets,
        masked,
        lambda acc, _: F.regexp_replace(acc, _JSON_FLAT_CONTAINER, "0"),
    )
    has_valid_tokens = text.rlike(
        rf"\A\s*+\{{(?:{_JSON_STRING}|{_JSON_SCALAR}|{_JSON_WHITESPACE}|[\[\]{{}}:,])*+\z"
    )
    return has_valid_tokens & (reduced == "0")


def _quote_numbers(text: Column) -> Column:
    return F.regexp_replace(
        text, rf'\G((?:{_JSON_STRING}|[^"0-9-]++)*+)({_JSON_NUMBER})', '$1"$2"'
    )


def _quote_containers(text: Column) -> Column:
    """Replace each array or object member with a JSON string containing its raw text."""

    def make_state(output: Column, nested: Column, depth: Column) -> Column:
        return F.struct(
            output.alias("done"), nested.alias("nested"), depth.alias("depth")
        )

    def consume_chunk(state: Column, chunk: Column) -> Column:
        output = state["done"]
        nested = F.concat(state["nested"], chunk)
        depth = (
            state["depth"]
            + chunk.isin("[", "{").cast("int")
            - chunk.isin("]", "}").cast("int")
        )
        quoted = F.btrim(F.to_json(F.array(nested)), F.lit("[]"))
        return (
            F.when(depth > 1, make_state(output, nested, depth))
            .when(
                state["depth"] > 1,
                make_state(F.concat(output, quoted), F.lit(""), depth),
            )
            .otherwise(make_state(F.concat(output, chunk), F.lit(""), depth))
        )

    chunks = F.regexp_extract_all(
        text, F.lit(rf'(?:{_JSON_STRING}|[^"\[\]{{}}]++)++|.'), 0
    )
    return F.aggregate(
        chunks, make_state(F.lit(""), F.lit(""), F.lit(0)), consume_chunk
    )["done"]
