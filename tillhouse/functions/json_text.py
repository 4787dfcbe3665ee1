"""Strict, lossless JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value and reformats numbers (12.50 becomes 12.5).
Bronze must preserve source values and detect malformed input, so the text is preprocessed before Spark parses it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import bind_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
SEPARATORS = " \t\r\n,:"

# Matches optional separators followed by a flat array or object, a string, another scalar, or a single bracket.
TOKEN_PATTERN = rf'[\s,:]*+(?:[\[{{](?:[^"\[\]{{}}]++|{STRING_PATTERN})*+[\]}}]|{STRING_PATTERN}|[\w.+-]++|[\[\]{{}}])'

# Matches the end of a field name followed by a number other than a plain integer.
# A quote after a letter always closes a string.
REFORMATTED_NUMBER_PATTERN = r'"(?<=\w")\s*+:\s*+(?=-0|-?\d++[.eE])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'

# Matches the next string field value, capturing everything before it in group 1.
STRING_VALUE_PATTERN = (
    rf'\G((?:[^":]++|{STRING_PATTERN}|:(?!\s*+"))*+:\s*+){STRING_PATTERN}'
)


def object_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct of strings, or null if ``text`` is not exactly one JSON object.

    Strings are decoded and all other values are kept verbatim. Missing fields and JSON nulls become null, and
    duplicate keys resolve to the last value. ``names`` must be identifiers.
    """
    may_be_nested = text.contains("[") | (F.locate("{", text, 2) > 0)
    flat_json = F.coalesce(F.when(may_be_nested, _quote_nested_values(text)), text)
    return _parse_complete_object(
        F.regexp_replace(flat_json, REFORMATTED_NUMBER_PATTERN, '":"$1"'), names
    )


def array_items(text: Column) -> Column:
    """Return the array's elements as raw JSON strings, or null if ``text`` is not exactly one JSON array."""
    return F.when(
        _parse_complete_value(text, "array<string>").isNotNull(), _split_members(text)
    )


def extract_array_field(text: Column, name: str) -> Column:
    """Extract the elements of a top-level array field as raw JSON strings.

    Return null unless ``text`` is exactly one JSON object containing that array field.
    """

    def get_last_value(members: Column) -> Column:
        def has_matching_key(_: Column, index: Column) -> Column:
            return (index % 2 == 1) & (
                F.get_json_object(F.get(members, index - 1), "$") == name
            )

        return F.try_element_at(F.filter(members, has_matching_key), F.lit(-1))

    value = F.when(is_object(text), bind_once(_split_members(text), get_last_value))
    return bind_once(
        value, lambda value: F.when(value.startswith("["), _split_members(value))
    )


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object. The result is never null."""
    return _parse_complete_object(text, ["_mark"]).isNotNull()


def field_types(object_text: Column) -> Column:
    """Return an array with the ``field_name`` and ``json_type`` of each top-level field of a valid JSON object."""
    without_strings = F.regexp_replace(object_text, STRING_VALUE_PATTERN, '$1""')
    fields = bind_once(
        F.map_entries(F.from_json(without_strings, "map<string,string>")),
        _deduplicate_fields,
    )
    return F.transform(
        fields,
        lambda field: F.struct(
            field.key.alias("field_name"), _type_name(field.value).alias("json_type")
        ),
    )


def to_json_object(*names: str) -> Column:
    """Serialize the named columns as a single-line JSON object, including nulls."""
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"})


def _parse_complete_object(text: Column, names: Sequence[str]) -> Column:
    fields = ",".join(f"`{name}`:string" for name in names)
    return _parse_complete_value(text, f"struct<{fields}>", names[0])


def _parse_complete_value(
    text: Column, data_type: str, sentinel_field: str | None = None
) -> Column:
    """Parse ``text`` between two sentinels in a three-element array, and accept it only if both sentinels are intact.

    This holds only if the text is exactly one complete value. The sentinel is a hash of the text, so the input cannot
    forge it. ``data_type`` must be a struct with the string field ``sentinel_field``, or an array of strings.
    """
    opening, closing = (
        (f'{{"{sentinel_field}":"', '"}') if sentinel_field else ('["', '"]')
    )

    def parse(text: Column, sentinel: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            first, value, last = (F.get(parsed.three, index) for index in range(3))
            matches = [
                (item[sentinel_field] if sentinel_field else F.get(item, 0)) == sentinel
                for item in (first, last)
            ]
            return F.when(
                parsed.damage.isNull()
                & (F.size(parsed.three) == 3)
                & matches[0]
                & matches[1],
                value,
            )

        prefix = (F.lit(f'{{"three":[{opening}'), sentinel, F.lit(f"{closing},"))
        suffix = (F.lit(f",{opening}"), sentinel)
        wrapped = F.concat(*prefix, text, *suffix, F.lit(f"{closing}]}}"))
        return bind_once(
            F.from_json(
                wrapped, f"three array<{data_type}>, damage string", STRICT_JSON_OPTIONS
            ),
            unwrap,
        )

    return bind_once(
        text,
        lambda text: bind_once(
            F.substring(F.sha2(text, 256), 1, 32),
            lambda sentinel: parse(text, sentinel),
        ),
    )


def _split_members(container: Column) -> Column:
    """Split a valid array into its elements, or a valid object into alternating keys and values, as raw JSON strings.

    Spark's parser handles bracket matching at any depth: it parses a copy of the structure with each token replaced
    by its position, which gives the first and last token of each member.
    """

    def encode_token_position(token: Column, index: Column) -> Column:
        trimmed = F.ltrim(token, F.lit(SEPARATORS))
        position = (index + 1).cast("string")
        opening = F.when(trimmed.isin("]", "}"), "").otherwise("[")
        return F.concat(
            opening, position, F.when(trimmed.isin("[", "{"), "").otherwise("]")
        )

    def extract_members(tokens: Column) -> Column:
        def get_span_text(span: Column) -> Column:
            first = span[0].cast("int")
            last = F.element_at(span, -1).cast("int")
            return F.ltrim(
                F.array_join(F.slice(tokens, first, last - first + 1), ""),
                F.lit(SEPARATORS),
            )

        body = F.array_join(
            F.transform(F.slice(tokens, 1, F.size(tokens) - 1), encode_token_position),
            ",",
        )
        return F.transform(
            F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>"),
            get_span_text,
        )

    after_opening = F.substr(F.btrim(container, F.lit(SEPARATORS)), F.lit(2))
    return bind_once(
        F.regexp_extract_all(after_opening, F.lit(TOKEN_PATTERN), 0), extract_members
    )


def _quote_nested_values(text: Column) -> Column:
    """Encode an object's nested arrays and objects as JSON strings. Return null if ``text`` is not a valid object."""

    def serialize_member(member: Column, index: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(member)), F.lit("[]"))
        value = F.when(
            member.startswith("{") | member.startswith("["), quoted
        ).otherwise(member)
        return F.concat(
            F.when(index % 2 == 1, ":").when(index > 0, ",").otherwise(""), value
        )

    body = F.array_join(F.transform(_split_members(text), serialize_member), "")
    return F.when(is_object(text), F.concat(F.lit("{"), body, F.lit("}")))


def _deduplicate_fields(fields: Column) -> Column:
    count = F.size(fields)
    deduplicated = F.filter(
        fields,
        lambda field, i: ~F.array_contains(
            F.slice(fields.key, i + 2, count), field.key
        ),
    )
    return F.when(F.size(F.array_distinct(fields.key)) == count, fields).otherwise(
        deduplicated
    )


def _type_name(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("decimal")
    )
