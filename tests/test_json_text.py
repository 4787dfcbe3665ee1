"""Tests that compare strict JSON parsing with Python's parser on synthetic documents and corrupted copies."""

import hashlib
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import frame
from tillhouse.functions.json_text import (
    array_items,
    extract_array_field,
    field_types,
    is_object,
    object_fields,
)

FIELD_NAMES = ["id", "price"]
KEYS = ['"id"', '"price"', '"Price"', '"x y"', '""', r'"a\"price"']
SCALARS = [
    "null",
    "true",
    "7",
    "-0",
    "12.50",
    "1E2",
    "-1.0e-7",
    "123456789012345678901234567890",
    '""',
    '"7"',
]
SCALARS += [
    r'"\"price\": 1.0"',
    '": 1.50"',
    r'"\\"',
    r'"\u00e0\n"',
    '"é😀"',
    '"{[,"',
    '"]}"',
]


def random_value(random: Random, depth: int) -> str:
    kind = random.random() if depth else 1
    if kind < 0.15:
        return random_object(random, depth - 1)
    return random_array(random, depth - 1) if kind < 0.3 else random.choice(SCALARS)


def pad_with_whitespace(random: Random, text: str) -> str:
    return (
        random.choice(["", "", " ", "\n\t"])
        + text
        + random.choice(["", "", " ", "\r\n"])
    )


def random_array(random: Random, depth: int) -> str:
    return (
        "["
        + ",".join(
            pad_with_whitespace(random, random_value(random, depth))
            for _ in range(random.randrange(4))
        )
        + "]"
    )


def random_object(random: Random, depth: int) -> str:
    keys = random.choices(KEYS, k=random.randrange(5))
    return (
        "{"
        + ",".join(
            f"{pad_with_whitespace(random, key)}:{pad_with_whitespace(random, random_value(random, depth))}"
            for key in keys
        )
        + "}"
    )


def documents(generate_document, count: int = 1500) -> list[str]:
    random, texts = Random(5), []
    for _ in range(count):
        text = pad_with_whitespace(random, generate_document(random, 3))
        pos = random.randrange(len(text) + 1)
        texts += [
            text,
            text[:pos]
            + random.choice(["", *"\"',:{}[]0.\\\tx"])
            + text[pos + random.randrange(2) :],
        ]
    return texts


def get_json_type(text: str) -> type | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except ValueError:
        return None


def split_raw_members(text: str) -> list[str]:
    """Return the raw text of a valid array's items, or of a valid object's alternating keys and values."""
    remaining, parts = text.strip()[1:].lstrip(), []
    while len(remaining) > 1:
        end = json.JSONDecoder().raw_decode(remaining)[1]
        parts.append(remaining[:end])
        remaining = remaining[end:].lstrip()[1:].lstrip()
    return parts


def extract_raw_fields(text: str) -> dict[str, str]:
    parts = split_raw_members(text)
    return {json.loads(key): value for key, value in zip(parts[::2], parts[1::2])}


def raw_value_to_text(raw_value: str) -> str | None:
    return (
        json.loads(raw_value)
        if raw_value == "null" or raw_value.startswith('"')
        else raw_value
    )


def evaluate(spark, column_fn, texts):
    return (
        frame(spark, "text string", [(text,) for text in texts])
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def test_object_fields_preserves_raw_values_and_returns_null_for_malformed_json(spark):
    for text, fields in evaluate(
        spark, lambda text: object_fields(text, FIELD_NAMES), documents(random_object)
    ):
        if get_json_type(text) is dict:
            assert fields == tuple(
                raw_value_to_text(extract_raw_fields(text).get(name, "null"))
                for name in FIELD_NAMES
            ), text
        else:
            assert fields is None, text


def test_array_items_preserves_raw_text(spark):
    for text, items in evaluate(spark, array_items, documents(random_array)):
        assert items == (
            split_raw_members(text) if get_json_type(text) is list else None
        ), text


def test_extract_array_field_uses_last_top_level_occurrence(spark):
    expected = {
        '{"x": {"data": [1]}, "y": "data", "data" : [ 1.50, {"data": [2]} ], "z": [3]}': [
            "1.50",
            '{"data": [2]}',
        ],
        '{"data": [1.0], "data": [2.00]}': ["2.00"],
        '{"data": []}': [],
    }
    expected |= dict.fromkeys(
        [
            '{"data": "[1]"}',
            '{"data": {}}',
            '{"data": [1]} x',
            '{"x": {"data": [1]}}',
            "[[1]]",
        ]
    )
    assert (
        dict(evaluate(spark, lambda text: extract_array_field(text, "data"), expected))
        == expected
    )


def test_field_types_distinguishes_numeric_strings_from_numbers(spark):
    type_names = {
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    valid_texts = [
        text for text in documents(random_object, 500) if get_json_type(text) is dict
    ]
    for text, actual in evaluate(spark, field_types, valid_texts):
        expected = [
            (name, type_names.get(type(value), "null"))
            for name, value in json.loads(text).items()
        ]
        assert sorted(map(tuple, actual)) == sorted(expected), text


def test_is_object_accepts_only_a_single_strict_json_object(spark):
    invalid_texts = [
        None,
        "",
        " ",
        "null",
        '""',
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid_texts += ['{"a": 1,}', "{a: 1}", '{"a": 1} // note', '{}],"x":[{}']
    assert [
        text
        for text, accepted in evaluate(spark, is_object, [*invalid_texts, " {} "])
        if accepted
    ] == [" {} "]


def test_rejects_payloads_that_spoof_the_wrapper(spark):
    # Synthetic injection payloads, each with the sentinel of the valid JSON it starts or ends with.
    valid_json = '{"id":"a"}'
    sentinel = json.dumps(
        dict.fromkeys(
            ["id", "_mark"], hashlib.sha256(valid_json.encode()).hexdigest()[:32]
        )
    )
    payloads = [
        f"{valid_json},{sentinel}]}} junk",
        f'{{}}],"three":[{sentinel},{valid_json}',
    ]
    payloads.append(valid_json + ',{"id":"end_5f0c9b7e41d2"}]} junk')
    assert [
        fields
        for _, fields in evaluate(
            spark, lambda text: object_fields(text, FIELD_NAMES), payloads
        )
    ] == [None] * 3
    assert [accepted for _, accepted in evaluate(spark, is_object, payloads)] == [
        False
    ] * 3


def test_long_documents_are_not_truncated(spark):
    long_value = 'word \\"' * 100_000
    text = f'{{"id": "{long_value}", "tags": [], "price": 1.50}}'
    assert evaluate(spark, lambda text: object_fields(text, FIELD_NAMES), [text])[0][
        1
    ] == ('word "' * 100_000, "1.50")
    items = [f'{{"id": [{n}.0]}}' for n in range(20_000)]
    assert evaluate(spark, array_items, [f"[{','.join(items)}]"])[0][1] == items


@pytest.mark.parametrize("depth", [16, 17, 200, 900])
def test_preserves_raw_text_of_deeply_nested_values_and_siblings(spark, depth):
    nested = (
        '[ {"a":' * (depth // 2)
        + "[" * (depth % 2)
        + "1.0E1"
        + "]" * (depth % 2)
        + "} ]" * (depth // 2)
    )
    items = ['{"id":1E2,"price":12.50}', f'{{"id": {nested}, "price": 1.50}}', "-0.0"]
    array = f"[{', '.join(items)}]"
    assert evaluate(spark, array_items, [array])[0][1] == items
    assert (
        evaluate(
            spark,
            lambda text: extract_array_field(text, "data"),
            [f'{{"x": {nested}, "data": {array}}}'],
        )[0][1]
        == items
    )
    assert evaluate(spark, lambda text: object_fields(text, FIELD_NAMES), [items[1]])[
        0
    ][1] == (nested, "1.50")
