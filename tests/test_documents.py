"""Test JSON parsing and editing against Python's parser. Malformed inputs are intentional."""

import json
import random

import pytest
from pyspark.sql import functions as F

from obsmill.functions.documents import Json, JsonReader, parse_json
from obsmill.functions.json_text import with_member
from tests.support.awkward import MALFORMED_TEXTS, mutate_member, generate_mutations
from tests.support.plain_json import (
    ABSENT,
    as_list,
    as_number,
    as_text,
    get_path,
    is_object,
    parse,
)
from tests.support.tables import collect_rows

DOCUMENT_SCHEMA = {
    "name": "string",
    "inner": {"size": "double", "tags": ["string"]},
    "on": "boolean",
}
DOCUMENT = {
    "name": "0-1-0-7",
    "inner": {"size": 2.5, "tags": ["a", "b"]},
    "on": True,
    "x": [{}],
}
JSON_LIKE_STRINGS = [
    "12",
    "-1.5e3",
    "true",
    "null",
    "NaN",
    "Infinity",
    "[1]",
    "{}",
    '"',
    "a\n12",
    "",
]
HANDWRITTEN_JSON = [
    '{"name": 1e999}',
    '{"name": "a", "name": 5}',
    '{"name": 5, "name": "a"}',
    '{"name": "a", "name": null}',
    '{"inner": {"size": 1}, "inner": {"tags": []}}',
    '{"n\\u0061me": "escaped key"}',
    '{"Name": "other case"}',
    '{"_seal": 0, "_misread": "own", "name": "a"}',
    '{"name": "a"} {"name": "b"}',
    '{"name": "a", "x": {"open": 1}',
    '{"name": "bad \\q escape", "on": true}',
    '{"x": "bad \\q escape", "on": true}',
    '{"inner": {"size": 01}}',
    '{"inner": {"size": 123456789012345678901234567890}}',
]


def generate_corrupted_texts():
    rng, text = random.Random(0), json.dumps(DOCUMENT)
    for _ in range(1500):
        start = rng.randrange(len(text))
        patch = "".join(rng.choices('{}[]",:\\ 1e-.tn\n', k=rng.randrange(3)))
        yield text[:start] + patch + text[start + rng.randrange(3) :]


@pytest.mark.parametrize(
    ("parser", "null_is_absent"),
    [
        (parse_json, False),
        (JsonReader(DOCUMENT_SCHEMA).parse, False),
        (JsonReader(DOCUMENT_SCHEMA, True).parse, True),
    ],
)
def test_parsing_matches_strict_json_parser(spark, parser, null_is_absent):
    paths = (["name"], ["inner", "size"], ["inner", "tags", 0], ["on"])
    values = [
        mutate_member(DOCUMENT, path, text)
        for path in paths
        for text in JSON_LIKE_STRINGS
    ]
    texts = [
        *map(json.dumps, [*values, *generate_mutations(DOCUMENT)]),
        *MALFORMED_TEXTS,
        *HANDWRITTEN_JSON,
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*texts, *generate_corrupted_texts()]], "text string"
    )
    parsed_df, document = parser(df, "text")
    name = document["name"]
    result_df = parsed_df.select(
        "text",
        document.is_present().alias("is_json"),
        document["inner"].is_object().alias("has_inner"),
        (name.is_present() & ~(name.is_null() & null_is_absent)).alias("has_name"),
        name.text().alias("name"),
        document["inner"]["size"].number().alias("size"),
        document["inner"]["tags"].gather(Json.text).alias("tags"),
        document["on"].is_boolean().eqNullSafe(True).alias("has_switch"),
    )
    absent_values = (ABSENT, None) if null_is_absent else (ABSENT,)
    for row in collect_rows(result_df):
        value = parse(row["text"])
        assert row == {
            "text": row["text"],
            "is_json": value is not ABSENT,
            "has_inner": is_object(get_path(value, "inner")),
            "has_name": get_path(value, "name") not in absent_values,
            "name": as_text(get_path(value, "name")),
            "size": as_number(get_path(value, "inner", "size")),
            "tags": [
                tag
                for tag in as_list(get_path(value, "inner", "tags"))
                if isinstance(tag, str)
            ],
            "has_switch": isinstance(get_path(value, "on"), bool),
        }


def test_typical_document_skips_variant_fallback(spark):
    df = spark.createDataFrame([(json.dumps(DOCUMENT),)], "text string")
    parsed_df, document = JsonReader(DOCUMENT_SCHEMA).parse(df, "text")
    assert parsed_df.select(document.variant.isNull()).first() == (True,)


@pytest.mark.parametrize("parent", [None, "inner"])
def test_with_member_updates_target_object(spark, parent):
    texts = [
        json.dumps(DOCUMENT),
        json.dumps(DOCUMENT, indent=2),
        *(
            "{}",
            ' { "a" : 1 } ',
            '{"inner": {}}',
            '{"inner": 5}',
            '{"inner": "{\\"a\\": 1}"}',
        ),
        '{"new": 1, "inner": {"new": 2, "kept": null}}',
        '{"n\\u0065w": 1, "inn\\u0065r": {"a": 1}, "x": {"inner": {"b": 2}}}',
        '{"x": {"inner": {"b": 2}}}',
        '{"x": {"inner": {"b": 2}}, "inner": {"a": 1}}',
        '{"inner": {"a": 1}, "inner": {"b": 2}}',
        '{"inner": {"a": 1}, "inner": null}',
    ]
    new_value = ['$1 \\ "quoted"}']
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    edited_col = with_member(F.col("text"), "new", F.lit(new_value), parent)
    for text, result in df.select("text", edited_col).collect():
        value = json.loads(text)
        inner = value.get(parent) if is_object(value.get(parent)) else {}
        member = {parent: inner | {"new": new_value}} if parent else {"new": new_value}
        assert json.loads(result) == value | member
