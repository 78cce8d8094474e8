"""Test JSON parsing against a Python reference parser. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tiffin.functions.json_text import infer_json_key_types
from tiffin.operators.shred import shred

FIELDS = "s string, i int, m decimal(14,2), t timestamp_ntz"

NUMBER_CASES = """0 -0 5 5.0 4.5 1.10 -7 01 1e2 1E+2 2.5e-1 2.345 -2.345 2.344999999999999999999 0.0005
    0.005 -0.001 12345678.905 999999999999.994 999999999999.995 2147483647 2147483648 1. .5 +1 NaN
    true null 1234567.1234567 0.001 10000000.0 123456789012345678901234567890123456789012""".split()

TIMESTAMP_CASES = [
    "2024-03-10 02:30:00",
    "2024-01-05T10:00:00.123456+03:00",
    "2024-01-05T10:00:00.5Z",
    "2024-01-05 10:00:00.1234567",
    "2024-02-30 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00",
    "2024-1-5 10:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "0000-01-05 10:00:00",
]

STRUCTURE_CASES = [
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    ' \n{"i" :\t1 } ',
    '[{"i": 1}]',
    '{"i": 1} x',
    '{"i": 1}}',
    '{"i": 1}]',
    '{"i": 1}{"i": 2}',
    '{"i": 1}, {"i": 2}',
    '{"i": 1}, "m": 2',
    '{"i": 1,}',
    '{"i": 1}],"k":[1',
    '{"i": 1}],"end":1} junk',
    '{"i": 1}],"k":[]}} junk',
    ']},"frame":{"k":[{"i": 1}',
    "{'i': 1}",
    '{1: 2, "m": 1e2}',
    '{"i": 1, "i": 2}',
    '{"i": 1, "i": null}',
    '{"I": 1}',
    '{"\\u0069": 3, "s": "\\u00e9\\"\\\\\\ud83c\\udf75"}',
    '{"s": "a: 1.50, b", "m": 1.50}',
    '{"s": "bad \\q", "i": 1}',
    '{"s": "bad \\q, "i": 1}',
    '{"other": "line\nbreak", "i": 1}',
    '{"other": {"i": 9, "deep": [1e5, {"s": "x"}]}, "corrupt": "x", "end": 2, "i": 1}',
    '{"i": " 1", "m": "1,5"}',
    '{"i": "١", "m": "1\\n"}',
    '{"s": "' + '\\"' * 20_000 + '", "m": 1e2}',
]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_parse_fields(text: str) -> tuple:
    fields = parse_json_object(text)
    s, i, m, t = (
        json.dumps(value) if isinstance(value, (bool, list, dict)) else value
        for value in map((fields or {}).get, "simt")
    )
    integer = (
        int(i)
        if re.fullmatch("-?[0-9]+", i or "") and -(2**31) <= int(i) < 2**31
        else None
    )
    amount = timestamp = None
    overflow_threshold = Decimal("999999999999.995")
    if (
        re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", m or "")
        and abs(Decimal(m)) < overflow_threshold
    ):
        amount = Decimal(m).quantize(Decimal("0.01"), ROUND_HALF_UP)
    ts_pattern = (
        r"(\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
    )
    if ts_match := re.fullmatch(ts_pattern, t or ""):
        try:
            timestamp = datetime.fromisoformat(ts_match[1])
        except ValueError:
            timestamp = None
    return fields is not None, s, integer, amount, timestamp


def generate_mutated_json(count: int) -> list[str]:
    rng = random.Random(5)
    samples = []
    for _ in range(count):
        amount = round(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 9), rng.randint(0, 9))
        text = f'{{"s": {amount}, "i": 42, "m": {amount}, "t": "{TIMESTAMP_CASES[0]}", "x": [1, "é"]}}'
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:\\.-0e9 '])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        samples.append(text)
    return samples


@pytest.fixture(scope="module")
def texts(spark):
    samples = [
        *STRUCTURE_CASES,
        *(f'{{"s": {n}, "i": {n}, "m": {n}, "t": {n}}}' for n in NUMBER_CASES),
        *(f'{{"i":"{n}","m":"{n}"}}' for n in NUMBER_CASES),
        *(json.dumps({"t": timestamp}) for timestamp in TIMESTAMP_CASES),
        *generate_mutated_json(6000),
    ]
    return spark.createDataFrame([(text,) for text in samples], "text string")


def test_shred_matches_reference_parser(texts):
    parsed_df = shred(texts, "text", FIELDS).selectExpr(
        "text", "texts IS NOT NULL", *"simt"
    )
    for text, *actual in parsed_df.collect():
        assert tuple(actual) == reference_parse_fields(text), text[:200]


def test_type_inference_uses_last_value_of_each_key(texts):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    for text, key_types in texts.select(
        "text", infer_json_key_types(col("text"))
    ).collect():
        expected = [
            (key, type_names.get(type(v), "null"))
            for key, v in (parse_json_object(text) or {}).items()
        ]
        assert sorted(map(tuple, key_types or [])) == sorted(expected), text[:200]


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ('[{"m": 1.005}, {"m": "2"}]', ["1.01", "2"]),
        (
            '[{"m": 1}, null, 7, "x", [{"m": 5}], {"m": 12345678.905}]',
            ["1", None, None, None, None, "12345678.91"],
        ),
        ("[]", []),
        ('{"m": 1}', None),
        ("3", None),
    ],
)
def test_invalid_array_element_does_not_affect_other_values(spark, entries, expected):
    df = spark.range(1).select(lit(f'{{"list": {entries}, "i": 1}}').alias("text"))
    row = (
        shred(df, "text", "i int, list array<struct<m: decimal(14,2)>>")
        .select("i", "list.m")
        .first()
    )
    assert row.i == 1
    assert row.m == (expected and [amount and Decimal(amount) for amount in expected])
