"""Tests for column functions against Python's parsers. All malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tidewharf.functions import delimited, json_text, text, times
from tidewharf.session import session_settings

EDGE_CASE_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "é",
    "😀",
    "NULL",
    "#",
    "$1",
]


def evaluate_column(spark, column, inputs, data_type="string") -> list:
    """Evaluate a column expression for each input, exposed as `value`, in input order."""
    df = create_df(
        spark, f"place int, value {data_type}", enumerate(inputs)
    ).repartition(2)
    return [row[1] for row in sorted(df.select("place", column).collect())]


def assert_column_values(spark, column, expected: dict) -> None:
    assert dict(zip(expected, evaluate_column(spark, column, expected))) == expected


def test_clean_tax_id(spark):
    expected = {
        "07-0012119": "070012119",
        "TIN 4200": "000004200",
        "000000000": "000000000",
        "１２3": "000000003",
        "1234567890": None,
        "pending": None,
        None: None,
    }
    assert_column_values(spark, text.clean_tax_id("value"), expected)
    assert_column_values(spark, text.clean_tax_id(text.clean_tax_id("value")), expected)


def test_normalize_number(spark):
    long_number = "1" * 60
    expected = {
        "7.0": "7",
        "007": "7",
        "100": "100",
        "0.50": "0.5",
        "-0.00": "0",
        "10.010": "10.01",
    }
    invalid = dict.fromkeys(["7.", ".5", "+7", "1e3", "7\n", " 7", "７", "", None])
    assert_column_values(
        spark,
        text.normalize_number(F.col("value")),
        expected | invalid | {f"{long_number}.0": long_number},
    )


def test_split_addresses(spark):
    expected = {"a@x; b@x,\tc@x ;;": ["a@x", "b@x", "c@x"], " ; ": [], None: []}
    assert_column_values(spark, text.split_addresses("value"), expected)


def test_json_validation_requires_single_complete_value(spark):
    objects = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a":1,"a":2}']
    non_objects = ["[]", "7", '"text"', "null", "true", '[{"a":1}]', '"{}"']
    invalid = [
        "",
        " ",
        "OK",
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        "7 8",
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":tr',
        '{"a":[1,2}',
        '{"a":"\t"}',
        None,
    ]
    inputs = objects + non_objects + invalid
    assert_column_values(
        spark,
        json_text.is_json("value"),
        {value: value not in invalid for value in inputs},
    )
    assert_column_values(
        spark,
        json_text.is_object("value"),
        {value: value in objects for value in inputs},
    )


def test_json_validation_rejects_truncated_objects(spark):
    document = '{"a":[{"b":"x\\"y"},[1,2.5],null],"c":{"d":true}}'
    prefixes = [document[:length] for length in range(len(document))]
    is_valid = json_text.is_json("value") | json_text.is_object("value")
    assert not any(evaluate_column(spark, is_valid, prefixes))


def test_fuzzed_json_parsing_matches_python_json(spark):
    valid_document = (
        '{"n":1,"items":[{"a":"x\\"y","b":[1,{}]},null,"s",[2]],"z":{"ok":true}}'
    )
    rng, documents = random.Random(3), []
    for _ in range(4000):
        characters = list(valid_document)
        for index in rng.sample(range(len(valid_document)), rng.randint(1, 2)):
            characters[index] = rng.choice(["", valid_document[index]]) + rng.choice(
                ["", *'{}[],:"x 1']
            )
        documents.append("".join(characters))

    def parse_with_python(document: str) -> tuple[bool, list | None]:
        try:
            parsed = json.loads(document)
        except ValueError:
            return False, None
        return True, parsed.get("items")

    entries = json_text.array_entries("value", "'items'", ["items"])
    actual = evaluate_column(
        spark, F.struct(json_text.is_object("value"), entries), documents
    )
    actual = [
        (is_object, items and list(map(json.loads, items)))
        for is_object, items in actual
    ]
    assert [
        doc
        for doc, result in zip(documents, actual)
        if result != parse_with_python(doc)
    ] == []


def test_array_entries_returns_json_strings(spark):
    arrays = [
        [],
        [{"z": 5.0, "a": {"y": [1, None]}}, None],
        ["text", 7, "7", True, "true", [1], "[1]", "null", ""],
        ['{"looks": "like an object"}', {"is": "one"}],
    ]
    documents = [json.dumps({"items": array}, indent=1) for array in arrays]
    actual = evaluate_column(
        spark, json_text.array_entries("value", "'items'", ["items"]), documents
    )
    assert actual == [
        [json.dumps(item, separators=(",", ":")) for item in array] for array in arrays
    ]


def test_array_entries_returns_null_for_missing_or_non_array_field(spark):
    non_arrays = ["null", '"[1]"', '""', "7", '{"items":[1]}']
    expected = dict.fromkeys(
        ['{"ITEMS":[1]}'] + [f'{{"items":{value}}}' for value in non_arrays]
    )
    assert_column_values(
        spark, json_text.array_entries("value", "'items'", ["items"]), expected
    )


def test_whole_number(spark):
    valid = {"7.5": 8, "-2.5": -3, "2.4": 2, "1.0E3": 1000, "9" * 38: int("9" * 38)}
    invalid = dict.fromkeys(
        ["", "n/a", "true", "NaN", "７", "9" * 39, "1e999", "1e999999999", None]
    )
    assert_column_values(spark, json_text.whole_number("value"), valid | invalid)


@pytest.mark.parametrize(
    "quoting", [delimited.DOUBLED_QUOTES, delimited.BACKSLASH_ESCAPES]
)
def test_delimited_records_round_trip(spark, quoting):
    def encode_field(field: str) -> str:
        if field and not set(field) & set(',"\r\n'):
            return field
        if quoting is delimited.DOUBLED_QUOTES:
            return '"' + field.replace('"', '""') + '"'
        return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'

    rng = random.Random(1)

    def generate_record() -> list[str]:
        widths = (rng.randint(0, 4) for _ in range(rng.randint(1, 4)))
        return ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=width)) for width in widths]

    files = [[generate_record() for _ in range(rng.randint(0, 5))] for _ in range(300)]
    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    contents = [
        rng.choice(line_endings).join(
            ",".join(map(encode_field, fields)) for fields in records
        )
        + rng.choice(["", *line_endings])
        for records in files
    ]
    records = delimited.split_records(F.col("value"), quoting)
    parsed = F.transform(
        records, lambda record: delimited.split_fields(record, quoting)
    )
    assert evaluate_column(spark, parsed, contents) == files


def test_unescaped_quote_handling_matches_python_csv(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices('a ,""', k=rng.randint(1, 9))) for _ in range(500)]
    fields = delimited.split_fields(F.col("value"), delimited.DOUBLED_QUOTES)
    assert evaluate_column(spark, fields, lines) == [
        next(csv.reader(io.StringIO(line))) for line in lines
    ]


def test_large_field_does_not_cause_stack_overflow(spark):
    content = "first," + '"' + 'x""\n' * 200_000 + '"' + ",y" * 100_000
    record = delimited.split_records(F.col("value"), delimited.DOUBLED_QUOTES)[0]
    fields = delimited.split_fields(record, delimited.DOUBLED_QUOTES)
    assert evaluate_column(
        spark, F.array(F.size(fields), F.length(fields[1])), [content]
    ) == [[100_002, 600_000]]


def test_split_lines(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\nb\n": ["a", "", "b"],
        "a\rb": ["a\rb"],
    }
    assert_column_values(spark, delimited.split_lines(F.col("value")), expected)


def test_timestamp_functions_ignore_session_time_zone(spark):
    # 02:30 on this date does not exist in the session time zone because of the DST transition.
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 250)
    since_midnight = times.seconds_between(
        times.timestamp_literal(datetime(2025, 3, 9)), F.col("value")
    )
    instant = F.timestamp_micros(F.lit(1_741_487_400_000_250))
    columns = F.struct(times.hour_start("value"), since_midnight, times.as_utc(instant))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        [actual] = evaluate_column(spark, columns, [timestamp], "timestamp_ntz")
    assert tuple(actual) == (datetime(2025, 3, 9, 2), Decimal("9000.000250"), timestamp)
