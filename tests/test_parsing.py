"""Tests that JSON, CSV, time and rounding expressions match Python's behavior on synthetic adversarial input."""

import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from gradedesk.functions import csv_fields, json_members, times
from gradedesk.functions.averages import mean_score, round_to_two_decimals
from gradedesk.functions.score_rules import csv_score
from tests import brute_force
from tests.support import evaluate_column_function, create_df


@pytest.mark.parametrize(
    "filler", ["", f'"long": {"1" * 1001}, '], ids=["plain", "past a size cap"]
)
def test_json_parsing_matches_python_strictness(spark, filler):
    rng = random.Random(3)
    valid_json = '{"a": "x\\u0416\\n", "b": ["y", "z"], "c": {"a": 1.5e3, "a": null}, "a": "last"}'
    texts = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "{},{}",
        "{}]",
        "{},1]",
        "{} x",
        "{}{}",
        " {}\n",
        "{'a': 'x'}",
    ]
    texts += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"A": "x"}',
        '{"\\u0061": "x"}',
        '{"a": 1 /**/}',
    ]
    texts += [
        '{"a": "x", "a": null}',
        '{"b": ["y", null]}',
        '{"b": ["y", 1]}',
        '{"b": [["y"]]}',
        '{"b": "[]"}',
        valid_json,
    ]
    for _ in range(3000):
        index = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:index]
            + rng.choice([*'{}[]",:\\ 1e-\n', ""])
            + valid_json[index + rng.randrange(4) :]
        )
    texts = [text and text.replace("{", "{" + filler, 1) for text in texts]

    def compute_expected(text):
        document = brute_force.parse_json_object(text)
        a, b = ((document or {}).get(name) for name in "ab")
        is_string_array = isinstance(b, list) and all(
            isinstance(item, str) for item in b
        )
        return (
            document is None,
            a if isinstance(a, str) else None,
            b if is_string_array else None,
            a is None,
        )

    members = col("members")
    parsed = json_members.with_json_members(
        create_df(spark, zip(texts), "text string"), col("text"), ["a", "b"]
    ).select(
        "text",
        members.isNull(),
        json_members.as_text(members["a"]),
        json_members.as_texts(members["b"]),
        json_members.is_missing(members["a"]),
    )
    assert {text: tuple(actual) for text, *actual in parsed.collect()} == {
        text: compute_expected(text) for text in texts
    }


def read_member(spark, texts):
    df = create_df(spark, enumerate(texts), "place long, text string")
    parsed = json_members.with_json_members(df, col("text"), ["a"])
    return [
        a
        for _index, a in sorted(
            parsed.select("place", json_members.as_text(col("members.a"))).collect()
        )
    ]


def test_oversized_unknown_members_are_ignored_unless_malformed(spark):
    nested_json = '[{"b":' * 50_000 + "1" + "}]" * 50_000
    valid = [
        f'"b": {"9" * 100_000}',
        f'"b": {nested_json}',
        f'"{"n" * 50_001}": 1',
        f'"b": {{"{"n" * 50_001}": "x\\":"}}',
    ]
    malformed = [
        f'"b": {nested_json[:-2]}]]',
        f'"{"n" * 50_001}\\x": 1',
        f'"b": 0{"9" * 2000}',
    ]
    texts = [f'{{{member}, "a": "kept"}}' for member in valid + malformed]
    assert read_member(spark, texts) == ["kept"] * len(valid) + [None] * len(malformed)


def test_only_unpaired_surrogate_escapes_are_replaced(spark):
    expected = {
        r"\ud83d\ude00": "😀",
        r"\uD83Dx\ude00": "\ufffdx\ufffd",
        r"\ud83d\ud83d\ude00": "\ufffd😀",
    }
    expected |= {r"\\ud83d": r"\ud83d", r"\\\ude00": "\\\ufffd", r"\ud7ff": "\ud7ff"}
    assert read_member(spark, [f'{{"a": "{text}"}}' for text in expected]) == list(
        expected.values()
    )


def test_csv_field_splitting_matches_csv_module(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('я", ', repeat=length)
    ]
    lines += ['"' + 'я"",' * 20_000 + '",конец', '\\,\\",\t']
    actual = evaluate_column_function(spark, lines, csv_fields.field_texts)
    assert actual == {line: brute_force.parse_csv_fields(line) for line in lines}


def test_duplicate_csv_columns_resolve_to_last_occurrence(spark):
    expected = {"a,b,a": 2, '"a",b': 0, "A, a": None}
    actual = evaluate_column_function(
        spark,
        expected,
        lambda header: csv_fields.column_index(csv_fields.field_texts(header), "a"),
    )
    assert actual == expected


def test_csv_scores(spark):
    expected = {" +057 ": 57, "-0": 0, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    expected |= dict.fromkeys(
        ["", " ", "5.0", "1e1", "1_0", "+ 5", "5\t", "٥", "2147483648", "--5"]
    )
    assert evaluate_column_function(spark, expected, csv_score) == expected


def test_iso_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-1-5",
            "2024",
            " 2024-01-05",
            "2024-01-05\n",
            "",
        ]
    )
    expected |= dict.fromkeys(["2024-01-05T00:00", "2024-13-01", "٢٠٢٤-01-05"])
    assert evaluate_column_function(spark, expected, times.iso_date) == expected


def test_iso_timestamps_ignore_session_time_zone(spark, far_time_zone):
    expected = {
        "2023-03-12": datetime(2023, 3, 12),
        "2023-03-12 02:30": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T02:30Z": datetime(2023, 3, 12, 2, 30),
        "2023-03-12T02:30:01.5-00:45": datetime(2023, 3, 12, 3, 15, 1, 500_000),
        "2023-03-12T02:30:59.9999999999+0530": datetime(
            2023, 3, 11, 21, 0, 59, 999_999
        ),
        "2024-01-01T00:00+23:59": datetime(2023, 12, 31, 0, 1),
    }
    invalid_times = [
        "24:00",
        "10:60",
        "10:00:60",
        "10",
        "10:00.5",
        "10:00:00.",
        "10:00+03",
        "10:00+24:00",
        "10:00z",
        "10:00 ",
    ]
    expected |= dict.fromkeys(f"2024-01-05T{time_str}" for time_str in invalid_times)
    expected |= dict.fromkeys(
        [
            "2024-01-05Z",
            "2024-01-05+03:00",
            "2024-01-05t10:00",
            "2023-02-29T10:00",
            "10:00",
            "",
        ]
    )
    assert evaluate_column_function(spark, expected, times.iso_time) == expected


def test_rounding_uses_exact_binary_value(spark):
    values = spark.range(-2000, 100_001).select((col("id") / 1000).alias("value"))
    rounded = values.select("value", round_to_two_decimals(col("value"))).collect()
    assert all(actual == round(value, 2) for value, actual in rounded)


def test_mean_score_handles_rounding_ties_large_totals_and_zero_count(spark):
    expected = {
        (2449, 40): 61.23,
        (2451, 40): 61.27,
        (497, 8): 62.12,
        (2**33, 7): 1227133513.14,
        (0, 0): None,
    }
    means = create_df(spark, expected, "total long, rows long").withColumn(
        "mean", mean_score(col("total"), col("rows"))
    )
    assert {
        (total, row_count): mean for total, row_count, mean in means.collect()
    } == expected
