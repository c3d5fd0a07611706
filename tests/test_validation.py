"""Verify appeal and record body validation on boundary cases. All names, numbers and addresses are synthetic."""

import json
from datetime import timedelta

import pytest

from gradedesk.operators.appeals import validation
from gradedesk.operators.scores import record_calls
from gradedesk.schemas import APPEAL_FIELDS, APPEAL_REQUESTS, STUDENT_REQUESTS
from gradedesk.sources.tables import read_table
from tests.awkward_data import MAIL, NETWORK, NOW, VALID_APPEAL, appeal_body
from tests.support import assert_same_rows, create_df

TODAY = NOW.date()
MAX_LENGTH_EMAIL = "a" * 242 + "@example.org"

# (input value, expected stored value) pairs for each field.
VALID_CASES = {
    "lastname": [("Ян", "Ян"), ("Ёж\n", "Ёж\n")],
    "birth_date": [
        (str(TODAY - timedelta(days)), TODAY - timedelta(days)) for days in (1, 55_114)
    ],
    "phone": [
        ("тел. 8 (000) 555-01-00", "80005550100"),
        ("+7 ٠٠٠ 555010𝟎", "+7٠٠٠555010𝟎"),
    ],
    "email": [
        ("\N{NO-BREAK SPACE} Y.a+n{a}@EX--AMPLE.Org\n", "Y.a+n{a}@ex--ample.org"),
        (f" {MAX_LENGTH_EMAIL} ", MAX_LENGTH_EMAIL),
    ],
    "issues": [([MAIL, NETWORK, MAIL], [MAIL, NETWORK])],
    "issue_datetime": [
        ("2023-03-12T05:30+03:00", NOW),
        ("2023-03-12 02:30:00.0000009", NOW),
    ],
}
# Invalid values, grouped by field and expected error code.
INVALID_CASES = {
    "firstname": {
        "empty": [""],
        "bad_format": [
            "Я",
            "яна",
            "ЯНА",
            "Yana",
            "Анна-Мария",
            "Ян\r",
            "Ян\n\n",
            " Ян",
            "Ли\N{COMBINING BREVE}",
        ],
        "bad_type": [5, True, ["Ян"], {"value": "Ян"}],
        "missing": [None],
    },
    "birth_date": {
        "bad_format": ["1990-02-30", "1990-6-15", ""],
        "not_in_past": [str(TODAY), "9999-12-31"],
        "too_old": [str(TODAY - timedelta(55_115))],
        "bad_type": [19900615],
    },
    "phone": {
        "bad_format": [
            "70005550100",
            "+80005550100",
            "++70005550100",
            "8000555010",
            "800055501000",
            "٨0005550100",
            "",
        ],
        "bad_type": [80005550100],
    },
    "email": {
        "bad_format": [
            *"a.example.org a@example a..b@example.org .a@example.org a@b@example.org @example.org".split(),
            *"a@-example.org a@example-.org a@example.org. a@ex_ample.org я@example.org".split(),
            "a@\N{KELVIN SIGN}.example",
            "Яна <a@example.org>",
            "a" + MAX_LENGTH_EMAIL,
        ]
    },
    "issues": {
        "empty": [[]],
        "not_allowed": [[MAIL, "другое"], [MAIL.upper()], [MAIL + " "], [""]],
        "bad_type": [MAIL, [MAIL, None], [1], [[MAIL]]],
    },
    "issue_datetime": {
        "in_future": ["2023-03-12T02:30:00.000001", "2023-03-12T01:00-02:00"],
        "bad_format": ["12.03.2023 02:00"],
        "bad_type": [1678588200],
    },
}


def make_appeal_requests(spark, field, values):
    return create_df(
        spark,
        [(n, NOW, appeal_body(**{field: value})) for n, value in enumerate(values)],
        APPEAL_REQUESTS,
    )


@pytest.mark.parametrize("field", VALID_CASES)
def test_valid_values_are_normalized(spark, far_time_zone, field):
    inputs, expected = zip(*VALID_CASES[field], strict=True)
    appeals_df = validation.select_accepted_appeals(
        validation.validate_requests(make_appeal_requests(spark, field, inputs))
    )
    assert_same_rows(appeals_df.select("request_id", field), enumerate(expected))


@pytest.mark.parametrize("field", INVALID_CASES)
def test_invalid_values_are_rejected_with_expected_error_code(
    spark, far_time_zone, field
):
    cases = [
        (code, value)
        for code, values in INVALID_CASES[field].items()
        for value in values
    ]
    rejected_df = validation.select_rejected_requests(
        validation.validate_requests(
            make_appeal_requests(spark, field, [value for _code, value in cases])
        )
    )
    expected = [
        (appeal_body(**{field: value}), [(field, code)]) for code, value in cases
    ]
    assert_same_rows(rejected_df.select("body", "errors"), expected)


def test_reports_every_invalid_field_but_one_error_for_malformed_body(spark):
    duplicate_key_body = '{"phone": 1, ' + json.dumps(VALID_APPEAL)[1:]
    requests_df = create_df(
        spark,
        [(1, NOW, "{}"), (2, NOW, appeal_body() + "}"), (3, NOW, duplicate_key_body)],
        APPEAL_REQUESTS,
    )
    expected = [
        (1, [(field, "missing") for field in APPEAL_FIELDS]),
        (2, [("body", "malformed")]),
        (3, []),
    ]
    assert_same_rows(
        validation.validate_requests(requests_df).select("request_id", "errors"),
        expected,
    )


@pytest.mark.parametrize("international_emails", [False, True])
def test_huge_values_are_fully_validated_without_failing_the_job(
    spark, international_emails
):
    repeat_count = 200_000
    valid_bodies = [
        appeal_body(
            lastname="Я" + "н" * repeat_count,
            phone="-" * repeat_count + "80005550100",
            note="я" * repeat_count,
        ),
        appeal_body(
            issues=[MAIL] * 20_000,
            issue_datetime="2020-01-01T00:00:00." + "1" * repeat_count,
        ),
    ]
    emails = [
        "я." * repeat_count + "a@b.org",
        "a@" + "b-b." * repeat_count + "org",
        "a " * repeat_count + "<",
        '"' + '\\"' * repeat_count,
        "<" * repeat_count,
    ]
    invalid_bodies = [
        appeal_body(lastname="Я" + "н" * repeat_count + "!"),
        "[" * repeat_count,
        *(appeal_body(email=text) for text in emails),
    ]
    requests_df = create_df(
        spark,
        [(n, NOW, body) for n, body in enumerate(valid_bodies + invalid_bodies)],
        APPEAL_REQUESTS,
    )
    validated_df = validation.validate_requests(
        requests_df, international_emails
    ).select("request_id", validation.is_accepted())
    assert_same_rows(
        validated_df,
        enumerate([True] * len(valid_bodies) + [False] * len(invalid_bodies)),
    )


@pytest.mark.parametrize("field", ["phone", "email", "issues"])
def test_normalization_is_idempotent(spark, sample_dir, field):
    validated_df = validation.check_field(
        read_table(spark, sample_dir, "appeal_requests"), field
    )
    normalized_values = [
        row[field] for row in validated_df.collect() if row.code is None
    ]
    revalidated_df = validation.check_field(
        make_appeal_requests(spark, field, normalized_values), field
    )
    assert_same_rows(
        revalidated_df.select("request_id", field), enumerate(normalized_values)
    )


def test_unpaired_surrogate_is_not_treated_as_question_mark(spark):
    body = '{"email": "a\\ud83db@example.org"}'
    validated_df = validation.check_field(
        create_df(spark, [(1, NOW, body)], APPEAL_REQUESTS), "email"
    )
    assert_same_rows(validated_df, [(1, None, "bad_format")])


def test_international_emails_are_validated_and_normalized(spark):
    valid_cases = {
        " Yana@EXAMPLE.org ": ("Yana@example.org", "Yana@example.org", None),
        "PostMaster@example.org": (
            "postmaster@example.org",
            "postmaster@example.org",
            None,
        ),
        "Яна Ёлкина <yana@example.org>": (
            "yana@example.org",
            "yana@example.org",
            "Яна Ёлкина",
        ),
        '"Ёлкина, \\"Я\\"" < yana@example.org > ': (
            "yana@example.org",
            "yana@example.org",
            'Ёлкина, "Я"',
        ),
        "<yana@example.org>": ("yana@example.org", "yana@example.org", None),
        "yana@ПРИМЕР.рф": ("yana@пример.рф", "yana@xn--e1afmkfd.xn--p1ai", None),
        "a@faß.de": ("a@faß.de", "a@xn--fa-hia.de", None),
        "yana@XN--e1afmkfd.xn--p1ai": (
            "yana@пример.рф",
            "yana@xn--e1afmkfd.xn--p1ai",
            None,
        ),
        "Маи\N{COMBINING BREVE}я@example\N{IDEOGRAPHIC FULL STOP}org": (
            "Майя@example.org",
            None,
            None,
        ),
    }
    invalid_cases = {
        "missing": [None],
        "bad_type": [5],
        "bad_format": ["", "yana", "я@", "@example.org", "a@b@example.org"],
        "bad_mailbox": [
            "я..на@example.org",
            '"я на"@example.org',
            "я\N{ZERO WIDTH SPACE}на@example.org",
            "\N{COMBINING BREVE}я@example.org",
            "Ёлкина, Я <yana@example.org>",
        ],
        "bad_domain": [
            *"я@пример я@пример..рф я@-пример.рф a@example.org. a@[127.0.0.1] a@example.123 a@ab--c.org".split(),
            f"a@{'b' * 64}.org",
        ],
        "reserved_domain": ["a@example.TEST", "я@пример.local"],
        "too_long": ["я" * 122 + "@example.org"],
    }
    expected = {
        text: (*parsed_fields, None) for text, parsed_fields in valid_cases.items()
    }
    expected |= {
        text: (None, None, None, code)
        for code, texts in invalid_cases.items()
        for text in texts
    }
    validated_rows = sorted(
        validation.check_international_emails(
            make_appeal_requests(spark, "email", expected)
        ).collect()
    )
    assert (
        dict(zip(expected, (row[1:] for row in validated_rows), strict=True))
        == expected
    )


def test_international_rules_add_only_display_name_and_non_ascii_emails_on_sample_data(
    spark, sample_dir
):
    requests_df = read_table(spark, sample_dir, "appeal_requests")
    raw_emails, ascii_emails, international_emails = (
        dict(df.select("request_id", "email").collect())
        for df in (
            validation.conform_to_schema(requests_df),
            validation.check_field(requests_df, "email"),
            validation.check_international_emails(requests_df),
        )
    )
    international_only_ids = {
        key
        for key, text in raw_emails.items()
        if text and ("<" in text or not text.isascii())
    }
    assert {
        key for key in raw_emails if international_emails[key] != ascii_emails[key]
    } == international_only_ids
    assert all(international_emails[key] for key in international_only_ids)


def test_scores_in_record_bodies_are_coerced_or_rejected(spark):
    valid_cases = {
        85: ["85", "85.0", "8.5e1", '"85"', '"+085"', '"85.00"'],
        1: ["true"],
        0: ["false", "-0.0"],
        100: ["1E2"],
    }
    invalid_cases = {
        "out_of_range": [
            "-1",
            "101",
            '"-1"',
            "4294967381",
            "9" * 400,
            "9" * 1001,
            f'"{"9" * 400}"',
            "1e400",
        ],
        "bad_type": [
            "85.5",
            "100.5",
            '"85.5"',
            '""',
            '"8e1"',
            '"NaN"',
            '"85d"',
            '"true"',
            "[85]",
            '{"a": 1, "a": 2}',
        ],
    }
    valid_cases[85].append("85." + "0" * 2000)
    invalid_cases["bad_type"].append("[" * 50_000 + "]" * 50_000)
    expected = {
        text: (score, []) for score, texts in valid_cases.items() for text in texts
    }
    expected |= {
        text: (None, [("score", code)])
        for code, texts in invalid_cases.items()
        for text in texts
    }
    requests = [
        (seq, NOW, "PUT", 1, f'{{"score": {text}}}')
        for seq, text in enumerate(expected)
    ]
    validated_rows = sorted(
        record_calls.validate_record_requests(
            create_df(spark, requests, STUDENT_REQUESTS)
        ).collect()
    )
    actual = [(None if row.errors else row.score, row.errors) for row in validated_rows]
    assert dict(zip(expected, actual, strict=True)) == expected
