"""Small test tables covering the edge cases that their schemas allow.

All names, numbers and addresses are synthetic, and the malformed text is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from gradedesk.queries.scores.inputs import (
    COMPARED_FACULTY,
    FEATURED_COURSE,
    FEATURED_FACULTY,
)
from gradedesk.schemas import APPEALS, SCORE_FIELDS

NETWORK = "нет доступа к сети"
PHONE = "не работает телефон"
MAIL = "не приходят письма"
HEADER = "Фамилия,Имя,Факультет,Курс,Оценка"
# This time falls in a daylight saving gap in the session time zone set by `far_time_zone`.
NOW = datetime(2023, 3, 12, 2, 30)
VALID_APPEAL = {
    "lastname": "Ёлкина",
    "firstname": "Яна",
    "birth_date": "1990-06-15",
    "phone": "+7 (000) 555-01-00",
    "email": "Yana@EXAMPLE.org",
    "issues": [MAIL, NETWORK, MAIL],
    "issue_datetime": "2023-03-01T10:00:00+03:00",
}
VALID_RECORD = {
    "lastname": "Орлов",
    "firstname": "Ян",
    "faculty": "Ф",
    "course": "К",
    "score": 85,
}

_MAX_ID = 2**62 + 5
_HOT_ID = 7
_LASTNAMES = [
    "Орлов",
    "Ёлкина",
    "Орлов ",
    "орлов",
    "",
    'О"Нил',
    "Ли, младший",
    "😀" * 100,
    "я" * 101,
    *"АБВГДЕЖЗ",
]
_FIRSTNAMES = ["Ян", "Ия", "Ян", "Ия", "й", "%s"]
_FACULTIES = [FEATURED_FACULTY] * 6 + [
    COMPARED_FACULTY,
    "",
    " ",
    "Ф ф",
    "ф \tФ ",
    "ф" * 50,
    "ф" * 51,
    "😀",
    "\ufffd",
]
_COURSES = [FEATURED_COURSE] * 4 + [
    FEATURED_COURSE.upper(),
    "",
    "К",
    "к",
    "K",
    '"Ввод", часть 1',
    "NULL",
    "\\N",
]
_SCORES = [
    -(2**31),
    -1,
    0,
    29,
    30,
    31,
    100,
    101,
    2**31 - 1,
    *[50] * 12,
    *range(0, 101, 10),
]


def appeal_body(**overrides: object) -> str:
    """Return the JSON body of a valid appeal with `overrides` applied."""
    return json.dumps(VALID_APPEAL | overrides, ensure_ascii=False)


def record_body(**overrides: object) -> str:
    """Return the JSON body of a valid score record with `overrides` applied."""
    return json.dumps(VALID_RECORD | overrides, ensure_ascii=False)


def _random_record(rng: random.Random) -> tuple:
    return tuple(
        map(rng.choice, (_LASTNAMES, _FIRSTNAMES, _FACULTIES, _COURSES, _SCORES))
    )


def _keys(rng: random.Random, count: int) -> list[int]:
    """Return shuffled unique keys: dense values around 0, sparse values, and the int64 minimum and maximum."""
    keys = [
        -(2**63),
        2**63 - 1,
        *range(-20, count // 2),
        *rng.sample(range(2**40, 2**41), count),
    ][:count]
    return rng.sample(keys, count)


def _random_student_id(rng: random.Random, ids: list[int]) -> int | None:
    return rng.choice(
        [
            _HOT_ID,
            _HOT_ID,
            None,
            -99,
            _MAX_ID + rng.randrange(40),
            *rng.sample(ids[:60], 2),
        ]
    )


def _csv_line(rng: random.Random, fields: list) -> str:
    quote_all = rng.random() < 0.2
    texts = map(str, fields)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if quote_all or "," in text else text
        for text in texts
    )


def _csv_lines(rng: random.Random) -> list[tuple]:
    def make_lines(count: int, transform=list) -> list[str]:
        return [_csv_line(rng, transform(_random_record(rng))) for _ in range(count)]

    duplicate_file = [HEADER, *make_lines(5)]
    files = [
        [
            HEADER,
            *make_lines(200),
            "",
            *make_lines(20),
            "а,б,в,г, +007 ,лишнее",
            'а,"б"в"",г,д,"5',
            "",
        ],
        duplicate_file,
        duplicate_file,
        duplicate_file,
        [HEADER, *reversed(duplicate_file[1:])],
        [*duplicate_file, ""],
        [
            'Оценка,"Курс",Факультет,Имя,Фамилия',
            *make_lines(30, lambda record: record[::-1]),
        ],
        [f"Оценка,№,{HEADER},", *make_lines(30, lambda record: ["нет", 1, *record])],
        [
            HEADER,
            'а,"б\n\n""в""\r\n",г,"\n",1',
            'а,б,в,г,"2',
            'а\nб,в,г,"д",3',
            *make_lines(5),
        ],
        [HEADER, *(f"\ufeffа,б,в,г,{score}" for score in range(200))],
        [HEADER],
        ["", HEADER, *make_lines(2)],
        ["\ufeff" + HEADER, *make_lines(2)],
        ["\ufeff№," + HEADER, *make_lines(2, lambda record: [1, *record])],
        [HEADER.replace(",", ";"), "а;б;в;г;5"],
        ["Фамилия,Имя"],
        *(
            [HEADER, *make_lines(3), malformed_line, *make_lines(2), malformed_line]
            for malformed_line in ["а,б,в,г", " ", '"а,б,в,г,5']
        ),
        *(
            [HEADER, *make_lines(2), f"а,б,в,г,{score}"]
            for score in ["5.0", "", "2147483648", "٥", "\t5", "1_0"]
        ),
    ]
    return [
        (file_id, line_no, text)
        for file_id, lines in zip(_keys(rng, len(files)), files, strict=True)
        for line_no, text in zip(
            sorted(rng.sample(range(-50, 10**12), len(lines))), lines, strict=True
        )
    ]


def _request_body(rng: random.Random, method: str) -> str | None:
    payload = dict(zip(SCORE_FIELDS, _random_record(rng), strict=True))
    if method == "PUT":
        payload = dict(rng.sample(list(payload.items()), rng.randrange(4)))
    score_overrides = [
        {"score": score} for score in (85.0, "85", True, 85.5, 10**30, "x", [1], None)
    ]
    payload |= rng.choice(
        [{}] * 14
        + score_overrides
        + [{"faculty": None}, {"course": 5}, {"id": 1, "Score": 500}]
    )
    return rng.choice(
        [json.dumps(payload, ensure_ascii=rng.random() < 0.5)] * 20
        + [None, "", "[]", "{"]
    )


def _student_requests(rng: random.Random, ids: list[int]) -> list[tuple]:
    requests = []
    for seq in _keys(rng, 600):
        method = rng.choice(
            [
                "POST",
                "POST",
                "GET",
                "GET",
                "GET",
                "PUT",
                "PUT",
                "PUT",
                "PUT",
                "DELETE",
                "put",
            ]
        )
        student_id = _random_student_id(rng, ids)
        if method == "DELETE" and student_id == _HOT_ID and seq < 2**40 * 1.9:
            student_id = _MAX_ID
        requests.append((seq, NOW, method, student_id, _request_body(rng, method)))
    return requests


def _student_changes(rng: random.Random, ids: list[int]) -> list[tuple]:
    changes = [
        (
            seq,
            _random_student_id(rng, ids),
            *(value if rng.random() < 0.15 else None for value in _random_record(rng)),
        )
        for seq in _keys(rng, 400)
    ]
    return changes + rng.choices(changes, k=40) + changes[:1] * 100


def _student_batches(rng: random.Random) -> list[tuple]:
    batch_ids = [5] * 8 + _keys(rng, 12)
    rows = [
        [seq, rng.choice(batch_ids), *_random_record(rng)] for seq in _keys(rng, 200)
    ]
    for col_index, row in enumerate(
        rng.sample([row for row in rows if row[1] != 5], 5), start=2
    ):
        row[col_index] = None
    return rows


def _report_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            rng.choice(["faculty_average", "low_scores", "low_scores", "page", "Page"]),
            rng.choice([*_FACULTIES, None, "нет"]),
            rng.choice([*_COURSES, None, "нет"]),
            rng.choice([None, -1, 0, 1, 30, 31, 77, 100, 101, 2**31 - 1]),
            rng.choice(
                [None, None, -1, 0, 1, 99, 100, 250, 549, 550, 2**63 - 1, -(2**63)]
            ),
            rng.choice([None, None, -1, 0, 1, 2, 101, 1000, 1001, 2**31 - 1]),
        )
        for request_id in _keys(rng, 400)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a 12-hour grid, so ties and exact 24-hour gaps are common."""
    return NOW + timedelta(
        hours=12 * rng.randrange(-12, 12), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_phone(rng: random.Random) -> str:
    return (
        rng.choice(["+7", "8"])
        + f"000555{rng.choice([0, rng.randrange(8), rng.randrange(60)]):04d}"
    )


def _appeal_requests(rng: random.Random) -> list[tuple]:
    edge_case_overrides = [
        {"lastname": "ёлкина", "firstname": ""},
        {"lastname": "Ян\n"},
        {"phone": 80005550100},
        {"phone": "555"},
        {"email": None},
        {"email": " a@B.example\t"},
        {"birth_date": "1850-01-01"},
        {"birth_date": "2023-03-12"},
        {"birth_date": "1990-02-30", "issue_datetime": "10:00"},
        {"issues": []},
        {"issues": [PHONE, "другое", "ещё"]},
        {"issues": [PHONE, None]},
        {"issue_datetime": "0001-01-01"},
        {"issue_datetime": "1969-12-31 23:59:59.9999999"},
        {"issue_datetime": "2023-03-12T02:30"},
    ]
    requests = []
    for request_id in _keys(rng, 400):
        received_at = rng.choice(
            [_random_timestamp(rng)] * 4
            + [datetime(2024, 1, 15), datetime(2024, 1, 20)]
        )
        body = appeal_body(
            **{"phone": _random_phone(rng)}
            | rng.choice([{}] * 12 + edge_case_overrides)
        )
        requests.append(
            (request_id, received_at, rng.choice([body] * 20 + [None, "{", "5"]))
        )
    return requests


def _appeals(rng: random.Random) -> list[tuple]:
    issue_times = [
        *(NOW - timedelta(hours=hours) for hours in (0, 168, 169)),
        datetime(1969, 12, 31, 23, 30, 0, 1),
    ]

    def make_payload() -> tuple:
        return (
            rng.choice(["Ёлкина", "Ёлкина\n", "", '"\\ \r\x00😀']),
            "Яна",
            rng.choice(
                [
                    date(1990, 6, 15),
                    date(2013, 3, 14),
                    date(2030, 1, 1),
                    date(1, 1, 1),
                    date(1582, 10, 10),
                ]
            ),
            rng.choice([_random_phone(rng)] * 9 + ["", "55"]),
            rng.choice(
                [
                    "",
                    "",
                    f"u{rng.randrange(900)}@example.org",
                    f"U{rng.randrange(900)}@example.org",
                ]
            ),
            rng.choice(
                [[NETWORK]] * 4
                + [[MAIL, PHONE], [PHONE, MAIL, PHONE], [], [None], [None, "", "a; b"]]
            ),
            rng.choice(issue_times),
        )

    payloads = [make_payload() for _ in range(350)]
    payloads += payloads[:1] * 150 + rng.choices(payloads, k=40)
    id_prefixes = "aAя😀\N{REPLACEMENT CHARACTER}"
    return [
        (f"{rng.choice(id_prefixes)}{i}", *row, _random_timestamp(rng))
        for i, row in enumerate(payloads)
    ]


def _appeal_files(appeals: list[tuple]) -> list[tuple]:
    def make_document(appeal_id: object, **overrides: object) -> str:
        fields = (
            VALID_APPEAL
            | {"appeal_id": appeal_id, "created_at": "2023-03-12T02:30:00.000001"}
            | overrides
        )
        return json.dumps(fields, ensure_ascii=False, indent=2)

    stored_id, other_id = appeals[0][0], appeals[1][0]
    invalid_overrides = [{name: None} for name in APPEALS.names[1:]] + [
        {"issues": [1]},
        {"phone": 8},
        {"created_at": "вчера"},
    ]
    return [
        ("appeal_new.json", make_document("new", extra=[1])),
        (
            "appeal_.json",
            make_document("", lastname="", issues=[], issue_datetime="2999-01-01"),
        ),
        (f"appeal_{stored_id}.json", make_document(stored_id)),
        (f"appeal_{stored_id} (1).json", make_document(stored_id)),
        (f"appeal_{other_id}.json", make_document("new")),
        ("appeal_5.json", make_document(5)),
        ("appeal_cut.json", make_document("cut")[:-1]),
        ("notes.txt", ""),
        *(
            (f"appeal_f{i}.json", make_document(f"f{i}", **override))
            for i, override in enumerate(invalid_overrides)
        ),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate input table rows with hot keys, 64-bit ids, ties, duplicates and a variety of invalid values."""
    rng = random.Random(seed)
    ids = [_MAX_ID, -(2**63), *range(-3, 400), *rng.sample(range(2**33, 2**34), 145)]
    appeals = _appeals(rng)
    requested_ids = (
        [appeals[0][0]] * 10
        + [row[0] for row in appeals[:20]]
        + [None, "", appeals[0][0] + " "]
    )
    lookups = [
        (lookup_id, NOW, rng.choice(requested_ids)) for lookup_id in _keys(rng, 100)
    ]
    tables = {
        "students": [(student_id, *_random_record(rng)) for student_id in ids],
        "score_csv_lines": _csv_lines(rng),
        "student_batches": _student_batches(rng),
        "student_requests": _student_requests(rng, ids),
        "student_changes": _student_changes(rng, ids),
        "report_requests": _report_requests(rng),
        "appeal_requests": _appeal_requests(rng),
        "appeals": appeals,
        "appeal_files": _appeal_files(appeals),
        "appeal_lookups": lookups + lookups[:10],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
