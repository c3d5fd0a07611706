"""Boundary condition tests for the queries, with hand-computed expected results. All test data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from gradedesk.queries.catalog import QUERIES
from tests.awkward_data import MAIL, NETWORK, appeal_body
from tests.support import assert_same_rows, write_data_folder

START = datetime(2023, 11, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
BIRTH_DATE = date(1990, 6, 15)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_data_folder(tmp_path, **tables)
    )


def make_appeal(
    appeal_id,
    created_at,
    phone="80005550100",
    issues=(MAIL,),
    noticed=START,
    lastname="Орлов",
):
    return (
        str(appeal_id),
        lastname,
        "Ян",
        BIRTH_DATE,
        phone,
        "a@example.org",
        list(issues),
        noticed,
        created_at,
    )


def with_ids(records):
    return [(row_id, *record) for row_id, record in enumerate(records)]


def test_gap_of_exactly_one_day_does_not_split_episode(run):
    appeals = [
        make_appeal(1, START),
        make_appeal(2, START + DAY, "+70005550100", [NETWORK]),
        make_appeal(3, START + 2 * DAY + TICK),
    ]
    assert_same_rows(
        run("appeal_episodes_stream", appeals=appeals),
        [
            ("0005550100", START, START + DAY, 2, [MAIL, NETWORK]),
            ("0005550100", START + 2 * DAY + TICK, START + 2 * DAY + TICK, 1, [MAIL]),
        ],
    )


def test_spike_requires_five_subscribers_and_eight_times_168_hour_baseline(run):
    subscriber_counts = {
        "111": {0: 5, 168: 105},
        "222": {0: 5, 168: 106},
        "333": {0: 5, 169: 106},
        "444": {0: 4},
    }
    appeals = [
        make_appeal(
            f"{area} {hours_ago} {n} {repeat}",
            START,
            f"8{area}{n:07d}",
            noticed=START - hours_ago * HOUR + repeat * HOUR / 2,
        )
        for area, hourly_counts in subscriber_counts.items()
        for hours_ago, count in hourly_counts.items()
        for n in range(count)
        for repeat in (0, 1)
    ]
    spikes = [
        row
        for row in run("outage_spikes", appeals=appeals).collect()
        if row.hour_start == START
    ]
    assert_same_rows(
        spikes, [("111", MAIL, START, 5, 0.625), ("333", MAIL, START, 5, 0.0)]
    )


def test_recovery_is_strictly_after_rejection_and_within_one_day(run):
    def make_request(request_id, received_at, subscriber, **overrides):
        return (
            request_id,
            received_at,
            appeal_body(phone=f"8000000000{subscriber}", **overrides),
        )

    rejected = [
        make_request(subscriber, START, subscriber, email="")
        for subscriber in (1, 2, 3)
    ]
    accepted = [
        make_request(10, START, 1),
        make_request(12, START + DAY, 2),
        make_request(11, START + DAY, 2),
    ]
    actual = run(
        "rejected_request_recovery",
        appeal_requests=[*rejected, *accepted, make_request(13, START + DAY + TICK, 3)],
    )
    expected = [
        (1, "0000000001", None, None),
        (2, "0000000002", 11, START + DAY),
        (3, "0000000003", None, None),
    ]
    assert_same_rows(actual, expected)


def test_directory_upsert_breaks_ties_by_highest_request_id_then_appeal_id(run):
    other_phone = "80005550199"
    appeals = [
        make_appeal("z", START),
        make_appeal("y", START - DAY),
        make_appeal("B", START, other_phone),
    ]
    appeals.append(make_appeal("a", START, other_phone, lastname="Ли"))
    requests = [
        (10, START, appeal_body(lastname="Десятая")),
        (9, START, appeal_body()),
        (11, START + DAY, "{"),
    ]
    actual = run(
        "subscriber_directory_upsert", appeals=appeals, appeal_requests=requests
    )
    assert_same_rows(
        actual.select(
            "subscriber", "lastname", "phone", "appeal_count", "first_at", "last_at"
        ),
        [
            ("0005550100", "Десятая", "+70005550100", 4, START - DAY, START),
            ("0005550199", "Ли", other_phone, 2, START, START),
        ],
    )


def test_resubmissions_match_on_all_fields_and_report_delay_in_whole_seconds(run):
    issues = [MAIL, NETWORK]
    duplicates = [
        make_appeal(appeal_id, created_at, issues=issues)
        for appeal_id, created_at in (
            ("a", START),
            ("B", START),
            ("0", START + DAY - TICK),
        )
    ]
    distinct = [
        make_appeal("c", START, issues=issues[::-1]),
        make_appeal("d", START, "+70005550100", issues),
    ]
    assert_same_rows(
        run("appeal_resubmissions", appeals=duplicates + distinct),
        [("a", "B", 1, 0), ("0", "B", 2, 86_399)],
    )


def test_noop_change_does_not_create_version(run):
    scores = {1: 10, 2: None, 3: 0, 4: 0, 5: 10}
    changes = [
        (seq, 7, None, None, None, None, score)
        for seq, score in [*scores.items(), (3, 0)]
    ]
    history = run(
        "student_row_history",
        students=[(7, "А", "а", "Ф", "К", 10)],
        student_changes=changes,
    )
    versions = history.select("version_no", "from_seq", "to_seq", "score")
    assert_same_rows(versions, [(0, None, 3, 10), (1, 3, 5, 0), (2, 5, None, 10)])


def test_top_students_includes_ties_at_rank_ten_and_requires_five_valid_scores(run):
    means = {f"П{n}": 100 - n for n in range(10)} | {"Ровня": 91, "Следом": 90}
    records = [
        (name, "а", "Ф", "К", mean) for name, mean in means.items() for _ in range(5)
    ]
    records += [("Мало", "а", "Ф", "К", score) for score in (100, 100, 100, 100, 101)]
    ranks = run("faculty_top_students", students=with_ids(records)).select(
        "lastname", "place"
    )
    assert_same_rows(ranks, [*((f"П{n}", n + 1) for n in range(10)), ("Ровня", 10)])


def test_quartile_positions_round_up_and_low_score_threshold_is_exclusive(run):
    scores = {"один": [29], "четыре": [10, 20, 30, 40], "пять": [-5, 20, 30, 40, 150]}
    records = [
        ("А", "а", "Ф", course, score)
        for course, values in scores.items()
        for score in values
    ]
    assert_same_rows(
        run("course_score_quartiles", students=with_ids(records)),
        [
            ("один", 1, 29, 29, 29, 1.0),
            ("четыре", 4, 10, 20, 30, 0.5),
            ("пять", 5, 20, 30, 40, 0.4),
        ],
    )


def test_spelling_variants_normalize_case_and_whitespace_but_not_homoglyphs(run):
    faculties = ["а б", "А б", " а\u00a0\tБ", "\N{LATIN SMALL LETTER A} б"]
    actual = run(
        "label_spelling_variants",
        students=with_ids(("А", "а", name, "а б", 1) for name in faculties),
    )
    assert_same_rows(
        actual, [("faculty", name, "а б", 1, faculties[2]) for name in faculties[:3]]
    )


def test_duplicate_uploads_require_same_lines_in_same_order(run):
    files = {
        5: ["h", "a", "b"],
        2: ["h", "a", "b"],
        7: ["h", "b", "a"],
        8: ["h", "a", "b", ""],
        9: ["h", "ab", ""],
    }
    lines = [
        (file_id, file_id * index, text)
        for file_id, texts in files.items()
        for index, text in enumerate(texts)
    ]
    assert_same_rows(
        run("csv_repeat_uploads", score_csv_lines=lines),
        [
            (2, 3, 2, False),
            (5, 3, 2, True),
            (7, 3, 7, False),
            (8, 4, 8, False),
            (9, 3, 9, False),
        ],
    )
