"""Tests for lossless parallel CSV reads and per-file load receipts. All test data is synthetic."""

import csv
import io
import random
import re

import pytest

from gradedesk.plans import score_loads
from gradedesk.plans.score_table import read_scores
from gradedesk.schemas import SCORE_CSV_LINES, STUDENTS
from gradedesk.session import SHUFFLE_PARTITIONS, settings
from gradedesk.sources import csv_spans
from gradedesk.sources.csv_uploads import read_uploads, scan_text, write_uploads
from tests.awkward_data import HEADER
from tests.support import (
    assert_same_rows,
    create_df,
    get_shuffle_row_counts,
    write_files,
)


def make_edge_case_records(count):
    rng = random.Random(0)

    def random_text():
        return "".join(
            rng.choices(
                ["я", '"', ",", "\n", "\r\n", " ", "\ufeff"], k=rng.randrange(5)
            )
        )

    return [
        (random_text(), random_text(), rng.choice(["Ф", "ф\n"]), random_text(), score)
        for score in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_quoted_newlines_from_file_split_into_many_blocks(
    spark, tmp_path, as_if_large, line_end
):
    records = make_edge_case_records(600)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [HEADER.split(","), *records[:300], [], *records[300:]]
    )
    files = {"a.csv": buffer.getvalue(), "b.csv": f"{HEADER}\nА,а,Ф,К,1\n"}
    folder = write_files(tmp_path / "uploads", files)
    location = str(tmp_path / "scores")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert scan_text(spark, folder).select("block").distinct().count() > 5
        receipts = score_loads.load_csv_folder(spark, folder, location)
    assert_same_rows(
        receipts,
        [("a.csv", "loaded", 600, 600, 0, None), ("b.csv", "loaded", 1, 1, 0, None)],
    )
    expected = [
        (new_id, *record)
        for new_id, record in enumerate([*records, ("А", "а", "Ф", "К", 1)], 1)
    ]
    assert_same_rows(read_scores(spark, location), expected)


def test_multiline_records_are_shuffled_only_at_block_boundaries(spark, tmp_path):
    records = [HEADER, *(f'А,а,Ф,"К\n\nк {score}",{score}' for score in range(3000))]
    folder = write_files(tmp_path / "uploads", {"a.csv": "\r\n".join(records)})
    results = []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        shuffle_counts = get_shuffle_row_counts(
            lambda: results.append(read_uploads(spark, folder)) or results[0]
        )
    assert max(shuffle_counts) < 100
    assert_same_rows(results[0].select("record_no", "line_text"), enumerate(records))


def parse_records_sequentially(lines):
    """Parse lines sequentially and return the line number, record number and text of each record."""
    quoted_content = r'(?:[^"]|"")*+'
    unclosed_record = rf'(?:(?:"{quoted_content}"|(?!"))[^,]*+,)*+"{quoted_content}'
    records, open_index = [], None
    for line_no, line in enumerate(lines, 1):
        records.append((line_no, line))
        if open_index is not None and re.match(rf'{quoted_content}"(,|\r?\Z)', line):
            records[open_index:] = [
                (
                    records[open_index][0],
                    "\n".join(text for _, text in records[open_index:]),
                )
            ]
            open_index = (
                open_index
                if re.fullmatch(rf'{quoted_content}",{unclosed_record}', line)
                else None
            )
        elif not re.fullmatch(quoted_content, line):
            open_index = (
                len(records) - 1 if re.fullmatch(unclosed_record, line) else None
            )
    cleaned_records = [
        (line_no, text.removesuffix("\r"))
        for line_no, text in records
        if line_no == 1 or text not in ("", "\r")
    ]
    return [
        (line_no, record_no, text)
        for record_no, (line_no, text) in enumerate(cleaned_records)
    ]


@pytest.mark.parametrize("block_bytes", ["300", "1m"])
def test_malformed_quotes_parse_consistently_across_block_and_batch_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    # Generate deliberately malformed lines.
    rng = random.Random(0)
    tokens = ["я", '"', ',"', '",', '""', ",", "\r"]
    files = {
        f"{n}.csv": [
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(400)
        ]
        for n in range(4)
    }
    files |= {
        "flips.csv": ["", *'"' * 301],
        "long.csv": ['a,"b', *["я", ""] * 300, 'c",d', *["я", ""] * 300],
    }
    contents = {name: "\n".join(lines) + "\n" for name, lines in files.items()} | {
        "plain.csv": "a\n\nb\n"
    }
    expected = [
        (name, *record)
        for name, lines in files.items()
        for record in parse_records_sequentially(lines)
    ]
    expected += [
        ("plain.csv", 1, 0, "a"),
        ("plain.csv", 2, None, ""),
        ("plain.csv", 3, 1, "b"),
    ]
    monkeypatch.setattr(csv_spans, "_BYTES_JOINED_AT_ONCE", 4000)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, split_conf):
        assert_same_rows(
            read_uploads(spark, write_files(tmp_path / "uploads", contents)), expected
        )


def test_unclosed_quote_terminates_at_end_of_line(spark, tmp_path):
    lines = [
        HEADER,
        'А,а,Ф,К,"1',
        "Б,б,Ф,К,2",
        '"В",в,Ф,"К',
        'к",3',
        'Г,г,Ф,К,"4',
        "Д,д,Ф,К,5",
    ]
    actual = read_uploads(
        spark, write_files(tmp_path / "uploads", {"a.csv": "\n".join(lines)})
    )
    records = [*lines[:3], "\n".join(lines[3:5]), *lines[5:]]
    assert_same_rows(
        actual.drop("file_id"), zip([1, 2, 3, 4, 6, 7], range(6), records, strict=True)
    )


def test_every_file_gets_a_receipt_and_only_utf8_loads(spark, tmp_path):
    valid_csv = f"{HEADER}\r\nА,а,Ф,К,1\r\n"
    files = {
        "sound.csv": valid_csv,
        "cp1251.csv": valid_csv.encode() + "Иванов,а,Ф,К,1\r\n".encode("cp1251"),
        "torn.csv": valid_csv.encode() + b"a,b,c,d,1,\xd0\r\n",
        "empty.csv": "",
        "_a.csv": valid_csv,
        "sub/.b.csv": valid_csv,
        "_SUCCESS": "",
    }
    folder = write_files(tmp_path / "uploads", files)
    location = str(tmp_path / "scores")
    expected = [
        ("sound.csv", "loaded", 1, 1, 0, None),
        ("cp1251.csv", "not_utf8", 2, 0, 1, 3),
        ("torn.csv", "not_utf8", 2, 0, 1, 3),
        ("empty.csv", "empty_file", 0, 0, 0, None),
        ("_a.csv", "hidden_name", 0, 0, 0, None),
        ("sub/.b.csv", "hidden_name", 0, 0, 0, None),
    ]
    assert_same_rows(score_loads.check_csv_folder(spark, folder), expected)
    assert_same_rows(score_loads.load_csv_folder(spark, folder, location), expected)
    assert_same_rows(read_scores(spark, location), [(1, "А", "а", "Ф", "К", 1)])
    rejected = score_loads.load_csv_folder_checked(spark, folder, location).filter(
        "outcome != 'loaded'"
    )
    assert_same_rows(
        rejected.select("file_id", "outcome"), [receipt[:2] for receipt in expected[1:]]
    )


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_preserves_leading_bom_in_records_for_any_partition_count(
    spark, tmp_path, as_if_large, partitions
):
    lines = [HEADER, *(f"\ufeffА,а,Ф,К,{score}" for score in range(200))]
    with settings(spark, {SHUFFLE_PARTITIONS: partitions}):
        write_uploads(
            create_df(
                spark, [(1, *line) for line in enumerate(lines)], SCORE_CSV_LINES
            ),
            str(tmp_path / "csv"),
        )
    assert len(list(tmp_path.glob("csv/*/part*"))) == int(partitions)
    assert_same_rows(
        read_uploads(spark, str(tmp_path / "csv")).select("record_no", "line_text"),
        enumerate(lines),
    )


def test_exported_faculty_files_round_trip(spark, tmp_path):
    records = make_edge_case_records(100)
    folder = str(tmp_path / "csv")
    location = str(tmp_path / "scores")
    score_loads.export_faculty_files(
        create_df(spark, [(n - 5, *row) for n, row in enumerate(records)], STUDENTS),
        folder,
    )
    assert score_loads.load_csv_folder(spark, folder, location).count() == 2
    sorted_records = sorted(records, key=lambda record: record[2] != records[0][2])
    assert_same_rows(
        read_scores(spark, location),
        [(new_id, *record) for new_id, record in enumerate(sorted_records, 1)],
    )
