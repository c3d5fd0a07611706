"""Tests for running jobs and queries through the CLI. All test data is synthetic."""

import pytest

from gradedesk.cli import build_parser, main
from tests.awkward_data import HEADER
from tests.support import assert_same_rows, read_rows, write_files


def test_stream_csv_output_is_readable_by_low_scores(spark, tmp_path, capsys):
    landing = write_files(
        tmp_path / "landing", {"a.csv": f"{HEADER}\nОрлов,Ян,Ф,К,5\nЁлкина,Яна,Ф,К,6\n"}
    )
    location = str(tmp_path / "scores")
    main(
        [
            "stream-csv",
            "--landing",
            landing,
            "--location",
            location,
            "--checkpoint",
            str(tmp_path / "progress"),
        ]
    )
    main(["low-scores", "--students", location, "--course", "К", "--threshold", "6"])
    stdout = capsys.readouterr().out
    assert "Орлов" in stdout
    assert "Ёлкина" not in stdout


def test_query_accepts_arguments_and_writes_full_result(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "students_page",
            "--data-dir",
            sample_dir,
            "--limit",
            "500",
            "--output",
            str(tmp_path / "page"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "page")),
        sorted(read_rows(sample_dir, "students"))[:500],
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["intake", "--landing", "in", "--store", "out"])
    assert "--quarantine" in capsys.readouterr().err
