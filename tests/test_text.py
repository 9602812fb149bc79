"""Tests for the delimited text reader and the CLI. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import gaintree
from gaintree import TextFormat
from gaintree.cli import main
from gaintree.sources.text import read_labeled_text
from tests.compare import assert_same_rows, read_sorted_lines

WEATHER_CSV = Path(__file__).with_name("weather.csv").read_text()


def write_text_file(directory, text):
    path = directory / "input.txt"
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize(
    ("character", "sep"), [(";", ";"), ("\t", r"\t"), ("|", r"\|")]
)
def test_header_and_id_are_removed_with_any_separator(spark, tmp_path, character, sep):
    path = write_text_file(tmp_path, WEATHER_CSV.replace(",", character))
    df = read_labeled_text(spark, path, TextFormat(sep, header=True, has_id=True))
    assert_same_rows(df, [line.split(",")[1:] for line in WEATHER_CSV.splitlines()[1:]])


def test_ignores_blank_lines_and_trailing_separators(spark, tmp_path):
    path = write_text_file(tmp_path, "\n \na,,yes,,\n,b,no\n")
    df = read_labeled_text(spark, path, TextFormat())
    assert_same_rows(df, [("a", "", "yes"), ("", "b", "no")])


@pytest.mark.parametrize(
    ("line", "reason"), [("2,no", "width"), ("2", "width"), ("2,?,no", "number")]
)
def test_malformed_lines_raise_or_are_dropped(spark, tmp_path, line, reason):
    path = write_text_file(tmp_path, f"1,7,yes\n{line}\n")
    format_options = {"has_id": True, "numeric": (0,)}
    with pytest.raises(PySparkException, match=f"bad_{reason}"):
        read_labeled_text(spark, path, TextFormat(**format_options)).count()
    lenient_format = TextFormat(**format_options, on_malformed="drop")
    assert read_labeled_text(spark, path, lenient_format).collect() == [(7.0, "yes")]


@pytest.mark.usefixtures("spark")
def test_cli_trains_exports_and_overwrites_output(tmp_path, capsys):
    path = write_text_file(tmp_path, WEATHER_CSV)
    out_dir = tmp_path / "input"
    main(
        [path, str(out_dir), ",", "1", "1", "4,5", "--max-depth", "1", "--export-test"]
    )
    assert read_sorted_lines(out_dir) == ["4=<84.0:yes", "4=>84.0:no"]
    outlooks = [
        line.split()[0] for line in read_sorted_lines(tmp_path / "input.txt_test")
    ]
    assert outlooks == sorted(
        line.split(",")[1] for line in WEATHER_CSV.splitlines()[6:11]
    )

    path = write_text_file(tmp_path, "a b;yes\nbroken\n")
    main(
        [
            path,
            str(out_dir),
            ";",
            "2",
            "0",
            "--prepare-only",
            "--keep-spaces",
            "--drop-malformed",
        ]
    )
    assert read_sorted_lines(out_dir) == ["a b yes"]
    assert "Malformed lines dropped: 1" in capsys.readouterr().out


def test_keeps_valid_rows_when_first_line_has_too_few_fields(spark, tmp_path, caplog):
    path = write_text_file(tmp_path, "sunny,hot\n" + WEATHER_CSV.split("\n", 1)[1])
    assert read_labeled_text(spark, path, TextFormat(on_malformed="drop")).count() == 14
    assert "Dropping 1 lines" in caplog.text


@pytest.mark.usefixtures("spark")
def test_holdout_export_rejects_overlapping_and_glob_paths(tmp_path):
    path = write_text_file(tmp_path, WEATHER_CSV)
    format_args = [",", "1", "1"]
    with pytest.raises(ValueError, match="overlap"):
        main([path, f"{path}_test", *format_args, "--export-test"])
    glob_args = [f"{tmp_path}/*.txt", f"{tmp_path}/rules", *format_args]
    with pytest.raises(ValueError, match="name a folder"):
        main([*glob_args, "--export-test"])
    assert [entry.name for entry in tmp_path.iterdir()] == ["input.txt"]
    main([*glob_args, "--test-output", f"{tmp_path}/held"])
    assert (
        read_sorted_lines(tmp_path / "rules")
        and len(read_sorted_lines(tmp_path / "held")) == 5
    )
