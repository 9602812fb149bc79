"""CLI for learning rules from delimited text, preprocessing it, or exporting a holdout set."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gaintree.jobs.text import (
    export_holdout,
    holdout_folder,
    prepare_text,
    train_from_text,
)
from gaintree.operators.levels import UNLIMITED, Limits
from gaintree.operators.parsing import TextFormat
from gaintree.session import session_builder
from gaintree.sources.folders import check_no_output_overlap
from gaintree.sources.text import count_malformed


def _parse_positions(text: str) -> tuple[int, ...]:
    return tuple(sorted({int(part) for part in text.split(",") if part.strip()}))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaintree",
        description="Learn decision rules from delimited text, class last.",
    )
    add = parser.add_argument
    add("input", help="text file, folder or glob pattern")
    add("output", help="folder to write, replacing earlier output")
    add("separator", help="regular expression between fields")
    add("header", type=int, help="1 if the first line is a header")
    add("id", type=int, help="1 if the first field is an ID")
    add(
        "numeric",
        nargs="?",
        type=_parse_positions,
        default=(),
        help="numeric positions, like 1,3",
    )
    add(
        "--attributes",
        type=int,
        help="number of attributes (default: that of most lines)",
    )
    add(
        "--drop-malformed",
        action="store_true",
        help="skip bad lines instead of failing",
    )
    add("--keep-spaces", action="store_true", help="do not split fields at white space")
    add(
        "--max-depth",
        type=int,
        default=UNLIMITED.max_depth,
        help="most conditions per rule",
    )
    add(
        "--min-rows",
        type=int,
        default=UNLIMITED.min_rows,
        help="fewest rows to split a node",
    )
    add(
        "--strict",
        action="store_true",
        help="only pure rules that leave an attribute unused",
    )
    add(
        "--prepare-only",
        action="store_true",
        help="write the prepared rows instead of rules",
    )
    add(
        "--export-test",
        action="store_true",
        help="also write a third of the rows to INPUT_test",
    )
    add("--test-output", help="write those test rows to this folder instead")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job on the active or a new Spark session."""
    args = _build_parser().parse_args(argv)
    text_format = TextFormat(
        sep=args.separator,
        header=args.header == 1,
        has_id=args.id == 1,
        numeric=args.numeric,
        n_attributes=args.attributes,
        on_malformed="drop" if args.drop_malformed else "error",
        split_whitespace=not args.keep_spaces,
    )
    spark = session_builder().getOrCreate()
    test_output = args.test_output or (args.export_test and holdout_folder(args.input))
    if test_output:
        check_no_output_overlap(spark, args.output, test_output)
    if args.prepare_only:
        prepare_text(spark, args.input, args.output, text_format)
    else:
        limits = Limits(args.max_depth, args.min_rows)
        train_from_text(
            spark, args.input, args.output, text_format, limits, args.strict
        )
    if test_output:
        export_holdout(spark, args.input, text_format, test_output)
    if args.drop_malformed:
        print(
            f"Malformed lines dropped: {count_malformed(spark, args.input, text_format)}"
        )
