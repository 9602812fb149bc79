"""Input tables loaded as lists of records, and the training examples derived from them."""

from __future__ import annotations

import math
import re
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute.learning import (
    bin_examples,
    fit_thresholds,
    group_by,
    grow,
    training_size,
)

CATEGORICAL = [
    "product",
    "channel",
    "cause",
    "cover",
    "evidence",
    "billing",
    "repairer",
]
NUMERIC = ["amount", "policy_days", "risk_score"]
NUMERIC_ATTRS = (7, 8, 9)
PUMP_NUMERIC = (1, 3, 5, 6)
WHITESPACE = " \t\n\x0b\f\r"


def category(value):
    return "?" if value is None else value


def values_of(claim, numbers=False):
    values = tuple(category(getattr(claim, name)) for name in CATEGORICAL)
    return (
        values + tuple(getattr(claim, name) for name in NUMERIC) if numbers else values
    )


def examples_of(claims, numbers=False):
    return [(values_of(c, numbers), c.outcome) for c in claims if c.outcome is not None]


def number(text):
    is_number = re.fullmatch(
        r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_number and math.isfinite(float(text)) else None


def split(text, sep, whitespace=True):
    fields = re.split(sep, text, flags=re.ASCII)
    if whitespace:
        fields = [
            part for field in fields for part in re.split(f"[{WHITESPACE}]", field)
        ]
    while fields and not fields[-1]:
        fields.pop()
    return fields


def validate_fields(fields, has_id, n_attributes, numeric_attrs):
    if not fields:
        return "blank"
    if len(fields) - has_id != n_attributes + 1:
        return "bad_width"
    return (
        "bad_number"
        if any(number(fields[has_id + p]) is None for p in numeric_attrs)
        else "ok"
    )


def fields_to_binned_examples(rows, numeric_attrs):
    """Convert lists of fields to labelled examples and bin the numeric attributes."""
    examples = [
        (
            tuple(
                number(v) if p in numeric_attrs else v for p, v in enumerate(row[:-1])
            ),
            row[-1],
        )
        for row in rows
    ]
    return bin_examples(examples, fit_thresholds(examples, numeric_attrs))


def sort_lines(lines):
    return sorted(lines, key=lambda line: (line.file_name, line.line_no))


class Tables:
    """Lazily load a directory's Parquet tables as lists of records, e.g. ``tables.claims``."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        records = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**record) for record in records])
        return getattr(self, name)

    @cached_property
    def labelled(self):
        """Labelled claims, sorted by filing time and claim ID for the holdout split."""
        claims = (claim for claim in self.claims if claim.outcome is not None)
        return sorted(claims, key=lambda claim: (claim.filed_at, claim.claim_id))

    @cached_property
    def train(self):
        return self.labelled[: training_size(len(self.labelled))]

    @cached_property
    def test(self):
        return self.labelled[len(self.train) :]

    @cached_property
    def examples(self):
        return examples_of(self.labelled)

    @cached_property
    def mixed_examples(self):
        return examples_of(self.labelled, numbers=True)

    @cached_property
    def thresholds(self):
        return fit_thresholds(self.mixed_examples, NUMERIC_ATTRS)

    @cached_property
    def tree(self):
        return grow(self.examples)

    @cached_property
    def limited_tree(self):
        return grow(self.examples, max_depth=4, min_rows=50)

    @cached_property
    def binned_tree(self):
        return grow(bin_examples(self.mixed_examples, self.thresholds))

    @cached_property
    def by_office(self):
        return group_by(self.labelled, lambda claim: claim.office_id)

    @cached_property
    def latest_reviews(self):
        valid = (
            review
            for review in self.claim_reviews
            if review.review_kind == "withdraw"
            or (review.review_kind == "decide" and review.outcome is not None)
        )
        return {
            r.claim_id: r
            for r in sorted(valid, key=lambda r: (r.reviewed_at, r.review_id))
        }

    @cached_property
    def gradings(self):
        rows = (
            split(line.line_text, ",") for line in sort_lines(self.grading_lines)[1:]
        )
        return [(tuple(row[1:7]), row[7]) for row in rows if len(row) == 8]

    @cached_property
    def pump_fields(self):
        rows = (split(line.line_text, ";") for line in self.pump_lines)
        return [
            row for row in rows if validate_fields(row, False, 7, PUMP_NUMERIC) == "ok"
        ]

    @cached_property
    def pumps(self):
        return fields_to_binned_examples(self.pump_fields, PUMP_NUMERIC)

    @cached_property
    def parsed_datasets(self):
        """Dataset registry entries, enriched with ``numeric`` positions and parsed ``lines``."""
        lines_by_dataset = group_by(self.dataset_lines, lambda line: line.dataset)
        for entry in self.datasets:
            has_id = entry.id_flag == 1
            entry.numeric = [int(p) for p in entry.numeric_positions.split(",") if p]
            entry.lines = sort_lines(lines_by_dataset.get(entry.dataset, []))
            for index, line in enumerate(entry.lines):
                fields = split(line.line_text, entry.sep_regex)
                line.fields = fields[has_id:]
                line.status = validate_fields(
                    fields, has_id, entry.n_attributes, entry.numeric
                )
                if index == 0 and entry.header_flag == 1:
                    line.status = "header"
        return self.datasets

    @cached_property
    def records(self):
        """Survey records as (row ID, answers by attribute index, class label) tuples."""
        return [
            (
                row_id,
                {cell.attr: cell.attr_value for cell in cells},
                max(cells, key=lambda cell: cell.attr).class_label,
            )
            for row_id, cells in group_by(
                self.survey_cells, lambda cell: cell.row_id
            ).items()
        ]

    @cached_property
    def dense_records(self):
        return [
            (tuple(category(answers.get(attr)) for attr in range(48)), label)
            for _, answers, label in self.records
            if label is not None
        ]


@cache
def load(folder):
    return Tables(folder)
