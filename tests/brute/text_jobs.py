"""Brute-force reference results for the plans that read delimited text."""

from __future__ import annotations

from collections import Counter

from tests.brute import learning as ml
from tests.brute.tables import (
    PUMP_NUMERIC,
    WHITESPACE,
    fields_to_binned_examples,
    sort_lines,
    number,
    split,
    validate_fields,
)


def _format_line(example):
    return " ".join([*example[0], example[1]])


def _rules(examples):
    return [
        (n.rule(), n.n_rows, n.n_label, n.stop) for n in ml.leaves(ml.grow(examples))
    ]


def read_delimited(t):
    return [(line.line_text, split(line.line_text, ",")) for line in t.grading_lines]


def drop_header(t):
    return [(line.line_text,) for line in sort_lines(t.grading_lines)[1:]]


def drop_id(t):
    return [(text, fields[1:]) for text, fields in read_delimited(t)]


def to_labeled_table(t):
    for row in t.pump_fields:
        yield [
            number(field) if p in PUMP_NUMERIC else field for p, field in enumerate(row)
        ]


def numeric_columns(t):
    rows = [row for line in t.pump_lines if len(row := split(line.line_text, ";")) == 8]
    for attr in range(7) if rows else []:
        n_numeric = sum(number(row[attr]) is not None for row in rows)
        yield attr, len(rows), n_numeric, n_numeric == len(rows)


def prepare_dataset(t):
    return [(*values, label) for values, label in t.pumps]


def prepare_text_dataset(t):
    return [(_format_line(example),) for example in t.pumps]


def write_rows(t):
    return [(_format_line(example),) for example in t.gradings]


def train_rules_from_text(t):
    return _rules(t.gradings)


def train_strict_rules(t):
    leaves = ml.leaves(ml.grow(t.gradings))
    return [(n.rule(), n.n_rows) for n in leaves if n.stop == "pure" and n.depth < 6]


def train_rules_numeric_text(t):
    return [rule[:3] for rule in _rules(t.pumps)]


def export_holdout_text(t):
    n_rows = len(t.gradings)
    for index, source_no in enumerate(sorted(range(n_rows), key=str)):
        subset = "train" if index < ml.training_size(n_rows) else "test"
        yield source_no, index, subset, _format_line(t.gradings[source_no])


def holdout_rule_quality(t):
    train, test = (
        [t.gradings[row[0]] for row in export_holdout_text(t) if row[2] == subset]
        for subset in ("train", "test")
    )
    root = ml.grow(train)
    by_node = ml.group_by(
        test if root else [], lambda example: root.end(example[0]).conditions
    )
    for leaf in ml.leaves(root):
        rows = by_node.get(leaf.conditions, [])
        n_correct = ml.classes(rows)[leaf.label]
        yield leaf.rule(), leaf.n_rows, len(rows), n_correct, (
            n_correct / len(rows) if rows else None
        )


def stream_ingest_text(t):
    for file_name, lines in ml.group_by(
        t.pump_lines, lambda line: line.file_name
    ).items():
        counts = Counter(
            validate_fields(split(x.line_text, ";"), False, 7, PUMP_NUMERIC)
            for x in lines
        )
        yield file_name, *(
            counts[status] for status in ("blank", "bad_width", "bad_number", "ok")
        )


def ingest_labelled_lines(t):
    for line in (line for entry in t.parsed_datasets for line in entry.lines):
        row = (
            (line.fields[:-1], line.fields[-1]) if line.status == "ok" else (None, None)
        )
        yield line.dataset, line.file_name, line.line_no, line.status, *row


def read_fields_keep_spaces(t):
    for entry in t.parsed_datasets:
        for line in entry.lines[entry.header_flag == 1 :]:
            fields = split(line.line_text, entry.sep_regex, whitespace=False)[
                entry.id_flag == 1 :
            ]
            if fields and line.line_text.strip(WHITESPACE):
                width_ok = len(fields) == entry.n_attributes + 1
                yield line.dataset, line.file_name, line.line_no, fields, len(
                    fields
                ), width_ok


def fields_by_position(t):
    """Yield each registry entry and attribute index with its (field text, label) pairs."""
    for entry in t.parsed_datasets:
        rows = [
            line.fields for line in entry.lines if line.status in ("ok", "bad_number")
        ]
        for attr in range(entry.n_attributes) if rows else []:
            yield entry, attr, [(row[attr], row[-1]) for row in rows]


def numeric_field_profile(t):
    for entry, attr, cells in fields_by_position(t):
        n = sum(number(text) is not None for text, _ in cells)
        yield entry.dataset, attr, len(cells), n, n == len(cells), attr in entry.numeric


def cut_detected_numeric_fields(t):
    for entry, attr, cells in fields_by_position(t):
        points = [(number(text), label) for text, label in cells]
        if all(x is not None for x, _ in points):
            cut = ml.best_cut(points)
            cut_stats = (
                (cut.threshold, cut.score.ratio, cut.left.total())
                if cut
                else [None] * 3
            )
            yield entry.dataset, attr, len({x for x, _ in points}), *cut_stats


def train_all_datasets(t):
    for entry in t.parsed_datasets:
        rows = [line.fields for line in entry.lines if line.status == "ok"]
        yield from (
            (entry.dataset, *rule)
            for rule in _rules(fields_to_binned_examples(rows, entry.numeric))
        )
