"""Small input tables covering edge cases. All records, including malformed lines, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute.tables import CATEGORICAL

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CLAIM_FIELDS = [
    ("claim_id", "int64"),
    ("office_id", "int64"),
    ("filed_at", _TIMESTAMP_TYPE),
    ("received_at", _TIMESTAMP_TYPE),
    *((name, "string") for name in CATEGORICAL),
    ("amount", "double"),
    ("policy_days", "int32"),
    ("risk_score", "double"),
    ("remarks", "string"),
]
_LINE_FIELDS = [("file_name", "string"), ("line_no", "int64"), ("line_text", "string")]

SCHEMAS = {
    "claims": [*_CLAIM_FIELDS, ("outcome", "string")],
    "new_claims": _CLAIM_FIELDS,
    "claim_reviews": [
        ("review_id", "int64"),
        ("claim_id", "int64"),
        ("reviewed_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
        ("review_kind", "string"),
        ("outcome", "string"),
    ],
    "offices": [
        ("office_id", "int64"),
        ("office_name", "string"),
        ("area", "string"),
        ("office_kind", "string"),
    ],
    "rule_lines": [
        ("rule_book", "string"),
        ("line_no", "int64"),
        ("rule_text", "string"),
    ],
    "grading_lines": _LINE_FIELDS,
    "pump_lines": _LINE_FIELDS,
    "dataset_lines": [("dataset", "string"), *_LINE_FIELDS],
    "datasets": [
        ("dataset", "string"),
        ("sep_regex", "string"),
        ("header_flag", "int32"),
        ("id_flag", "int32"),
        ("n_attributes", "int32"),
        ("numeric_positions", "string"),
    ],
    "survey_cells": [
        ("row_id", "int64"),
        ("attr", "int32"),
        ("attr_value", "string"),
        ("class_label", "string"),
    ],
}

_CATEGORIES = [
    ["home", "motor", "Home", None],
    ["web", "web ", "", "?", None],
    ["fire", "other:misc", "a=b", "100%3A", "hail, large"],
    ["caf\u00e9", "cafe\u0301", "x/" * 200],
    ["photo", "none", None],
    ["yearly"],
    [None, None, None, "r#1", "r_2", "r 3", "'", "\\"],
]
# The last two values sort differently by code point than by UTF-16 code unit.
_OUTCOMES = ["paid", "denied", "Paid", "\uff5a", "\U0001d41a"]
_AMOUNTS = [None, math.inf, -math.inf, 0.0, -0.0, 2500.0, 2e23, 1e7, 5e-4, -12.5]
_START_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_RULE_BOOKS = {
    "desk": [
        "2=fire:7=>2500.0:denied",
        "2=fire:paid",
        "2=fire:paid",
        "1=:0=?:denied",
        "1=web :8=<30:8=>+5:Paid",
        "2=a=b:9=<6.55e1:paid",
        "0=home:0=motor:denied",
        "0=home:0=home:denied",
        "7=<0:7=>-1:paid",
        ":paid",
    ],
    "sparse": ["6=r#1:4=photo:denied", "7=>1e22:paid"],
    "broken": [
        "",
        "# note",
        "paid",
        "::paid",
        "2=fire:",
        "2=other:misc:paid",
        "2=fire:3=x",
        "7=high:paid",
        "7=>1e999:paid",
        "9=<1d:paid",
        "12=x:paid",
    ],
}


def _generate_claim(rng, claim_id):
    day = rng.choice([0, 30, 31, 59, 130, 181, 182, 280, 365])
    filed_at = _START_TIME + timedelta(
        days=day, seconds=rng.choice([0, 0, 86_399, rng.randrange(86_400)])
    )
    received_at = filed_at + timedelta(days=rng.choice([0, 0, 0, 1, 50]))
    amount = (
        rng.choice(_AMOUNTS) if rng.random() < 0.25 else round(rng.uniform(1, 5000), 2)
    )
    risk_score = (
        rng.choice([None, math.nan]) if rng.random() < 0.1 else rng.uniform(0, 100)
    )
    numeric_values = amount, rng.choice([None, *range(0, 60, 3)]), risk_score
    office_id = rng.choice([1, 1, 1, 2, 3, 99, None])
    return (
        claim_id,
        office_id,
        filed_at,
        received_at,
        *map(rng.choice, _CATEGORIES),
        *numeric_values,
        "a\nb",
    )


def _generate_outcome(rng, claim):
    if rng.random() < 0.3:
        return rng.choice([*_OUTCOMES, None])
    cause, amount = claim[6], claim[11] or 0
    return (
        "denied"
        if cause == "fire" or amount > 4000
        else "Paid" if amount < 900 else "paid"
    )


def _generate_reviews(rng, claims):
    for review_id in rng.sample(range(1000), 300):
        claim = rng.choice(claims)
        delay = rng.choice([-1, 0, 0, 3600, 720 * 3600, 720 * 3600 + 1])
        reviewed_at = claim[2] + timedelta(seconds=delay)
        kind = rng.choice(["decide"] * 6 + ["withdraw", "withdraw", "DECIDE", None])
        review = (
            review_id,
            claim[0],
            reviewed_at,
            reviewed_at,
            kind,
            rng.choice([*_OUTCOMES, None]),
        )
        yield from [review] * rng.choice([1, 1, 1, 2])


def _generate_file_lines(rng, prefix, n_lines, sep, make_fields, header=()):
    """Yield lines for three files of different sizes, deliberately corrupting some lines."""
    corruptions = [
        lambda line: "",
        lambda line: " \t",
        lambda line: line + sep + sep,
        lambda line: sep + line,
        lambda line: line + "\x0b",
        lambda line: line[: len(line) // 2],
        lambda line: line.split(sep)[0],
        lambda line: line.replace(sep, sep + " ", 1),
        lambda line: line + line,
    ]
    for name, fraction in [("a b.txt", 0.1), ("a.txt", 0.7), ("b+1%.txt", 0.2)]:
        texts = [sep.join(make_fields()) for _ in range(int(n_lines * fraction))]
        texts = [
            rng.choice(corruptions)(text) if rng.random() < 0.2 else text
            for text in texts
        ]
        for line_no, text in enumerate(
            [sep.join(header), *texts] if header else texts, 1
        ):
            yield prefix + name, line_no, text


def _generate_text_tables(rng):
    def make_category():
        return rng.choice(["oak", "oak", "Oak", "?", "", "1:20", "a\u00a0b"])

    def make_measurement():
        invalid_values = ["?", "n/a", "1e999", "0x1p3", "1d", "NaN", "7\u2028"]
        return (
            rng.choice(invalid_values)
            if rng.random() < 0.03
            else str(rng.randrange(-40, 40) / 8)
        )

    def make_numeric_constant():
        return rng.choice(["3", "+3", "3.", "3.0e+00", ".3E1"])

    def make_row_factory(*field_factories):
        return lambda: [
            *(factory() for factory in field_factories),
            rng.choice(["ok", "ok", "worn", "bad"]),
        ]

    registry = [
        ("plain", ",", 1, 1, 2, ""),
        ("a/b c", r"\|", 0, 0, 3, "1,2"),
        ("spaced", r",\s*", 2, 0, 2, ""),
        ("pure", "::", 0, 0, 1, ""),
        ("unused", ";", 1, 0, 2, "0"),
    ]
    dataset_specs = {
        "plain": (
            ",",
            make_row_factory(
                make_numeric_constant, make_category, lambda: str(rng.randrange(9))
            ),
            ["id", "a", "b", "class"],
        ),
        "a/b c": (
            "|",
            make_row_factory(make_category, make_measurement, make_numeric_constant),
        ),
        "spaced": (
            ", ",
            make_row_factory(lambda: str(rng.random()), make_numeric_constant),
        ),
        "pure": ("::", lambda: [make_category(), "ok"]),
        "unregistered": (",", make_row_factory(make_category)),
    }
    return {
        "grading_lines": _generate_file_lines(
            rng,
            "g",
            250,
            ",",
            make_row_factory(make_numeric_constant, *[make_category] * 6),
            "iabcdefg",
        ),
        "pump_lines": _generate_file_lines(
            rng,
            "p",
            250,
            ";",
            make_row_factory(
                *[make_category, make_measurement] * 3, make_numeric_constant
            ),
        ),
        "datasets": registry,
        "dataset_lines": [
            (name, *line)
            for name, spec in dataset_specs.items()
            for line in _generate_file_lines(rng, "d", 60, *spec)
        ],
    }


def _cells(rng):
    for row_id in range(120):
        label = rng.choice(["stays", "leaves", "unsure"])
        for attr in rng.sample(range(47), rng.randrange(1, 12)):
            value = rng.choice(["yes", "no", label[0], "?", "", None])
            cell = row_id, attr, value, rng.choice([label] * 8 + ["stays", None])
            yield from [cell] * rng.choice([1, 1, 1, 3])


def build_tables(seed=0):
    """Generate rows for every table. A third of the claims are duplicates of one claim at the holdout boundary."""
    rng = random.Random(seed)
    claims = [_generate_claim(rng, claim_id) for claim_id in range(-20, 480)]
    new_claims = [_generate_claim(rng, claim_id) for claim_id in range(470, 600)]
    new_claims[::9] = [
        (*claim[:6], "unheard of", *claim[7:]) for claim in new_claims[::9]
    ]
    duplicate_claim = (
        1000,
        *sorted(claims, key=lambda claim: claim[2])[330][1:],
        "paid",
    )
    tables = {
        "claims": [(*claim, _generate_outcome(rng, claim)) for claim in claims]
        + [duplicate_claim] * 250,
        "new_claims": new_claims,
        "claim_reviews": _generate_reviews(
            rng, [*claims[-60:], *new_claims[:60], _generate_claim(rng, 5000)]
        ),
        "offices": [
            (1, "A", "coast", None),
            (2, "A", None, "hub"),
            (3, "B", "hill", "hub"),
        ],
        "rule_lines": [
            (book, 10 * position, text)
            for book, texts in _RULE_BOOKS.items()
            for position, text in enumerate(texts, 1)
        ],
        "survey_cells": _cells(rng),
        **_generate_text_tables(rng),
    }
    return {
        name: sorted(rows, key=lambda _: rng.random()) for name, rows in tables.items()
    }


def write_rows(path, table_name, rows):
    """Write ``rows`` to a single Parquet file using the schema for ``table_name``."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(output_dir, tables):
    """Write every table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(f"{output_dir}/{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
