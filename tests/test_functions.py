"""Tests for column expressions."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from gaintree.functions import nodes
from gaintree.functions.fields import split_fields
from gaintree.functions.information import weighted_binary_entropy
from gaintree.functions.values import double_text, format_double, parse_number
from gaintree.operators.staging import literal_table
from tests.brute.learning import print_double
from tests.brute.tables import WHITESPACE, number, split


def evaluate(spark, column_fn, values, data_type):
    df = literal_table(spark, ([value] for value in values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_format_double_is_shortest_and_round_trips(value):
    assert format_double(value) == print_double(value)
    assert float(format_double(value)) == value


def test_double_text_is_shortest_for_any_bit_pattern(spark):
    rng = random.Random(0)
    values = [
        84.0,
        -0.0,
        1e7,
        9999999.0,
        1e-3,
        5e-4,
        2e23,
        2.0**-44,
        math.inf,
        -math.inf,
        math.nan,
    ]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values += [float(rng.randrange(10**15, 10**26)) for _ in range(2000)]
    assert evaluate(spark, double_text, values, "double") == list(
        map(print_double, values)
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    texts = [
        "3",
        "+3.",
        "-.5e-3",
        "1E3",
        "",
        ".",
        "e3",
        " 3",
        "3\n",
        "3\u2028",
        "1d",
        "0x1p3",
    ]
    texts += ["NaN", "Infinity", "1e999", "1_000", "\u0663", "9" * 5000 + "x"]
    assert evaluate(spark, parse_number, texts, "string") == list(map(number, texts))


@pytest.mark.parametrize("whitespace", [True, False])
@pytest.mark.parametrize("sep", [",", r",\s*", r"\|", r"\.", "::", "[;,]", " ", r"\t"])
def test_split_fields_matches_reference(spark, sep, whitespace):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("ab,;:|. \t\x0b\u00a0", k=rng.randrange(9)))
        for _ in range(300)
    ]
    expected = [
        split(line, sep, whitespace) if line.strip(WHITESPACE) else [] for line in lines
    ]
    assert (
        evaluate(spark, lambda x: split_fields(x, sep, whitespace), lines, "string")
        == expected
    )


def test_node_keys_round_trip_special_characters(spark):
    values = ["", ":", "%3A", "%253A", "a:1=b", "=", "%"]

    def describe_node(value):
        parent_key = nodes.child(lit(nodes.ROOT), lit(3), value)
        child_key = nodes.child(parent_key, lit(10), value)
        return F.struct(
            nodes.depth(child_key),
            nodes.path_keys(child_key) == array(lit(nodes.ROOT), parent_key, child_key),
            nodes.parent(child_key) == parent_key,
            nodes.last_branch_value(child_key),
            nodes.conditions(child_key),
            nodes.format_path(child_key),
        )

    expected = [(2, True, True, v, [(3, v), (10, v)], f"3={v}:10={v}") for v in values]
    assert evaluate(spark, describe_node, values, "string") == expected


def test_weighted_binary_entropy_is_precise_for_extreme_class_imbalance(spark):
    with localcontext(prec=50):
        n = Decimal(10**12)
        exact = float(((n + 1) * (n + 1).ln() - n * n.ln()) / Decimal(2).ln())
    actual = evaluate(
        spark, lambda a: weighted_binary_entropy(a, lit(10**12)), [1, 0], "bigint"
    )
    assert actual == [pytest.approx(exact, rel=1e-14), 0]
