"""Parse and profile multiple text datasets at once, each with its own format.

``lines`` holds the raw text as ``(dataset, file_name, line_no, line_text)``. ``registry`` has one row
per dataset: ``(dataset, sep_regex, header_flag, id_flag, n_attributes, numeric_positions)``, where a
flag is enabled only if it equals 1. Format settings are joined to the lines, so one job processes
all datasets and no dataset is limited to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from gaintree.functions.fields import (
    parse_position_list,
    drop_first_field,
    drop_last_field,
)
from gaintree.functions.values import bin_name, double_text, parse_number
from gaintree.operators.parsing import (
    BAD_NUMBER,
    BAD_WIDTH,
    HEADER,
    OK,
    line_status,
    profile_numbers,
    with_fields,
)
from gaintree.operators.ranges import assign_balanced_ranges
from gaintree.operators.reshape import aggregate_patterns
from gaintree.operators.staging import checkpoint, compute_once, materialize
from gaintree.operators.sweep import best_cuts
from gaintree.operators.thresholds import count_distinct_values

_FIELD_KEY = ["dataset", "attr"]
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def split_lines(
    lines: DataFrame, registry: DataFrame, split_whitespace: bool = True
) -> DataFrame:
    """Split the lines of registered datasets into ``fields``, dropping the ID field if present.

    Also adds ``is_header``, ``is_blank``, ``n_attributes`` and the array ``numeric``.
    """
    first_lines = (
        lines.groupBy("dataset", "file_name")
        .agg(expr("min(line_no) AS line_no"))
        .groupBy("dataset")
        .agg(expr("min(struct(file_name, line_no)) AS first_line"))
    )
    formats = checkpoint(
        registry.join(first_lines, "dataset").withColumn(
            "numeric", parse_position_list(col("numeric_positions"))
        )
    )
    fields = col("fields")
    return with_fields(
        lines.join(formats.lookup(), "dataset"), col("sep_regex"), split_whitespace
    ).select(
        *lines.columns,
        when(col("id_flag") == 1, drop_first_field(fields))
        .otherwise(fields)
        .alias("fields"),
        expr(
            "header_flag = 1 AND struct(file_name, line_no) = first_line AS is_header"
        ),
        "is_blank",
        "n_attributes",
        "numeric",
    )


def validate_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, where it is ``ok``, ``attr_values`` and ``class_label``."""
    has_bad_number = exists(
        "numeric", lambda attr: parse_number(get("fields", attr)).isNull()
    )
    status = when(col("is_header"), HEADER).otherwise(
        line_status(col("n_attributes"), has_bad_number)
    )
    is_ok = col("status") == OK
    return compute_once(split_lines(lines, registry), "status", status).select(
        *lines.columns,
        "numeric",
        "status",
        when(is_ok, drop_last_field(col("fields"))).alias("attr_values"),
        when(is_ok, try_element_at("fields", lit(-1))).alias("class_label"),
    )


def is_rejected() -> Column:
    """Check whether a validated line has the wrong field count or an invalid number."""
    return col("status").isin(BAD_WIDTH, BAD_NUMBER)


def field_cells(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode data lines with the expected field count into one row per attribute.

    Returns ``(dataset, attr, attr_value, class_label, listed)``, where ``listed`` indicates whether
    the registry declares the field numeric.
    """
    return (
        split_lines(lines, registry)
        .where("NOT is_header AND size(fields) = n_attributes + 1")
        .select(
            "*", posexplode(drop_last_field(col("fields"))).alias("attr", "attr_value")
        )
        .selectExpr(
            *_FIELD_KEY,
            "attr_value",
            "get(fields, n_attributes) AS class_label",
            "array_contains(numeric, attr) AS listed",
        )
    )


def profile_fields(cells: DataFrame) -> DataFrame:
    """Count numeric values per field: ``(dataset, attr, listed, n_rows, n_numbers, all_numeric)``."""
    return profile_numbers(cells, [*_FIELD_KEY, "listed"])


def estimate_cardinality(cells: DataFrame) -> DataFrame:
    """Estimate each field's distinct count: ``(dataset, attr, n_rows, n_values, id_like)``.

    A field is ``id_like`` if its estimated cardinality exceeds half its row count.
    """
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("attr_value"), _SKETCH_BITS)
    return (
        cells.groupBy(*_FIELD_KEY)
        .agg(count("*").alias("n_rows"), hll_sketch_estimate(sketch).alias("estimate"))
        .selectExpr(*_FIELD_KEY, "n_rows", "least(estimate, n_rows) AS n_values")
        .withColumn("id_like", expr("2 * n_values > n_rows"))
    )


def find_numeric_thresholds(cells: DataFrame) -> DataFrame:
    """Find the best split threshold for each field whose values are all numeric.

    Returns ``(dataset, attr, n_distinct, threshold, gain_ratio, n_left)``.
    """
    numeric_fields = checkpoint(
        profile_numbers(cells, _FIELD_KEY).where("all_numeric").select(_FIELD_KEY)
    )
    numbers = _stage_numeric_cells(
        cells.join(numeric_fields.lookup(), _FIELD_KEY, "semi")
    )
    splits = best_cuts(assign_balanced_ranges(numbers, _FIELD_KEY), _FIELD_KEY)
    thresholds = count_distinct_values(numbers, _FIELD_KEY).join(
        splits, _FIELD_KEY, "left"
    )
    return thresholds.select(
        *_FIELD_KEY, "n_distinct", "threshold", "gain_ratio", "n_left"
    )


def binned_patterns(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate valid lines into patterns per ``dataset``, binarizing the declared numeric fields."""
    valid_lines = validate_lines(lines, registry).where(col("status") == OK)
    rows = materialize(
        valid_lines.select("dataset", "numeric", "attr_values", "class_label")
    ).df
    exploded = rows.withColumn("attr", explode("numeric"))
    numbers = _stage_numeric_cells(
        exploded.withColumn("attr_value", expr("attr_values[attr]"))
    )
    splits = best_cuts(assign_balanced_ranges(numbers, _FIELD_KEY), _FIELD_KEY)

    # A field with no threshold is constant, so its only value is used as the bin label.
    text = double_text(coalesce("threshold", "lowest"))
    bins = checkpoint(
        numbers.groupBy(*_FIELD_KEY)
        .agg(expr("min(x) AS lowest"))
        .join(splits, _FIELD_KEY, "left")
        .withColumn("cut", struct("threshold", text.alias("text")))
        .groupBy("dataset")
        .agg(expr("map_from_entries(collect_list(struct(attr, cut))) AS bins"))
    )

    def bin_value(value: Column, attr: Column) -> Column:
        split = try_element_at("bins", attr)
        bin_label = bin_name(
            value.try_cast("double"), split["threshold"], split["text"]
        )
        return when(split.isNull(), value).otherwise(coalesce(bin_label, split["text"]))

    rows = rows.join(bins.lookup(), "dataset", "left")
    rows = rows.withColumn("attr_values", transform("attr_values", bin_value))
    return aggregate_patterns(rows, ["dataset"])


def _stage_numeric_cells(cells: DataFrame) -> DataFrame:
    """Parse and materialize the cells, since the threshold search scans them several times."""
    number = parse_number(col("attr_value")).alias("x")
    return materialize(
        cells.select(*_FIELD_KEY, number, "class_label", expr("1L AS n_rows"))
    ).df
