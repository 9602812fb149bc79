"""Convert labelled data between three formats.

* *rows*: the caller's wide format, with one column per attribute and one for the class;
* *cells*: long format, with one ``(attr, attr_value, class_label)`` record per row and attribute;
* *patterns*: distinct rows with their count, ``(attr_values, class_label, n_rows)``.

Attributes are identified by position. A sequence of column names is indexed from 0, while a
mapping assigns positions explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    get,
    lit,
    map_from_entries,
    max_by,
    size,
    stack,
    struct,
    transform,
    try_element_at,
)

from gaintree.functions.values import MISSING, format_value, category, column
from gaintree.operators.staging import compute_once, literal_table

Features = Sequence[str] | Mapping[int, str]


def features_by_position(features: Features) -> dict[int, str]:
    """Map attribute positions to column names."""
    return (
        dict(features) if isinstance(features, Mapping) else dict(enumerate(features))
    )


def position_table(spark: SparkSession, positions: Iterable[int]) -> DataFrame:
    """Create one row per ``attr``, so that reports can include attributes with no data."""
    return literal_table(spark, ([attr] for attr in positions), "attr int")


def attribute_name(attr: Column, features: Sequence[str]) -> Column:
    """Return the column name of the attribute at position ``attr``."""
    return get(lit(list(features)), attr)


def labelled(df: DataFrame, label: str, *columns: Column | str) -> DataFrame:
    """Drop rows with a null label, then select ``columns`` and the string ``class_label``.

    A single projection prevents collisions between input and internal column names.
    """
    labelled_df = df.where(column(label).isNotNull())
    return labelled_df.select(
        *columns, column(label).cast("string").alias("class_label")
    )


def value_array(features: Sequence[str]) -> Column:
    """Build an array of a row's categorical values, ordered by attribute position."""
    return array(*(category(column(name)) for name in features)).cast("array<string>")


def stack_by_position(values: Mapping[int, Column], name: str) -> Column:
    """Build a ``stack`` expression yielding one ``(attr, <name>)`` row per entry of ``values``."""
    stack_args = [arg for attr, value in values.items() for arg in (lit(attr), value)]
    return stack(lit(len(values)), *stack_args).alias("attr", name)


def labelled_cells(
    df: DataFrame,
    label: str,
    values: Mapping[int, Column],
    name: str,
    *columns: Column | str,
) -> DataFrame:
    """Unpivot :func:`labelled` rows into one ``(attr, <name>)`` record per entry of ``values``."""
    aliases = {attr: f"_value_{attr}" for attr in values}
    rows = labelled(
        df, label, *columns, *(values[attr].alias(aliases[attr]) for attr in values)
    )
    cells = stack_by_position({attr: col(aliases[attr]) for attr in values}, name)
    return rows.select("*", cells).drop(*aliases.values())


def to_patterns(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate duplicate labelled rows into ``(*by, attr_values, class_label, n_rows)``.

    This is the only training step that scans every row, and it aggregates map-side before the
    shuffle.
    """
    values = {
        f"_value_{attr}": category(column(name)) for attr, name in enumerate(features)
    }
    return (
        labelled(df, label, *by, *(value.alias(name) for name, value in values.items()))
        .groupBy(*by, *values, "class_label")
        .agg(count("*").alias("n_rows"))
        .select(
            *by,
            array(*values).cast("array<string>").alias("attr_values"),
            "class_label",
            "n_rows",
        )
    )


def aggregate_patterns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``n_rows`` per ``attr_values`` and class, or count records if that column is absent."""
    weight = F.sum("n_rows") if "n_rows" in rows.columns else count("*")
    return rows.groupBy(*by, "attr_values", "class_label").agg(weight.alias("n_rows"))


def melt_attributes(
    df: DataFrame, features: Features, label: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot rows into cells ``(*id_cols, attr, attr_value, class_label)`` without a shuffle.

    All values are converted to strings. Null values and null classes are preserved.
    """
    str_cols = {
        attr: format_value(column(name), df.schema[name].dataType).alias(
            f"_text_{attr}"
        )
        for attr, name in features_by_position(features).items()
    }
    class_label = column(label).cast("string").alias("class_label")
    formatted_df = df.select(*map(column, id_cols), *str_cols.values(), class_label)
    cells = stack_by_position(
        {attr: col(f"_text_{attr}") for attr in str_cols}, "attr_value"
    )
    return formatted_df.select(*map(column, id_cols), cells, "class_label")


def cells_to_sparse_records(cells: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Aggregate cells into sparse records ``(*id_cols, answers, class_label)``.

    ``answers`` maps attribute positions to values. Cells are deduplicated, so a record has at most
    one entry per attribute; conflicting values for the same cell raise an error. The class is
    taken from the cell with the highest position, even if it is null.
    """
    return cells.groupBy(*map(column, id_cols)).agg(
        map_from_entries(collect_set(struct("attr", "attr_value"))).alias("answers"),
        max_by("class_label", "attr").alias("class_label"),
    )


def answers_at(positions: Sequence[int]) -> Column:
    """Return a sparse record's values at ``positions``, with null for missing entries."""
    position_array = lit(list(positions)).cast("array<int>")
    return transform(position_array, lambda attr: try_element_at("answers", attr))


def pivot_attributes(
    cells: DataFrame, id_cols: Sequence[str], features: Features
) -> DataFrame:
    """Pivot cells into ``(*id_cols, n_cells, *features, class_label)``; missing cells are null."""
    names = dict(sorted(features_by_position(features).items()))
    records = compute_once(
        cells_to_sparse_records(cells, id_cols), "_values", answers_at(list(names))
    )
    feature_cols = [
        col("_values")[i].alias(name) for i, name in enumerate(names.values())
    ]
    n_cells = size("answers").alias("n_cells")
    return records.select(*map(column, id_cols), n_cells, *feature_cols, "class_label")


def split_rows(
    df: DataFrame,
    feature: str,
    values: Sequence[str | None] | None = None,
    into: str = "branch",
) -> DataFrame:
    """Assign each row to a branch by ``feature``, replacing that column with ``into``.

    If ``values`` is given, only those branches are kept. A None entry selects missing values.
    """
    other_cols = [name for name in df.columns if name != feature]
    if into in other_cols:
        raise ValueError(
            f"there is a column {into!r} already; pass another name as 'into'"
        )
    rows = df.select(*map(column, other_cols), category(column(feature)).alias(into))
    if values is None:
        return rows
    return rows.where(column(into).isin([MISSING if v is None else v for v in values]))
