"""Read delimited text, and write rules, rows and archived lines as text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
)

from gaintree.cluster import get_parallelism
from gaintree.functions.values import category, column
from gaintree.operators.parsing import (
    TextFormat,
    attribute_names,
    drop_header,
    drop_id,
    to_labeled_table,
    with_fields,
)
from gaintree.sources.tables import folder_name

# Part file numbers have five digits, so name order matches write order only up to this many files.
_MAX_ORDERED_FILES = 100_000
# monotonically_increasing_id stores the row number within a partition in its lowest 33 bits.
_ROWS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str, mark_first: bool = True) -> DataFrame:
    """Read a file, directory or glob as ``(line_text, split, serial, is_first)``.

    Sorting by ``split`` (file path and byte offset) and ``serial`` restores the input order.
    ``is_first`` flags the first line of the whole input, unless ``mark_first`` is false. That line
    is located from the file listing, so dropping a header needs no second scan or shuffle.
    """
    text_df = spark.read.text(path)
    first_file = _first_file(spark, path) if mark_first else None
    if first_file is None:
        return _with_line_positions(text_df, lit(False))
    is_first_split = (col("_metadata.file_path") == first_file) & (
        col("_metadata.file_block_start") == 0
    )
    first_split_df = _with_line_positions(
        text_df.where(is_first_split), col("serial") % _ROWS_PER_PARTITION == 0
    )
    return first_split_df.unionByName(
        _with_line_positions(text_df.where(~is_first_split), lit(False))
    )


def _first_file(spark: SparkSession, path: str) -> str | None:
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.agg(F.min("_metadata.file_path")).first()[0]


def _with_line_positions(text_df: DataFrame, is_first: Column) -> DataFrame:
    return text_df.select(
        col("value").alias("line_text"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    ).withColumn("is_first", is_first)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    split_whitespace: bool = True,
    mark_first: bool = True,
) -> DataFrame:
    """Read lines with :func:`read_lines` and split each into ``fields`` on the pattern ``sep``."""
    return with_fields(read_lines(spark, path, mark_first), sep, split_whitespace)


def read_labeled_text(
    spark: SparkSession,
    path: str,
    text_format: TextFormat,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Read text as ``(*passthrough_cols, attr_0, attr_1, ..., class_label)``.

    Numeric attributes are doubles. ``passthrough_cols`` lists :func:`read_lines` columns to retain.
    """
    lines = _data_lines(spark, path, text_format)
    attr_names = (
        None
        if text_format.n_attributes is None
        else attribute_names(text_format.n_attributes)
    )
    return to_labeled_table(
        lines,
        attr_names,
        text_format.on_malformed,
        text_format.numeric,
        passthrough_cols,
    )


def count_malformed(spark: SparkSession, path: str, text_format: TextFormat) -> int:
    """Count the lines :func:`read_labeled_text` drops, excluding blank lines and the header."""
    n_lines = _data_lines(spark, path, text_format).where("NOT is_blank").count()
    return n_lines - read_labeled_text(spark, path, text_format).count()


def _data_lines(spark: SparkSession, path: str, text_format: TextFormat) -> DataFrame:
    lines = read_delimited(
        spark, path, text_format.sep, text_format.split_whitespace, text_format.header
    )
    if text_format.header:
        lines = drop_header(lines)
    return drop_id(lines) if text_format.has_id else lines


def write_text(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the directory ``path`` with the single text column of ``lines``."""
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).text(path)


def write_rules(rules: DataFrame, path: str) -> None:
    """Write one ``rule`` per line, overwriting existing output."""
    write_text(rules.select("rule"), path)


def store_rule_books(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one text partition per ``rule_book`` and read the rules back."""
    keyed_df = lines.withColumn("book", folder_name("rule_book"))
    write_text(keyed_df.select("book", "rule_text"), path, ["book"])
    stored_df = lines.sparkSession.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "value AS rule_text",
        "regexp_extract(_metadata.file_path, '=([^/]*)/[^/]*$') AS book",
    )
    book_lookup = keyed_df.select("book", "rule_book").distinct()
    return stored_df.join(book_lookup, "book").select("rule_book", "rule_text")


def row_text(features: Sequence[str], label: str) -> Column:
    """Format a row as space-separated attributes followed by its class, with ``?`` for null."""
    return concat_ws(" ", *(category(column(name)) for name in [*features, label]))


def write_rows(df: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Write rows formatted by :func:`row_text`, overwriting existing output."""
    write_text(df.select(row_text(features, label)), path)


def unpack_lines(archive_df: DataFrame, output_dir: str, by_file: bool = False) -> None:
    """Write a table of ``(file_name, line_no, line_text)`` as text files.

    Reading the part files in name order gives the original line order. Parts are evenly sized even
    if the source file sizes are skewed. ``by_file`` writes one ``file_name=...`` partition per
    source file, so that readers can identify each line's source.
    """
    n_partitions = min(get_parallelism(archive_df.sparkSession), _MAX_ORDERED_FILES)
    sort_cols = ["file_name", "line_no"]
    sorted_df = archive_df.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    partition_cols = ["file_name"] if by_file else []
    write_text(
        sorted_df.select(*partition_cols, "line_text"), output_dir, partition_cols
    )
