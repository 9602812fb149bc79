"""Streaming ingestion and validation of delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from gaintree.operators.parsing import (
    BAD_NUMBER,
    BAD_WIDTH,
    BLANK,
    OK,
    TextFormat,
    attribute_names,
    check_lines,
    drop_id,
    with_fields,
)
from gaintree.sources.tables import read_if_present, write_table
from gaintree.streaming.io import batch_folder, start


def start_text_ingest(
    lines: DataFrame,
    text_format: TextFormat,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate ``lines`` and append them to tables under ``output_dir``.

    Valid lines go to the typed ``rows`` table and malformed lines to ``quarantine``.
    """
    if text_format.header or text_format.n_attributes is None:
        raise ValueError("a stream has no first line: give n_attributes and no header")
    attr_names = attribute_names(text_format.n_attributes)
    parsed_df = with_fields(lines, text_format.sep, text_format.split_whitespace)
    validated_df = check_lines(
        drop_id(parsed_df) if text_format.has_id else parsed_df,
        attr_names,
        text_format.numeric,
    )
    status = col("status")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            "rows": batch_df.where(status == OK).select(
                "file_name", *attr_names, "class_label"
            ),
            "quarantine": batch_df.where(status.isin(BAD_WIDTH, BAD_NUMBER)).selectExpr(
                "file_name", "line_text", "status AS reason"
            ),
            "tallies": batch_df.groupBy("file_name", "status").agg(
                count("*").alias("n_lines")
            ),
        }
        batch_df.persist()
        try:
            for table_name, df in outputs.items():
                write_table(df, batch_folder(f"{output_dir}/{table_name}", batch_id))
        finally:
            batch_df.unpersist()

    return start(
        validated_df.drop("fields").writeStream.foreachBatch(write_batch),
        output_dir,
        trigger_interval,
    )


def ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return cumulative line counts: ``(file_name, n_blank, n_bad_width, n_bad_number, n_ok)``."""
    schema = "file_name string, status string, n_lines bigint"
    agg_exprs = [
        expr(f"sum(if(status = '{status}', n_lines, 0)) AS n_{status}")
        for status in (BLANK, BAD_WIDTH, BAD_NUMBER, OK)
    ]
    return (
        read_if_present(spark, f"{output_dir}/tallies", schema)
        .groupBy("file_name")
        .agg(*agg_exprs)
    )
