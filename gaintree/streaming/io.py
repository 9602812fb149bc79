"""Stream sources and settings shared by all streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gaintree.cluster import get_parallelism
from gaintree.sources.folders import list_subfolders

_FILES_PER_TASK = 4


def read_table_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, reading at most ``max_files`` files per batch."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # Use a glob pattern so that the path can be either a single file or a directory.
    pattern = f"{parent_dir or '.'}/{{{name}}}"
    return (
        _reader(spark, max_files)
        .schema(spark.read.parquet(path).schema)
        .parquet(pattern)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files that land in ``input_dir`` as ``(file_name, line_text)``.

    A large file may instead arrive as part files in a ``file_name=<name>`` partition directory.
    """
    reader = _reader(spark, max_files)
    if any(name.startswith("file_name=") for name in list_subfolders(spark, input_dir)):
        lines = reader.schema("value string, file_name string").text(input_dir)
        return lines.selectExpr("file_name", "value AS line_text")
    name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return reader.text(input_dir).selectExpr(
        f"{name} AS file_name", "value AS line_text"
    )


def _reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    files_per_trigger = max_files or _FILES_PER_TASK * get_parallelism(spark)
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``output_dir/checkpoint``."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def batch_folder(table_path: str, batch_id: int) -> str:
    """Return the path of a batch's partition, which is overwritten if the batch is replayed."""
    return f"{table_path}/batch={batch_id}"
