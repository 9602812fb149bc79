"""Parquet table I/O with full-overwrite and versioned writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, md5, regexp_extract
from pyspark.sql.types import StructType

from gaintree.functions.values import column
from gaintree.sources.folders import exists, is_committed, list_subfolders

# Override session defaults: overwrite all partitions and write the _SUCCESS marker used on restart.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def folder_name(col_name: str) -> Column:
    """Build a safe folder name from a readable substring and the MD5 hash of column ``col_name``.

    Raw values may be empty, too long for a file name, or differ only in ways that a file system
    ignores, such as case.
    """
    return concat_ws(
        "-", regexp_extract(col_name, "[A-Za-z0-9_]{1,32}", 0), md5(col_name)
    )


def write_branches(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one partition per ``branch`` and read the rows back."""
    with_folder_df = df.withColumn("branch_folder", folder_name("branch"))
    return write_table(with_folder_df, path, ["branch_folder"]).drop("branch_folder")


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def next_version(spark: SparkSession, path: str, name: str) -> str:
    """Return an unused ``<number>-<name>`` path under ``path`` that sorts after all versions."""
    versions = (
        int(folder.partition("-")[0]) for folder in list_subfolders(spark, path)
    )
    return f"{path}/{max(versions, default=-1) + 1:08d}-{name}"


def get_latest_version(
    spark: SparkSession, path: str, commit_subdir: str = ""
) -> str | None:
    """Return the latest committed version path or None, checking ``commit_subdir`` if given."""
    folders = (f"{path}/{folder}" for folder in reversed(list_subfolders(spark, path)))
    return next(
        (x for x in folders if is_committed(spark, f"{x}/{commit_subdir}".rstrip("/"))),
        None,
    )


class VersionedTable:
    """A versioned table that applies each named update exactly once.

    Every update writes a new ``<number>-<name>`` folder and becomes visible only after Spark
    commits it. Readers therefore never see partial writes, interrupted updates can be retried, and
    duplicate updates are skipped. The caller is responsible for expiring old versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest_path = (
            get_latest_version(self._spark, self._path) or f"{self._path}/none"
        )
        return read_if_present(self._spark, latest_path, self._schema)

    def updates(self) -> list[str]:
        """Return the names of committed updates, oldest first."""
        return [
            _parse_update_name(folder)
            for folder in self._folders()
            if self._is_committed(folder)
        ]

    def update(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` and publish the result, unless update ``name`` already committed."""
        attempts = (
            folder for folder in self._folders() if _parse_update_name(folder) == name
        )
        if not any(map(self._is_committed, attempts)):
            self.publish(name, transform(self.read()))

    def publish(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the latest version."""
        write_table(df, next_version(self._spark, self._path, name), self._partition_by)

    def _folders(self) -> list[str]:
        return list_subfolders(self._spark, self._path)

    def _is_committed(self, folder: str) -> bool:
        return is_committed(self._spark, f"{self._path}/{folder}")


def _parse_update_name(folder: str) -> str:
    return folder.partition("-")[2]
