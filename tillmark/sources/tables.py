"""Read input tables from a data folder.

A table name resolves to ``<table>.parquet``, ``<table>.csv`` or, if the folder is a warehouse, the table that an
upstream job published under that name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.errors import MissingInputError
from tillmark.sources.csv_files import read_exported_csv
from tillmark.sources.files import Folder
from tillmark.sources.schemas import SCHEMAS
from tillmark.sources.warehouse import Warehouse

DEFAULT_FILES_PER_BATCH = 1000


def _find_reader(
    spark: SparkSession, folder: Folder, name: str
) -> Callable[[], DataFrame] | None:
    schema = SCHEMAS[name]
    if folder.exists(f"{name}.parquet"):
        return lambda: spark.read.schema(schema).parquet(folder.path(f"{name}.parquet"))
    if folder.exists(f"{name}.csv"):
        return lambda: read_exported_csv(spark, folder.path(f"{name}.csv"), schema)
    snapshot = Warehouse(spark, folder.location).latest()
    return (
        (lambda: snapshot.read(name).select(StructType.fromDDL(schema).names))
        if snapshot.has(name)
        else None
    )


def require_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[Callable[[], DataFrame]]:
    """Return a reader for each named table, or raise ``MissingInputError`` listing all missing tables."""
    folder = Folder(spark, data_dir)
    readers = [_find_reader(spark, folder, name) for name in names]
    missing = [name for name, reader in zip(names, readers) if reader is None]
    if missing:
        raise MissingInputError(f"missing in {data_dir}: {', '.join(missing)}")
    return readers


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables with their declared columns."""
    return [reader() for reader in require_tables(spark, data_dir, *names)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table with its declared columns."""
    return read_tables(spark, data_dir, name)[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a streaming file source with its declared schema."""
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    if not folder.exists(file_name):
        raise MissingInputError(f"missing in {data_dir}: {name}")
    # The file source requires a directory or a glob, so use a glob for a single-file table.
    path = folder.path(f"{{{file_name}}}" if folder.is_file(file_name) else file_name)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
