"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillmark.runtime import collect_bounded, materialise, new_run_folder

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {**_CSV_DIALECT_OPTIONS, "multiLine": True, "mode": "FAILFAST"}
_INTERNAL_FORMAT_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Cap the file size because multiline CSV is not splittable: each file is read by a single task.
_MAX_RECORDS_PER_FILE = 2_000_000

MAX_SPLITS = 5_000_000

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder, encoding nulls as unquoted empty fields and empty strings as quoted ones."""
    df.write.options(
        **_CSV_DIALECT_OPTIONS,
        **_INTERNAL_FORMAT_OPTIONS,
        maxRecordsPerFile=_MAX_RECORDS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read files written by ``write_csv``. Trimmed strings round-trip exactly.

    Spark reads a quoted empty string as null unless ``nullValue`` is overridden. A single space is a safe
    sentinel because a trimmed string can never equal it; unquoted empty fields are still read as null.
    """
    return (
        spark.read.schema(schema)
        .options(**_STRICT_READ_OPTIONS, **_INTERNAL_FORMAT_OPTIONS, nullValue=" ")
        .csv(paths)
    )


def _assign_record_numbers(lines_df: DataFrame) -> Column:
    """Return a column that is n for lines of a file's n-th multiline record, null for the header, and 0 otherwise.

    A line with an odd number of quotes is a boundary that opens or closes a multiline record. A lightweight scan
    counts boundaries per split, and each task offsets its running count by the total of the file's preceding splits.
    """
    split_counts_df = lines_df.groupBy("file", "start", "split").agg(
        count_if("is_odd").alias("n_odd")
    )
    offsets, first_splits = {}, set()
    for _, file_splits in groupby(
        sorted(collect_bounded(split_counts_df, MAX_SPLITS, "splits")),
        lambda row: row.file,
    ):
        splits, counts = zip(*((row.split, row.n_odd) for row in file_splits))
        offsets.update(zip(splits, accumulate(counts, initial=0)))
        first_splits.add(splits[0])

    @arrow_udf("long")
    def number_records(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        running_counts = {}
        for batch in batches:
            splits, is_odd = (column.to_numpy(zero_copy_only=False) for column in batch)
            n_odd = np.zeros(len(splits), np.int64)
            is_header = np.zeros(len(splits), bool)
            for split in np.unique(splits).tolist():
                indices = np.flatnonzero(splits == split)
                is_header[indices[0]] = (
                    split in first_splits and split not in running_counts
                )
                n_odd[indices] = (
                    running_counts.get(split, offsets[split]) + is_odd[indices].cumsum()
                )
                running_counts[split] = n_odd[indices[-1]]
            yield pa.array(
                np.where(is_odd | (n_odd % 2 == 1), (n_odd + 1) // 2, 0), mask=is_header
            )

    # The UDF depends on preceding rows, so mark it nondeterministic to prevent filter pushdown.
    return number_records.asNondeterministic()("split", "is_odd")


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an external CSV export by column position, using multiple tasks per file.

    Spark cannot split multiline CSV, so the file is read as plain text instead. Only the lines of multiline records
    are shuffled; single-line records are parsed once, map-side, and staged as Parquet in the shared folder.
    A type mismatch or a stray quote fails the job.
    """

    def parse_record(record: Column) -> Column:
        stripped = when(
            record.endswith("\r"), left(record, length(record) - 1)
        ).otherwise(record)
        return from_csv(
            stripped,
            schema,
            {**_CSV_DIALECT_OPTIONS, "header": False, "mode": "FAILFAST"},
        )

    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path as file",
        "_metadata.file_block_start as start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) as split",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 as is_odd""",
    )
    numbered_df = lines_df.withColumns(
        {
            "record": _assign_record_numbers(lines_df),
            "line": monotonically_increasing_id(),
        }
    )
    is_single_line = col("record") == 0
    staging_path = new_run_folder(spark)
    classified_df = numbered_df.where(
        (col("record") > 0) | (is_single_line & ~col("value").isin("", "\r"))
    ).select(
        "record",
        when(is_single_line, parse_record(col("value"))).alias("fields"),
        when(~is_single_line, struct("file", "start", "line", "value")).alias("part"),
    )
    classified_df.write.parquet(staging_path)
    staged_df = spark.read.schema(classified_df.schema).parquet(staging_path)

    text = array_join(sort_array(collect_list("part"))["value"], "\n")
    validated_text = when(text.rlike(_RECORD_PATTERN), text).otherwise(
        raise_error(concat(lit("a stray quote in "), "file"))
    )
    multiline_df = (
        staged_df.where("record > 0")
        .groupBy(col("part.file").alias("file"), "record")
        .agg(validated_text.alias("text"))
    )
    multiline_df = materialise(
        multiline_df.select(parse_record(col("text")).alias("fields"))
    )
    return (
        staged_df.where(is_single_line)
        .select("fields.*")
        .union(multiline_df.select("fields.*"))
    )
