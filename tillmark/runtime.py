"""Spark session setup, shared storage, concurrency, and safe transfer of small results to and from the driver."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.errors import DataError, TillmarkError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Invoice lines are highly compressible, so even a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs run many short queries, so codegen and JVM-Python communication are a significant share of the runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

_shared_folder_lock = threading.Lock()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "tillmark", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. Correctness does not depend on these settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _create_temp_folder(spark: SparkSession) -> str:
    """Create a session-specific folder under ``spark.sql.warehouse.dir`` that is deleted on JVM exit."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex}"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a folder under ``spark.sql.warehouse.dir`` stands in.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder and not _is_local(spark):
            raise TillmarkError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder or _create_temp_folder(spark))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tillmark-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``frame`` to executor disks, and unpersist it on exit.

    Unlike a checkpoint, this preserves partitioning, so a join on the partition key avoids another shuffle.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition by the given columns if the current partitions would leave at least half the cores idle."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if 2 * frame.rdd.getNumPartitions() > n_cores
        else frame.repartition(n_cores, *partition_columns)
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def run_concurrently_by_name(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run independent actions concurrently and return their results keyed by name."""
    return dict(zip(actions, run_concurrently(spark, *actions.values())))


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``DataError`` rather than truncating beyond ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise DataError(f"expected at most {max_rows} {description}")
    return rows


def collect_distinct_values(frame: DataFrame, column: str, max_values: int) -> list:
    """Collect the distinct values of a low-cardinality column."""
    return [
        row[0]
        for row in collect_bounded(
            frame.select(column).distinct(), max_values, f"values of {column}"
        )
    ]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values, with size statistics available to the optimiser."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
