"""Table and model storage using the write-audit-publish pattern.

Spark writes each output to its own folder. A small manifest in ``_releases`` then lists the folders that make up
each table, and creating it is the only step visible to readers. Commits are therefore atomic: a job that fails
midway changes nothing, and all tables in a snapshot change together. Files are never overwritten or deleted.
A warehouse supports one publishing job at a time, which may share it across threads.

An output can record a ``basis``, the settings that produced it, to prevent reuse under different settings.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, raise_error, when, xxhash64
from pyspark.sql.types import StructType

from tillmark.errors import MissingInputError
from tillmark.runtime import collect_distinct_values, map_concurrently, new_run_folder
from tillmark.sources.csv_files import read_csv, write_csv
from tillmark.sources.files import Folder

Slice = Mapping[str, object]

# Upserted rows are bucketed by a hash of the first key column and merged on read.
# A bucket that reaches MAX_PENDING_UPSERTS writes is compacted, independently of the other buckets.
BUCKETS_PER_CORE = 2
MAX_PENDING_UPSERTS = 16


@dataclass(frozen=True)
class Replace:
    """Overwrite a table, or the partition given by ``where``, with ``rows``."""

    table: str
    rows: DataFrame
    where: Slice = field(default_factory=dict)
    as_csv: bool = False


@dataclass(frozen=True)
class ReplaceSlices:
    """Overwrite multiple partitions in one pass, routing each row by its partition column values."""

    table: str
    rows: DataFrame
    slices: Sequence[Slice]


@dataclass(frozen=True)
class Upsert:
    """Replace all stored rows whose ``key`` appears in ``rows``, writing only the incoming rows."""

    table: str
    rows: DataFrame
    key: Sequence[str]


class _CompactBuckets(Upsert):
    """Compact buckets by replacing their upsert files with the merged rows."""


@dataclass(frozen=True)
class SaveModel:
    """Save a fitted pipeline under the given model name."""

    name: str
    model: PipelineModel


Write = Replace | ReplaceSlices | Upsert | SaveModel


def _new_table_entry(schema: StructType) -> dict:
    return {"schema": schema.jsonValue(), "csv": False, "slices": {}, "upserts": {}}


def _slice_name(where: Slice) -> str:
    return "/".join(f"{column}={value}" for column, value in where.items())


def _output_names(write: Write) -> list[str]:
    if isinstance(write, SaveModel):
        return [write.name]
    slices = (
        write.slices
        if isinstance(write, ReplaceSlices)
        else [write.where if isinstance(write, Replace) else {}]
    )
    return [f"{write.table}/{_slice_name(where)}" for where in slices]


def _format_slice_key(where: Slice) -> str:
    return "_".join(map(str, where.values()))


def _build_slice_key_column(slices: Sequence[Slice]) -> Column:
    """Build the partition key column. A row outside ``slices`` fails the write to prevent silent data loss."""
    partition_key = concat_ws("_", *(slices[0] if slices else ()))
    is_expected = partition_key.isin([_format_slice_key(where) for where in slices])
    return when(is_expected, partition_key).otherwise(
        raise_error("a row belongs to none of the slices being replaced")
    )


def _build_bucket_column(key: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(key[0]), lit(n_buckets)).alias("bucket")


class Snapshot:
    """A point-in-time view of a warehouse's tables and models."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        number: int,
        tables: dict,
        models: dict,
        bases: dict,
    ):
        self.spark = spark
        self.folder = folder
        self.number = number
        self.tables = tables
        self.models = models
        self.bases = bases

    def has(self, table: str, where: Slice | None = None, basis: object = None) -> bool:
        """Return whether a table or partition is published, even if empty, and matches ``basis`` if given."""
        exists = table in self.tables and (
            not where or _slice_name(where) in self.tables[table]["slices"]
        )
        return exists and (
            basis is None
            or self.bases.get(f"{table}/{_slice_name(where or {})}") == str(basis)
        )

    def has_model(self, name: str, basis: object = None) -> bool:
        return name in self.models and (
            basis is None or self.bases.get(name) == str(basis)
        )

    def read(self, table: str, where: Slice | None = None) -> DataFrame:
        """Read a table, pruning to a single partition if ``where`` is given."""
        if not self.has(table, where):
            raise MissingInputError(
                f"not published in {self.folder.location}: {table} {_slice_name(where or {})}"
            )
        entry = self.tables[table]
        folders = (
            [entry["slices"][_slice_name(where)]] if where else entry["slices"].values()
        )
        return self._with_upserts(entry, folders, entry["upserts"])

    def read_buckets_of(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that ``keys_df`` hashes to: a superset of the rows matching on the first key column."""
        entry = self.tables[table]
        bucket_ids = collect_distinct_values(
            keys_df.select(_build_bucket_column(entry["key"], entry["n_buckets"])),
            "bucket",
            entry["n_buckets"],
        )
        df = self._with_upserts(
            entry,
            entry["slices"].values(),
            [f"bucket={bucket_id}" for bucket_id in bucket_ids],
        )
        return df.where(
            _build_bucket_column(entry["key"], entry["n_buckets"]).isin(bucket_ids)
        )

    def folds(self) -> list[_CompactBuckets]:
        """Return compaction writes for the buckets that have reached ``MAX_PENDING_UPSERTS``."""
        buckets_to_compact = {
            table: [
                bucket
                for bucket, folders in entry["upserts"].items()
                if len(folders) >= MAX_PENDING_UPSERTS
            ]
            for table, entry in self.tables.items()
        }
        return [
            _CompactBuckets(
                table,
                self._with_upserts(entry, [], buckets_to_compact[table]),
                entry["key"],
            )
            for table, entry in self.tables.items()
            if buckets_to_compact[table]
        ]

    def _with_upserts(
        self, entry: dict, folders: Iterable[str | None], buckets: Iterable[str]
    ) -> DataFrame:
        """Merge by key, in increasing precedence: the base folders, each bucket's oldest files, and later upserts."""
        bucket_paths = [
            [f"{folder}/{bucket}" for folder in entry["upserts"].get(bucket, ())]
            for bucket in buckets
        ]
        base_paths = [folder for folder in folders if folder]
        oldest_paths = [paths[0] for paths in bucket_paths if paths]
        layers = [
            self._scan(entry, paths) for paths in (base_paths, oldest_paths) if paths
        ] or [self._scan(entry, [])]
        if delta_paths := [
            self.folder.path(path) for paths in bucket_paths for path in paths[1:]
        ]:
            df = self.spark.read.schema(
                StructType.fromJson(entry["schema"]).add("_release", "long")
            ).parquet(*delta_paths)
            latest_versions_df = df.groupBy(entry["key"]).agg(
                F.max("_release").alias("_release")
            )
            layers.append(
                df.join(
                    latest_versions_df, [*entry["key"], "_release"], "left_semi"
                ).drop("_release")
            )
        df, *update_dfs = layers
        for update_df in update_dfs:
            df = (
                df.join(update_df, entry["key"], "left_anti")
                .unionByName(update_df)
                .select(df.columns)
            )
        return df

    def _scan(self, entry: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        paths = [self.folder.path(folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            read_csv(self.spark, paths, schema)
            if entry["csv"]
            else self.spark.read.schema(schema).parquet(*paths)
        )


class Warehouse:
    """A store of published tables and models. The location defaults to a new path under the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, location or new_run_folder(spark))
        self._releasing = threading.Lock()
        self._default_buckets = BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from the same snapshot for a consistent view."""
        manifest_name = self.folder.last_match("_releases/*.json")
        if manifest_name is None:
            return Snapshot(self.spark, self.folder, 0, {}, {}, {})
        return Snapshot(
            self.spark,
            self.folder,
            **json.loads(self.folder.read_text(f"_releases/{manifest_name}")),
        )

    def has(self, table: str, where: Slice | None = None, basis: object = None) -> bool:
        return self.latest().has(table, where, basis)

    def read(self, table: str, where: Slice | None = None) -> DataFrame:
        return self.latest().read(table, where)

    def publish(
        self,
        *writes: Write,
        basis: object = None,
        audit: Callable[[Snapshot], None] | None = None,
        **outputs: DataFrame | PipelineModel | Callable[[], DataFrame],
    ) -> Snapshot:
        """Commit all writes atomically. Each entry in ``outputs`` overwrites the table or model of that name.

        If building a DataFrame triggers Spark jobs, pass a callable to run it concurrently with the other writes.
        ``audit`` receives the staged snapshot before it is visible to readers, and can raise to abort the commit.
        """

        def stage_write(write: Write) -> tuple[Write, str]:
            if isinstance(write, Replace) and not isinstance(write.rows, DataFrame):
                write = Replace(write.table, write.rows())
            return write, self._write_files(write)

        output_writes = [
            (SaveModel if isinstance(output, PipelineModel) else Replace)(name, output)
            for name, output in outputs.items()
        ]
        staged_writes = map_concurrently(
            self.spark, stage_write, (*writes, *output_writes)
        )
        with self._releasing:
            snapshot = self.latest()
            for write, folder in staged_writes:
                self._record(snapshot, write, folder)
                snapshot.bases.update(dict.fromkeys(_output_names(write), str(basis)))
            if audit:
                audit(snapshot)
            self._commit(snapshot)
        compactions = snapshot.folds()
        return self.publish(*compactions) if compactions else snapshot

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so that it can be read before the first write."""
        with self._releasing:
            snapshot = self.latest()
            if not snapshot.has(table):
                snapshot.tables[table] = _new_table_entry(schema)
                self._commit(snapshot)

    def has_model(self, name: str, basis: object = None) -> bool:
        return self.latest().has_model(name, basis)

    def load_model(self, name: str) -> PipelineModel:
        folder = self.latest().models.get(name)
        if folder is None:
            raise MissingInputError(
                f"not published in {self.folder.location}: model {name}"
            )
        return PipelineModel.load(self.folder.path(folder))

    def _n_buckets(self, snapshot: Snapshot, table: str) -> int:
        """Return the table's bucket count, which is permanently set by the cluster size at the first upsert."""
        return snapshot.tables.get(table, {}).get("n_buckets", self._default_buckets)

    def _write_files(self, write: Write) -> str:
        if isinstance(write, SaveModel):
            folder = f"models/{write.name}/{uuid.uuid4().hex}"
            write.model.save(self.folder.path(folder))
            return folder
        where = write.where if isinstance(write, Replace) else {}
        folder = "/".join(
            filter(None, [write.table, _slice_name(where), uuid.uuid4().hex])
        )
        path = self.folder.path(folder)
        if isinstance(write, ReplaceSlices):
            write.rows.withColumn(
                "slice", _build_slice_key_column(write.slices)
            ).write.partitionBy("slice").parquet(path)
        elif isinstance(write, Upsert):
            snapshot = self.latest()
            bucket = _build_bucket_column(
                write.key, self._n_buckets(snapshot, write.table)
            )
            version = lit(snapshot.number)
            df = write.rows.select("*", bucket, version.cast("long").alias("_release"))
            df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        elif write.as_csv:
            write_csv(write.rows, path)
        else:
            write.rows.write.parquet(path)
        return folder

    def _record(self, snapshot: Snapshot, write: Write, folder: str) -> None:
        if isinstance(write, SaveModel):
            snapshot.models[write.name] = folder
            return
        entry = snapshot.tables.setdefault(
            write.table, _new_table_entry(write.rows.schema)
        )
        entry["schema"] = write.rows.schema.jsonValue()
        if isinstance(write, Upsert):
            entry.update(
                key=list(write.key), n_buckets=self._n_buckets(snapshot, write.table)
            )
            for bucket in self.folder.matches(f"{folder}/bucket=*"):
                previous_folders = (
                    ()
                    if isinstance(write, _CompactBuckets)
                    else entry["upserts"].get(bucket, ())
                )
                entry["upserts"][bucket] = [*previous_folders, folder]
        elif isinstance(write, ReplaceSlices):
            for where in write.slices:
                partition_path = f"{folder}/slice={_format_slice_key(where)}"
                entry["slices"][_slice_name(where)] = (
                    partition_path if self.folder.exists(partition_path) else None
                )
        elif write.where:
            entry.update(
                csv=write.as_csv,
                slices={**entry["slices"], _slice_name(write.where): folder},
            )
        else:
            entry.update(csv=write.as_csv, slices={"": folder}, upserts={})

    def _commit(self, snapshot: Snapshot) -> None:
        snapshot.number += 1
        manifest = {
            "number": snapshot.number,
            "tables": snapshot.tables,
            "models": snapshot.models,
            "bases": snapshot.bases,
        }
        self.folder.create_text(
            f"_releases/{snapshot.number:012d}.json", json.dumps(manifest)
        )
