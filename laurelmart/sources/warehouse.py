"""File-based tables with atomic multi-table commits.

Each write goes to a new directory. A commit adds a small, versioned JSON manifest that lists the
directories of every table, and readers use the latest manifest, so a failed job leaves the tables
unchanged. Data files are never modified or removed: a delete writes its keys to a tombstone table,
which is anti-joined on read until the table is next overwritten. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelmart import filesystem, scratch
from laurelmart.functions.aggregates import total
from laurelmart.operators.joins import lookup_join, prefilter_by_keys
from laurelmart.operators.rows import conform_to_schema, observe_metrics
from laurelmart.reporting import logger
from laurelmart.session import create_literal_df, get_shuffle_partitions
from laurelmart.sources.csv import read_csv, write_csv

Transform = Callable[[DataFrame], DataFrame]

# Precedes the unique 32-character hex write ID in a directory name.
_WRITE_MARKER = "-write-"


@dataclass(frozen=True)
class Table:
    """A table definition. Data is stored as Parquet, or as CSV if ``csv_header`` is set.

    Each file is sorted by ``sort_by``. ``byte_limits`` gives the widths of the string columns in a
    SQL database; they are not enforced in files. A ``sparse`` table receives few rows from a large
    scan, so its writes are coalesced to avoid producing many small files.
    ``folder_of`` returns the partition expression used once partitioning is enabled.
    """

    name: str
    schema: StructType
    sort_by: tuple[str, ...] = ()
    csv_header: tuple[str, ...] = ()
    byte_limits: Mapping[str, int] = field(default_factory=dict, hash=False)
    sparse: bool = False
    folder_of: Callable[[], Column] | None = None

    def removed_by(self, keys: Sequence[str]) -> Table:
        """Return the tombstone table, which holds the ``keys`` and original write ID of deleted rows."""
        return Table(
            f"{self.name}_removed",
            StructType([self.schema[key] for key in keys]).add("_write", "string"),
        )


class Warehouse:
    """A set of versioned tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        root = scratch.new_scratch_path(spark, "warehouse")
        logger.info("tables are written to %s", root)
        return cls(spark, root)

    @classmethod
    def starting_with(
        cls, spark: SparkSession, paths: Mapping[Table, str]
    ) -> Warehouse:
        """Create a warehouse seeded from the files at ``paths``, which are never modified."""
        warehouse = cls.fresh(spark)
        with warehouse.change() as txn:
            for table, path in paths.items():
                txn.adopt(table, path)
        return warehouse

    def read(self, table: Table) -> DataFrame:
        """Return a committed snapshot of ``table``, empty if it is missing. Later commits do not affect it."""
        return self.change().read(table)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite ``table`` with ``df``, commit, and return the row count."""
        with self.change() as txn:
            return txn.replace(table, df)

    def change(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits if the block exits without an exception."""
        version = self._newest_version()
        if not version:
            return Transaction(self, version, {})
        return Transaction(
            self,
            version,
            json.loads(filesystem.read_text(self.spark, self.version_path(version))),
        )

    def version_path(self, version: int) -> str:
        """Return the manifest path for ``version``."""
        return f"{self.root}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search to avoid a listing. Versions are contiguous from 1."""
        version, stride = 0, 1
        while stride:
            if filesystem.exists(self.spark, self.version_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class Transaction:
    """A set of warehouse writes that other readers cannot see until :meth:`publish` commits them.

    A method that fails leaves the transaction unchanged, so it is safe to retry.
    """

    def __init__(self, warehouse: Warehouse, version: int, manifest: dict):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._version = version
        self._contents = manifest
        self._paths: dict[str, list[str]] = manifest.setdefault("tables", {})
        self._removals: dict[str, dict[str, list[str]]] = manifest.setdefault(
            "removals", {}
        )
        self._laid_out: list[str] = manifest.setdefault("laid_out", [])
        self.bookmarks: dict[str, int | str] = manifest.setdefault("bookmarks", {})
        # Table statistics cached by jobs. Any write to the table invalidates them.
        self.notes: dict[str, list[int]] = manifest.setdefault("notes", {})

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()

    def copy(self) -> Transaction:
        """Return an independent copy of this transaction, including its pending writes."""
        return Transaction(self._warehouse, self._version, deepcopy(self._contents))

    def publish(self) -> None:
        """Atomically commit all writes and bookmarks. Raise FileExistsError if another job committed first."""
        manifest_path = self._warehouse.version_path(self._version + 1)
        filesystem.create_text(
            self.spark, manifest_path, json.dumps(self._contents, indent=1)
        )

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists."""
        return table.name in self._paths

    def is_laid_out(self, table: Table) -> bool:
        """Return whether partitioning is enabled for ``table``."""
        return table.name in self._laid_out

    def paths(self, table: Table) -> list[str]:
        """Return the data directories of ``table``, which may still contain deleted rows."""
        return list(self._paths.get(table.name, []))

    def paths_in_use(self) -> list[str]:
        """Return all directories referenced by this version. A retention policy may remove the others."""
        tombstone_paths = (
            paths
            for paths_by_keys in self._removals.values()
            for paths in paths_by_keys.values()
        )
        return [
            path
            for paths in (*self._paths.values(), *tombstone_paths)
            for path in paths
        ]

    def read(
        self, table: Table, columns: Sequence[str] = (), where: Column | None = None
    ) -> DataFrame:
        """Read ``table``, including pending writes. ``where`` applies to the scan, so it may use ``_metadata``."""
        condition = F.lit(True) if where is None else where
        return self._live(
            table, columns or table.schema.names, lambda df: df.filter(condition)
        )

    def matching(
        self, table: Table, keys_df: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join ``table`` with ``keys_df``, which must be distinct. Prefiltering minimizes the shuffle."""
        candidates_df = self._live(
            table,
            columns or table.schema.names,
            lambda df: prefilter_by_keys(df, keys_df),
        )
        return lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi")

    def appended_since(self, base_txn: Transaction, table: Table) -> DataFrame:
        """Return the rows added to an append-only table since ``base_txn``."""
        return self._scan(table, self.paths(table)[len(base_txn.paths(table)) :])

    def create(self, table: Table) -> None:
        """Create ``table`` if it does not exist, preserving any existing rows."""
        self._paths.setdefault(table.name, [])

    def recreate(self, table: Table) -> None:
        """Truncate ``table``, creating it if it does not exist."""
        self._start_as(table, [])

    def adopt(self, table: Table, path: str) -> None:
        """Initialize ``table`` from the files at ``path``. They are never modified, and copied only if partitioned."""
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(path)
        if filesystem.is_partitioned(self.spark, path):
            self.replace(table, self.spark.read.schema(table.schema).parquet(path))
        else:
            self._start_as(table, [filesystem.qualify_path(self.spark, path)])

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        path, metrics = self._write(table, df)
        return self._extend(table, path, metrics["count"])

    def append_apart(
        self, table: Table, side_table: Table, df: DataFrame, aside: Column
    ) -> tuple[int, int]:
        """Append rows matching ``aside`` to the wider ``side_table`` and the rest to ``table`` in one pass.

        Return the row counts for ``table`` and ``side_table``, in that order.
        """
        path, metrics = self._write(replace(table, schema=side_table.schema), df, aside)
        main_count = self._extend(
            table, f"{path}/aside=false", metrics["count"] - metrics["aside"]
        )
        return main_count, self._extend(
            side_table, f"{path}/aside=true", metrics["aside"]
        )

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite ``table`` with ``df`` and return the row count."""
        path, metrics = self._write(table, df)
        self._start_as(table, [path])
        return metrics["count"]

    def lay_out(self, table: Table) -> None:
        """Partition all subsequent writes to ``table`` by its ``folder_of`` expression."""
        if not self.is_laid_out(table):
            self._laid_out.append(table.name)

    def compact(self, table: Table) -> int:
        """Compact the files of ``table``, dropping deleted rows, and return the row count."""
        return self.replace(table, self.read(table).hint("rebalance"))

    def delete(self, table: Table, keys_df: DataFrame) -> int:
        """Delete the rows matching ``keys_df``, which must be distinct, and return the number deleted."""
        return self._remove(
            table,
            self.matching(table, keys_df, [*keys_df.columns, "_write"]),
            keys_df.columns,
        )

    def upsert(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df``, which must be distinct, and insert ``df``."""
        path, metrics = self._write(table, df)
        self.delete(table, keys_df)
        self._extend(table, path, metrics["count"])

    def merge(self, table: Table, keys_df: DataFrame, merge_fn: Transform) -> None:
        """Replace the rows matching the distinct ``keys_df`` with ``merge_fn`` applied to them, even if none match."""
        matched_df = scratch.stage(
            self.matching(table, keys_df, [*table.schema.names, "_write"])
        )
        path, metrics = self._write(
            table, merge_fn(matched_df.select(*table.schema.names))
        )
        self._remove(table, matched_df, keys_df.columns)
        self._extend(table, path, metrics["count"])

    def _start_as(self, table: Table, paths: list[str]) -> None:
        self._paths[table.name] = paths
        self._removals.pop(table.name, None)
        self.notes.pop(table.name, None)

    def _extend(self, table: Table, path: str, row_count: int) -> int:
        self._paths.setdefault(table.name, []).extend([path] if row_count else [])
        self.notes.pop(table.name, None)
        return row_count

    def _remove(
        self, table: Table, to_delete_df: DataFrame, keys: Sequence[str]
    ) -> int:
        if not self.paths(table):
            return 0
        tombstones_df, observation = observe_metrics(
            to_delete_df.groupBy(*keys, "_write").count(), rows=total("count")
        )
        path, _ = self._write(table.removed_by(keys), tombstones_df)
        if observation.get["rows"]:
            self._removals.setdefault(table.name, {}).setdefault(
                ",".join(keys), []
            ).append(path)
            self.notes.pop(table.name, None)
        return observation.get["rows"]

    def _live(
        self, table: Table, columns: Sequence[str], scan_filter: Transform
    ) -> DataFrame:
        """Scan ``table``, apply ``scan_filter``, exclude deleted rows, and select ``columns``."""
        tombstones = [
            (keys.split(","), paths)
            for keys, paths in self._removals.get(table.name, {}).items()
        ]
        df = self._scan(table, self.paths(table))
        path_suffix = F.substring_index("_metadata.file_path", _WRITE_MARKER, -1)
        if self.paths(table):
            df = scan_filter(df.withColumn("_write", F.substring(path_suffix, 1, 32)))
        else:
            df = df.withColumn("_write", F.lit(""))
        df = df.select(
            *dict.fromkeys(
                [
                    *columns,
                    *(name for keys, _ in tombstones for name in (*keys, "_write")),
                ]
            )
        )
        for keys, paths in tombstones:
            df = lookup_join(
                df,
                self._scan(table.removed_by(keys), paths),
                [*keys, "_write"],
                "left_anti",
            )
        return df.select(*columns)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], table.schema)
        if table.csv_header:
            return read_csv(self.spark, paths, table.schema, table.csv_header)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, table: Table, df: DataFrame, aside: Column | None = None
    ) -> tuple[str, dict[str, int]]:
        path = f"{self._warehouse.root}/{table.name}/{self._version + 1:010d}{_WRITE_MARKER}{uuid.uuid4().hex}"
        partition_cols = {}
        metric_exprs = {"count": F.count("*")}
        if aside is not None:
            partition_cols["aside"], metric_exprs["aside"] = aside, F.count_if("aside")
        if self.is_laid_out(table):
            partition_cols["part"] = table.folder_of()
        df = conform_to_schema(df, table.schema).withColumns(partition_cols)
        if table.sparse:
            df = df.coalesce(
                max(
                    get_shuffle_partitions(self.spark),
                    2 * self.spark.sparkContext.defaultParallelism,
                )
            )
        if partition_cols or table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df, observation = observe_metrics(df, **metric_exprs)
        if table.csv_header:
            write_csv(df, path, table.csv_header)
        else:
            df.write.partitionBy(*partition_cols).parquet(path)
        return path, observation.get
