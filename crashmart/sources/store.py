"""Versioned storage for job outputs, with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, each transaction
writes to a new subdirectory and then adds a small commit file listing the paths of every table::

    _commits/00000001.json
    _commits/00000002.json                  the current snapshot
    _versions/00000001-3fa9c1/dim_time.csv/
    _versions/00000002-77be02/report.parquet/
    dim_time.csv/                           the current version of a CSV table

CSV tables are read by external tools, which need a stable path. After a commit, the current CSV tables are
moved to ``<table>.csv``, and those they replace are moved back to their original version directories.

If a job fails midway, the last commit stays current and readers never see the uncommitted files. Nothing is
ever deleted; :meth:`Store.unused_folders` lists what a retention job can remove. Assumes a single writer.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from crashmart.operators.sizing import SizedFrame, size_metrics
from crashmart.session import map_concurrently, new_work_dir
from crashmart.sources.csv_tables import read_csv, write_csv
from crashmart.sources.filesystem import FileSystem

COMMITS = "_commits"
VERSIONS = "_versions"

# Tiered compaction merges this many parts per tier, keeping the part count logarithmic in the number of appends.
_MERGED_AT_ONCE = 8


class Snapshot:
    """A point-in-time view of the tables, with job progress metadata in ``marks``."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = root
        self._state = state
        self._files = FileSystem(spark, root)

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def names(self) -> list[str]:
        return sorted(self._state["tables"])

    @property
    def marks(self) -> dict:
        return self._state["marks"]

    @property
    def folder(self) -> str:
        """The version directory of the transaction that produced this snapshot."""
        return f"{self.root}/{self._state['folder']}"

    def paths(self, name: str) -> list[str]:
        paths = [f"{self.root}/{part}" for part in self._table(name)["parts"]]
        has_moved = self._table(name)["format"] == "csv" and not self._files.exists(
            paths[0]
        )
        return [self._fixed_path(paths[0])] if has_moved else paths

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return self._table(name)["rows"] if name in self else 0

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        if table["format"] == "csv":
            return read_csv(self.spark, self.paths(name), schema)
        reader = self.spark.read.schema(schema)
        if not table.get("partition"):
            return reader.parquet(*self.paths(name))
        # Each part is a separate base path with its own partition directories.
        return (
            reader.option("ignoreInvalidPartitionPaths", True)
            .parquet(*self.paths(name))
            .select(*schema.names)
        )

    def read_partitions(self, name: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions, omitting the partition column. Files in other partitions are not listed."""
        partition_column = self._table(name)["partition"]
        table_schema = StructType.fromJson(self._table(name)["schema"])
        schema = StructType(
            [field for field in table_schema if field.name != partition_column]
        )
        dir_names = {f"{partition_column}={value}" for value in values}
        paths = [
            f"{path}/{entry}"
            for path in self.paths(name)
            for entry in self._files.names_in(path)
            if entry in dir_names
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def sized(self, name: str) -> SizedFrame:
        table = self._table(name)
        return SizedFrame(self.read(name), table["rows"], table["bytes"])

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.root} has no table {name}")
        return self._state["tables"][name]

    def _fixed_path(self, part: str) -> str:
        return f"{self.root}/{part.rpartition('/')[2]}"

    def _csv_parts(self) -> list[str]:
        return [
            table["parts"][0]
            for table in self._state["tables"].values()
            if table["format"] == "csv"
        ]


class Change(Snapshot):
    """An uncommitted snapshot of a store, with read-your-writes semantics."""

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Create or overwrite a table. Parquet tables can be partitioned by an integer column."""
        if file_format not in ("parquet", "csv"):
            raise ValueError(
                f"Tables are stored as parquet or csv, not as {file_format}"
            )
        part = f"{self._state['folder']}/{_encode_folder_name(name)}.{file_format}"
        observation = Observation()
        observed_df = df.observe(observation, *size_metrics(df))
        if file_format == "csv":
            write_csv(observed_df, f"{self.root}/{part}")
        else:
            observed_df.write.parquet(f"{self.root}/{part}", partitionBy=partition_by)
        metadata = {
            "format": file_format,
            "schema": df.schema.toNullable().jsonValue(),
            "partition": partition_by,
        }
        self._state["tables"][name] = {
            **metadata,
            "parts": [part],
            "writes": 1,
            **observation.get,
        }

    def write_all(
        self, dfs: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        map_concurrently(
            self.spark, lambda name: self.write(name, dfs[name], file_format), dfs
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, matching columns by name. Call at most once per table per transaction.

        Creates the table if it does not exist; ``partition_by`` only applies in that case.
        """
        existing = self._state["tables"].get(name)
        if existing:
            df = df.to(StructType.fromJson(existing["schema"]))
            partition_by = existing.get("partition")
        self.write(name, df, "parquet", partition_by)
        added = self._state["tables"][name]
        if existing and added["rows"]:
            combined = {
                field: existing.get(field, 1) + added[field]
                for field in ("parts", "writes", "rows", "bytes")
            }
            self._state["tables"][name] = {**existing, **combined}
            self._merge_newest(name)
        elif existing:
            self._state["tables"][name] = existing

    def append_all(self, dfs: Mapping[str, DataFrame]) -> None:
        map_concurrently(self.spark, lambda name: self.append(name, dfs[name]), dfs)

    def unite(self, name: str, left: str, right: str) -> None:
        """Create a metadata-only union of two Parquet tables, using the schema of ``left``."""
        combined = {
            field: self._table(left)[field] + self._table(right)[field]
            for field in ("parts", "rows", "bytes")
        }
        self._state["tables"][name] = {**self._table(left), **combined}

    def drop(self, name: str) -> None:
        """Drop a table from the next snapshot. Its files are retained for readers of earlier snapshots."""
        self._state["tables"].pop(name, None)

    def _merge_newest(self, name: str) -> None:
        """Compact the most recent parts in tiers to limit write amplification."""
        table = self._table(name)
        merge_count, write_count = 1, table["writes"]
        while write_count % _MERGED_AT_ONCE == 0:
            merge_count = merge_count + _MERGED_AT_ONCE - 1
            write_count = write_count // _MERGED_AT_ONCE
        if merge_count > 1:
            older_parts, table["parts"] = (
                table["parts"][:-merge_count],
                table["parts"][-merge_count:],
            )
            merged_part = (
                f"{self._state['folder']}/{_encode_folder_name(name)}.merged.parquet"
            )
            partition_by = table.get("partition")
            rebalanced_df = self.read(name).hint(
                "rebalance", *filter(None, [partition_by])
            )
            rebalanced_df.write.parquet(
                f"{self.root}/{merged_part}", partitionBy=partition_by
            )
            table["parts"] = [*older_parts, merged_part]


class Store(Snapshot):
    """The latest committed snapshot of an output directory, loaded on open and updated by its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, str(root).rstrip("/"), _empty_state())
        commits = [
            name
            for name in self._files.names_in(f"{self.root}/{COMMITS}")
            if name.endswith(".json")
        ]
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        if self.version:
            self._state = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )

    @contextmanager
    def change(self, from_empty: bool = False) -> Iterator[Change]:
        """Open a transaction that commits unless the block raises. ``from_empty`` replaces all existing content."""
        version = self.version + 1
        state = _empty_state() if from_empty else copy.deepcopy(self._state)
        state["folder"] = f"{VERSIONS}/{version:08d}-{uuid.uuid4().hex[:6]}"
        self._place_csv_tables()
        yield (txn := Change(self.spark, self.root, state))

        old_parts = self._csv_parts()
        new_parts = txn._csv_parts()
        for path in set(map(self._fixed_path, new_parts)) - set(
            map(self._fixed_path, old_parts)
        ):
            if self._files.exists(path):
                raise FileExistsError(
                    f"{path} was not written by an earlier run, and is left alone"
                )
        state["replaced"] = [part for part in old_parts if part not in new_parts]
        self._files.create_text(self._commit_path(version), json.dumps(state))
        self.version, self._state = version, state
        self._place_csv_tables()

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories that the current snapshot does not reference."""
        referenced_dirs = {
            part.rpartition("/")[0]
            for table in self._state["tables"].values()
            for part in table["parts"]
        }
        version_dirs = [
            f"{VERSIONS}/{name}"
            for name in self._files.names_in(f"{self.root}/{VERSIONS}")
        ]
        return [
            f"{self.root}/{version_dir}"
            for version_dir in version_dirs
            if version_dir not in referenced_dirs
        ]

    def _place_csv_tables(self) -> None:
        """Sync the stable CSV paths with the last commit. Idempotent, so a rerun completes an interrupted sync."""
        for part in self._state.get("replaced", []):
            stable_path, version_path = self._fixed_path(part), f"{self.root}/{part}"
            pending_paths = [
                f"{self.root}/{p}"
                for p in self._csv_parts()
                if self._fixed_path(p) == stable_path
            ]
            if all(
                map(self._files.exists, [stable_path, *pending_paths])
            ) and not self._files.exists(version_path):
                self._files.move(stable_path, version_path)
        for part in self._csv_parts():
            if self._files.exists(f"{self.root}/{part}"):
                self._files.move(f"{self.root}/{part}", self._fixed_path(part))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/{COMMITS}/{version:08d}.json"


def open_output(spark: SparkSession, output: str | None, prefix: str) -> Store:
    """Open the store at ``output``, defaulting to a new working directory under the checkpoint directory."""
    return Store(spark, output or new_work_dir(spark, prefix))


def publish(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite one table in an output directory and read back the committed result."""
    store = open_output(df.sparkSession, output, name)
    with store.change() as txn:
        txn.write(name, df)
    return store.read(name)


def _encode_folder_name(table_name: str) -> str:
    """Percent-encode characters that would make Spark treat the directory as a glob pattern or hidden file."""
    return re.sub(r"^_|[^\w-]", lambda match: f"%{ord(match[0]):02X}", table_name)


def _empty_state() -> dict:
    return {"tables": {}, "marks": {}}
