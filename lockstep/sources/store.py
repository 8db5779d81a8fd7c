"""Persistent, versioned Parquet tables for merge, backfill and streaming jobs.

Spark's partition overwrite deletes before it renames, so a failure in between loses rows. Instead, a job
only adds folders under ``data/``, then writes a small manifest under ``commits/`` listing the active
folders. A failure before that commit leaves the tables unchanged. Only one job may write at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lockstep.options import require
from lockstep.sources.folders import FileSystem
from lockstep.sources.tables import write_parquet
from lockstep.sources.workspace import get_checkpoint_folder

# Session config key for the maximum number of appended folders per partition before compaction.
MAX_FOLDERS = "spark.lockstep.maxFoldersPerPartition"
_DEFAULT_MAX_FOLDERS = 64


def partitions_of(df: DataFrame, partition_by: str) -> list[str]:
    """Collect the distinct partition values. Partitions are calendar periods, so the result is small."""
    return [
        row.part
        for row in df.selectExpr(f"{partition_by} AS part").distinct().collect()
    ]


class TableStore:
    """A snapshot of one job's tables at the latest commit or an earlier `version`, plus this instance's writes.

    Attributes:
        version: Number of commits as of this snapshot.
        notes: Small JSON metadata values committed together with the tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        if version is None:
            version = int(
                (self._files.last_name(f"{path}/commits/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        self.version = version
        manifest = (
            json.loads(self._files.read_text(self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def pin(self, **settings: object) -> None:
        """Record the settings used to build the tables, and raise if they differ from the stored values."""
        for name, value in settings.items():
            stored_value = self.notes.setdefault(name, repr(value))
            require(
                stored_value == repr(value),
                f"{self.path} was built with {name}={stored_value}, not {value!r}",
            )

    def tables(self) -> list[str]:
        """List the tables that have been written."""
        return sorted(self._schemas)

    def partitions(self, table: str) -> list[str]:
        """List the partitions that have been written, including empty ones."""
        return sorted(self._folders.get(table, {}))

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A missing table reads as empty, with the schema of `like`."""
        if table not in self._schemas:
            require(like is not None, f"{self.path} holds no table {table!r}")
            return like.limit(0)
        partition_folders = self._folders[table]
        selected_partitions = (
            partition_folders if partitions is None else set(partitions)
        )
        return self._scan(
            table,
            [
                folder
                for partition in selected_partitions
                for folder in partition_folders.get(partition, [])
            ],
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and return them as written. `partition_by` must yield plain strings; see `write_parquet`."""
        folder = f"data/{table}-{uuid.uuid4().hex}"
        if partition_by:
            write_parquet(
                df,
                f"{self.path}/{folder}",
                rebalance=rebalance,
                cluster_by=cluster_by,
                part=partition_by,
            )
            new_folders = {
                name.removeprefix("part="): f"{folder}/{name}"
                for name in self._parts_in(folder)
            }
        else:
            write_parquet(df, f"{self.path}/{folder}", cluster_by=cluster_by)
            new_folders = {"all": folder}
        self._schemas[table] = df.schema.jsonValue()
        partition_folders = self._folders.setdefault(table, {})
        for partition, location in new_folders.items():
            partition_folders.setdefault(partition, []).append(location)
        return self._scan(table, new_folders.values())

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table if `partitions` is None."""
        if partitions is None:
            self._folders[table] = {}
        else:
            self._folders.setdefault(table, {}).update(
                {partition: [] for partition in partitions}
            )
        return self.append(table, df, partition_by, rebalance, cluster_by)

    def compact(
        self,
        table: str,
        filter_fn: Callable[[DataFrame, str], DataFrame] = lambda df, partition: df,
    ) -> None:
        """Compact each partition over the folder limit into one folder, keeping the rows `filter_fn` returns."""
        max_folders = int(self.spark.conf.get(MAX_FOLDERS, str(_DEFAULT_MAX_FOLDERS)))
        for partition, folders in self._folders[table].items():
            if len(folders) > max_folders:
                compacted_folder = f"data/{table}-{uuid.uuid4().hex}"
                write_parquet(
                    filter_fn(self._scan(table, folders), partition).hint("rebalance"),
                    f"{self.path}/{compacted_folder}",
                )
                folders[:] = [compacted_folder]

    def working_folder(self) -> str:
        """Return the path under the checkpoint folder for the next commit's intermediate results."""
        return f"{self._working_root()}/{self.version + 1}"

    def commit(self) -> None:
        """Atomically commit all pending writes and `notes`."""
        manifest = {
            "notes": self.notes,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        self._files.create_text(
            self._commit_file(self.version + 1), json.dumps(manifest)
        )
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders and the working folders of past commits, for a retention job."""
        referenced = {
            folder
            for partition_folders in self._folders.values()
            for folders in partition_folders.values()
            for folder in folders
        }
        existing_folders = []
        for data_folder in (
            f"data/{name}" for name in self._files.names(f"{self.path}/data")
        ):
            existing_folders += [
                f"{data_folder}/{name}" for name in self._parts_in(data_folder)
            ] or [data_folder]
        root = self._working_root()
        committed_versions = [
            name
            for name in FileSystem(self.spark, root).names(root)
            if int(name) <= self.version
        ]
        unreferenced = [
            f"{self.path}/{folder}"
            for folder in existing_folders
            if folder not in referenced
        ]
        return [*unreferenced, *(f"{root}/{name}" for name in committed_versions)]

    def _working_root(self) -> str:
        store_id = uuid.uuid5(uuid.NAMESPACE_URL, self._files.absolute(self.path)).hex
        return f"{get_checkpoint_folder(self.spark)}/lockstep/store-{store_id}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _parts_in(self, folder: str) -> list[str]:
        return [
            name
            for name in self._files.names(f"{self.path}/{folder}")
            if name.startswith("part=")
        ]

    def _scan(self, table: str, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._schemas[table]))
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders), recursiveFileLookup=True
        )
