"""Atomic, versioned writes on plain files.

Each write goes to a new `version=...` directory and becomes visible only when a small manifest
referencing it is committed. A job that fails mid-write therefore leaves the previous version
intact, and a job can read a table while writing its next version. Nothing is ever deleted;
`VersionedStore.superseded` lists the directories that a retention policy may remove.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duecast.sources.files import Folder


class VersionedStore:
    """A directory of data versions, with numbered manifests that track which are current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifests = self.folder / "_manifests"

    def exists(self) -> bool:
        return _manifest_name(1) in self._manifests

    def manifest(self) -> dict[str, Any]:
        """Return the latest manifest."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        return self._manifests.read_json(_manifest_name(self._next_number() - 1))

    def publish(self, write_fn: Callable[[str], dict[str, Any]]) -> None:
        """Call `write_fn` with a new version directory name, then commit the manifest it returns.

        Uses optimistic concurrency control: the manifest number is chosen before writing, so if
        two writers overlap, the second to commit fails.
        """
        version_number = self._next_number()
        manifest = write_fn(f"version=v{version_number}-{uuid.uuid4().hex[:12]}")
        self._manifests.write_json(_manifest_name(version_number), manifest)

    def superseded(self) -> list[str]:
        """List version directories absent from the latest manifest, including in-progress writes."""
        folders = self.manifest()["folders"] if self.exists() else []
        active_versions = {name.partition("/")[0] for name in folders}
        versions = [name for name in self.folder.names() if name.startswith("version=")]
        return [
            f"{self.folder.path}/{name}"
            for name in versions
            if name not in active_versions
        ]

    def _next_number(self) -> int:
        """Binary search for the next manifest number; a stream writes too many to list per batch."""

        def is_unused(version_number: int) -> bool:
            return _manifest_name(version_number) not in self._manifests

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )


class PublishedTable(VersionedStore):
    """A versioned Parquet table, optionally partitioned by the date column `by_month`.

    Extra keyword arguments to the write methods are stored in the manifest as commit metadata.
    Unless `keep_layout` is set, rows are rebalanced so that each partition has a few large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_month: str | None = None,
        keep_layout: bool = False,
    ):
        super().__init__(spark, path)
        self.by_month = by_month
        self.keep_layout = keep_layout

    def read(self) -> DataFrame:
        """Read the current version. Columns missing from older files are read as null."""
        manifest = self.manifest()
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.folder.path}/{name}" for name in manifest["folders"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, lambda existing_folders, new_folders: [], metadata)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append `rows` to the table, matching columns by name."""
        self._write(
            rows, lambda existing_folders, new_folders: existing_folders, metadata
        )

    def replace_months(
        self, rows: DataFrame, retire: Callable[[date], bool] = lambda month: False
    ) -> None:
        """Overwrite the month partitions present in `rows` and drop any others matching `retire`.

        Files in all remaining partitions are left untouched.
        """

        def select_retained(
            existing_folders: list[str], new_folders: list[str]
        ) -> list[str]:
            replaced_months = {_parse_partition_month(name) for name in new_folders}
            return [
                name
                for name in existing_folders
                if _parse_partition_month(name) not in replaced_months
                and not retire(_parse_partition_month(name))
            ]

        self._write(rows, select_retained, {})

    def months(self) -> list[date]:
        """Return the months that contain data, in ascending order."""
        folders = self.manifest()["folders"] if self.exists() else []
        return sorted({_parse_partition_month(name) for name in folders})

    def _write(
        self,
        rows: DataFrame,
        select_retained: Callable[[list[str], list[str]], list[str]],
        metadata: dict[str, Any],
    ) -> None:
        if self.by_month and not self.keep_layout:
            rows = rows.hint("rebalance", self.by_month)

        def write_version(version: str) -> dict[str, Any]:
            previous_manifest = self.manifest() if self.exists() else {"folders": []}
            version_folder = self.folder / version
            rows.write.parquet(version_folder.path, partitionBy=self.by_month)
            new_folders = [version]
            if self.by_month:
                new_folders = [f"{version}/{name}" for name in version_folder.names()]
            retained_folders = select_retained(
                previous_manifest["folders"], new_folders
            )
            schema = rows.schema.toNullable()
            if retained_folders:
                schema = _merge_schemas(
                    StructType.fromJson(previous_manifest["schema"]), schema
                )
            return {
                **metadata,
                "folders": retained_folders + new_folders,
                "schema": schema.jsonValue(),
            }

        self.publish(write_version)


def _manifest_name(version_number: int) -> str:
    return f"{version_number:010}.json"


def _parse_partition_month(folder_name: str) -> date:
    return date.fromisoformat(folder_name.rpartition("=")[2])


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].dataType != field.dataType
        ):
            raise TypeError(
                f"{field.simpleString()} is stored as {existing[field.name].dataType}"
            )
    return StructType(
        existing.fields
        + [field for field in incoming if field.name not in existing.names]
    )
