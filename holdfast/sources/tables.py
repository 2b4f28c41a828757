"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are complete. Every change
here follows write-audit-publish instead: Spark writes to a new folder, the caller may audit the
output, and only then is a numbered manifest published that lists the table's data folders.
A job that fails before publishing leaves the table unchanged. Nothing is ever overwritten or
deleted, so concurrent readers are unaffected. A table must have only one writer at a time.
"""

import dataclasses
import json
import posixpath
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError
from holdfast.frames import join_null_safe, create_small_dataframe
from holdfast.sources import catalog, files

# Upserts are stored as patches and appends as folders. Small ones are compacted at these limits.
MAX_PATCHES = 16
MAX_FOLDERS = 16


@dataclass(frozen=True)
class TableVersion:
    """Manifest for one published snapshot of a table.

    ``folders`` maps partitions to base data folders. ``patches`` lists later upserts on ``key``,
    oldest first. ``note`` is arbitrary commit metadata that the writer can read after a restart.
    """

    columns: dict
    folders: dict[str, str] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def patch_schema(self) -> StructType:
        return self.schema.add("_patch", "integer").add("_deleted", "boolean")

    def select_from(self, rows: str, patches: str) -> str:
        """Build this version's merge-on-read query from its base and patch relations."""
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        if not self.patches:
            return f"SELECT {columns} FROM {rows}"
        join_condition = " AND ".join(
            f"stored.{name} <=> patch.{name}" for name in self.key
        )
        return f"""
            SELECT {columns} FROM {rows} stored LEFT ANTI JOIN {patches} patch ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, max(_patch) OVER (PARTITION BY {", ".join(self.key)}) AS _latest
                FROM {patches}
            ) WHERE _patch = _latest AND NOT _deleted"""


class TableChanges(NamedTuple):
    """Rows removed from and added to a table by upserts."""

    removed: DataFrame
    added: DataFrame


class Table:
    """A versioned table stored under ``path``, optionally exposed to SQL as ``sql_name``."""

    def __init__(self, spark: SparkSession, path: str, sql_name: str | None = None):
        self.spark = spark
        self.path = path
        self.sql_name = sql_name

    def version_number(self) -> int:
        """Return the latest version number, or 0 if the table does not exist yet."""
        # Version numbers are contiguous, so only unrelated files can inflate the count.
        number = files.count_entries(self.spark, f"{self.path}/_versions")
        while number and not files.exists(self.spark, self._version_file(number)):
            number -= 1
        return number

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return self.version_number() > 0

    def has_rows(self) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists() and not self.read().isEmpty()

    def note(self) -> dict:
        """Return the latest version's commit metadata, or an empty dict if there is none."""
        return self._version().note if self.exists() else {}

    def location(self) -> str:
        """Return the table's Parquet folder. Only valid if the last write was a full replace."""
        return self._version().folders[""]

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self._rows(self._version())

    def changes_since(self, version_number: int) -> TableChanges | None:
        """Return the changes since a version, or None if they are not limited to upserts."""
        previous = self._version(version_number)
        current = self._version()
        patch_offset = len(previous.patches)
        if (
            current.folders != previous.folders
            or current.patches[:patch_offset] != previous.patches
            or not current.patches
        ):
            return None
        delta = dataclasses.replace(
            current, folders={}, patches=current.patches[patch_offset:]
        )
        changed_keys = self._scan(delta.patches, current.schema).select(*current.key)
        removed = join_null_safe(
            self._rows(previous), changed_keys, current.key, "left_semi"
        )
        return TableChanges(removed, added=self._rows(delta))

    def replace(
        self,
        rows: DataFrame,
        note: dict | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Replace all rows and return the written data. ``audit`` may raise to abort the commit."""
        folder = self.write_unpublished(rows, rows_per_file)
        written_df = self._scan([folder], rows.schema)
        if audit:
            audit(written_df)
        self._publish(TableVersion(rows.schema.jsonValue(), {"": folder}), note)
        return written_df

    def attach(
        self, location: str, schema: StructType, note: dict | None = None
    ) -> None:
        """Point the table at existing Parquet data without copying or modifying it."""
        self._publish(
            TableVersion(
                schema.jsonValue(), {"": files.qualify_path(self.spark, location)}
            ),
            note,
        )

    def attach_table(self, other: "Table", note: dict | None = None) -> None:
        """Publish a shallow clone of another table's current version, without copying data."""
        self._publish(other._version(), note)

    def append(
        self, rows: DataFrame, note: dict | None = None, sort_by: Sequence[str] = ()
    ) -> None:
        """Append rows, range-partitioned into files by ``sort_by``. Do not mix with upserts."""
        current = self._version_or_empty(rows)
        active_folders = list(current.folders.values())
        if len(active_folders) >= MAX_FOLDERS:
            start = self._first_to_merge(active_folders)
            active_folders, rows = active_folders[:start], rows.unionByName(
                self._scan(active_folders[start:], current.schema)
            )
        active_folders.append(
            self.write_unpublished(rows.orderBy(*sort_by) if sort_by else rows)
        )
        folders = {posixpath.basename(folder): folder for folder in active_folders}
        self._publish(dataclasses.replace(current, folders=folders), note)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_col: str,
        values: Collection = (),
        note: dict | None = None,
    ) -> None:
        """Replace only the partitions that are present in ``rows`` or listed in ``values``."""
        folder = self._new_folder()
        current = self._version_or_empty(rows)
        rows.withColumn("part", F.col(partition_col)).write.partitionBy("part").parquet(
            folder
        )
        replaced = set(map(str, values))
        folders = {
            partition: path
            for partition, path in current.folders.items()
            if partition not in replaced
        }
        for name in files.list_names(self.spark, folder):
            if name.startswith("part="):
                folders[name.removeprefix("part=")] = f"{folder}/{name}"
        self._publish(dataclasses.replace(current, folders=folders), note)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete_if: Column | None = None,
        note: dict | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key (null-safe comparison).

        Rows matching ``delete_if`` are tombstones: they delete existing rows and are not inserted.
        Only the incoming rows are written, so cost scales with the change rather than the table.
        """
        current = self._version_or_empty(rows)
        if len(current.patches) >= MAX_PATCHES:
            current = self._with_fewer_patches(current)
        patch_df = rows.select(
            *current.schema.names,
            F.lit(len(current.patches)).alias("_patch"),
            F.coalesce(F.lit(delete_if), F.lit(False)).alias("_deleted"),
        )
        patches = [*current.patches, self.write_unpublished(patch_df)]
        self._publish(
            dataclasses.replace(current, patches=patches, key=list(key)), note
        )

    def write_unpublished(
        self, rows: DataFrame, rows_per_file: int | None = None
    ) -> str:
        """Write rows to a new folder that is not yet visible to readers, and return its path."""
        folder = self._new_folder()
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        rows.write.options(**write_options).parquet(folder)
        return folder

    def register(self) -> None:
        """Create or replace a view over the latest version, if the table has a SQL name."""
        if self.sql_name:
            version = self._version()
            base_relation = self._relation(version.folders.values(), version.schema)
            query = version.select_from(
                base_relation, self._relation(version.patches, version.schema)
            )
            catalog.replace_view(self.spark, self.sql_name, query)

    def folders_in_use(self, num_versions: int = 1) -> set[str]:
        """Return the Parquet folders referenced by the latest ``num_versions`` versions."""
        latest = self.version_number()
        recent_versions = map(
            self._version, range(max(1, latest - num_versions + 1), latest + 1)
        )
        return {
            path
            for version in recent_versions
            for path in (*version.folders.values(), *version.patches)
        }

    def folders_written(self) -> list[str]:
        """List all data folders under the table path, whether active, superseded or unpublished."""
        names = files.list_names(self.spark, self.path)
        return [f"{self.path}/{name}" for name in names if name.startswith("data-")]

    def _new_folder(self) -> str:
        return f"{self.path}/{files.unique_name('data')}"

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _version(self, number: int | None = None) -> TableVersion:
        number = self.version_number() if number is None else number
        if number == 0:
            raise MissingInputError(
                f"the table {self.sql_name or self.path} has not been built"
            )
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def _version_or_empty(self, rows: DataFrame) -> TableVersion:
        return (
            self._version() if self.exists() else TableVersion(rows.schema.jsonValue())
        )

    def _rows(self, version: TableVersion) -> DataFrame:
        base_df = self._scan(version.folders.values(), version.schema)
        if not version.patches:
            return base_df
        patches_df = self._scan(version.patches, version.patch_schema)
        query = version.select_from("{rows}", "{patches}")
        return self.spark.sql(query, rows=base_df, patches=patches_df)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [files.escape_glob(folder) for folder in folders]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _relation(self, folders: Collection[str], schema: StructType) -> str:
        """Build the SQL equivalent of ``_scan`` for use in a view definition."""
        if not folders:
            null_columns = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            )
            return f"(SELECT {', '.join(null_columns)} LIMIT 0)"
        patterns = [files.escape_glob(folder) for folder in folders]
        prefix = files.escape_glob(f"{self.path}/")
        if len(patterns) > 1 and all(
            pattern.startswith(prefix) for pattern in patterns
        ):
            patterns = [
                prefix + "{" + ",".join(p.removeprefix(prefix) for p in patterns) + "}"
            ]
        return (
            f"({' UNION ALL '.join(f'SELECT * FROM parquet.`{p}`' for p in patterns)})"
        )

    def _first_to_merge(self, folders: Sequence[str]) -> int:
        """Return the index of the first folder to compact.

        Starts with the two newest folders and extends backwards, stopping short of a folder that
        is larger than all newer ones combined.
        """
        sizes = [files.size_in_bytes(self.spark, folder) for folder in folders]
        start = max(0, len(folders) - 2)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return start

    def _with_fewer_patches(self, version: TableVersion) -> TableVersion:
        """Compact the patches, rewriting the whole table only once they outgrow the base data."""
        start = self._first_to_merge([*version.folders.values(), *version.patches])
        start -= len(version.folders)
        if start < 0 or not version.folders:
            folder = self.write_unpublished(self._rows(version).orderBy(*version.key))
            return dataclasses.replace(version, folders={"": folder}, patches=[])
        latest_patch_window = Window.partitionBy(*version.key).orderBy(F.desc("_patch"))
        compacted_df = (
            self._scan(version.patches[start:], version.patch_schema)
            .withColumn("_age", F.rank().over(latest_patch_window))
            .filter("_age = 1")
            .drop("_age")
            .withColumn("_patch", F.lit(start))
        )
        patches = [
            *version.patches[:start],
            self.write_unpublished(compacted_df.orderBy(*version.key)),
        ]
        return dataclasses.replace(version, patches=patches)

    def _publish(self, version: TableVersion, note: dict | None = None) -> None:
        temp_path = f"{self.path}/{files.unique_name('_draft')}.json"
        manifest = dataclasses.asdict(dataclasses.replace(version, note=note or {}))
        files.write_text(self.spark, temp_path, json.dumps(manifest))
        files.move(self.spark, temp_path, self._version_file(self.version_number() + 1))
        self.register()
