"""The warehouse: the root folder where jobs store tables, exports and reports."""

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import BadDataError, MissingInputError
from holdfast.sources import catalog, files
from holdfast.sources.extracts import (
    get_extract_path,
    get_extract_table,
    get_extract_version,
    read_extract,
)
from holdfast.sources.scratch import make_scratch_path
from holdfast.sources.tables import Table

log = logging.getLogger(__name__)

# Layers exposed to SQL users: loaded extracts, cleaned views over them, and curated tables.
NAMESPACES = ("raw", "staging", "mart")
# Commit metadata keys for raw tables: the source extract version and the changes merged in.
LOADED_FROM = "extract"
MERGED_WITH = "merged_with"


class Warehouse:
    """Storage for all job outputs under ``root``, which defaults to temporary scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or make_scratch_path(spark, "warehouse"))
        )
        # A temporary warehouse must not replace shared views in a persistent catalog.
        has_persistent_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        self._prefix = "scratch_" if has_persistent_catalog and not root else ""
        for layer in NAMESPACES:
            catalog.create_namespace(spark, self.namespace(layer), self.path(layer))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse, failing if there is none at ``root``."""
        if not any(files.is_folder(spark, f"{root}/{layer}") for layer in NAMESPACES):
            raise MissingInputError(f"there is no warehouse at {root}")
        return cls(spark, root)

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def output_path(self, *parts: str) -> str:
        """Return a path under the CSV export folder."""
        return self.path("outputs", *parts)

    def namespace(self, layer: str) -> str:
        """Return the SQL namespace for a layer."""
        return self._prefix + layer

    def table(self, layer: str, name: str) -> Table:
        """Return a table, which may not exist yet. Only layers in ``NAMESPACES`` get SQL names."""
        sql_name = f"{self.namespace(layer)}.`{name}`" if layer in NAMESPACES else None
        return Table(self.spark, self.path(layer, name), sql_name)

    def raw(self, name: str) -> Table:
        """Return a table in the raw layer."""
        return self.table("raw", name)

    def mart(self, name: str) -> Table:
        """Return a table in the mart layer."""
        return self.table("mart", name)

    def tables(self, *layers: str) -> list[Table]:
        """List every table ever written to in the given layers (all layers by default)."""
        layers = layers or sorted(
            set(self._subfolders()) - {"outputs", "reports", "staging"}
        )
        return [
            self.table(layer, name)
            for layer in layers
            for name in self._subfolders(layer)
        ]

    def attach_extract(self, source: str, name: str, reload: bool = False) -> None:
        """Attach an extract as the raw table of the same name, without copying data.

        A table already loaded from this extract version is left unchanged, including any merged
        changes. Discarding merged changes, even to attach a different extract, requires ``reload``.
        """
        table = self.raw(name)
        source_table = get_extract_table(self.spark, source, name)
        schema = read_extract(self.spark, source, name).schema
        path = get_extract_path(source, name)
        metadata = table.note()
        lineage = {LOADED_FROM: get_extract_version(self.spark, source, name)}
        if source_table.path == table.path or (
            lineage.items() <= metadata.items() and not reload
        ):
            return
        if MERGED_WITH in metadata and not reload:
            raise BadDataError(
                f"the raw table {name} holds merged changes, which the extract at {source} would "
                "discard; run ingestion.reload_extracts if that is intended"
            )
        if files.exists(self.spark, path):
            table.attach(path, schema, lineage)
        else:
            table.attach_table(source_table, lineage)

    def current_rows(self, source: str, name: str) -> DataFrame:
        """Read an extract, including any changes merged into it in this warehouse."""
        if MERGED_WITH not in self.raw(name).note():
            return read_extract(self.spark, source, name)
        self.attach_extract(source, name)
        return self.raw(name).read()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a staging view and persist its definition for later sessions."""
        self._define_view(name, query)
        self._record(self.path("staging", name), {"query": query})

    def register_all(self) -> set[str]:
        """Register all published tables and views, and return their names as ``layer.name``."""
        published_tables = [
            table for table in self.tables("raw", "mart") if table.exists()
        ]
        for table in published_tables:
            table.register()
        view_names = self._subfolders("staging")
        for name in view_names:
            self._define_view(
                name, self._latest_record(self.path("staging", name))["query"]
            )
        table_names = {
            ".".join(table.path.split("/")[-2:]) for table in published_tables
        }
        return table_names | {f"staging.{name}" for name in view_names}

    def report(self, name: str, metrics: dict) -> None:
        """Log run metrics and save them as JSON under ``reports/<name>``."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        self._record(self.path("reports", name), metrics)

    def latest_report(self, name: str) -> dict:
        """Return the most recent report with the given name."""
        return self._latest_record(self.path("reports", name))

    def _define_view(self, name: str, query: str) -> None:
        catalog.replace_view(self.spark, f"{self.namespace('staging')}.`{name}`", query)

    def _subfolders(self, *parts: str) -> list[str]:
        folder = self.path(*parts)
        names = (
            files.list_names(self.spark, folder)
            if files.is_folder(self.spark, folder)
            else []
        )
        return [
            name for name in names if files.is_folder(self.spark, f"{folder}/{name}")
        ]

    def _record(self, folder: str, content: dict) -> None:
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        files.write_text(
            self.spark, f"{folder}/{timestamp}.json", json.dumps(content, default=str)
        )

    def _latest_record(self, folder: str) -> dict:
        latest_file = max(
            name
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        )
        return json.loads(files.read_text(self.spark, f"{folder}/{latest_file}"))
