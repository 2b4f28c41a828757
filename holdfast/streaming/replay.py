"""Replay stored extracts through the streaming jobs to backfill their tables."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.errors import BadDataError
from holdfast.frames import require_columns
from holdfast.schemas import EXTRACTS
from holdfast.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.extracts import (
    get_extract_path,
    get_extract_version,
    read_extract,
)
from holdfast.sources.tables import Table
from holdfast.sources.warehouse import Warehouse

DEFAULT_BATCHES = 3
# Large backfills use more batches, which caps the work lost when a run is interrupted.
MAX_FILES_PER_BATCH = 4_000
_BYTES_PER_STATE_PARTITION = 4 * 2**20

# These jobs never drop late data, so their state is unbounded. RocksDB keeps it off-heap, and
# changelog checkpointing makes checkpoint cost scale with a batch's changes, not with state size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it started with."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamReplay:
    """Replays the extracts in ``source`` as micro-batch streams for the given ``job``."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: str,
        job: str,
        num_batches: int = DEFAULT_BATCHES,
    ):
        if num_batches < 1:
            raise ValueError(f"batches must be at least 1, not {num_batches}")
        self.warehouse = warehouse
        self.source = source
        self.job = job
        self.batches = num_batches
        # Upper bound on the job's total input size over the lifetime of its checkpoint.
        self._max_bytes = 0.0

    def stream(
        self, name: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Stream an extract with its declared schema, applying a row-wise ``transform``.

        Directories are monitored, so later runs pick up new files. If the first run finds fewer
        files than batches, they are split into smaller staged files, which are read in place of
        the originals from then on.
        """
        spark = self.warehouse.spark
        schema = EXTRACTS[name]
        df = self._read(name)
        path = get_extract_path(self.source, name)
        staging_table = self.warehouse.table("inbox", f"{name}_for_{self.job}")
        if not files.is_folder(spark, path):
            metadata = {"extract": get_extract_version(spark, self.source, name)}
            if staging_table.exists() and staging_table.note() != metadata:
                raise BadDataError(
                    f"{name} has changed since it was streamed; only a folder can grow"
                )
            return self._in_pieces(staging_table, transform(df.to(schema)), metadata)
        file_names = [file.rsplit("/", 1)[-1] for file in df.inputFiles()]
        staged_files = staging_table.note().get(
            "files", file_names if len(file_names) < self.batches else []
        )
        is_staged = F.col("_metadata.file_name").isin(staged_files)
        staged_df = self._in_pieces(
            staging_table,
            transform(df.filter(is_staged).to(schema)),
            {"files": staged_files},
        )
        return transform(
            self._watch(path, schema, len(file_names)).filter(~is_staged)
        ).union(staged_df)

    def stored(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a materialized lookup table, rebuilding it only when its extract changes."""
        df = self._read(name)
        table = self.warehouse.table("state", f"{name}_for_{self.job}")
        metadata = {
            "extract": get_extract_version(self.warehouse.spark, self.source, name)
        }
        return (
            table.read()
            if table.note() == metadata
            else table.replace(transform(df), metadata)
        )

    def _read(self, name: str) -> DataFrame:
        """Read an extract and update the input size bound. Anything but a single file may grow."""
        spark = self.warehouse.spark
        path = get_extract_path(self.source, name)
        df = read_extract(spark, self.source, name)
        require_columns(df.columns, EXTRACTS[name].names, name)
        is_file = files.exists(spark, path) and not files.is_folder(spark, path)
        self._max_bytes += files.size_in_bytes(spark, path) if is_file else math.inf
        return df

    def _in_pieces(
        self, staging_table: Table, df: DataFrame, metadata: dict
    ) -> DataFrame:
        """Stage ``df`` in enough files for all batches (first run only), then stream them."""
        if not staging_table.exists():
            rows_per_file = math.ceil(df.count() / (self.batches * self._partitions()))
            staging_table.replace(df, metadata, rows_per_file=rows_per_file)
        staged_df = staging_table.read()
        return self._watch(
            staging_table.location(), staged_df.schema, len(staged_df.inputFiles())
        )

    def _watch(self, directory: str, schema: StructType, file_count: int) -> DataFrame:
        files_per_batch = min(math.ceil(file_count / self.batches), MAX_FILES_PER_BATCH)
        reader = self.warehouse.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.schema(schema).parquet(files.escape_glob(directory))

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the writers concurrently from their checkpoints until all input is processed."""
        settings = STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(self._partitions())}
        queries = []
        try:
            with _STREAM_START_LOCK, _override_settings(self.warehouse.spark, settings):
                for writer in writers:
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _partitions(self) -> int:
        """Return the state partition count, lower for small inputs as each checkpoints per batch."""
        max_partitions = get_shuffle_partitions(self.warehouse.spark)
        return math.ceil(
            min(max_partitions, max(2, self._max_bytes / _BYTES_PER_STATE_PARTITION))
        )
