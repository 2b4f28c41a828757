"""The landing zone: delivered files, archived as a table of headers and a table of records."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import BadDataError, MissingInputError
from holdfast.operators.ranking import with_bucket
from holdfast.session import get_shuffle_partitions
from holdfast.sources import files
from holdfast.sources.extracts import read_extract
from holdfast.sources.scratch import materialize, make_scratch_path

_MIN_RECORDS_PER_TASK = 50_000


class LandingZone:
    """Reader for the ``landing_files`` and ``landing_records`` extracts in ``source``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.listing = read_extract(spark, source, "landing_files")[
            "file_name", "header_line"
        ]
        self.records = read_extract(spark, source, "landing_records")

    def find(self, file_name: str) -> Row:
        """Look up a delivered file's ``file_name`` and ``header_line`` (case-insensitive)."""
        row = self.listing.filter(F.lower("file_name") == file_name.lower()).first()
        if row is None:
            raise MissingInputError(f"no file {file_name} was delivered")
        return row

    def records_of(self, file_names: Collection[str]) -> DataFrame:
        """Return the given files' records: ``file_name``, ``record_id`` and ``record_text``."""
        return self.records.filter(F.col("file_name").isin(list(file_names)))

    def restore(self, file_names: Collection[str] | None = None) -> str:
        """Restore the files to a new drop folder on shared storage and return its path.

        To avoid writing a whole file in a single task, each file becomes a folder of ordered part
        files that each start with the header. All files are written in one pass over the records.
        """
        name_col = F.col("file_name")
        listing = (
            self.listing
            if file_names is None
            else self.listing.filter(name_col.isin(list(file_names)))
        )
        listing = materialize(
            listing.withColumn("file", F.monotonically_increasing_id())
        )
        if invalid_row := listing.filter(
            name_col.contains("/") | name_col.isin("", ".", "..")
        ).first():
            raise BadDataError(f"{invalid_row.file_name!r} is not a file name")
        parts_folder = make_scratch_path(self.spark, "pieces")
        drop_folder = make_scratch_path(self.spark, "drop")
        self._lines_in_order(listing).write.partitionBy("file").text(
            parts_folder, lineSep="\n"
        )
        files.make_folder(self.spark, drop_folder)
        for file_id, file_name in listing.select("file", name_col).toLocalIterator():
            files.move(
                self.spark,
                f"{parts_folder}/file={file_id}",
                f"{drop_folder}/{file_name}",
            )
        return drop_folder

    def _lines_in_order(self, listing: DataFrame) -> DataFrame:
        """Return each ``line`` with its ``file`` ID, sorted and range-partitioned by record ID."""
        records = self.records.join(listing, "file_name").selectExpr(
            "file", "record_id", "record_text AS line"
        )
        boundaries = self._piece_ends(records)
        headers = listing.selectExpr(
            f"explode(sequence(0, {len(boundaries)})) AS piece",
            "file",
            "header_line AS line",
        )
        return (
            with_bucket(records, "record_id", boundaries, "piece")
            .unionByName(headers, allowMissingColumns=True)
            .repartitionById(len(boundaries) + 1, "piece")
            .sortWithinPartitions("file", F.asc_nulls_first("record_id"))
            .select("file", "line")
        )

    def _piece_ends(self, records: DataFrame) -> list[float]:
        """Compute record ID boundaries that split the records into similarly sized partitions."""
        max_partitions = get_shuffle_partitions(self.spark)
        num_partitions = min(
            max_partitions, math.ceil(records.count() / _MIN_RECORDS_PER_TASK)
        )
        if num_partitions <= 1:
            return []
        probabilities = [i / num_partitions for i in range(1, num_partitions)]
        return sorted(
            set(
                records.approxQuantile("record_id", probabilities, 0.1 / num_partitions)
            )
        )
