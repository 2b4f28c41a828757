"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Intermediate arrays can use up to 30 times as much memory as the input text.
SLICE_BYTES = 2 * 2**20

Columns = dict[str, pa.Array | np.ndarray | list]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of a non-null text or binary column. Rows are never split."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column]).to_numpy()):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of arrays, cast to the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to size-bounded batches. The ``text`` column must not contain nulls."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group as one Arrow table. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of non-null texts."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy())
        chunks = [pa.array(func(texts[row_slice]), arrow_type) for row_slice in slices]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(run, result_type)


class _PickledByValue:
    """Wrapper that unpickles as the wrapped object, even if its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded model. Workers deserialize it once and cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def _load_compressed(data: bytes) -> object:
    return pickle.load(pa.CompressedInputStream(pa.BufferReader(data), "zstd"))


class _CompressedPickle(_PickledByValue):
    """Variant of ``_PickledByValue`` that compresses the pickled bytes."""

    def __reduce__(self) -> tuple:
        return _load_compressed, (
            pa.compress(cloudpickle.dumps(self.value), "zstd", asbytes=True),
        )


def broadcast_compressed(spark: SparkSession, model: object) -> Broadcast:
    """Compress and broadcast a large model. Spark stores broadcasts as is on every node's disk."""
    return share(spark, _CompressedPickle(model))


class Deferred:
    """Unpickles as ``build(*args)``, so that a broadcast model is built only where it is used.

    Each argument is another ``Deferred``, or consists of built-in and NumPy values. Arguments are
    pickled without being copied, and are deserialized in the order given.
    """

    def __init__(self, build: Callable[..., object], *args: object) -> None:
        self.build, self.parts = build, args

    def __reduce__(self) -> tuple:
        return operator.call, (
            _PickledByValue(_CompressedPickle(self.build)),
            *self.parts,
        )
