"""Exactly-once table sinks for micro-batches.

Spark replays a batch if the query stopped before committing it. Each table therefore commits the
batch ID together with the batch's rows, and skips batch IDs it has already committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources.tables import Table


def make_batch_metadata(batch_id: int) -> dict:
    """Build the table metadata to commit with a batch's rows."""
    return {"batch_id": batch_id}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table has committed this batch or a later one."""
    return table.note().get("batch_id", -1) >= batch_id


def write_idempotently(
    stream_df: DataFrame, table: Table, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` for each batch of updated rows not yet committed to ``table``.

    ``write_batch`` must commit ``table`` last, with the metadata from ``make_batch_metadata``. The
    checkpoint is stored in the table's directory so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # Already written, but the batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


def upsert_into(
    stream_df: DataFrame, table: Table, key_cols: Sequence[str]
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting only the changed rows."""
    return write_idempotently(
        stream_df,
        table,
        lambda df, batch_id: table.upsert(
            df, key_cols, note=make_batch_metadata(batch_id)
        ),
    )


def append_to(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    """Append each micro-batch to a table."""
    return write_idempotently(
        stream_df,
        table,
        lambda df, batch_id: table.append(df, note=make_batch_metadata(batch_id)),
    )
