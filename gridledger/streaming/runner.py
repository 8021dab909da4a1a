"""Run streaming queries that write to stored tables.

Corrections reach this warehouse weeks late, so its streams can't use a watermark to evict
state. Instead they keep state in the partitioned target table, and each micro-batch reads only
the affected partitions. The batch ID is recorded in the same commit as the batch's rows, so
writes stay idempotent when Spark replays a batch after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridledger.sinks.scratch import scratch_scope
from gridledger.sinks.table import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available input, then stops.

    Args:
        files_per_batch: maximum number of files per micro-batch.
        poll_seconds: if set, keep running and poll for new files at this interval.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def run_writer(
    writer: DataStreamWriter, checkpoint_dir: str, trigger: TriggerConfig
) -> None:
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
) -> DataFrame:
    """Call `process_batch` with each micro-batch and its ID, then return the target table's rows.

    The checkpoint is stored in the table's directory, since neither is usable without the other.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    run_writer(
        stream.writeStream.foreachBatch(process_batch_in_scope),
        f"{table.path}/_stream",
        trigger,
    )
    table.create_if_absent()
    return table.read()


def merge_batch(
    table: StoredTable,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    batch: int,
) -> None:
    """Idempotently upsert a batch into a table. `combine` reduces rows to one per non-null `key`.

    `combine` receives only keys in the batch. Other rows in the same partitions are copied unchanged.
    """

    def merge(existing: DataFrame) -> DataFrame:
        batch_keys = rows.select(*key).distinct()
        matched, unmatched = (
            existing.join(batch_keys, list(key), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(table.gather(combine(matched.unionByName(rows))))

    if not table.has_batch(batch):
        table.rewrite(table.days_of(rows), merge, batch=batch)
