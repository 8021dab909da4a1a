"""Tree aggregation of fixed-size per-partition arrays, such as model counts or updates."""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import default_setting
from gridledger.sinks.scratch import SHUFFLE_CLEANUP_SETTING

CHUNK_SCHEMA = "piece long, sender long, numbers binary"
CHUNK_BYTES = 2**17
FAN_IN = 256


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float32,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Apply `aggregate_fn` to each non-empty partition and sum the resulting arrays.

    The arrays are split into chunks and tree-reduced, at most `fan_in` at a time. Per-task load
    does not grow with the partition count, and only the final sum is collected to the driver.
    """
    chunk_size = CHUNK_BYTES // np.dtype(dtype).itemsize

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        flat = (
            aggregate_fn(chain([first_batch], batches))
            .astype(dtype, copy=False)
            .ravel()
        )
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(flat), chunk_size):
            chunk = flat[start : start + chunk_size].tobytes()
            yield pa.record_batch(
                {"piece": [start], "sender": [partition_id], "numbers": [chunk]}
            )

    def sum_chunks(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(chunk.as_buffer(), dtype) for chunk in group["numbers"]
        )
        keys = group.select(["piece", "sender"])[:1]
        return keys.append_column("numbers", pa.array([total.tobytes()]))

    with default_setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        chunks = df.mapInArrow(emit_chunks, CHUNK_SCHEMA)
        for _ in range(math.ceil(math.log(max(df.rdd.getNumPartitions(), 2), fan_in))):
            rekeyed = chunks.withColumn("sender", F.floor(F.col("sender") / fan_in))
            chunks = rekeyed.groupBy("piece", "sender").applyInArrow(
                sum_chunks, CHUNK_SCHEMA
            )
        chunk_sums = chunks.collect()
    total = np.zeros(math.prod(shape), dtype)
    for row in chunk_sums:
        total[row.piece : row.piece + chunk_size] += np.frombuffer(row.numbers, dtype)
    return total.reshape(shape)
