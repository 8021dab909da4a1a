"""Compute exact corpus-wide counts of hashed keys and join them back to the source texts.

There are too many distinct words or shingles to broadcast, and a join with one row per occurrence
would be skewed by hot keys such as "the". Instead, texts are grouped into blocks of a few
megabytes. Each block pre-aggregates its keys and sends one array per shard of the key space; each
shard sums the partial counts and returns the totals to each block. A key is therefore shuffled
once per block, however often it occurs.

When there are too many blocks for each to write to every shard, the arrays are routed through
relays, as in a butterfly network. A relay aggregates one key range for a few senders, forwards the
sums in narrower ranges, and later propagates the totals back. This keeps the arrays long and the
load per task independent of corpus size, even for a shard with a hot key.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridledger.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    sizes_to_offsets,
    from_lists,
    rebatch_by_bytes,
    run_offsets,
    sum_by_key,
    text_chunks,
    to_lists,
)
from gridledger.sinks.scratch import materialize

BLOCK_BYTES = 2**22
# At that block size, one hop supports 34 GB of text and two hops support 280 TB.
FAN_OUT = 2**13
PARTIAL_COUNT_SCHEMA = "shard long, block long, keys array<long>, counts array<long>"

KeyExtractor = Callable[[pa.Array], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardRouting:
    """Range partitioning of keys, uniformly distributed below `2**key_bits`, across `shards`.

    Each block or relay writes to at most `fan_out` destinations. Routing never affects the counts.
    """

    key_bits: int
    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def spans(self) -> list[int]:
        """The number of shards covered by one key range at each hop. The last value is 1."""
        hops = next(n for n in count(1) if self.fan_out**n >= self.shards)
        radix = min(math.ceil(self.shards ** (1 / hops)), self.fan_out)
        return [radix**hop for hop in reversed(range(hops))]

    def addressed(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        asker: int | None,
        span: int = 1,
        lane: int = 0,
    ) -> pa.RecordBatch:
        """Build one row per run of keys in a range of `span` shards. `lane` selects the shard."""
        shard_width = np.uint64(2**self.key_bits // self.shards + 1)
        ranges = (keys.view(np.uint64) // shard_width).view(np.int64) // span
        offsets = run_offsets(ranges)
        requesters = pa.repeat(pa.scalar(asker, pa.int64()), len(offsets) - 1)
        return _build_count_batch(
            ranges[offsets[:-1]] * span + lane % span, requesters, keys, counts, offsets
        )


def assign_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a `block` id that groups adjacent rows into about `block_bytes` of non-null `text`.

    The ids depend on input row order, so materialize the result before use.
    """

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block, chunk in enumerate(rebatch_by_bytes(batches, block_bytes), first_id):
            yield chunk.append_column("block", pa.repeat(block, len(chunk)))

    return df.mapInArrow(
        add_block_ids, StructType([*df.schema, StructField("block", LongType())])
    )


def estimate_shard_count(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Estimate one shard per block, so a shard receives about as many keys as a block sends."""
    total_bytes = df.select(
        F.zeroifnull(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES))
    ).first()[0]
    return total_bytes // block_bytes + 1


def count_keys_by_block(
    df: DataFrame, extract_keys: KeyExtractor, routing: ShardRouting, weight: int = 1
) -> DataFrame:
    """Compute each block's partial key counts, routed to their first hop.

    `extract_keys` maps a chunk of texts to keys. Rows without a `block` are counted but get no
    totals back. With a `weight` of 0, blocks request their keys' totals without adding to them.
    """
    has_block_ids = "block" in df.columns
    span = routing.spans[0]
    iter_blocks = _numbered_blocks if has_block_ids else _unnumbered_blocks

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task must use the same relays, regardless of input row order.
        lane = TaskContext.get().partitionId()
        for block, texts in iter_blocks(batches):
            chunk_keys = [extract_keys(texts[chunk]) for chunk in text_chunks(texts)]
            keys, counts = sum_by_key(np.concatenate(chunk_keys))
            yield routing.addressed(keys, weight * counts, block, span, lane)

    input_cols = ["block", "text"] if has_block_ids else ["text"]
    return df.select(*input_cols).mapInArrow(count_partition, PARTIAL_COUNT_SCHEMA)


def _numbered_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    batch_offsets = (
        (batch, run_offsets(batch["block"].to_numpy()).tolist()) for batch in batches
    )
    runs = (
        batch[start:end]
        for batch, offsets in batch_offsets
        for start, end in zip(offsets, offsets[1:])
    )
    for block, block_runs in groupby(runs, lambda run: run["block"][0].as_py()):
        yield block, pa.concat_arrays([run["text"] for run in block_runs])


def _unnumbered_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[None, pa.Array]]:
    return ((None, block["text"]) for block in rebatch_by_bytes(batches, BLOCK_BYTES))


def _build_count_batch(
    shard: np.ndarray,
    block: pa.Array,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    list_cols = {"keys": to_lists(keys, offsets), "counts": to_lists(counts, offsets)}
    return pa.record_batch({"shard": shard, "block": block, **list_cols})


def _merge_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(
        from_lists(partials["keys"])[0], from_lists(partials["counts"])[0]
    )


def _relay_counts(
    partial_counts: DataFrame, routing: ShardRouting, span: int
) -> DataFrame:
    """Run one hop: each relay merges its partial counts and forwards them as if it were a block."""

    def merge_and_forward(partials: pa.Table) -> pa.Table:
        relay = partials["shard"][0].as_py()
        return pa.table(
            routing.addressed(*_merge_counts(partials), relay, span, lane=relay)
        )

    return partial_counts.groupBy("shard").applyInArrow(
        merge_and_forward, PARTIAL_COUNT_SCHEMA
    )


def aggregate_counts(
    partial_counts: DataFrame, routing: ShardRouting, keys_per_row: int = 1024
) -> DataFrame:
    """Sum partial counts into totals, returned as rows of `keys` and `counts` arrays."""

    def aggregate_shard(partials: pa.Table) -> pa.Table:
        keys, counts = _merge_counts(partials)
        offsets = np.append(np.arange(0, len(keys), keys_per_row), len(keys))
        return pa.table(
            {"keys": to_lists(keys, offsets), "counts": to_lists(counts, offsets)}
        )

    for span in routing.spans[1:]:
        partial_counts = _relay_counts(partial_counts, routing, span)
    return partial_counts.groupBy("shard").applyInArrow(
        aggregate_shard, "keys array<long>, counts array<long>"
    )


def answers(
    partial_counts: DataFrame,
    routing: ShardRouting,
    least: int = 1,
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each block's partial counts with totals, dropping keys whose total is below `least`.

    `known` optionally adds another corpus's `aggregate_counts` output, computed with any routing.
    """

    def build_responses(requests: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        keys, offsets = from_lists(requests["keys"])
        totals = lookup_counts(keys)
        selected = np.flatnonzero(totals >= least)
        offsets = np.searchsorted(selected, offsets)
        shard = requests["shard"].to_numpy()
        block = requests["block"].combine_chunks()
        rows = pa.table(
            _build_count_batch(shard, block, keys[selected], totals[selected], offsets)
        )
        return rows.filter(np.asarray(block.is_valid()) & (np.diff(offsets) > 0))

    def compute_totals(requests: pa.Table) -> pa.Table:
        counts, _ = from_lists(requests["counts"])
        return build_responses(requests, lambda keys: _total_per_key(keys, counts))

    def propagate_totals(requests: pa.Table, relay_totals: pa.Table) -> pa.Table:
        return build_responses(requests, _build_count_lookup(relay_totals))

    requests_by_hop = []
    for span in routing.spans[1:]:
        requests_by_hop.append(materialize(partial_counts))
        partial_counts = _relay_counts(requests_by_hop[-1], routing, span)
    if known is not None:
        partial_counts = partial_counts.unionByName(
            _route_totals_to_shards(known, routing)
        )
    responses = partial_counts.groupBy("shard").applyInArrow(
        compute_totals, PARTIAL_COUNT_SCHEMA
    )
    for hop_requests in reversed(requests_by_hop):
        relays = hop_requests.groupBy("shard").cogroup(_group_by_requester(responses))
        responses = relays.applyInArrow(propagate_totals, PARTIAL_COUNT_SCHEMA)
    return responses


def _route_totals_to_shards(known: DataFrame, routing: ShardRouting) -> DataFrame:
    """Route totals directly to shards. No relay is needed, as their keys are unique and sorted."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = from_lists(batch["keys"])[0]
            counts = from_lists(batch["counts"])[0]
            yield routing.addressed(keys, counts, asker=None)

    return known.mapInArrow(route_batches, PARTIAL_COUNT_SCHEMA)


def _total_per_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.diff(sizes_to_offsets(counts[order])[offsets]), np.diff(offsets)
    )
    return totals


def _group_by_requester(responses: DataFrame) -> GroupedData:
    return responses.select(F.col("block").alias("asker"), "keys", "counts").groupBy(
        "asker"
    )


def _build_count_lookup(responses: pa.Table) -> CountLookup:
    # Deduplicate keys: a block split across two tasks requests some of them twice.
    keys = pd.Index(from_lists(responses["keys"])[0])
    is_first = ~keys.duplicated()
    index = keys[is_first]
    counts = np.append(from_lists(responses["counts"])[0][is_first], 0)
    return lambda query_keys: counts[index.get_indexer(query_keys)]


def map_with_counts(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, CountLookup], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each chunk of rows, passing a lookup of key totals (0 for missing keys)."""

    def process_block(rows: pa.Table, block_totals: pa.Table) -> pa.Table:
        lookup_counts = _build_count_lookup(block_totals)
        return pa.concat_tables(
            func(rows[chunk], lookup_counts) for chunk in text_chunks(rows["text"])
        )

    return (
        blocks.groupBy("block")
        .cogroup(_group_by_requester(responses))
        .applyInArrow(process_block, schema)
    )
