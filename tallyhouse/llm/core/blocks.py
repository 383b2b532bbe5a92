"""Store documents in compressed blocks of a few megabytes for two-pass operators.

A two-pass operator extracts keys from each block, aggregates them across the corpus, and joins the
results back to the block. Blocks are split by size rather than by key, so a large source or group
of duplicates cannot cause skew. They are materialized to shared storage, so a task retried after
executor loss reads the same rows in the same positions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tallyhouse.llm.core.ragged import lengths_to_offsets, find_run_starts
from tallyhouse.session import prepare
from tallyhouse.sources.scratch import materialize

# Config key and default for the bytes of text per block. A task needs about 30 times this much
# memory. Documents are never split, so an oversized document produces a larger block.
BLOCK_BYTES_CONF = "spark.tallyhouse.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20


def get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MB to 16 MB, unless the session already sets one."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "16000000")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized slices of up to about ``target_bytes`` of ``text``."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        num_slices = -(-offsets[-1] // target_bytes)
        slice_starts = find_run_starts(offsets[:-1] * num_slices // max(offsets[-1], 1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def serialize_batch(batch: pa.RecordBatch) -> pa.Array:
    """Serialize a batch to a single zstd-compressed Arrow IPC value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def deserialize_batch(payload: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def rename_columns_by_position(df: DataFrame, *exclude: str) -> DataFrame:
    """Give all columns except ``exclude`` positional names to avoid name collisions."""
    names = [
        name if name in exclude else f"_{index}"
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(*names)


@dataclass(frozen=True)
class Blocks:
    """A materialized table with one row per ``block`` and its records serialized in ``payload``."""

    table: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Materialize all columns of ``docs`` as blocks. Requires a ``text`` column."""
        block_bytes = get_block_bytes(prepare(docs.sparkSession))

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"payload": serialize_batch(batch)})
                for batch in split_batches_by_size(batches, block_bytes)
            )

        payloads_df = docs.mapInArrow(serialize_blocks, "payload binary")
        return cls.stored(
            payloads_df.withColumn("block", monotonically_increasing_id())
        )

    @classmethod
    def stored(cls, df: DataFrame) -> "Blocks":
        table = materialize(df)
        return cls(table, table.count())

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call ``func`` with the id and rows of each block."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"]
                ):
                    yield func(block_id, deserialize_batch(payload))

        return self.table.select("block", "payload").mapInArrow(process_batches, schema)

    def revisit(
        self,
        responses_df: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.RecordBatch],
        schema: str | StructType,
    ) -> DataFrame:
        """Like ``map``, but also pass the rows of ``responses_df``, cogrouped on ``block``."""

        def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            block_id = block_table["block"][0].as_py()
            batch = deserialize_batch(block_table["payload"][0])
            return pa.Table.from_batches([func(block_id, batch, responses)])

        grouped_blocks = self.table.select("block", "payload").groupBy("block")
        return grouped_blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def build_block_batch(
    block_id: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, prepending a constant ``block`` column."""
    batch = pa.record_batch(columns)
    return batch.add_column(
        0, "block", pa.array(np.full(len(batch), block_id, np.int64))
    )
