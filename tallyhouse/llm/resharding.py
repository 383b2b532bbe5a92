"""Rebalance a stored corpus into shards of given sizes with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow over the old shard sizes and the new
capacities determines how many bytes move between shards. Transfers are rounded to blocks of
consecutive rows. Only files that lose a block are rewritten, and no text is shuffled. All other
files stay in place and are referenced by the new manifest.

A row's size is the UTF-8 byte length of its ``text`` (zero if null) plus ``ROW_OVERHEAD_BYTES``.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.numbers import floor_div, coalesce_zero
from tallyhouse.llm.core.flow import FlowNetwork
from tallyhouse.llm.corpus import table_path
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, scratch_path, temporary_steps

ROW_OVERHEAD_BYTES = 16
# Minimum blocks per shard; smaller shards get one block per row. Transfers have block granularity.
BLOCKS_PER_SHARD = 4096
# Broadcast threshold for file listings, enough for one to two million files.
MAX_LISTING_BYTES = 256 << 20

_MANIFEST_FILE = "shards.json"


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. If ``old == new``, they stay in place."""

    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable],
) -> list[Transfer]:
    """Return the minimum-cost transfers from the old shards to the new ones, sorted by old shard.

    The cost per byte is zero in place, one within a zone and two across zones. Transfers are routed
    through one hub per zone, so the network grows linearly rather than quadratically with shards.
    """
    shards = range(max(len(capacities), max(sizes, default=0) + 1))
    zones = dict.fromkeys(map(zone_of, shards))
    hubs = {zone: len(shards) + i for i, zone in enumerate(zones)}
    cross_zone_hub = len(shards) + len(hubs)
    max_capacity = sum(sizes.values())
    network = FlowNetwork(cross_zone_hub + 1)
    for hub in hubs.values():
        network.add_arc(hub, cross_zone_hub, max_capacity, cost=1)
        network.add_arc(cross_zone_hub, hub, max_capacity)
    out_arcs, in_arcs = {}, {}
    for shard in shards:
        network.add_arc(network.source, shard, sizes.get(shard, 0))
        network.add_arc(
            shard, network.sink, capacities[shard] if shard < len(capacities) else 0
        )
        out_arcs[shard] = network.add_arc(
            shard, hubs[zone_of(shard)], max_capacity, cost=1
        )
        in_arcs[shard] = network.add_arc(hubs[zone_of(shard)], shard, max_capacity)
    network.send_at_least_cost()

    supply, demand = (
        {s: network.flow(arcs[s]) for s in shards} for arcs in (out_arcs, in_arcs)
    )
    transfers = [
        Transfer(shard, shard, size - supply[shard]) for shard, size in sizes.items()
    ]
    shards_by_zone = defaultdict(list)
    for shard in shards:
        shards_by_zone[zone_of(shard)].append(shard)
    for group in (*shards_by_zone.values(), shards):
        receivers = [shard for shard in reversed(group) if demand[shard]]
        for sender in group:
            while supply[sender] and receivers:
                transfers.append(
                    Transfer(
                        sender,
                        receivers[-1],
                        min(supply[sender], demand[receivers[-1]]),
                    )
                )
                supply[sender] -= transfers[-1].size
                demand[receivers[-1]] -= transfers[-1].size
                if not demand[receivers[-1]]:
                    receivers.pop()
    return sorted(
        (transfer for transfer in transfers if transfer.size),
        key=lambda transfer: transfer.old,
    )


def row_size() -> Column:
    return (
        coalesce_zero(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    ).alias("size")


def _read_files(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read Parquet files by their Spark-reported URIs, escaping glob characters."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths]
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*escaped_paths)
    )


def _row_location(df: DataFrame) -> tuple[Column, Column]:
    """Return columns for each row's file path and its row index within that file."""
    metadata = df.metadataColumn("_metadata")
    return (
        regexp_replace(metadata["file_path"], "^file:/+", "file:/"),
        metadata["row_index"],
    )


def _create_file_metadata_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of about one row per file, with a broadcast hint if it is small enough.

    Holding these rows on the driver is acceptable because Spark lists the files to read them anyway.
    If they are too large to broadcast, Spark shuffles the other side of the join by file instead.
    """
    struct_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema_ddl)))
    table = pa.Table.from_struct_array(pa.array(rows, struct_type))
    listing_df = spark.createDataFrame(table)
    return (
        broadcast(listing_df)
        if table.nbytes <= MAX_LISTING_BYTES
        else listing_df.hint("merge")
    )


def _assign_byte_ranges(
    old_files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> list[tuple]:
    """Map each shard's transfers to byte ranges of its files, as (path, start, end, new shard)."""
    byte_ranges = []
    transfer_iter = iter(transfers)
    remaining = 0
    for file in old_files:
        start = 0
        while start < file.size:
            if not remaining:
                _, new_shard, remaining = next(transfer_iter)
            end = min(start + remaining, file.size)
            byte_ranges.append((file.path, start, end, new_shard))
            start, remaining = end, remaining - (end - start)
    return byte_ranges


def _pieces(blocks_df: DataFrame, byte_ranges: list[tuple]) -> list[dict]:
    """Convert byte ranges to row ranges, assigning each block to the range containing its midpoint."""
    file_window = Window.partitionBy("path").orderBy("first_row")
    midpoint = F.sum("size").over(file_window) - col("size") / 2
    plan_df = _create_file_metadata_df(
        blocks_df.sparkSession,
        "path string, start long, end long, shard int",
        byte_ranges,
    )
    in_range = (col("middle") >= col("start")) & (col("middle") < col("end"))
    return (
        blocks_df.withColumn("middle", midpoint)
        .join(plan_df, "path")
        .where(in_range)
        .groupBy("path", "shard")
        .agg(F.min("first_row").alias("first_row"), F.sum("rows").alias("rows"))
        .toArrow()
        .to_pylist()
    )


def _rewrite_files(
    spark: SparkSession, schema: StructType, row_ranges: list[dict], folder: str
) -> list:
    """Write the rows in ``row_ranges`` partitioned by new shard, and return their manifest entries."""
    df = _read_files(
        spark, schema, sorted({row_range["path"] for row_range in row_ranges})
    )
    path, row_index = _row_location(df)
    plan_df = _create_file_metadata_df(
        spark, "path string, shard int, first_row long, rows long", row_ranges
    )
    in_range = (path == plan_df.path) & (row_index - plan_df.first_row).between(
        0, plan_df.rows - 1
    )
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col = f"new_{partition_col}"
    assigned_df = df.join(plan_df, in_range).select(
        df["*"], plan_df.shard.alias(partition_col)
    )
    assigned_df.write.partitionBy(partition_col).parquet(folder)
    written_df = spark.read.schema(assigned_df.schema).parquet(folder)
    listing = (
        written_df.groupBy(partition_col, _row_location(written_df)[0])
        .count()
        .toArrow()
    )
    return list(zip(*listing.to_pydict().values()))


def _read_manifest(spark: SparkSession, folder: str) -> tuple[StructType, list[list]]:
    manifest = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
    return StructType.fromJson(manifest["schema"]), manifest["files"]


def reshard(
    spark: SparkSession,
    source: str,
    target: str,
    shares: Sequence[int],
    zone_of: Callable[[int], Hashable] = lambda shard: 0,
) -> list[Transfer]:
    """Distribute the rows of ``source`` across shards with byte sizes proportional to ``shares``.

    ``source`` is either the target of an earlier run or Parquet files that store all their columns,
    which are initially assigned to shards round-robin. It is never modified and must stay in place.
    The rewritten files go to the new folder ``target`` and the manifest is written last, so an
    interrupted run can be retried. ``zone_of`` maps a shard to its rack or region.

    All rows are preserved unchanged, including nulls, duplicates and extra columns. Rows are never
    split, so a row larger than a shard leaves other shards undersized. Returns the planned transfers.
    """
    if not sum(shares) or min(shares) < 0:
        raise ValueError("shares must not be negative, and not all zero")
    if _MANIFEST_FILE in files.list_names(spark, source):
        schema, entries = _read_manifest(spark, source)
        shard_by_path = {path: shard for shard, path, _ in entries}
        df = _read_files(spark, schema, shard_by_path)
    else:
        df, shard_by_path = (
            spark.read.option("recursiveFileLookup", True).parquet(source),
            {},
        )

    with temporary_steps(spark):
        path, row_index = _row_location(df)
        rows_per_block = max(df.count() // (len(shares) * BLOCKS_PER_SHARD), 1)
        first_row = floor_div(row_index, rows_per_block) * rows_per_block
        blocks_df = materialize(
            df.select(path.alias("path"), first_row.alias("first_row"), row_size())
            .groupBy("path", "first_row")
            .agg(count("*").alias("rows"), F.sum("size").alias("size"))
        )
        file_stats = (
            blocks_df.groupBy("path").sum("rows", "size").toArrow().sort_by("path")
        )
        old_files = sorted(
            ShardFile(shard_by_path.get(stats[0], i % len(shares)), *stats)
            for i, stats in enumerate(zip(*file_stats.to_pydict().values()))
        )
        sizes = Counter()
        for file in old_files:
            sizes[file.shard] += file.size
        boundaries = [
            sizes.total() * share // sum(shares)
            for share in accumulate(shares, initial=0)
        ]
        transfers = plan_transfers(
            sizes, [end - start for start, end in pairwise(boundaries)], zone_of
        )
        row_ranges = _pieces(blocks_df, _assign_byte_ranges(old_files, transfers))

    old_shard_by_path = {file.path: file.shard for file in old_files}
    affected_paths = {
        row_range["path"]
        for row_range in row_ranges
        if row_range["shard"] != old_shard_by_path[row_range["path"]]
    }
    entries = [file[:3] for file in old_files if file.path not in affected_paths]
    if affected_paths:
        row_ranges = [
            row_range for row_range in row_ranges if row_range["path"] in affected_paths
        ]
        entries += _rewrite_files(
            spark, df.schema, row_ranges, f"{target}/data-{uuid4().hex[:8]}"
        )
    manifest = {"schema": df.schema.jsonValue(), "files": sorted(entries)}
    files.create_text_atomically(
        spark, f"{target}/{_MANIFEST_FILE}", json.dumps(manifest)
    )
    return transfers


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a resharded corpus, adding each row's ``shard`` and zero-based ``slot`` within it.

    Existing columns with those names are replaced.
    """
    schema, entries = _read_manifest(spark, folder)
    rows_per_shard, file_offsets = Counter(), []
    for shard, path, row_count in entries:
        file_offsets.append((path, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += row_count
    df = _read_files(spark, schema, (path for path, _, _ in file_offsets))
    path, row_index = _row_location(df)
    index_df = _create_file_metadata_df(
        spark, "path string, shard int, first_slot long", file_offsets
    )
    data_cols = df.drop("shard", "slot")["*"]
    slot = (index_df.first_slot + row_index).alias("slot")
    return df.join(index_df, path == index_df.path).select(
        data_cols, index_df.shard, slot
    )


def balanced_shards(
    spark: SparkSession, folder: str, *, shards: int = 40, target: str | None = None
) -> DataFrame:
    """Reshard the documents into shards of equal byte size, and read back each one's location.

    ``law`` names the balancing metric. ``grown_shard`` is null because a document's shard is not
    derived from its id, so its assignment after adding a shard cannot be predicted.
    """
    target = target or scratch_path(spark, "shards")
    reshard(spark, table_path(folder, "documents"), target, [1] * shards)
    return read_shards(spark, target).select(
        "doc_id",
        row_size(),
        coalesce_zero(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
