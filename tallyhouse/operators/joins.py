"""Skew-resistant join and union helpers that keep a hot key from landing in a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from tallyhouse.functions.numbers import ceil_div, coalesce_zero
from tallyhouse.sources.scratch import materialize

# Approximate number of right-side rows per salted join key in ``tiled_join``.
TILE_ROWS = 256
_TILES_PER_PARTITION = 4
# Approximate number of row pairs that one task produces or aggregates in a many-to-many join.
PAIRS_PER_TASK = 1_000_000
# Maximum 64-bit words in the bitmap that ``split_by_bloom_filter`` broadcasts, for any key count.
SIEVE_WORDS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so Spark would reuse that partitioning
    and process the hot key in one task. Passing the key through a single-element ``explode`` hides
    the partitioning from the planner. This costs nothing if the aggregate is small enough to
    broadcast.
    """
    join_key = on if isinstance(on, str) else on[0]
    return rows.join(lookup_df.withColumn(join_key, explode(array(join_key))), on, how)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches without shuffling them.

    The possible matches include every row whose key is in ``keys_df`` (using null-safe equality),
    plus false positives from hash collisions. Only those rows need the exact join. Rows with equal
    keys always end up in the same output.
    """
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    joined_df = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = coalesce_zero("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.where(~might_match).select(rows.columns), joined_df.where(
        might_match
    ).select(rows.columns)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_rows: str,
    spread_by: Column,
) -> DataFrame:
    """Perform a salted inner join for keys that are frequent on both sides.

    Such keys have small input but large output, so AQE does not detect the skew. Both sides must
    have the column named by ``right_rows``, holding the right-side row count for the key. Right rows
    are assigned to tiles (salt buckets) by the hash of ``spread_by``, and each left row is
    replicated to every tile.
    """
    num_tiles = ceil_div(col(right_rows), TILE_ROWS)
    replicated_left = left.withColumn("_tile", explode(sequence(lit(0), num_tiles - 1)))
    salted_right = right.withColumn("_tile", pmod(xxhash64(spread_by), num_tiles)).drop(
        right_rows
    )
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*on, "_tile"]
    return (
        replicated_left.repartition(num_partitions, *join_keys)
        .join(salted_right, join_keys)
        .drop("_tile")
    )


def estimate_partition_count(spark: SparkSession, num_pairs: float) -> int:
    """Return the session's shuffle partition count, increased if ``num_pairs`` requires more."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(num_pairs / PAIRS_PER_TASK) + 1,
    )


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, automatically salting keys with high fan-out.

    Both sides are first counted by key, so they should be cheap to read twice. A key that produces
    more than ``TILE_ROWS**2`` pairs is split into a grid of tiles. Its left rows are hashed to grid
    rows and its right rows to grid columns, so each pair is produced in exactly one tile. As the
    pair count grows, tiles and tasks increase in number rather than size.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = union_all(
        rows.select(*on, lit(side).alias("_side"))
        for side, rows in enumerate((left, right))
    )
    left_count, right_count = (
        count_if(col("_side") == side).cast("double") for side in range(2)
    )
    num_pairs = left_count * right_count
    max_tiles = _TILES_PER_PARTITION * greatest(
        lit(num_partitions), ceil(num_pairs / PAIRS_PER_TASK)
    )
    tile_size = greatest(sqrt(num_pairs / max_tiles), lit(TILE_ROWS))
    grid_shape = array(
        *(least(ceil(n / tile_size), lit(max_tiles)) for n in (left_count, right_count))
    )
    grids = keys_df.groupBy(*on).agg(
        grid_shape.alias("_grid"), num_pairs.alias("_pairs")
    )
    grids = materialize(grids.where(col("_pairs") > TILE_ROWS**2))
    num_tiled_pairs = grids.agg(F.sum("_pairs")).first()[0]
    if not num_tiled_pairs:
        return left.join(right, list(on))
    grids, num_partitions = grids.drop("_pairs"), estimate_partition_count(
        left.sparkSession, num_tiled_pairs
    )

    def assign_tiles(rows: DataFrame, side: int) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(col("_grid")[axis], lit(1)) for axis in (side, 1 - side)
        )
        return (
            rows.join(grids, list(on), "left")
            .withColumn(f"_tile{side}", pmod(xxhash64(*rows.columns), num_salts))
            .withColumn(f"_tile{1 - side}", explode(sequence(lit(0), num_replicas - 1)))
            .drop("_grid")
            .repartition(num_partitions, *on, "_tile0", "_tile1")
        )

    return (
        assign_tiles(left, 0)
        .join(assign_tiles(right, 1), [*on, "_tile0", "_tile1"])
        .drop("_tile0", "_tile1")
    )
